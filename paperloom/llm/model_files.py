"""Save and load model arrays on any file system Spark supports. Nothing is pickled, so loading executes no code."""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from paperloom import storage

_FILE = "arrays.npz"


def write_arrays(
    spark: SparkSession, folder: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write the arrays to a compressed archive in ``folder``. Fails if the folder already contains a model."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    storage.write_bytes(spark, f"{folder}/{_FILE}", archive.getvalue())


def read_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(storage.read_bytes(spark, f"{folder}/{_FILE}"))) as archive:
        return dict(archive)
