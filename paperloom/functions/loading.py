"""Load user-supplied models once per Python worker instead of once per task or row."""

import fcntl
import hashlib
import os
from collections.abc import Callable, Hashable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame

from paperloom.session import ship_package
from paperloom.storage import materialize

# Persists for the lifetime of the worker process, which Spark reuses across tasks.
_worker_cache: dict[tuple, object] = {}


class WorkerCachedLoader[Model]:
    """Wraps a loader so that each worker process calls it at most once for the same arguments."""

    def __init__(self, load: Callable[..., Model]):
        self._load = load
        self._identity = hashlib.sha256(cloudpickle.dumps(load)).hexdigest()

    def __call__(self, *args: Hashable) -> Model:
        key = (self._identity, *args)
        if key not in _worker_cache:
            _worker_cache[key] = self._load(*args)
        return _worker_cache[key]


def distribute_table(df: DataFrame) -> Callable[[], pa.Table]:
    """Return a function that reads ``df`` as an Arrow table on a worker.

    The data is copied from shared storage to each executor's local disk without being collected to the driver.
    """
    return partial(_read_distributed_table, _distribute_as_parquet(df))


def distribute_memmap_columns(
    df: DataFrame, order_by: str
) -> Callable[[], dict[str, np.ndarray]]:
    """Like :func:`distribute_table` for larger-than-memory numeric data: one array per column, sorted by ``order_by``.

    The arrays are memory-mapped from files shared by an executor's workers, so pages are loaded on demand and the
    OS can evict them. Values must not be null.
    """
    return partial(
        _memmap_distributed_columns, _distribute_as_parquet(df.orderBy(order_by))
    )


def _distribute_as_parquet(df: DataFrame) -> list[str]:
    """Distribute ``df`` to the executors as Parquet files and return the file names in row order."""
    spark = df.sparkSession
    paths = materialize(df).inputFiles()
    ship_package(spark)
    for path in paths:
        spark.sparkContext.addFile(path)
    return sorted(
        (path.rpartition("/")[2] for path in paths), key=lambda name: (len(name), name)
    )


def _read_distributed_table(names: list[str]) -> pa.Table:
    return pq.read_table(list(map(SparkFiles.get, names))).combine_chunks()


def _memmap_distributed_columns(names: list[str]) -> dict[str, np.ndarray]:
    paths = list(map(SparkFiles.get, names))
    return {
        field.name: _memmap_column(paths, field) for field in pq.read_schema(paths[0])
    }


def _memmap_column(paths: list[str], field: pa.Field) -> np.ndarray:
    """Memory-map a column. The first worker to take the lock unpacks it beside the Parquet files while others wait."""
    dtype = np.dtype(field.type.to_pandas_dtype())
    n_rows = sum(pq.read_metadata(path).num_rows for path in paths)
    if not n_rows:
        return np.empty(0, dtype)
    memmap_path = f"{paths[0]}.{field.name}"
    with open(f"{memmap_path}.lock", "a") as lock_file:
        fcntl.flock(lock_file, fcntl.LOCK_EX)
        # Check the size too, as a worker killed mid-write leaves a truncated file.
        if (
            not os.path.exists(memmap_path)
            or os.path.getsize(memmap_path) < n_rows * dtype.itemsize
        ):
            with open(memmap_path, "wb") as memmap_file:
                for path in paths:
                    for batch in pq.ParquetFile(path).iter_batches(
                        columns=[field.name], use_threads=False
                    ):
                        memmap_file.write(batch[0].to_numpy())
    return np.asarray(np.memmap(memmap_path, dtype, "r"))
