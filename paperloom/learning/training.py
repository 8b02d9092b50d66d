"""Shared utilities for training Spark ML models."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from paperloom.storage import materialize

_ROWS_PER_PARTITION = 50_000
_MIN_PARTITIONS = 4


@contextmanager
def training_set(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` cached with deterministic partitioning and ordering that depend only on the data.

    Spark ML samples per partition, so a seed alone doesn't make training reproducible.
    """
    materialized = materialize(rows)
    n_rows = materialized.count()
    if not n_rows:
        raise ValueError("there are no rows to learn from")
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_rows / _ROWS_PER_PARTITION))
    train_df = (
        materialized.repartition(n_partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        yield train_df
    finally:
        train_df.unpersist()
