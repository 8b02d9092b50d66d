"""Context managers that temporarily change Spark session settings for one step of a job."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def allow_co_partitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins executed in this context skip the shuffle if both sides are co-partitioned on a subset of join keys."""
    return with_defaults(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
