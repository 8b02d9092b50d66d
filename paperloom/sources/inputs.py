"""Batch and streaming readers for Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from paperloom import storage
from paperloom.schemas import INPUT_SCHEMAS

# By default, the file stream source silently skips files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema if it has one."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a single Parquet file, or all files arriving under a directory (recursively), oldest first."""
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": MAX_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with too few partitions to the default parallelism, before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged, so only small inputs are shuffled.
    For many narrow rows, hash partitioning on ``partition_cols`` is faster than round-robin.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
