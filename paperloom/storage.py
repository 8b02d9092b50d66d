"""Helpers for Spark's configured Hadoop file system, and scratch storage that survives executor loss."""

import tempfile
import uuid
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from paperloom.settings import with_defaults

_WRITE_CONF = {
    # Without this, a write's shuffle files stay on disk until the JVM next runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even in a session that lacks this package's settings.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Nothing here depends on the _SUCCESS marker, and creating it adds significant overhead to small writes.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def _get_java_class(spark: SparkSession, class_name: str):
    return _java_class(spark._jvm, class_name)


# Cache class lookups: each is a JVM round trip, and tables need one for every directory listing.
_java_class = cache(getattr)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    fs, root = _get_fs_and_path(
        spark, f"file://{tempfile.mkdtemp(prefix='paperloom-')}"
    )
    fs.deleteOnExit(root)
    sc.setCheckpointDir(root.toString())
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir``. It is removed when the application ends."""
    fs, scratch_dir = _get_fs_and_path(
        spark, f"{_get_scratch_root(spark)}/paperloom-{purpose}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(scratch_dir)
    fs.deleteOnExit(scratch_dir)
    return fs.makeQualified(scratch_dir).toString()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, freezes non-deterministic columns, and gives the optimizer accurate size
    statistics. Unlike a cache, the result survives executor loss.
    """
    return _materialize_to_parquet(df, create_scratch_dir(df.sparkSession, "step"))


class MaterializationScope:
    """Context manager for materialized intermediate results, which are deleted on :meth:`release` or on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def materialize(self, df: DataFrame) -> DataFrame:
        self._folders.append(create_scratch_dir(self._spark, "step"))
        return _materialize_to_parquet(df, self._folders[-1])

    def release(self, keep_newest: int = 0) -> None:
        """Delete all but the latest ``keep_newest`` results. The deleted DataFrames can no longer be read."""
        while len(self._folders) > keep_newest:
            fs, scratch_dir = _get_fs_and_path(self._spark, self._folders.pop(0))
            fs.delete(scratch_dir, True)
            fs.cancelDeleteOnExit(scratch_dir)


def _materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/rows"
    with with_defaults(spark, _WRITE_CONF):
        df.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
