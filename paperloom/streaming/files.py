"""Streaming jobs for file ingestion, layout extraction and processing latency tracking."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    substring_index,
    when,
    zeroifnull,
)

from paperloom.functions.files import get_file_route, sniff_format
from paperloom.functions.ids import stable_id
from paperloom.functions.times import MICROS_PER_MINUTE, micros_between, utc_now
from paperloom.jobs.blocks import ingest_layout, ingest_scans
from paperloom.jobs.intake import UploadIntake
from paperloom.operators.groups import build_pushdown_filter, filter_by_keys
from paperloom.operators.layout import SCORE_THRESHOLD
from paperloom.operators.messages import NEW_DOCUMENT, PROCESSED_DOCUMENT, decode
from paperloom.operators.pixels import UNREADABLE
from paperloom.operators.uploads import accepted_uploads
from paperloom.session import run_concurrently
from paperloom.settings import with_defaults
from paperloom.sources.inputs import MAX_FILE_AGE
from paperloom.sources.stores import BlockIndex
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.base import StreamJob, TableSource, current_rows


def stream_landing_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream new files from a landing directory. Spark skips empty files and names that start with '.' or '_'."""
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(landing_dir)


class LandingStream(StreamJob):
    """Ingests each file in a landing directory as an upload and records its detected format in ``arrivals``."""

    name = "landing"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.intake = UploadIntake(warehouse)
        self.arrivals = warehouse.table(
            "landed_files",
            "doc_id string, file_name string, size_bytes bigint, sha256 string, route string, actual_format string",
        )

    def run(self, source: DataFrame, *args, **kwargs) -> None:
        spark = source.sparkSession
        # By default, Spark launches one task per file to look up its size, and reads only 32 files per task.
        small_files_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
            "spark.sql.files.openCostInBytes": "128k",
        }
        with with_defaults(spark, small_files_conf):
            super().run(source, *args, **kwargs)

    def prepare(self, source: DataFrame) -> DataFrame:
        file_name = substring_index("path", "/", -1)
        return source.select(
            file_name.alias("file_name"),
            col("length").alias("size_bytes"),
            sha2("content", 256).alias("sha256"),
            coalesce(get_file_route(file_name), lit("refused")).alias("route"),
            sniff_format("content").alias("actual_format"),
            "content",
        ).withColumn("doc_id", stable_id("file_name", "sha256"))

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.intake.run(
            batch.withColumns({"filename": "file_name", "received_at": utc_now()}),
            label,
        )
        self.arrivals.insert_absent(batch, ["doc_id"], label)


class LayoutStream(StreamJob):
    """Stores each new document's blocks, then publishes a processed-document message, even if it has no blocks.

    Invalid messages, missing files and unsupported file types are quarantined. The three inputs may be callables,
    which are evaluated for each batch so that a long-running stream sees new files.

    A file's detections and words must be stored before its new-document message is published; a file without
    detections is treated as having no blocks. Each batch's IDs are pushed down to the scans, so little data is read
    if those tables are sorted or partitioned by ``doc_id``.
    """

    name = "layout"
    _REQUEST = ["doc_id", "filename"]

    def __init__(
        self,
        warehouse: Warehouse,
        uploads: TableSource,
        detections: TableSource,
        words: TableSource,
        threshold: float = SCORE_THRESHOLD,
    ):
        super().__init__(warehouse)
        self.uploads = uploads
        self.detections = detections
        self.words = words
        self.threshold = threshold
        self.requests = warehouse.keyed_table(
            "layout_requests",
            "doc_id string, filename string, file_format string, status string",
            self._REQUEST,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return decode(source, NEW_DOCUMENT)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        requests = self.requests.upsert(
            self._resolve(batch.filter(isnull("reason"))), label
        )
        done, detections, words = requests.filter("status = 'done'"), *map(
            current_rows, (self.detections, self.words)
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.quarantine.append(
                _get_rejected_messages(batch, requests, self._REQUEST), label
            ),
            lambda: ingest_layout(
                self.warehouse, done, detections, words, self.threshold, label
            ),
        )

    def report(self) -> DataFrame:
        """Return each distinct request with its status and, if completed, its stored block and character counts."""
        blocks = BlockIndex(self.warehouse).blocks.read()
        counts = blocks.groupBy("doc_id").agg(
            count("*").alias("n_blocks"), F.sum(length("text")).alias("n_chars")
        )
        count_cols = {
            name: when(col("status") == "done", zeroifnull(name))
            for name in ("n_blocks", "n_chars")
        }
        return (
            self.requests.read().join(counts, "doc_id", "left").withColumns(count_cols)
        )

    def _resolve(self, messages: DataFrame) -> DataFrame:
        files = _get_stored_files(self.uploads, messages)
        stored_ids = files.select("doc_id", lit(True).alias("is_stored"))
        status = (
            when(isnull("is_stored"), "missing_file")
            .when(isnull("file_format"), "wrong_type")
            .otherwise("done")
        )
        return (
            messages.select(*self._REQUEST)
            .distinct()
            .join(filter_by_keys(stored_ids, messages, ["doc_id"]), "doc_id", "left")
            # Sanitizing a filename can strip its dot, as in ".pdf".
            .withColumn("file_format", get_file_route("filename", require_dot=False))
            .withColumn("status", status)
        )


class PixelStream(StreamJob):
    """Extracts and stores blocks from each new document's pixels, then publishes a processed-document message.

    ``block_reader`` is :func:`paperloom.operators.pixels.read_blocks` with the caller's models bound. The message is
    published even if no blocks are found. Invalid messages and missing or unreadable files are quarantined and never
    reported as processed.
    """

    name = "pixels"

    def __init__(
        self,
        warehouse: Warehouse,
        uploads: TableSource,
        block_reader: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(warehouse)
        self.uploads, self.read = uploads, block_reader
        self.statuses = warehouse.keyed_table(
            "pixel_requests", "doc_id string, status string", ["doc_id"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return decode(source, NEW_DOCUMENT)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        requested_ids = batch.filter(isnull("reason")).select("doc_id").distinct()
        files = filter_by_keys(
            _get_stored_files(self.uploads, requested_ids), requested_ids, ["doc_id"]
        )
        decode_errors = ingest_scans(self.warehouse, accepted_uploads(files), self.read)
        status = (
            when(isnull("is_accepted"), "missing_file")
            .when(~col("is_accepted") | isnotnull("detail"), UNREADABLE)
            .otherwise("done")
        )
        stored_ids = files.select(
            "doc_id", get_file_route("filename").isNotNull().alias("is_accepted")
        )
        outcomes = requested_ids.join(stored_ids, "doc_id", "left").join(
            decode_errors, "doc_id", "left"
        )
        statuses = self.statuses.upsert(outcomes.withColumn("status", status), label)
        self.quarantine.append(
            _get_rejected_messages(batch, statuses, ["doc_id"]), label
        )

    def report(self) -> DataFrame:
        """Return each requested document with its ``status``: one row per stored block, or one row if it has none."""
        statuses = self.statuses.read()
        blocks = BlockIndex(self.warehouse).blocks.read()
        without_blocks = statuses.join(
            blocks.select("doc_id").distinct(), "doc_id", "left_anti"
        )
        return statuses.join(blocks, "doc_id").unionByName(
            without_blocks, allowMissingColumns=True
        )


def _get_stored_files(uploads: TableSource, messages: DataFrame) -> DataFrame:
    return current_rows(uploads).filter(
        build_pushdown_filter(messages, "doc_id") & isnotnull("content")
    )


def _get_rejected_messages(
    batch: DataFrame, statuses: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return invalid messages and those whose request failed, using the request status as the default reason."""
    with_status = batch.join(statuses.filter("status != 'done'"), join_keys, "left")
    return with_status.withColumn("reason", coalesce("reason", "status")).filter(
        isnotnull("reason")
    )


class LatencyStream(StreamJob):
    """Tracks latency in ``statuses`` by matching new-document and processed-document messages in any arrival order."""

    name = "latency"
    is_stateful = True

    def __init__(self, warehouse: Warehouse, slow_after_minutes: int = 10):
        super().__init__(warehouse)
        self.slow_after_minutes = slow_after_minutes
        self.statuses = warehouse.keyed_table(
            "document_statuses",
            "doc_id string, announced_at timestamp_ntz, finished_at timestamp_ntz, delay_us bigint, status string",
            ["doc_id"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        is_new_document = col("topic") == NEW_DOCUMENT.topic
        status = (
            when(isnull("finished_at"), "pending")
            .when(isnull("announced_at"), "unannounced")
            .when(col("delay_us") < 0, "clock_skew")
            .when(col("delay_us") > self.slow_after_minutes * MICROS_PER_MINUTE, "slow")
            .otherwise("on_time")
        )
        return (
            decode(source, NEW_DOCUMENT, PROCESSED_DOCUMENT)
            .filter(isnotnull("doc_id"))
            .groupBy("doc_id")
            .agg(
                F.min(when(is_new_document, col("sent_at"))).alias("announced_at"),
                F.min(when(~is_new_document, col("sent_at"))).alias("finished_at"),
            )
            .withColumn("delay_us", micros_between("announced_at", "finished_at"))
            .withColumn("status", status)
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.statuses.upsert(batch, label)
