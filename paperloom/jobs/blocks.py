"""Block index ingestion, from precomputed detections and words or directly from page images."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, when

from paperloom.functions.ids import block_id
from paperloom.operators.groups import build_pushdown_filter
from paperloom.operators.layout import SCORE_THRESHOLD, assemble_blocks, block_records
from paperloom.operators.messages import PROCESSED_DOCUMENT
from paperloom.operators.uploads import accepted_uploads
from paperloom.schemas import BLOCK_KEY
from paperloom.settings import allow_co_partitioned_joins, with_defaults
from paperloom.sources.stores import BlockIndex
from paperloom.sources.warehouse import Warehouse
from paperloom.storage import materialize

MAX_BROADCAST_IDS = 500_000

log = logging.getLogger(__name__)


def ingest_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    detections: DataFrame,
    words: DataFrame,
    threshold: float = SCORE_THRESHOLD,
) -> int:
    """Index the blocks of accepted uploads and return the index's total record count."""
    # Checking whether an upload has a file reads its content, so materialize to read it only once.
    documents = materialize(accepted_uploads(uploads).select("doc_id"))
    ingest_layout(warehouse, documents, detections, words, threshold)
    n_records = BlockIndex(warehouse).count()
    log.info("the block index holds %d records", n_records)
    return n_records


def ingest_layout(
    warehouse: Warehouse,
    documents: DataFrame,
    detections: DataFrame,
    words: DataFrame,
    threshold: float = SCORE_THRESHOLD,
    label: str | None = None,
) -> None:
    """Insert missing blocks into the index for each ``doc_id`` in ``documents``.

    Once the blocks are committed, publish exactly one processed message per document, even if it has no blocks.
    """
    index = BlockIndex(warehouse)
    documents = index.erased.drop_from(documents)
    ids = documents.select("doc_id")
    doc_filter = build_pushdown_filter(documents, "doc_id")
    detections, words, existing = (
        table.filter(doc_filter) for table in (detections, words, index.blocks.read())
    )
    # Broadcast small id sets to drop other documents' rows before any shuffle. Otherwise, later joins exclude them.
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = broadcast(ids)
        words, existing = words.join(ids, "doc_id", "left_semi"), existing.join(
            ids, "doc_id", "left_semi"
        )
    # Blocks restored from an export have no page position, so match them by their stored block_id.
    existing_ids = existing.select(
        when(isnull("page_no"), col("block_id")).otherwise(block_id()).alias("taken")
    )
    pending = detections.join(ids, "doc_id", "left_semi").join(
        existing_ids, block_id() == col("taken"), "left_anti"
    )
    blocks = assemble_blocks(pending, words, threshold)
    spark = blocks.sparkSession
    # Each task both joins and aggregates, so halve the rows per partition. AQE still coalesces small loads.
    n_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions)
    }
    with allow_co_partitioned_joins(spark), with_defaults(spark, partition_conf):
        index.blocks.append(blocks, label)
    _publish_processed_documents(warehouse, documents, label)


def store_detections(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    """Store the boxes from :func:`paperloom.operators.pixels.detect_layout` and return all stored boxes."""
    boxes, _ = _quarantine_unreadable_files(warehouse, results)
    table = warehouse.table("detected_boxes", boxes.schema)
    table.insert_absent(boxes, BLOCK_KEY)
    return table.read()


def ingest_scans(
    warehouse: Warehouse,
    files: DataFrame,
    read_blocks: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Extract blocks from the page images of unprocessed files and add them to the index.

    ``read_blocks`` is :func:`paperloom.operators.pixels.read_blocks` with the caller's models bound. Returns the files
    that can't be decoded. They remain unprocessed, so a later run can retry them with a better renderer.
    """
    index = BlockIndex(warehouse)
    new_files = index.erased.drop_from(files).join(
        index.finished_documents.lookup(files), "doc_id", "left_anti"
    )
    boxes, unreadable = _quarantine_unreadable_files(warehouse, read_blocks(new_files))
    index.blocks.insert_absent(block_records(boxes), ["block_id"])
    _publish_processed_documents(
        warehouse, new_files.join(unreadable, "doc_id", "left_anti")
    )
    return unreadable


def _publish_processed_documents(
    warehouse: Warehouse, documents: DataFrame, label: str | None = None
) -> None:
    finished = BlockIndex(warehouse).finished_documents
    finished.add_to_set(documents, label)
    warehouse.topic(PROCESSED_DOCUMENT).announce(finished)


def _quarantine_unreadable_files(
    warehouse: Warehouse, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Record failed files in ``unreadable_files``. Returns the boxes of error-free files, and the failed files.

    The results are materialized so that model inference runs only once.
    """
    results = materialize(results)
    unreadable = (
        results.filter(isnotnull("error"))
        .groupBy("doc_id")
        .agg(F.min("detail").alias("detail"))
    )
    quarantine_table = warehouse.table(
        "unreadable_files", "doc_id string, detail string", sorted_by=["doc_id"]
    )
    quarantine_table.insert_absent(unreadable, ["doc_id"])
    return (
        results.drop("route", "error", "detail").join(
            unreadable, "doc_id", "left_anti"
        ),
        unreadable,
    )
