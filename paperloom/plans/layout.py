"""Queries that build text blocks from layout detections and OCR words, and measure extraction quality."""

from pyspark.sql import DataFrame, SparkSession

from paperloom.jobs.blocks import ingest_uploads
from paperloom.operators import layout, sketches
from paperloom.plans.defaults import read_boxes_and_words
from paperloom.schemas import BLOCK_KEY
from paperloom.sources.inputs import read_table, stream_table
from paperloom.sources.stores import BlockIndex
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.files import LayoutStream


def layout_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the blocks of all accepted files into an empty index and read them back."""
    warehouse = Warehouse.scratch(spark)
    ingest_uploads(
        warehouse,
        read_table(spark, data_dir, "uploads"),
        *read_boxes_and_words(spark, data_dir)
    )
    blocks = BlockIndex(warehouse).read()
    return blocks.select(
        "block_id", *BLOCK_KEY, "box.*", "text", "block_type", "score", "processed"
    )


def layout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the blocks for each new-document event on the stream and report its processing status."""
    uploads = read_table(spark, data_dir, "uploads")
    stream = LayoutStream(
        Warehouse.scratch(spark), uploads, *read_boxes_and_words(spark, data_dir)
    )
    stream.run(stream_table(spark, data_dir, "topic_records"))
    return stream.report()


def crop_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the padded and clipped OCR crop region for each high-confidence detection."""
    return layout.crop_regions(read_table(spark, data_dir, "detections"))


def suppress_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply non-maximum suppression to flag overlapping detections whose words would be indexed twice."""
    return layout.suppress_overlaps(read_table(spark, data_dir, "detections"))


def ocr_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words per document that the layout step misses, duplicates or captures only through padding."""
    return layout.ocr_coverage(*read_boxes_and_words(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retained blocks and word coverage across 16 confidence thresholds."""
    return layout.threshold_sweep(*read_boxes_and_words(spark, data_dir))


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection confidence quantiles for each block type."""
    return sketches.score_quantiles(read_table(spark, data_dir, "detections"))
