"""Queries for ingesting and monitoring uploaded files."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paperloom.jobs.blocks import store_detections
from paperloom.jobs.flows import run_file_flow
from paperloom.jobs.intake import UploadIntake
from paperloom.operators import audits, pixels, uploads
from paperloom.plans.defaults import (
    read_boxes_and_words,
    default_tagger,
    read_repartitioned,
)
from paperloom.schemas import BLOCK_KEY, BOX_COLUMNS
from paperloom.sources.inputs import read_table, stream_table
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.files import LatencyStream, PixelStream


def upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted uploads, publish their new-document events and return a receipt for every upload."""
    intake = UploadIntake(Warehouse.scratch(spark))
    intake.run(read_table(spark, data_dir, "uploads"))
    return intake.receipts()


def filename_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that would overwrite each other in a store keyed by filename."""
    return uploads.find_filename_collisions(read_table(spark, data_dir, "uploads"))


def explode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted files into pages with their dimensions, emitting one error row per unreadable file."""
    return pixels.explode_pages(
        uploads.accepted_uploads(read_table(spark, data_dir, "uploads"))
    )


def detect_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bands of dark pixels in each uploaded PNG with the built-in layout detector."""
    files = uploads.accepted_uploads(read_repartitioned(spark, data_dir, "uploads"))
    png_files = files.filter(col("filename").rlike(r"(?i)png\z"))
    boxes = store_detections(Warehouse.scratch(spark), pixels.detect_layout(png_files))
    return boxes.select(
        *BLOCK_KEY, *(col(col_name).cast("int") for col_name in BOX_COLUMNS), "score"
    )


def pixel_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and return the blocks for each new-document event, using the built-in renderer and detector.

    No OCR engine ships with the library, so a stub returns each crop's width, height and black pixel count as its text.
    JPEGs require a caller-supplied renderer and are reported as unreadable here.
    """

    def load_stub_ocr() -> pixels.OcrEngine:
        return (
            lambda crop: f"{crop.shape[1]} {crop.shape[0]} {np.count_nonzero(crop == 0)}"
        )

    read_blocks = partial(pixels.read_blocks, load_ocr=load_stub_ocr)
    stream = PixelStream(
        Warehouse.scratch(spark),
        read_repartitioned(spark, data_dir, "uploads"),
        read_blocks,
    )
    stream.run(stream_table(spark, data_dir, "topic_records"))
    return stream.report().select(
        "doc_id", "status", "page_no", "block_no", "box.*", "score", "text"
    )


def uploads_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file pipeline from uploads to the entity graph and return the graph's edges."""
    tables = read_table(spark, data_dir, "uploads"), *read_boxes_and_words(
        spark, data_dir
    )
    return run_file_flow(
        Warehouse.scratch(spark), *tables, default_tagger(spark, data_dir)
    )


def upload_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the furthest pipeline stage each upload has reached, to identify stalled files."""
    table_names = "uploads", "topic_records", "text_blocks", "graph_edges"
    return audits.upload_progress(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def document_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's latency from new-document event to completed layout, or mark it as pending."""
    stream = LatencyStream(Warehouse.scratch(spark))
    stream.run(stream_table(spark, data_dir, "topic_records"))
    return stream.statuses.read()
