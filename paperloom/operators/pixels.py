"""Stages that decode files on executors: page listing, layout detection, and OCR of cropped regions.

Decoding, detection and OCR are fused into one stage and run page by page, so pixel data is never shuffled and
never leaves the worker. A file that can't be decoded produces one row with an ``error`` and the job continues.
A missing library or a failure in the caller's model is not a data error, and fails the task.

If a renderer returns its pages as a sequence, a long PDF is split into page ranges. Each failed range then
produces an error row, and the jobs drop the rows from the file's other ranges.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.functions.boxes import OCR_PADDING, Padding
from paperloom.functions.loading import WorkerCachedLoader
from paperloom.functions.pages import Detection, detect_ink, page_sizes, render_plain
from paperloom.operators.groups import broadcast_if_small
from paperloom.operators.layout import SCORE_THRESHOLD
from paperloom.session import ship_package
from paperloom.storage import materialize

UNREADABLE = "unreadable"
PAGES_PER_TASK = 32
# Each range carries a copy of its file, so cap the range count. Very long files get larger ranges instead.
_MAX_RANGES = 256
_ROWS_PER_BATCH = 10_000
_DETECTION_COLUMNS = "block_no int, x1 double, y1 double, x2 double, y2 double, score double, class_id int"

type Decoder[Page] = Callable[[str, bytes], Iterable[Page]]
type Detector = Callable[[np.ndarray], Iterable[Detection]]
type OcrEngine = Callable[[np.ndarray], str]


def load_ink_detector() -> Detector:
    """Return the default detector, which needs no model weights and does not predict classes."""
    return detect_ink


def explode_pages(
    files: DataFrame, decode: Decoder[tuple[float, float]] = page_sizes
) -> DataFrame:
    """Return one row per page of ``files`` (``doc_id``, ``route``, ``content``), with its width and height."""
    pages = _map_pages(
        _as_single_range(files),
        decode,
        lambda size: [size],
        "width double, height double",
    )
    return pages.select(
        "doc_id",
        "page_no",
        col("route").alias("file_format"),
        "width",
        "height",
        "error",
    )


def detect_layout(
    files: DataFrame,
    load_detector: Callable[[], Detector] = load_ink_detector,
    render: Decoder[np.ndarray] = render_plain,
) -> DataFrame:
    """Return one row per bounding box detected on each page. The detector is loaded once per worker."""
    get_detector = WorkerCachedLoader(load_detector)

    def detect_boxes(page: np.ndarray) -> list[tuple]:
        return [
            (block_no, *Detection(*box))
            for block_no, box in enumerate(get_detector()(page))
        ]

    return _map_pages(
        _split_page_ranges(files, render), render, detect_boxes, _DETECTION_COLUMNS
    )


def read_blocks(
    files: DataFrame,
    load_ocr: Callable[[], OcrEngine],
    load_detector: Callable[[], Detector] = load_ink_detector,
    render: Decoder[np.ndarray] = render_plain,
    threshold: float = SCORE_THRESHOLD,
    padding: Padding = OCR_PADDING,
) -> DataFrame:
    """Return the boxes scoring above ``threshold``, with the OCR ``text`` of each padded crop."""
    detector = WorkerCachedLoader(load_detector)
    ocr = WorkerCachedLoader(load_ocr)

    def ocr_page(page: np.ndarray) -> list[tuple]:
        boxes = enumerate(Detection(*box) for box in detector()(page))
        return [
            (block_no, *box, ocr()(_crop(page, box, padding)))
            for block_no, box in boxes
            if box.score > threshold
        ]

    return _map_pages(
        _split_page_ranges(files, render),
        render,
        ocr_page,
        f"{_DETECTION_COLUMNS}, text string",
    )


def _crop(page: np.ndarray, box: Detection, padding: Padding) -> np.ndarray:
    rows = slice(
        max(0, math.floor(box.y1 - padding.top)),
        max(0, math.ceil(box.y2 + padding.bottom)),
    )
    columns = slice(
        max(0, math.floor(box.x1 - padding.left)),
        max(0, math.ceil(box.x2 + padding.right)),
    )
    return page[rows, columns]


class _UnreadableFileError(Exception):
    """Distinguishes decoder failures from errors in the code that consumes the decoded pages."""


@contextmanager
def _wrap_decode_errors() -> Iterator[None]:
    try:
        yield
    except (ImportError, MemoryError):
        raise
    except Exception as error:
        raise _UnreadableFileError(f"{type(error).__name__}: {error}") from error


def _iter_pages[Page](
    decode: Decoder[Page], route: str, content: bytes, range_no: int, n_ranges: int
) -> Iterator[tuple[int, Page]]:
    with _wrap_decode_errors():
        pages = decode(route, content)
        if n_ranges == 1:
            yield from enumerate(pages)
        else:
            for page_no in range(
                len(pages) * range_no // n_ranges,
                len(pages) * (range_no + 1) // n_ranges,
            ):
                yield page_no, pages[page_no]


def _as_single_range(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "doc_id", "route", "content", "0 AS range_no", "1 AS n_ranges"
    )


def _split_page_ranges(files: DataFrame, render: Decoder[np.ndarray]) -> DataFrame:
    """Split long PDFs into one row per page range, repartitioned across all cores. Short files are not split."""

    def count_ranges(content: bytes) -> int:
        with suppress(_UnreadableFileError), _wrap_decode_errors():
            if isinstance(pages := render("pdf", content), Sequence):
                return min(math.ceil(len(pages) / PAGES_PER_TASK), _MAX_RANGES)
        return 1

    @arrow_udf("int")
    def n_ranges_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [count_ranges(content.as_py()) for content in contents], pa.int32()
        )

    spark = files.sparkSession
    ship_package(spark)
    range_counts = materialize(
        files.where("route = 'pdf'").select(
            "doc_id", n_ranges_udf("content").alias("n_ranges")
        )
    )
    if (long_pdfs := range_counts.where("n_ranges > 1")).isEmpty():
        return _as_single_range(files)
    long_pdfs = broadcast_if_small(long_pdfs)
    short_files = _as_single_range(files.join(long_pdfs, "doc_id", "left_anti"))
    ranges = files.join(long_pdfs, "doc_id").withColumn(
        "range_no", explode(sequence(lit(0), col("n_ranges") - 1))
    )
    return short_files.union(
        ranges.repartition(spark.sparkContext.defaultParallelism, "doc_id", "range_no")[
            short_files.columns
        ]
    )


def _map_pages[Page](
    files: DataFrame,
    decode: Decoder[Page],
    page_to_rows: Callable[[Page], Iterable[tuple]],
    columns_ddl: str,
) -> DataFrame:
    """Apply ``page_to_rows`` to every page in each file range. Its output rows must match ``columns_ddl``."""
    schema = StructType.fromDDL(
        f"doc_id string, route string, error string, detail string, page_no int, {columns_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def process_file(
        doc_id: str, route: str, content: bytes, range_no: int, n_ranges: int
    ) -> list[tuple]:
        try:
            pages = _iter_pages(decode, route, content, range_no, n_ranges)
            return [
                (doc_id, route, None, None, page_no, *row)
                for page_no, page in pages
                for row in page_to_rows(page)
            ]
        except _UnreadableFileError as error:
            return [(doc_id, route, UNREADABLE, str(error))]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_records = (
            [value.as_py() for value in file]
            for batch in batches
            for file in zip(*batch.columns)
        )
        rows = (
            dict(zip(schema.names, row))
            for file in file_records
            for row in process_file(*file)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    ship_package(files.sparkSession)
    return files.mapInArrow(process_batches, schema)
