import math
import os
import re
import uuid
from collections import Counter
from functools import partial
from importlib import import_module

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark import TaskContext
from pyspark.errors import PythonException

from paperloom.functions.files import sanitize_filename
from paperloom.functions.pages import (
    LazyPages,
    detect_ink,
    page_sizes,
    render_plain,
    render_scan,
)
from paperloom.jobs.blocks import ingest_scans, store_detections
from paperloom.operators import pixels
from paperloom.operators.messages import PROCESSED_DOCUMENT
from paperloom.operators.uploads import NO_FILE, WRONG_TYPE, upload_rejection_reason
from paperloom.plans.files import detect_layout, pixel_ingest_stream
from paperloom.plans.shared_sql import RECORDS
from paperloom.sources.stores import BlockIndex
from tests.made_files import (
    make_pdf_with_drawing,
    make_bitmap,
    jpeg,
    make_pdf_from_objects,
    png,
)
from tests.support import make_df, read_published_messages, rows, run_sql

FILES_SCHEMA = "doc_id string, route string, content binary"


def test_upload_rejection_reasons(spark):
    valid_names = ["a.pdf", "A.PDF", "x.tar.png", "b.jpeg", ".pdf"]
    invalid_names = ["b.jpg", "pdf", "a.pdf.exe", "", "a.pdf\n"]
    cases = [(name, b"", None) for name in valid_names] + [
        (name, b"x", WRONG_TYPE) for name in invalid_names
    ]
    uploads = make_df(
        "filename string, content binary, error string",
        [*cases, ("a.pdf", None, NO_FILE), (None, b"x", NO_FILE)],
    )
    assert rows(uploads.withColumn("error", upload_rejection_reason())) == rows(uploads)


def test_sanitize_filename(spark):
    cases = [
        ("../../my scan (1).pdf", "my_scan_1.pdf"),
        ("ä ﬁ\t②.png", "a_fi_2.png"),
        ("a $ b", "a__b"),
        ("文.pdf", "pdf"),
    ]
    names = make_df(
        "raw string, safe string", [*cases, ("C:\\x／y", "Cx_y"), (None, None)]
    )
    assert rows(names.withColumn("safe", sanitize_filename("raw"))) == rows(names)


def test_pdf_pages_follow_page_tree_order_and_inherit_media_box():
    root = "/Kids [4 0 R 3 0 R] /MediaBox [0 0 1 2]"
    tree = (
        "/Pages 2 0 R",
        root,
        "/Type /Page",
        "/Kids [5 0 R]",
        "/MediaBox [10 10 30.5 50]",
    )
    assert list(page_sizes("pdf", make_pdf_from_objects(*tree))) == [(20.5, 40), (1, 2)]
    with pytest.raises(KeyError):
        list(page_sizes("pdf", make_pdf_from_objects("/Pages 2 0 R", "/Kids [2 0 R]")))


def test_jpeg_frame_marker_inside_comment_is_ignored():
    assert list(page_sizes("image", jpeg(640, 480, comment=b"\xff\xc0 decoy"))) == [
        (640, 480)
    ]


@settings(deadline=None, database=None)
@given(
    arrays(bool, array_shapes(min_dims=2, max_dims=2, max_side=40)),
    st.lists(st.integers(0, 4), min_size=1, max_size=4),
)
def test_png_round_trips_with_any_filters(bitmap, filters):
    (page,) = render_scan("image", png(bitmap, tuple(filters)))
    assert np.array_equal(page, np.where(bitmap, 0, 255))


def test_detect_ink_splits_bands_after_twelve_blank_rows():
    page = np.where(
        make_bitmap(20, 40, (2, 0, 6, 1), (4, 12, 10, 13), (0, 25, 20, 27)), 0, 255
    )
    assert [box[:5] for box in detect_ink(page)] == [
        (2, 0, 10, 13, 10 / 104),
        (0, 25, 20, 27, 1.0),
    ]
    assert list(detect_ink(np.full((5, 5), 255))) == []


def test_detected_boxes_match_row_by_row_scan(spark, sample_dir):
    valid_scans_sql = """
        SELECT doc_id, content FROM uploads WHERE filename ILIKE '%.png' AND hex(content) LIKE '89504E47%AE426082'
    """
    expected = []
    for doc_id, content in rows(run_sql(sample_dir, valid_scans_sql)):
        (page,) = render_scan("image", content)
        bands = []
        for y, line in enumerate(page):
            if xs := np.flatnonzero(line == 0).tolist():
                x1, y1, x2, _, n = (
                    bands.pop()
                    if bands and y - bands[-1][3] < 12
                    else (math.inf, y, 0, y, 0)
                )
                bands.append(
                    (min(x1, xs[0]), y1, max(x2, xs[-1] + 1), y + 1, n + len(xs))
                )
        expected += [
            (doc_id, 0, i, x1, y1, x2, y2, n / ((x2 - x1) * (y2 - y1)))
            for i, (x1, y1, x2, y2, n) in enumerate(bands)
        ]
    assert rows(detect_layout(spark, sample_dir)) == expected != []


def test_streamed_pdf_blocks_match_rasterized_rectangles(spark, sample_dir):
    published_pdfs_sql = f"""
        SELECT doc_id, content FROM uploads
        WHERE filename ILIKE '%.pdf' AND regexp_matches(content::VARCHAR, '^%PDF-.*%%EOF') AND doc_id IN (
            SELECT body ->> 'docId' FROM {RECORDS} WHERE topic = 'new-document' AND (body ->> 'filename') IS NOT NULL)
    """
    files = dict(rows(run_sql(sample_dir, published_pdfs_sql)))
    expected = []
    for doc_id, content in files.items():
        pages = re.findall(
            rb"/MediaBox \[0 0 (\d+) (\d+)\].*?stream(.*?)endstream", content, re.DOTALL
        )
        for page_no, (width, height, drawing) in enumerate(pages):
            rects = (map(int, rect.split()) for rect in drawing.split(b"re f")[:-1])
            bitmap = make_bitmap(
                int(width), int(height), *((x, y, x + w, y + h) for x, y, w, h in rects)
            )[::-1]
            for block_no, (x1, y1, x2, y2, score, _) in enumerate(
                detect_ink(np.where(bitmap, 0, 255))
            ):
                crop = bitmap[y1 : y2 + 15, max(x1 - 20, 0) : x2 + 20]
                text = f"{crop.shape[1]} {crop.shape[0]} {crop.sum()}"
                expected += (
                    [(doc_id, "done", page_no, block_no, x1, y1, x2, y2, text)]
                    if score > 0.5
                    else []
                )
    blocks = rows(
        pixel_ingest_stream(spark, sample_dir).filter("text IS NOT NULL").drop("score")
    )
    assert [block for block in blocks if block[0] in files] == expected != []


def test_partial_decode_failure_yields_single_error_row(spark):
    def decode(route, content):
        yield 1.0, 2.0
        yield 3.0, float(content)

    pages = pixels.explode_pages(
        make_df(FILES_SCHEMA, [("a", "pdf", b"4"), ("b", "pdf", b"x")]), decode
    )
    assert rows(pages.drop("file_format")) == [
        ("a", 0, 1, 2, None),
        ("a", 1, 3, 4, None),
        ("b", None, None, None, "unreadable"),
    ]


def test_detector_loads_once_per_worker_and_unreadable_files_are_recorded(
    warehouse, tmp_path_factory
):
    marker_dir = tmp_path_factory.mktemp("loads")

    def load_detector():
        (marker_dir / f"{os.getpid()}.{uuid.uuid4().hex}").touch()
        return lambda page: [(0, 0, page.shape[1], page.shape[0], np.float32(0.25), 3)]

    scans = [(str(n), "image", png(make_bitmap(7, 5))) for n in range(60)]
    files = make_df(
        FILES_SCHEMA, [*scans, ("cut", "image", png(make_bitmap(7, 5))[:-3])]
    ).repartition(30)
    boxes = store_detections(warehouse, pixels.detect_layout(files, load_detector))
    assert rows(boxes.drop("doc_id")) == [(0, 0, 0, 0, 7, 5, 0.25, 3)] * 60
    assert rows(warehouse.open("unreadable_files").read().select("doc_id")) == [
        ("cut",)
    ]
    assert set(Counter(path.stem for path in marker_dir.iterdir()).values()) == {1}


def test_model_and_import_errors_propagate(spark):
    files = make_df(FILES_SCHEMA, [("a", "image", png(make_bitmap(7, 5)))])
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        pixels.detect_layout(files, lambda: lambda page: 1 / 0).collect()
    with pytest.raises(PythonException, match="ModuleNotFoundError"):
        pixels.detect_layout(
            files, render=lambda route, content: import_module("no_such_renderer")
        ).collect()


def test_ocr_reads_padded_crop_of_each_high_confidence_box_once(warehouse):
    page = make_bitmap(
        200,
        200,
        (50, 10, 80, 20),
        (0, 60, 2, 62),
        (98, 60, 100, 62),
        (5, 190, 195, 195),
    )
    files = make_df(
        FILES_SCHEMA, [("a", "image", png(page)), ("b", "image", jpeg(9, 9))]
    )
    for _ in range(2):
        ingest_scans(
            warehouse,
            files,
            partial(pixels.read_blocks, load_ocr=lambda: lambda crop: str(crop.shape)),
        )
    blocks = (
        BlockIndex(warehouse)
        .read()
        .select("block_no", "box.x1", "box.y2", "text", "processed")
    )
    assert rows(blocks) == [
        (0, 50, 20, "(25, 70)", False),
        (2, 5, 195, "(10, 200)", False),
    ]
    assert read_published_messages(warehouse, PROCESSED_DOCUMENT) == [("a",)]


def test_render_plain_fills_pixels_with_centres_inside_rectangles():
    (page,) = render_plain(
        "pdf",
        make_pdf_with_drawing(8, 6, "1 1 2 1 re f 7.4 5.6 -1.8 -2 re f -5 -5 6 6 re f"),
    )
    assert np.array_equal(
        page == 0, make_bitmap(8, 6, (1, 4, 3, 5), (6, 0, 7, 2), (0, 5, 1, 6))
    )
    with pytest.raises(ValueError, match="only filled rectangles"):
        list(render_plain("pdf", make_pdf_with_drawing(8, 6, "BT (words) Tj ET")))


def test_large_file_is_split_across_tasks_and_stored_atomically(warehouse):
    def render(route, content):
        return LazyPages(
            300,
            lambda page_no: np.zeros(
                (1, -1 if content == b"torn" and page_no == 250 else 1)
            ),
        )

    def load_ocr():
        return lambda crop: str(TaskContext.get().partitionId())

    files = make_df(
        FILES_SCHEMA, [("long", "pdf", b"whole"), ("damaged", "pdf", b"torn")]
    ).coalesce(1)
    unreadable = ingest_scans(
        warehouse, files, partial(pixels.read_blocks, load_ocr=load_ocr, render=render)
    )
    blocks = BlockIndex(warehouse).read()
    assert rows(blocks.select("doc_id", "page_no")) == [
        ("long", page_no) for page_no in range(300)
    ]
    assert blocks.select("text").distinct().count() > 1
    assert rows(unreadable.select("doc_id")) == [("damaged",)]
    assert read_published_messages(warehouse, PROCESSED_DOCUMENT) == [("long",)]
