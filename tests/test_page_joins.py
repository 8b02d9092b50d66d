"""Page-level operations shuffle words only once and handle edge-case rows. All page data is synthetic."""

import math
import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from paperloom.jobs.blocks import ingest_layout
from paperloom.operators import groups
from paperloom.operators.entities import Tagger, gazetteer_tagger
from paperloom.operators.layout import assemble_blocks, threshold_sweep
from paperloom.operators.mentions import locate_mentions
from paperloom.schemas import BLOCK_KEY, DETECTIONS_SCHEMA, OCR_WORDS_SCHEMA, PAGE_KEY
from paperloom.settings import allow_co_partitioned_joins
from paperloom.sources.stores import BlockIndex
from paperloom.storage import materialize
from tests.support import make_df, get_physical_plan, rows, measure_action

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def many_words(spark) -> DataFrame:
    """Return OCR words for a 200-page document with 20 lines of 10 words per page. Every seventh word is a number."""
    position_exprs = [
        "'d' doc_id",
        "int(id DIV 200) page_no",
        "int(id % 200) word_no",
        "int(word_no DIV 10) line_no",
    ]
    bbox_exprs = [
        "word_no % 10 * 100 + pmod(hash(id), 40) x1",
        "line_no * 50 y1",
        "x1 + 50 x2",
        "y1 + 20 y2",
    ]
    return materialize(
        spark.range(40_000).selectExpr(
            *position_exprs, *bbox_exprs, "if(id % 7 = 0, '', 'w') || id word"
        )
    )


@pytest.fixture(scope="module")
def many_boxes(spark) -> DataFrame:
    """Return four bounding boxes per page of `many_words`, each covering five lines."""
    position_exprs = ["'d' doc_id", "int(id DIV 4) page_no", "int(id % 4) block_no"]
    bbox_exprs = ["0d x1", "block_no * 250d y1", "1000d x2", "y1 + 230 y2"]
    return materialize(
        spark.range(800).selectExpr(
            *position_exprs, *bbox_exprs, "0 class_id", "float(0.9) score"
        )
    )


@pytest.fixture(
    params=[100, 2, 0], ids=["no hot page", "some hot pages", "only hot pages"]
)
def any_hot_pages(request, monkeypatch):
    monkeypatch.setattr(groups, "HOT_KEY_ROWS", request.param)


def word(
    word_no: int | None, text: str | None, doc_id="d", page_no=0, line_no=0, y=0
) -> tuple:
    x = 10 * (word_no or 0)
    return doc_id, page_no, word_no, line_no, x, y, x + 8, y, text, None


def box(
    block_no: int | None, score: float | None, doc_id="d", page_no=0, y2=600
) -> tuple:
    return doc_id, page_no, block_no, 900, 900, 0, 0, 100, y2, None, score


def make_edge_case_pages() -> tuple[DataFrame, DataFrame]:
    """Return boxes and words that cover edge cases.

    Includes duplicate rows, null keys, two words with the same word number, pages with only words or only boxes,
    and a box with a null coordinate.
    """
    boxes = [
        *[
            box(0, 1),
            box(1, 0.75, y2=100),
            box(2, None),
            box(3, math.nan),
            box(4, 0),
            box(5, 1, y2=None),
        ]
        * 2,
        box(0, 1, doc_id=None),
        box(0, 1, page_no=None),
        box(None, 1, page_no=1),
        box(0, 0.25, page_no=2),
    ]
    words = [
        *[
            word(0, "a"),
            word(1, None),
            word(2, ""),
            word(3, "b", y=500),
            word(4, "c", line_no=1),
        ]
        * 2,
        word(4, "d", line_no=1, y=300),
        word(5, "nowhere", y=None),
        word(0, "lost", doc_id=None),
        word(0, "lost", page_no=None),
        word(None, "unnumbered", page_no=1),
        word(0, "lost", page_no=3),
        word(0, "lost", doc_id="e"),
    ]
    return make_df(DETECTIONS_SCHEMA, boxes), make_df(OCR_WORDS_SCHEMA, words)


def tagger(max_inline_phrases: int = 10) -> Tagger:
    return gazetteer_tagger(
        make_df("phrase string, category string", [("New York", "GPE")]),
        max_inline_phrases,
    )


def measure_shuffle_ratio(df: DataFrame, action: Callable[[], object]) -> float:
    """Return the bytes shuffled by `action` relative to repartitioning `df` by page once."""
    baseline = measure_action(df.sparkSession, lambda: rows(df.repartition(*PAGE_KEY)))
    return (
        measure_action(df.sparkSession, action).n_bytes_shuffled
        / baseline.n_bytes_shuffled
    )


def test_locate_mentions_shuffles_words_once_and_leaves_nothing_persisted(
    spark, many_words
):
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert (
        measure_shuffle_ratio(
            many_words, lambda: rows(locate_mentions(many_words, tagger()))
        )
        < 1.2
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


@pytest.mark.parametrize("max_inline_phrases", [10, 0])
def test_locate_mentions_handles_edge_cases(max_inline_phrases):
    words = [
        *[word(0, "New"), word(1, None), word(2, ""), word(3, " "), word(4, "York")]
        * 2,
        word(0, "1", doc_id=None),
        word(0, "2", page_no=None),
        word(0, "New", page_no=1, line_no=None, y=None),
        word(1, "York", page_no=1, line_no=None, y=None),
        word(0, "3", page_no=2),
        word(0, "3", page_no=2, y=5),
    ]
    assert rows(
        locate_mentions(make_df(OCR_WORDS_SCHEMA, words), tagger(max_inline_phrases))
    ) == [
        ("d", 0, 0, 0, "New   York", "GPE", 3, 0, 0, 48, 0),
        ("d", 1, 0, None, "New,York", "GPE", 2, 0, None, 18, None),
        ("d", 2, 1, 0, "3", "CARDINAL", 2, 0, 0, 8, 5),
    ]
    assert (
        rows(locate_mentions(make_df(OCR_WORDS_SCHEMA, []), tagger(max_inline_phrases)))
        == []
    )


def test_threshold_sweep_shuffles_only_word_centres_once(many_boxes, many_words):
    assert (
        measure_shuffle_ratio(
            many_words, lambda: rows(threshold_sweep(many_boxes, many_words))
        )
        < 0.7
    )


@pytest.mark.usefixtures("any_hot_pages")
def test_threshold_sweep_handles_edge_cases():
    assert rows(threshold_sweep(*make_edge_case_pages(), n_steps=4)) == [
        (0, 0, 7, 5, 5, 2, 0.5),
        (1, 0.25, 6, 4, 5, 2, 0.5),
        (2, 0.5, 6, 4, 5, 2, 0.5),
        (3, 0.75, 5, 4, 5, 0, 0.5),
    ]


def test_threshold_sweep_handles_empty_inputs():
    boxes, words = make_edge_case_pages()
    assert rows(threshold_sweep(boxes, words.limit(0), n_steps=1)) == [
        (0, 0, 7, 7, 0, 0, None)
    ]
    assert rows(threshold_sweep(boxes.limit(0), words, n_steps=1)) == [
        (0, 0, 0, 0, 0, 0, 0)
    ]


def test_ingest_layout_shuffles_words_once(warehouse, many_boxes, many_words):
    documents = make_df("doc_id string", [("d",)])
    assert (
        measure_shuffle_ratio(
            many_words,
            lambda: ingest_layout(warehouse, documents, many_boxes, many_words),
        )
        < 1
    )
    assert BlockIndex(warehouse).count() == 800


@pytest.mark.usefixtures("any_hot_pages")
def test_block_assembly_and_ingestion_handle_edge_cases(warehouse):
    boxes, words = make_edge_case_pages()
    expected = [
        (None, 0, 0, ""),
        ("d", None, 0, ""),
        ("d", 0, 0, "a b\nc d"),
        ("d", 0, 1, "a\nc"),
        ("d", 0, 5, ""),
        ("d", 1, None, ""),
    ]
    assert rows(assemble_blocks(boxes, words).select(*BLOCK_KEY, "text")) == expected
    ingest_layout(warehouse, make_df("doc_id string", [("d",)]), boxes, words)
    assert rows(BlockIndex(warehouse).read().select(*BLOCK_KEY, "text")) == expected[1:]


def test_assemble_blocks_handles_empty_inputs():
    boxes, words = make_edge_case_pages()
    assert rows(assemble_blocks(boxes, words.limit(0)).select("text")) == [("",)] * 6
    assert rows(assemble_blocks(boxes.limit(0), words)) == []


def test_hot_page_is_partitioned_by_band_despite_doc_partitioned_boxes(
    spark, small_hubs, many_boxes, many_words
):
    with allow_co_partitioned_joins(spark):
        plan = get_physical_plan(
            assemble_blocks(many_boxes.repartition("doc_id"), many_words)
        )
    assert re.search(
        r"hashpartitioning\(doc_id#\d+, page_no#\d+, band#\d+, \d+\)", plan
    )
