"""Aggregate indexed blocks into pages, sections and documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from paperloom.functions.boxes import Box
from paperloom.operators.groups import (
    first_per_group,
    with_preceding_aggregates,
    slice_groups,
)
from paperloom.operators.sentiment import Scorer
from paperloom.schemas import BLOCK_KEY, PAGE_KEY

_READING_ORDER = ["column_no", "y1", "x1", "block_id"]
_WHITESPACE = " \t\n\r\f"


def assign_page_columns(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks and add their box coordinates and ``column_no``, numbered from left to right.

    Blocks without a document, a page or a valid bounding box are dropped.
    A page column is a set of blocks whose horizontal ranges overlap, directly or transitively.
    """
    box = Box.of(col("box"))
    valid_blocks = blocks.filter(
        isnotnull("doc_id") & isnotnull("page_no") & box.is_whole() & (box.x1 < box.x2)
    )
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("x1", "block_id")
    prev_max_x2 = F.max("x2").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_per_group(
            valid_blocks.select("*", *box.columns()), BLOCK_KEY, ["block_id"]
        )
        .withColumn("opens_column", col("x1") >= prev_max_x2)
        .withColumn("column_no", count_if("opens_column").over(page_window).cast("int"))
        .drop("opens_column")
    )


def page_text(blocks: DataFrame) -> DataFrame:
    """Return each page's text in reading order, column by column, with a blank line between blocks."""
    paragraph = nullif(btrim("text", lit(_WHITESPACE)), lit("")).alias("paragraph")
    paragraphs = sort_array(collect_list(struct(*_READING_ORDER, paragraph))).paragraph
    return (
        assign_page_columns(blocks)
        .groupBy(*PAGE_KEY)
        .agg(
            (F.max("column_no") + 1).alias("n_columns"),
            count("*").alias("n_blocks"),
            array_join(paragraphs, "\n\n").alias("text"),
        )
    )


def document_sections(blocks: DataFrame) -> DataFrame:
    """Return one row per document section.

    Each title starts a section, and blocks before the first title belong to section 0. Pages are first split
    at their titles and pre-aggregated, so only these segments, not individual blocks, are sorted across pages.
    """
    is_title = col("block_type") == "Title"
    segments = (
        assign_page_columns(blocks)
        .withColumn(
            "part_no",
            count_if(is_title).over(
                Window.partitionBy(*PAGE_KEY).orderBy(*_READING_ORDER)
            ),
        )
        .groupBy(*PAGE_KEY, "part_no")
        .agg(
            F.max(when(is_title, col("text"))).alias("title"),
            count("*").alias("n_blocks"),
            F.sum(zeroifnull(length("text"))).alias("n_chars"),
        )
    )
    order_cols = ["page_no", "part_no"]
    n_titles = (col("part_no") > 0).cast("int")
    return (
        with_preceding_aggregates(
            slice_groups(segments, ["doc_id"], order_cols),
            ["doc_id"],
            order_cols,
            sums={"titles_before": n_titles},
        )
        .groupBy(
            "doc_id", (col("titles_before") + n_titles).cast("int").alias("section_no")
        )
        .agg(
            F.max("title").alias("title"),
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            F.sum("n_blocks").alias("n_blocks"),
            F.sum("n_chars").alias("n_chars"),
        )
    )


def page_receipts(blocks: DataFrame) -> DataFrame:
    """Return each page's ``n_blocks`` and comma-separated ``block_ids`` in detection order."""
    return (
        blocks.filter(isnotnull("doc_id"))
        .groupBy(*PAGE_KEY)
        .agg(
            _concat_ordered("block_id", "block_no").alias("block_ids"),
            count("*").alias("n_blocks"),
        )
    )


def document_receipts(blocks: DataFrame) -> DataFrame:
    """Return each document's ``block_ids`` in page and detection order, with the total row count of the index.

    The IDs are sorted and concatenated per page, in parallel. Each document's full list still ends up in a
    single string, so use :func:`page_receipts` for documents with many millions of blocks.
    """
    return (
        page_receipts(blocks)
        .groupBy("doc_id")
        .agg(
            _concat_ordered("block_ids", "page_no").alias("block_ids"),
            F.sum("n_blocks").alias("n_blocks"),
            count("page_no").alias("n_pages"),
        )
        .withColumn("index_count", blocks.agg(count("*")).scalar())
    )


def document_sentiment(blocks: DataFrame, lexicon_scorer: Scorer) -> DataFrame:
    """Return each document's sentiment, averaged over all lexicon matches, and its most negative block."""
    texts = blocks.filter(isnotnull("doc_id")).select("block_id", "doc_id", "text")
    scored = lexicon_scorer.score(texts, ["block_id"])
    polarity_sort_key = when(
        col("n_hits") > 0, struct(F.round("polarity", 9), "block_id")
    )
    return scored.groupBy("doc_id").agg(
        zeroifnull(F.sum("n_hits")).alias("n_hits"),
        zeroifnull(try_divide(F.sum("polarity_sum"), F.sum("n_hits"))).alias(
            "polarity"
        ),
        zeroifnull(try_divide(F.sum("subjectivity_sum"), F.sum("n_hits"))).alias(
            "subjectivity"
        ),
        F.min(polarity_sort_key).block_id.alias("harshest_block_id"),
    )


def _concat_ordered(value_col: str, order_col: str) -> Column:
    """Concatenate a group's values with commas, sorted by ``order_col`` (nulls last) and then by value."""
    return array_join(
        sort_array(collect_list(struct(isnull(order_col), order_col, value_col)))[
            value_col
        ],
        ",",
    )
