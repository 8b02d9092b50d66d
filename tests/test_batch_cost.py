"""Check that the rows read by a single-message micro-batch stay roughly constant as history grows."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from paperloom.operators.messages import (
    MENTION,
    NEW_DOCUMENT,
    SENTIMENT_RESULT,
    MessageType,
    encode,
)
from paperloom.sources.warehouse import Warehouse
from paperloom.storage import materialize
from paperloom.streaming.articles import ArticleStream
from paperloom.streaming.files import LayoutStream
from paperloom.streaming.mentions import BurstStream, GraphStream, NewEntityStream
from paperloom.streaming.sentiment import SentimentWindows, SentimentWriteback
from tests.support import measure_action

DOC_ID_EXPR = "md5(string(id)) AS doc_id"
# Skewed data: every third mention refers to the same entity. Events are two hours apart.
EDGE_EXPRS = [
    DOC_ID_EXPR,
    "if(id % 3 = 0, 'Hub', md5(string(-id))) AS entity",
    "'ORG' AS category",
]
TIMESTAMP_EXPR = "timestampadd(HOUR, 2 * id, TIMESTAMP_NTZ '2000-01-01')"
BOX_EXPRS = ["0 AS page_no", "1 AS x1", "1 AS y1", "9 AS x2", "9 AS y2"]


def messages(
    message_type: MessageType, *exprs: str
) -> Callable[[DataFrame], DataFrame]:
    metadata = [
        "id record_id",
        f"'{message_type.topic}' topic",
        "0 partition_no",
        "id offset_no",
        f"{TIMESTAMP_EXPR} sent_at",
    ]
    return lambda ids: encode(
        ids.selectExpr(*metadata, *exprs),
        message_type,
        *(expr.split()[-1] for expr in metadata),
    )


def crawls(ids: DataFrame) -> DataFrame:
    link = "'http://example.org/' || id"
    front_page = f"'front', 'http://example.org', '<li data-entityid=most-popular-read><a href=' || {link} || '>'"
    story_page = f"'story', {link}, '<div class=RichTextContainer><p>text'"
    pages_expr = f"stack(2, 2 * id, {front_page}, 2 * id + 1, {story_page}) AS (fetch_id, page_kind, url, html)"
    return ids.selectExpr(
        "id AS crawl_id",
        f"{TIMESTAMP_EXPR} AS fetched_at",
        "200 AS http_status",
        pages_expr,
    )


def known_edges(ids: DataFrame) -> DataFrame:
    return ids.filter("id % 3 = 1").selectExpr(*EDGE_EXPRS)


def layout(warehouse: Warehouse, ids: DataFrame) -> LayoutStream:
    def write_table(name: str, *exprs: str) -> DataFrame:
        df = ids.selectExpr(DOC_ID_EXPR, *exprs)
        return warehouse.table(
            name, df.schema.toNullable(), sorted_by=["doc_id"]
        ).append(df)

    boxes_df = write_table(
        "boxes", *BOX_EXPRS, "0 AS block_no", "0 AS class_id", "float(1) AS score"
    )
    words_df = write_table(
        "words", *BOX_EXPRS, "0 AS word_no", "0 AS line_no", "'word' AS word"
    )
    return LayoutStream(
        warehouse,
        write_table("uploads", "binary('file') AS content"),
        boxes_df,
        words_df,
    )


def writeback(warehouse: Warehouse, ids: DataFrame) -> SentimentWriteback:
    stream = SentimentWriteback(warehouse)
    stream.index.add(
        ids.selectExpr("md5(string(id)) AS article_id").to(stream.index.articles.schema)
    )
    return stream


MENTIONS = messages(MENTION, *EDGE_EXPRS)
RESULTS = messages(
    SENTIMENT_RESULT,
    "md5(string(id)) AS id",
    "0.5d AS polarity",
    "0.5d AS subjectivity",
)
STREAMS = {
    "layout": (layout, messages(NEW_DOCUMENT, DOC_ID_EXPR, "'a.pdf' AS filename")),
    "graph": (lambda warehouse, ids: GraphStream(warehouse), MENTIONS),
    "new entities": (
        lambda warehouse, ids: NewEntityStream(warehouse, known_edges(ids)),
        MENTIONS,
    ),
    "bursts": (lambda warehouse, ids: BurstStream(warehouse), MENTIONS),
    "writeback": (writeback, RESULTS),
    "windows": (lambda warehouse, ids: SentimentWindows(warehouse), RESULTS),
    "articles": (lambda warehouse, ids: ArticleStream(warehouse), crawls),
}


@pytest.mark.parametrize("name", STREAMS)
def test_rows_read_per_batch_do_not_scale_with_history(spark, name):
    make_stream, make_source = STREAMS[name]

    def measure_rows_read(history_size: int) -> int:
        stream = make_stream(Warehouse.scratch(spark), spark.range(history_size + 1))
        stream.write_batch(
            materialize(stream.prepare(make_source(spark.range(history_size)))),
            "history",
        )
        batch_df = materialize(
            stream.prepare(make_source(spark.range(history_size, history_size + 1)))
        )
        return measure_action(
            spark, lambda: stream.write_batch(batch_df, "one")
        ).n_rows_read

    baseline_rows = measure_rows_read(9_000)
    scaled_rows = measure_rows_read(90_000)
    # Allow some tolerance: a lookup reads a whole data page of up to 1,000 rows, and page boundaries are arbitrary.
    assert scaled_rows <= 1.2 * baseline_rows + 3_000 < 20_000, (
        baseline_rows,
        scaled_rows,
    )
