"""Streaming results match batch results despite out-of-order records, restarts and failures between writes."""

import os
import time
from collections import Counter
from functools import partial
from threading import Thread

import pytest
from pyspark.sql.functions import isnotnull, udf

from paperloom.operators.messages import (
    MENTION,
    NEW_DOCUMENT,
    PROCESSED_DOCUMENT,
    SENTIMENT_REQUEST,
    SENTIMENT_RESULT,
    decode,
)
from paperloom.operators.models import ModelScorer
from paperloom.operators.pixels import read_blocks
from paperloom.plans import files_sql, layout_sql, news_sql, sentiment_sql, topics_sql
from paperloom.plans.defaults import default_scorer
from paperloom.schemas import ENTITY_KEY, INPUT_SCHEMAS
from paperloom.sources.endpoints import Endpoint
from paperloom.sources.inputs import read_table, stream_parquet
from paperloom.sources.stores import NewsIndex
from paperloom.streaming.articles import ArticleStream
from paperloom.streaming.files import (
    LandingStream,
    LatencyStream,
    LayoutStream,
    PixelStream,
    stream_landing_files,
)
from paperloom.streaming.mentions import (
    NEW_ENTITY,
    BurstStream,
    GraphStream,
    NewEntityStream,
    TrendingStream,
)
from paperloom.streaming.relay import DeadLetterStream, relay_topic
from paperloom.streaming.sentiment import (
    SegmentSentimentStream,
    SentimentStream,
    SentimentWindows,
    SentimentWriteback,
)
from tests.made_files import make_pdf_with_drawing, make_bitmap, jpeg, pdf, png
from tests.support import (
    assert_matches_sql,
    make_df,
    read_published_messages,
    rows,
    run_with_commit_failures,
)


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def feed(spark, table, tmp_path):
    """Run a stream on a random half of a table, then on the rest with commit failures, then with no new input."""

    def run_stream(stream, table_name: str = "topic_records"):
        source_dir = f"{tmp_path}/source"
        first_half, second_half = table(table_name).randomSplit([1.0, 1.0], seed=3)

        def process_available():
            stream.run(
                stream_parquet(spark, source_dir, INPUT_SCHEMAS[table_name]),
                f"{tmp_path}/checkpoint",
            )

        first_half.write.parquet(f"{source_dir}/first")
        process_available()
        second_half.write.parquet(f"{source_dir}/second")
        run_with_commit_failures(process_available)
        process_available()
        return stream

    return run_stream


def test_layout_stream_stores_and_publishes_each_document_once(
    warehouse, awkward_dir, table, feed
):
    stream = feed(
        LayoutStream(
            warehouse, table("uploads"), table("detections"), lambda: table("ocr_words")
        )
    )
    assert_matches_sql(stream.report(), awkward_dir, layout_sql.LAYOUT_STREAM)
    completed_docs = (
        stream.report().filter("status = 'done'").select("doc_id").distinct()
    )
    assert (
        read_published_messages(warehouse, PROCESSED_DOCUMENT)
        == rows(completed_docs)
        != []
    )
    reasons = {reason for (reason,) in rows(stream.quarantine.read().select("reason"))}
    assert reasons >= {"malformed", "missing_field", "missing_file", "wrong_type"}


def test_graph_stream_deduplicates_nodes_and_edges(warehouse, awkward_dir, table, feed):
    stream = GraphStream(warehouse)
    stream.graph.merge(table("graph_edges"))
    edges = feed(stream).graph.edges.read()
    assert_matches_sql(
        edges,
        awkward_dir,
        f"SELECT * EXCLUDE (is_new) FROM ({topics_sql.GRAPH_STREAM})",
    )
    assert rows(stream.graph.sources.read()) == rows(
        edges.select(ENTITY_KEY).distinct()
    )
    assert rows(stream.graph.targets.read()) == rows(edges.select("doc_id").distinct())
    rejected = decode(table("topic_records"), MENTION).filter(isnotnull("reason"))
    assert rows(stream.quarantine.read().select("msg_value")) == rows(
        rejected.select("msg_value")
    )


def test_graph_stream_replay_from_new_checkpoint_is_idempotent(warehouse, tmp_path):
    topic = warehouse.topic(MENTION)
    stream = GraphStream(warehouse)
    for n_documents in (7, 10):
        topic.publish(
            make_df(
                "doc_id string, entity string, category string",
                [(str(n), "MIT", "ORG") for n in range(n_documents)],
            )
        )
        stream.run(topic.stream(), f"{tmp_path}/checkpoint-{n_documents}")
    assert [
        graph_table.read().count()
        for graph_table in (
            stream.graph.sources,
            stream.graph.targets,
            stream.graph.edges,
        )
    ] == [1, 10, 10]


def test_each_article_version_is_published_once(warehouse, awkward_dir, feed):
    articles = feed(ArticleStream(warehouse), "page_fetches").articles.read()
    columns = (
        "link",
        "text",
        "article_id",
        "title",
        "n_fetches",
        "first_seen",
        "last_seen",
    )
    assert_matches_sql(articles.select(*columns), awkward_dir, news_sql.ARTICLE_STREAM)
    assert read_published_messages(warehouse, SENTIMENT_REQUEST) == rows(
        articles.select("article_id", "text")
    )
    assert rows(NewsIndex(warehouse).read().select("article_id", "text")) == rows(
        articles.select("article_id", "text")
    )


@pytest.mark.parametrize(
    ("job", "columns", "sql"),
    [
        (SentimentStream, ["id"], sentiment_sql.SENTIMENT_STREAM),
        (
            SegmentSentimentStream,
            ["segment_no", "id", "n_hits"],
            sentiment_sql.SEGMENT_SENTIMENT_STREAM,
        ),
    ],
    ids=["whole", "cleaned"],
)
def test_each_sentiment_request_is_scored_once(
    spark, warehouse, awkward_dir, table, feed, job, columns, sql
):
    stream = feed(job(warehouse, default_scorer(spark, awkward_dir)))
    scores = stream.scores.read()
    assert_matches_sql(
        scores.select("record_id", *columns, "polarity", "subjectivity"),
        awkward_dir,
        sql,
    )
    results = decode(stream.topic.read(), SENTIMENT_RESULT).select(
        "key_text", "polarity", "subjectivity"
    )
    assert rows(results) == rows(scores.select("id", "polarity", "subjectivity"))
    rejected = decode(table("topic_records"), SENTIMENT_REQUEST).filter("NOT is_object")
    assert rows(stream.quarantine.read().select("record_id")) == rows(
        rejected.select("record_id")
    )


def test_running_stream_scores_new_posts_with_custom_model(warehouse):
    requests = warehouse.topic(SENTIMENT_REQUEST)
    scorer = ModelScorer(
        lambda name: lambda texts: [(len(text) / 10, 1.0) for text in texts]
    )
    query = SegmentSentimentStream(warehouse, scorer).start(
        requests.stream(), every="1 second"
    )
    try:
        for post in ("#a", "bbt_endccc"):
            requests.publish(make_df("id string, content string", [("x", post)]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_published_messages(warehouse, SENTIMENT_RESULT) == [
        (0.1, 1.0),
        (0.2, 1.0),
        (0.3, 1.0),
    ]


def test_late_result_does_not_overwrite_newer_result(
    warehouse, awkward_dir, table, feed
):
    stream = SentimentWriteback(warehouse)
    stream.index.add(table("articles"))
    articles = feed(stream).index.read()
    assert_matches_sql(
        articles.drop("title", "text", "scraped_at"),
        awkward_dir,
        sentiment_sql.SENTIMENT_WRITEBACK,
    )
    assert rows(articles.select("article_id", "title", "text")) == rows(
        table("articles").select("article_id", "title", "text")
    )
    assert {("unknown_id",), ("missing_key",)} <= set(
        rows(stream.quarantine.read().select("reason"))
    )


def test_result_is_reassigned_to_windows_of_earliest_duplicate(
    warehouse, awkward_dir, feed
):
    stream = feed(SentimentWindows(warehouse))
    assert_matches_sql(
        stream.windows(), awkward_dir, sentiment_sql.SENTIMENT_WINDOWS_STREAM
    )
    assert not stream.results.read().filter("moved_from IS NOT NULL").isEmpty()


def test_dead_letter_stream_routes_each_record_to_exactly_one_output(
    warehouse, table, feed
):
    stream = feed(DeadLetterStream(warehouse))
    records = table("topic_records")
    assert rows(
        stream.usable.read().union(stream.quarantine.read().select(records.columns))
    ) == rows(records)


def test_unmatched_messages_persist_across_restarts(warehouse, awkward_dir, feed):
    assert_matches_sql(
        feed(LatencyStream(warehouse)).statuses.read(),
        awkward_dir,
        files_sql.DOCUMENT_LATENCY_STREAM,
    )


def test_late_mentions_are_counted_by_event_date(warehouse, awkward_dir, feed):
    assert_matches_sql(
        feed(TrendingStream(warehouse)).risers(),
        awkward_dir,
        topics_sql.TRENDING_ENTITIES_STREAM,
    )


def test_each_new_entity_raises_one_alert(warehouse, awkward_dir, table, feed):
    new_entities = feed(NewEntityStream(warehouse, table("graph_edges"))).sightings()
    assert_matches_sql(new_entities, awkward_dir, topics_sql.NEW_ENTITIES_STREAM)
    assert read_published_messages(warehouse, NEW_ENTITY) == rows(
        new_entities.select(ENTITY_KEY)
    )


def test_late_mentions_extend_and_merge_bursts(warehouse, awkward_dir, feed):
    stream = feed(BurstStream(warehouse))
    assert_matches_sql(stream.bursts(), awkward_dir, topics_sql.ENTITY_BURSTS_STREAM)
    assert stream.stretches.read().count() > stream.bursts().count()


def test_landing_stream_ingests_each_file_once_regardless_of_age(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    stream = LandingStream(warehouse)
    landing_dir.mkdir()
    (landing_dir / "my scan.PDF").write_bytes(pdf((9, 9)))
    stream.run(stream_landing_files(spark, str(landing_dir)))
    (landing_dir / "copy.png").write_bytes(pdf((9, 9)))
    (landing_dir / "photo.jpg").write_bytes(jpeg(9, 9))
    os.utime(landing_dir / "photo.jpg", (86_400, 86_400))
    run_with_commit_failures(
        lambda: stream.run(stream_landing_files(spark, str(landing_dir)))
    )

    expected = [
        ("copy.png", "image", "pdf"),
        ("my scan.PDF", "pdf", "pdf"),
        ("photo.jpg", "refused", "jpeg"),
    ]
    assert (
        rows(stream.arrivals.read().select("file_name", "route", "actual_format"))
        == expected
    )
    assert rows(stream.intake.files.read().select("content")) == [(pdf((9, 9)),)] * 2
    assert Counter(
        name for name, _ in read_published_messages(warehouse, NEW_DOCUMENT)
    ) == {"my_scan.PDF": 1, "copy.png": 1}


def test_pixel_stream_processes_each_published_file_once(warehouse):
    files = [
        ("drawn", "a.pdf", make_pdf_with_drawing(100, 100, "30 70 40 10 re f")),
        ("blank", "b.png", png(make_bitmap(9, 9))),
        ("cut", "c.png", png(make_bitmap(9, 9))[:-5]),
        ("refused", "d.txt", b"words"),
        ("lost", "e.pdf", None),
    ]
    uploads = make_df("doc_id string, filename string, content binary", files)
    topic = warehouse.topic(NEW_DOCUMENT)
    stream = PixelStream(
        warehouse,
        uploads,
        partial(read_blocks, load_ocr=lambda: lambda crop: str(crop.shape)),
    )
    topic.publish(uploads)
    run_with_commit_failures(lambda: stream.run(topic.stream()))
    topic.publish(uploads)
    stream.run(topic.stream())
    assert rows(
        stream.report().select("doc_id", "status", "box.y1", "text", "processed")
    ) == [
        ("blank", "done", None, None, None),
        ("cut", "unreadable", None, None, None),
        ("drawn", "done", 20, "(25, 80)", False),
        ("lost", "missing_file", None, None, None),
        ("refused", "unreadable", None, None, None),
    ]
    assert read_published_messages(warehouse, PROCESSED_DOCUMENT) == [
        ("blank",),
        ("drawn",),
    ]
    assert stream.quarantine.read().count() == 6


def test_stream_stops_at_time_limit_and_resumes_on_next_run(
    spark, warehouse, table, tmp_path
):
    records = table("topic_records")
    stream = DeadLetterStream(warehouse)
    records.repartition(4).write.parquet(f"{tmp_path}/source")
    processed_counts = []
    for time_limit in (0, None):
        stream.run(
            stream_parquet(spark, f"{tmp_path}/source", records.schema, 1),
            time_limit=time_limit,
        )
        processed_counts.append(
            stream.usable.read().count() + stream.quarantine.read().count()
        )
    assert 0 < processed_counts[0] < processed_counts[1] == records.count()


def test_relay_retries_failed_delivery_and_picks_up_new_messages(
    spark, warehouse, tmp_path
):
    topic = warehouse.topic(PROCESSED_DOCUMENT)
    ids = make_df("doc_id string", [("a",)])
    sink = Endpoint("parquet", f"{tmp_path}/out")
    failure_marker = tmp_path / "refused"

    @udf("boolean")
    def fail_once():
        if not failure_marker.exists():
            failure_marker.touch()
            raise OSError("the sink is down")
        return True

    def publish_after_failure():
        while not failure_marker.exists():
            time.sleep(0.1)
        topic.publish(ids)

    topic.publish(ids)
    Thread(target=publish_after_failure, daemon=True).start()
    relay_topic(
        topic.stream().filter(fail_once()),
        sink,
        f"{tmp_path}/checkpoint",
        time_limit=15,
        retry_pause=0,
    )
    assert rows(spark.read.parquet(sink.path).select("partition_no")) == [(0,), (1,)]
