"""Test that batch jobs are idempotent, producing the same tables and messages after any crash or rerun."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paperloom.jobs.blocks import ingest_uploads
from paperloom.jobs.change_feed import ChangeFeed
from paperloom.jobs.entities import EntityJob
from paperloom.jobs.flows import run_file_flow, run_news_flow
from paperloom.jobs.graph import project_rows
from paperloom.jobs.intake import UploadIntake
from paperloom.jobs.news import CurrentArticles, audit_deliveries, migrate_ids
from paperloom.jobs.term_index import TermIndex
from paperloom.operators.entities import InlineTagger
from paperloom.operators.messages import (
    MENTION,
    NEW_DOCUMENT,
    PROCESSED_DOCUMENT,
    SENTIMENT_REQUEST,
    SENTIMENT_RESULT,
)
from paperloom.operators.search import postings, term_dictionary
from paperloom.plans import files_sql, layout_sql, news_sql
from paperloom.plans.defaults import default_scorer, default_tagger
from paperloom.schemas import EDGE_KEY, ENTITY_KEY, TEXT_BLOCKS_SCHEMA
from paperloom.sources.bulk_json import BLOCK_RECORD_FORMAT
from paperloom.sources.inputs import read_table
from paperloom.sources.stores import (
    BlockIndex,
    GraphSchema,
    GraphStore,
    NewsIndex,
    NodeType,
)
from paperloom.sources.warehouse import Warehouse
from tests.support import (
    Crash,
    assert_matches_sql,
    fail_commits_to,
    make_df,
    read_published_messages,
    rows,
    run_with_commit_failures,
    measure_action,
)


def blocks(*records: tuple[str, str | None, bool | None]):
    return make_df(
        TEXT_BLOCKS_SCHEMA,
        [
            (block_id, "d", 0, 0, (1, 2, 3, 4), text, "Text", 1.0, processed, None)
            for block_id, text, processed in records
        ],
    )


def test_file_flow_recovers_from_crash_at_every_stage(spark, warehouse, awkward_dir):
    inputs = [
        read_table(spark, awkward_dir, name)
        for name in ("uploads", "detections", "ocr_words")
    ]
    tagger = default_tagger(spark, awkward_dir)
    edges = run_with_commit_failures(lambda: run_file_flow(warehouse, *inputs, tagger))
    assert_matches_sql(edges, awkward_dir, files_sql.UPLOADS_TO_GRAPH)

    intake = UploadIntake(warehouse)
    graph = GraphStore(warehouse)
    assert_matches_sql(intake.receipts(), awkward_dir, files_sql.UPLOAD_INTAKE)
    assert read_published_messages(warehouse, NEW_DOCUMENT) == rows(
        intake.files.read().select("stored_name", "doc_id")
    )
    assert read_published_messages(warehouse, PROCESSED_DOCUMENT) == rows(
        intake.files.read().select("doc_id")
    )
    assert (
        len(read_published_messages(warehouse, MENTION))
        == edges.agg(F.sum("n_mentions")).first()[0]
    )
    assert rows(BlockIndex(warehouse).read().select("processed").distinct()) == [
        (True,)
    ]
    assert rows(graph.edges.read()) == rows(edges.select(EDGE_KEY))
    assert rows(graph.sources.read()) == rows(edges.select(ENTITY_KEY).distinct())
    assert rows(graph.targets.read()) == rows(edges.select("doc_id").distinct())


def test_lower_threshold_inserts_only_missing_blocks(
    spark, warehouse, awkward_dir, monkeypatch
):
    inputs = [
        read_table(spark, awkward_dir, name)
        for name in ("uploads", "detections", "ocr_words")
    ]
    n_high_confidence = ingest_uploads(warehouse, *inputs, threshold=0.9)
    monkeypatch.setattr("paperloom.jobs.blocks.MAX_BROADCAST_IDS", 0)
    n_blocks = ingest_uploads(warehouse, *inputs)
    stored_blocks = BlockIndex(warehouse).read().select("block_id", "text")
    assert 0 < n_high_confidence < n_blocks == stored_blocks.count()
    assert_matches_sql(
        stored_blocks,
        awkward_dir,
        f"SELECT block_id, text FROM ({layout_sql.LAYOUT_INGEST})",
    )


def test_news_flow_recovers_from_crash_at_every_stage(spark, warehouse, awkward_dir):
    fetches = read_table(spark, awkward_dir, "page_fetches")
    scorer = default_scorer(spark, awkward_dir)
    scored = run_with_commit_failures(lambda: run_news_flow(warehouse, fetches, scorer))
    assert_matches_sql(scored, awkward_dir, news_sql.NEWS_TO_SENTIMENT)

    articles = rows(
        NewsIndex(warehouse).read().filter("NOT processed").select("article_id", "text")
    )
    assert (
        read_published_messages(warehouse, SENTIMENT_REQUEST)
        == articles
        == sorted(set(articles))
    )
    assert len(read_published_messages(warehouse, SENTIMENT_RESULT)) == len(articles)
    assert any(
        link.endswith("/dead") for _, link in rows(warehouse.open("dead_links").read())
    )


def test_entity_job_marks_only_blocks_it_read_as_processed(warehouse):
    class ConcurrentInsertJob(EntityJob):
        def flag(self, read_blocks, label):
            self.index.add(blocks(("late", "MIT", False)))
            super().flag(read_blocks, label)

    job = ConcurrentInsertJob(warehouse, InlineTagger({"MIT": "ORG"}))
    job.index.add(
        blocks(
            ("a", "MIT and MIT", False),
            ("b", None, False),
            ("c", "MIT", True),
            ("d", "MIT", None),
        )
    )
    job.run()
    assert read_published_messages(warehouse, MENTION) == [("d", "MIT", "ORG")] * 2
    expected_flags = [
        ("a", True),
        ("b", True),
        ("c", True),
        ("d", None),
        ("late", False),
    ]
    assert rows(job.index.read().select("block_id", "processed")) == expected_flags


def test_entity_job_resumes_after_crash_and_rerun_is_noop(warehouse):
    job = EntityJob(warehouse, InlineTagger({}))
    job.run()
    job.index.add(blocks(("a", "1 1", False)))
    with fail_commits_to("processed_blocks"), pytest.raises(Crash):
        job.run()
    job.index.add(blocks(("b", "2", False), ("c", "3", False)))
    job.index.mark_processed(blocks(("c", "", None)))
    job.index.blocks.compact()
    job.run()
    assert [entity for _, entity, _ in read_published_messages(warehouse, MENTION)] == [
        "1",
        "1",
        "2",
    ]
    files_before = set(Path(warehouse.root).rglob("*"))
    job.run()
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_entity_job_spark_job_count_does_not_grow_with_commits(spark):
    def count_spark_jobs(n_commits: int) -> int:
        job = EntityJob(Warehouse.scratch(spark), InlineTagger({}))
        for commit_no in range(n_commits):
            job.index.blocks.append(blocks((str(commit_no), "1", False)))
        metrics = measure_action(spark, job.run)
        assert job.topic.read().count() == n_commits
        return metrics.n_jobs

    # A single small commit needs slightly more jobs because it is first repartitioned across all cores.
    assert count_spark_jobs(50) <= count_spark_jobs(1)


def test_mark_processed_updates_only_flag_and_reports_unknown_ids(warehouse):
    index = BlockIndex(warehouse)
    index.add(blocks(("a", "x", None), ("b", "y", False)))
    for _ in range(2):
        assert rows(
            index.mark_processed(
                make_df("block_id string", zip(["a", "a", "gone", None]))
            )
        ) == [("gone",)]
    assert rows(index.read()) == rows(blocks(("a", "x", True), ("b", "y", False)))
    assert rows(index.unknown_updates.read()) == [("gone",)] and index.count() == 2


def test_exported_json_lines_match_search_engine_format(spark, tmp_path):
    BLOCK_RECORD_FORMAT.write(
        blocks(("a", "x", False), ("b", None, True)), f"{tmp_path}/lines"
    )
    line_template = (
        '{"_index":"document-index","_id":"%s","_source":{"Doc_id":"d",'
        '"Co-ordinates":{"x1":1.0,"y1":2.0,"x2":3.0,"y2":4.0},"Text":%s,"Type":"Text","Score":1.0,"Processed":%s}}'
    )
    assert rows(spark.read.text(f"{tmp_path}/lines")) == [
        (line_template % ("a", '"x"', '"false"'),),
        (line_template % ("b", "null", "true"),),
    ]


def test_poll_resumes_with_same_rows_after_cursor_commit_failure(warehouse):
    schema = "n int, at timestamp_ntz"
    times = [datetime(2024, 1, 1, microsecond=micros) for micros in (0, 1, 1, 2)]
    source_df = make_df(schema, enumerate(times))
    feed = ChangeFeed(warehouse, "changes", schema, "at", start="2024-01-01")
    with fail_commits_to("cursors"), pytest.raises(Crash):
        feed.poll(source_df.filter("n < 3"))
    for _ in range(3):
        feed.poll(source_df)
    assert rows(feed.history().drop("at")) == [
        (1, 1, times[1]),
        (2, 1, times[1]),
        (3, 2, times[3]),
    ]
    assert read_published_messages(warehouse, feed.topic.kind) == [
        (str(n), times[n].isoformat()) for n in (1, 2, 3)
    ]


def test_article_merge_is_idempotent(spark, warehouse, awkward_dir):
    current = CurrentArticles(warehouse)
    fetches = read_table(spark, awkward_dir, "page_fetches")
    current.seed(read_table(spark, awkward_dir, "articles"))
    merged = rows(
        run_with_commit_failures(lambda: current.merge(fetches)).drop("outcome")
    )
    assert rows(current.merge(fetches).select("outcome").distinct()) == [("kept",)]
    assert rows(current.table.read()) == merged


def test_deduplicated_articles_are_stored_under_stable_ids(
    spark, warehouse, awkward_dir
):
    articles = read_table(spark, awkward_dir, "articles")
    stable_ids = migrate_ids(warehouse, articles).select("stable_id").distinct()
    migrated = warehouse.open("stable_articles").read()
    assert rows(migrated.select("article_id")) == rows(stable_ids)
    assert rows(migrated.select("link", "text")) == rows(
        articles.select("link", "text").distinct()
    )


def test_audit_republishes_lost_requests_once(spark, warehouse, awkward_dir):
    articles = read_table(spark, awkward_dir, "articles")
    for _ in range(2):
        audit = audit_deliveries(
            warehouse, articles, read_table(spark, awkward_dir, "topic_records")
        )
    lost_articles = audit.filter("status = 'lost'").join(
        articles, col("id") == col("article_id")
    )
    assert (
        read_published_messages(warehouse, SENTIMENT_REQUEST)
        == rows(lost_articles.select("id", "text"))
        != []
    )


def test_graph_projection_is_idempotent_and_rejects_null_keys(warehouse):
    people = make_df(
        "name string, home int",
        [("a", 1), ("a", 1), ("b", 1), (None, 2), (None, 2), ("c", None)],
    )
    graph_schema = GraphSchema(
        NodeType("Person", ("name",)), "LIVES_IN", NodeType("Home", ("home",))
    )
    graph = run_with_commit_failures(
        lambda: project_rows(warehouse, people, graph_schema)
    )
    assert rows(graph.edges.read()) == [("a", 1), ("b", 1)]
    assert rows(graph.sources.read()) == [("a",), ("b",)] and rows(
        graph.targets.read()
    ) == [(1,)]
    assert rows(warehouse.open("rejected/LIVES_IN").read()) == [
        (None, 2),
        (None, 2),
        ("c", None),
    ]


def test_term_index_from_overlapping_batches_matches_full_build(
    spark, warehouse, awkward_dir
):
    all_blocks = read_table(spark, awkward_dir, "text_blocks")
    index = TermIndex(warehouse)
    block_table = BlockIndex(warehouse).blocks
    for batch in (all_blocks.filter("page_no = 0"), all_blocks):
        block_table.append(batch)
        index.follow(block_table)
    index.add(all_blocks)
    assert rows(index.dictionary()) == rows(term_dictionary(postings(all_blocks)))


def test_postings_include_all_positions_in_long_text(spark):
    result = postings(
        blocks(
            ("a", "B a " * 50_000 + "c", False), ("b", "?", False), ("c", None, False)
        )
    )
    expected = [
        ("a", list(range(1, 100_000, 2))),
        ("b", list(range(0, 100_000, 2))),
        ("c", [100_000]),
    ]
    assert rows(result.select("term", "positions")) == expected
