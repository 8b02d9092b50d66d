"""Tests for exports, restores, document erasure and entity tagging on an external index."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paperloom.jobs import transfers
from paperloom.jobs.entities import tag_external_index
from paperloom.operators.entities import InlineTagger
from paperloom.schemas import ARTICLES_SCHEMA, TEXT_BLOCKS_SCHEMA
from paperloom.sources.endpoints import Endpoint
from paperloom.sources.stores import BlockIndex, GraphStore, NewsIndex
from paperloom.sources.warehouse import Warehouse
from tests.support import (
    Crash,
    fail_commits_to,
    make_df,
    rows,
    run_with_commit_failures,
)

EDGES_SCHEMA = "entity string, category string, doc_id string"


def articles(*ids: str):
    return make_df(
        ARTICLES_SCHEMA,
        [
            (article_id, None, "", f"line\n\x00{article_id}", False, None)
            for article_id in ids
        ],
    )


def blocks(**doc_ids: str | None):
    return make_df(
        TEXT_BLOCKS_SCHEMA,
        [
            (block_id, doc_id, 0, 0, None, "text", None, 1.0, False, None)
            for block_id, doc_id in doc_ids.items()
        ],
    )


def test_export_writes_only_new_and_changed_rows(spark, warehouse, tmp_path):
    index = BlockIndex(warehouse)
    sink = Endpoint("parquet", f"{tmp_path}/out")
    operations = (
        lambda: index.add(blocks(a="d", b="d")),
        index.blocks.compact,
        lambda: index.mark_processed(blocks(b="d")),
        lambda: index.add(blocks(a="d", c="d")),
    )
    for operation in operations:
        operation()
        transfers.export_table(warehouse, "blocks", sink)
    exported = spark.read.parquet(sink.path).select("block_id", "processed")
    assert rows(exported) == [("a", False), ("b", False), ("b", True), ("c", False)]


def test_interrupted_backup_writes_no_duplicates_and_restore_rejects_malformed_lines(
    spark, warehouse, tmp_path
):
    backup_dir = tmp_path / "backup"
    NewsIndex(warehouse).add(articles("a"))
    with fail_commits_to("written"), pytest.raises(Crash):
        transfers.back_up_articles(warehouse, str(backup_dir))
    NewsIndex(warehouse).add(articles("b"))
    for _ in range(2):
        transfers.back_up_articles(warehouse, str(backup_dir))
    assert rows(spark.read.json(str(backup_dir)).select("_id", "export_no")) == [
        ("a", 1),
        ("b", 2),
    ]

    # These lines are intentionally malformed.
    malformed_lines = [
        '{"_id": "c", "_sou',
        '{"_id": "d", "_source": {"Processed": "maybe"}}',
        '{"_source": {}}',
    ]
    (backup_dir / "more.json").write_text("\n".join(malformed_lines))
    restored = Warehouse.scratch(spark)
    for _ in range(2):
        assert rows(
            transfers.restore_articles(restored, str(backup_dir)).articles.read()
        ) == rows(articles("a", "b"))
    assert rows(restored.open("rejected/lines").read()) == list(zip(malformed_lines))


def test_news_index_reset_clears_scores(warehouse):
    index = NewsIndex(warehouse)
    index.add(articles("a"))
    index.add_scores(
        make_df(index.scores.schema.toDDL(), [("a", 0.5, 0.5, datetime(2024, 1, 1), 1)])
    )
    index.reset()
    index.add(articles("a"))
    assert rows(index.read().select("processed", "polarity")) == [(False, None)]


def test_erased_documents_are_purged_from_data_files_and_not_reingested(
    spark, warehouse, tmp_path
):
    edges = make_df(
        EDGES_SCHEMA,
        [("Both", "ORG", "gone"), ("Both", "ORG", "kept"), ("Only", "ORG", "gone")],
    )
    BlockIndex(warehouse).add(blocks(a="gone", b="kept", c=None))
    BlockIndex(warehouse).mark_processed(blocks(a="gone", b="kept"))
    GraphStore(warehouse).merge(edges)
    requests = make_df(
        "lookup_id bigint, wanted string",
        enumerate(["gone", "gone", "KEPT", None, "later"]),
    )
    new_warehouse = Warehouse(spark, f"{tmp_path}/successor")
    erasure_counts = run_with_commit_failures(
        lambda: transfers.erase_documents(warehouse, new_warehouse, requests)
    )
    assert rows(erasure_counts) == [
        (0, 1, 2),
        (1, 1, 2),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]

    index = BlockIndex(new_warehouse)
    graph = GraphStore(new_warehouse)
    index.add(blocks(a="gone", d="later"))
    graph.merge(edges.union(make_df(EDGES_SCHEMA, [("New", "ORG", "later")])))
    assert rows(index.read().select("block_id", "processed")) == [
        ("b", True),
        ("c", False),
    ]
    assert rows(graph.sources.read()) == [("Both", "ORG")] and rows(
        graph.targets.read()
    ) == [("kept",)]
    files_with_erased_id = (
        path
        for path in Path(new_warehouse.root).rglob("*.parquet")
        if "gone" in str(pq.read_table(path))
    )
    assert {path.parts[-3] for path in files_with_erased_id} == {"erased_documents"}
    with pytest.raises(ValueError, match="needs a new warehouse"):
        transfers.erase_documents(warehouse, warehouse, requests)


def test_typed_external_index_receives_only_processed_flag_updates(spark, tmp_path):
    index, messages, updates = (
        Endpoint("orc", f"{tmp_path}/{name}")
        for name in ("index", "messages", "updates")
    )
    records = [
        ("a", 7, "MIT, MIT", False),
        ("b", None, None, False),
        ("c", 8, "MIT", True),
        ("d", 9, "MIT", None),
    ]
    index.append(
        make_df("_id string, Doc_id int, Text string, Processed boolean", records)
    )
    tag_external_index(spark, index, messages, updates, InlineTagger({"MIT": "ORG"}))
    published = [
        (key, json.loads(value))
        for key, value in rows(spark.read.orc(messages.path).select("key", "value"))
    ]
    assert published == [(None, {"docID": "7", "entity": "MIT", "category": "ORG"})] * 2
    assert rows(spark.read.orc(updates.path)) == [("a", True), ("b", True)]
