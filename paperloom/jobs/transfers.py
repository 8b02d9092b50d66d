"""Warehouse data transfers: incremental exports and backups, restores, and document erasure."""

import hashlib
import json
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, xxhash64

from paperloom import storage
from paperloom.operators.groups import first_per_group
from paperloom.sources.bulk_json import (
    ARTICLE_RECORD_FORMAT,
    BLOCK_RECORD_FORMAT,
    RecordFormat,
)
from paperloom.sources.endpoints import Endpoint
from paperloom.sources.stores import (
    BlockIndex,
    ErasedDocuments,
    GraphStore,
    NewsIndex,
    open_warehouse_table,
)
from paperloom.sources.tables import KeyedTable, generate_commit_label
from paperloom.sources.warehouse import Warehouse

_ROW_COUNT_SCHEMA = "n_rows bigint"


def export_table(warehouse: Warehouse, name: str, sink: Endpoint) -> None:
    """Export the rows inserted or updated since the last export to ``sink``, in append mode.

    Delivery is at-least-once: progress is recorded after the write, so an interruption in between resends the rows.
    """
    match store := open_warehouse_table(warehouse, name):
        case BlockIndex():
            tables, key = [store.blocks, store.flags], ["block_id"]
        case NewsIndex():
            tables, key = [store.articles, store.scores], ["article_id"]
        case _:
            tables, key = [store], store.key if isinstance(store, KeyedTable) else None
    sink_id = hashlib.sha256(
        json.dumps(asdict(sink), sort_keys=True).encode()
    ).hexdigest()[:16]
    export_log = warehouse.table(f"exports/{name}/{sink_id}", _ROW_COUNT_SCHEMA)
    if backlogs := [
        backlog for table in tables for backlog in table.backlogs(export_log)
    ]:
        changed = reduce(
            DataFrame.union,
            (backlog.new_rows().select(key or "*") for backlog in backlogs),
        )
        sink.append(store.read().join(changed, key, "left_semi") if key else changed)
    for backlog in backlogs:
        export_log.append(_row_count_df(backlog.new_rows()), backlog.label)


def back_up_articles(
    warehouse: Warehouse, path: str, index_name: str | None = None
) -> None:
    """Incrementally back up new articles as JSON lines to ``<path>/export_no=<n>``.

    Each backup is logged before it is written and committed with a single rename, so every article is in exactly one.
    """
    spark = warehouse.spark
    index = NewsIndex(warehouse)
    planned, written = (
        warehouse.table(f"exports/articles/{step}", _ROW_COUNT_SCHEMA)
        for step in ("planned", "written")
    )
    for backlog in index.articles.backlogs(written, begun_in=planned):
        log_entry = planned.append(_row_count_df(backlog.new_rows()), backlog.label)
        target = f"{path}/export_no={len(written.commits()) + 1}"
        staging = f"{path}/_staged-{generate_commit_label()}"
        if not storage.exists(spark, target):
            ARTICLE_RECORD_FORMAT.write(
                index.with_scores(backlog.new_rows()), staging, index_name
            )
            storage.rename(spark, staging, target)
        written.append(log_entry, backlog.label)


def restore_articles(warehouse: Warehouse, path: str, reset: bool = False) -> NewsIndex:
    """Restore missing articles from JSON lines under ``path``, clearing the news index first if ``reset`` is set."""
    return _restore_index(
        warehouse,
        NewsIndex(warehouse),
        ARTICLE_RECORD_FORMAT,
        "article_id",
        path,
        reset,
    )


def restore_blocks(warehouse: Warehouse, path: str, reset: bool = False) -> BlockIndex:
    """Restore missing blocks from JSON lines under ``path``, clearing the block index first if ``reset`` is set."""
    return _restore_index(
        warehouse, BlockIndex(warehouse), BLOCK_RECORD_FORMAT, "block_id", path, reset
    )


def erase_documents(
    warehouse: Warehouse, target: Warehouse, requests: DataFrame
) -> DataFrame:
    """Copy the block index and graph to a new warehouse, excluding the documents in the ``wanted`` request column.

    Their blocks, edges and nodes are never written to ``target``, which also rejects them in future writes. The caller
    is responsible for deleting the old warehouse. Returns each ``lookup_id`` with its block and edge counts.
    """
    index = BlockIndex(warehouse)
    graph = GraphStore(warehouse)
    requested_docs = requests.select("lookup_id", col("wanted").alias("doc_id"))
    for table in (BlockIndex(target).blocks, GraphStore(target).edges):
        if (
            not table.read_commits(table.commits())
            .join(requested_docs, "doc_id", "left_semi")
            .isEmpty()
        ):
            raise ValueError(
                f"{table.path} already holds some of these documents, so erasing needs a new warehouse"
            )
    erased_ids = (
        ErasedDocuments(warehouse)
        .ids.read()
        .union(requested_docs.select("doc_id").dropna())
    )
    ErasedDocuments(target).ids.add_to_set(erased_ids)
    BlockIndex(target).add(index.read(), "carried-over")
    GraphStore(target).merge(graph.edges.read(), "carried-over")

    receipts = requested_docs
    for count_column, table in {
        "n_blocks": index.blocks,
        "n_edges": graph.edges,
    }.items():
        counts = (
            table.lookup(requested_docs)
            .groupBy("doc_id")
            .agg(count("*").alias(count_column))
        )
        receipts = receipts.join(counts, "doc_id", "left").fillna(0, [count_column])
    receipts_table = target.table(
        "erasure_receipts", "lookup_id bigint, n_blocks bigint, n_edges bigint"
    )
    receipts_table.insert_absent(receipts, ["lookup_id"])
    return receipts_table.read()


def _row_count_df(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("n_rows"))


def _restore_index[Index: (BlockIndex, NewsIndex)](
    warehouse: Warehouse,
    index: Index,
    record_format: RecordFormat,
    id_column: str,
    path: str,
    reset: bool,
) -> Index:
    """Unusable lines are kept in ``rejected/lines``. Of several lines with one id, a processed one is taken."""
    lines = record_format.read(warehouse.spark, path)
    warehouse.table("rejected/lines", "line string").add_to_set(
        lines.filter("NOT is_usable")
    )
    if reset:
        index.reset()
    valid_records = lines.filter("is_usable").withColumn("line", xxhash64("line"))
    index.add(first_per_group(valid_records, [id_column], [desc("processed"), "line"]))
    return index
