"""The three stores of a warehouse: the block index, the news index and the entity graph.

Partial updates are stored in narrow side tables and merged on read, so updating a flag or a score never
rewrites the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit
from pyspark.sql.types import StructType

from paperloom.operators.groups import first_per_group
from paperloom.schemas import ARTICLES_SCHEMA, TEXT_BLOCKS_SCHEMA
from paperloom.session import run_concurrently
from paperloom.sources.inputs import repartition_small_scan
from paperloom.sources.tables import Commit, Table
from paperloom.sources.warehouse import Warehouse
from paperloom.storage import materialize


class ErasedDocuments:
    """Tombstones for documents erased at a user's request. They prevent any store from re-ingesting those rows."""

    def __init__(self, warehouse: Warehouse):
        self.ids = warehouse.table(
            "erased_documents", "doc_id string", sorted_by=["doc_id"]
        )

    def drop_from(self, df: DataFrame) -> DataFrame:
        return (
            df.join(self.ids.read(), "doc_id", "left_anti")
            if self.ids.commits()
            else df
        )


class BlockIndex:
    """Text blocks keyed by ``block_id``, each flagged as processed once its entities have been published."""

    def __init__(self, warehouse: Warehouse):
        self.blocks = warehouse.table(
            "blocks", TEXT_BLOCKS_SCHEMA, sorted_by=["doc_id"]
        ).create()
        self.flags = warehouse.table("processed_blocks", "block_id string")
        self.unknown_updates = warehouse.table(
            "unknown_block_updates", "block_id string"
        )
        self.finished_documents = warehouse.table(
            "finished_documents", "doc_id string", sorted_by=["doc_id"]
        )
        self.erased = ErasedDocuments(warehouse)

    def add(self, blocks_df: DataFrame, label: str | None = None) -> None:
        """Append the blocks whose id is not already in the index."""
        if self.blocks.commits():
            blocks_df = blocks_df.join(
                self.blocks.read().select("block_id"), "block_id", "left_anti"
            )
        self.blocks.append(self.erased.drop_from(blocks_df), label)

    def reset(self) -> None:
        """Truncate the blocks and their processing state, so that reloaded blocks are reprocessed."""
        for table in (self.flags, self.finished_documents, self.blocks):
            table.reset()

    def read(self) -> DataFrame:
        """Return all blocks with their current ``processed`` flag."""
        joined_df = self.blocks.read().join(
            self.flags.read().withColumn("flag", lit(True)), "block_id", "left"
        )
        return joined_df.withColumn("processed", coalesce("flag", "processed")).drop(
            "flag"
        )

    def pending(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the unprocessed blocks in ``commits``. Blocks with a null ``processed`` flag are excluded."""
        blocks_df = repartition_small_scan(self.blocks.read_commits(commits)).filter(
            ~col("processed")
        )
        # Blocks flagged by the entity job are in earlier commits, unless the index has since been rewritten.
        is_rewritten = any(commit.action == "replace" for commit in commits)
        flag_commits = [
            commit
            for commit in self.flags.live_commits()
            if is_rewritten or not commit.follows_a_table
        ]
        if not flag_commits:
            return blocks_df
        # Few blocks, if any, are flagged. Materializing gives Spark their true size, so it avoids shuffling the text.
        flagged_df = materialize(
            self.flags.read_commits(flag_commits).join(
                blocks_df, "block_id", "left_semi"
            )
        )
        return blocks_df.join(flagged_df, "block_id", "left_anti")

    def count(self) -> int:
        """Return the total number of blocks in the index."""
        return self.blocks.read().count()

    def mark_processed(self, updates_df: DataFrame) -> DataFrame:
        """Atomically mark every ``block_id`` in ``updates_df`` as processed. Record and return the unknown ids."""
        ids_df = updates_df.select("block_id").dropna().distinct()
        existing_df = self.blocks.read()
        unknown_ids_df = ids_df.join(existing_df, "block_id", "left_anti")
        self.flags.insert_absent(
            ids_df.join(existing_df, "block_id", "left_semi"), ["block_id"]
        )
        self.unknown_updates.insert_absent(unknown_ids_df, ["block_id"])
        return unknown_ids_df


class NewsIndex:
    """Articles keyed by ``article_id``, each with its latest sentiment scores."""

    def __init__(self, warehouse: Warehouse):
        self.articles = warehouse.table(
            "articles", ARTICLES_SCHEMA, sorted_by=["article_id"]
        ).create()
        self.scores = warehouse.table(
            "article_scores",
            "article_id string, polarity double, subjectivity double, scored_at timestamp_ntz, record_id bigint",
        )

    def add(self, articles_df: DataFrame, label: str | None = None) -> None:
        """Append the articles whose id is not already in the index."""
        self.articles.insert_absent(articles_df, ["article_id"], label)

    def reset(self) -> None:
        """Truncate the articles and their scores."""
        for table in (self.scores, self.articles):
            table.reset()

    def add_scores(self, scores_df: DataFrame, label: str | None = None) -> None:
        """Append scores in any order. Reads select the latest, so a late-arriving score never overrides a newer one."""
        self.scores.append(_get_latest_scores(scores_df), label)

    def read(self) -> DataFrame:
        """Return all articles with their latest scores."""
        return self.with_scores(self.articles.read())

    def with_scores(self, articles_df: DataFrame) -> DataFrame:
        """Join a subset of the stored articles to their latest scores, marking scored articles as processed."""
        scored_df = articles_df.join(
            _get_latest_scores(self.scores.read()), "article_id", "left"
        )
        return scored_df.withColumn(
            "processed", isnotnull("scored_at") | col("processed")
        ).drop("record_id")


def _get_latest_scores(scores_df: DataFrame) -> DataFrame:
    return first_per_group(
        scores_df, ["article_id"], [desc("scored_at"), desc("record_id")]
    )


def open_warehouse_table(
    warehouse: Warehouse, name: str
) -> BlockIndex | NewsIndex | Table:
    """Open a warehouse table to read or reset it. The block and news indexes include their partial updates."""
    index_classes = {"blocks": BlockIndex, "articles": NewsIndex}
    return (
        index_classes[name](warehouse)
        if name in index_classes
        else warehouse.open(name)
    )


@dataclass(frozen=True)
class NodeType:
    """A node label and the key columns that identify a node."""

    label: str
    key: tuple[str, ...]


@dataclass(frozen=True)
class GraphSchema:
    """Source and target node types and the relation between them. Each row defines an edge by both node keys."""

    source: NodeType
    relation: str
    target: NodeType

    @property
    def edge_key(self) -> list[str]:
        return list(dict.fromkeys(self.source.key + self.target.key))


ENTITY_GRAPH = GraphSchema(
    NodeType("Entity", ("entity", "category")),
    "FOUND_IN",
    NodeType("Document", ("doc_id",)),
)


class GraphStore:
    """A graph stored as two node tables and an edge table. Key columns are strings unless typed by ``schema``."""

    def __init__(
        self,
        warehouse: Warehouse,
        shape: GraphSchema = ENTITY_GRAPH,
        schema: StructType | None = None,
    ):
        def define_table(
            label: str, key: Sequence[str], lookup_cols: Sequence[str]
        ) -> Table:
            table_schema = StructType()
            for name in key:
                table_schema.add(name, schema[name].dataType if schema else "string")
            return warehouse.table(
                f"graph/{label}", table_schema, sorted_by=lookup_cols[:1]
            )

        self.sources = define_table(
            shape.source.label, shape.source.key, shape.source.key
        )
        self.targets = define_table(
            shape.target.label, shape.target.key, shape.target.key
        )
        self.edges = define_table(shape.relation, shape.edge_key, shape.target.key)
        self._erased = (
            ErasedDocuments(warehouse) if "doc_id" in shape.edge_key else None
        )

    def merge(self, edges_df: DataFrame, label: str | None = None) -> None:
        """Insert the edges and nodes in ``edges_df`` that don't exist yet. Keys must be non-null.

        Nodes are derived from newly inserted edges, including any whose nodes were not written because of a crash.
        """
        self.edges.add_to_set(
            self._erased.drop_from(edges_df) if self._erased else edges_df, label
        )
        self.complete_nodes()

    def complete_nodes(self) -> None:
        """Insert the nodes from every edge commit that the node tables haven't processed yet."""

        def sync_nodes(node_table: Table) -> None:
            for backlog in self.edges.backlogs(node_table):
                node_table.add_to_set(backlog.new_rows(), backlog.label)

        run_concurrently(
            self.edges.spark,
            lambda: sync_nodes(self.sources),
            lambda: sync_nodes(self.targets),
        )
