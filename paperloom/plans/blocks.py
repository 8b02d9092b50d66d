"""Queries over the block index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paperloom.jobs import transfers
from paperloom.operators import audits, documents
from paperloom.plans.defaults import read_saved_searches
from paperloom.schemas import BLOCK_KEY, ENTITY_KEY
from paperloom.sources.bulk_json import BLOCK_RECORD_FORMAT
from paperloom.sources.inputs import read_table, stream_table
from paperloom.sources.stores import BlockIndex, GraphStore
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.mentions import GraphStream


def index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index as JSON Lines and restore it, then reset the index and restore it again."""
    warehouse = Warehouse.scratch(spark)
    export_path = warehouse.path("export")
    BLOCK_RECORD_FORMAT.write(read_table(spark, data_dir, "text_blocks"), export_path)
    transfers.restore_blocks(warehouse, export_path)
    rebuilt_index = transfers.restore_blocks(warehouse, export_path, reset=True)
    return rebuilt_index.read().select(
        "block_id", "doc_id", "box.*", "text", "block_type", "score", "processed"
    )


def block_ids_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's load receipt: its ordered block ids and the total index size."""
    return documents.document_receipts(read_table(spark, data_dir, "text_blocks"))


def page_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's load receipt: its ordered block ids. Unlike a document's, it doesn't grow with file length."""
    return documents.page_receipts(read_table(spark, data_dir, "text_blocks"))


def erase_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested documents, replay the mention topic, and return all remaining blocks, edges and nodes."""
    source = Warehouse.scratch(spark)
    target = Warehouse.scratch(spark)
    BlockIndex(source).add(read_table(spark, data_dir, "text_blocks"))
    GraphStore(source).merge(read_table(spark, data_dir, "graph_edges"))
    transfers.erase_documents(
        source, target, read_saved_searches(spark, data_dir, "document")
    )
    GraphStream(target).run(stream_table(spark, data_dir, "topic_records"))

    graph = GraphStore(target)
    elements = (
        BlockIndex(target).read().selectExpr("'block' AS element", "block_id", "doc_id")
    )
    for name, table in {
        "edge": graph.edges,
        "document": graph.targets,
        "entity": graph.sources,
    }.items():
        elements = elements.unionByName(
            table.read().withColumn("element", lit(name)), allowMissingColumns=True
        )
    return elements


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's text in reading order."""
    return documents.page_text(read_table(spark, data_dir, "text_blocks"))


def document_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sections, assigning every block to the preceding title."""
    return documents.document_sections(read_table(spark, data_dir, "text_blocks"))


def index_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily index growth and the backlog of unprocessed blocks."""
    return audits.index_counts(read_table(spark, data_dir, "text_blocks"))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate edge keys and duplicate block positions within a page."""

    def find_violations(table_name: str, key: list[str], id_column: str) -> DataFrame:
        return audits.find_key_violations(
            read_table(spark, data_dir, table_name), key, id_column
        ).select(
            lit(table_name).alias("table_name"),
            key[0],
            col(key[1]).cast("string").alias("key_2"),
            col(key[2]).cast("string").alias("key_3"),
            "n_rows",
            col("first_id").cast("string"),
        )

    return find_violations("graph_edges", ["doc_id", *ENTITY_KEY], "edge_id").union(
        find_violations("text_blocks", BLOCK_KEY, "block_id")
    )
