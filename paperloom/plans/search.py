"""Queries that run the users' saved searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from paperloom.jobs.term_index import TermIndex
from paperloom.operators import search
from paperloom.plans.defaults import read_repartitioned, read_saved_searches
from paperloom.sources.inputs import read_table
from paperloom.sources.warehouse import Warehouse


def blocks_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text blocks for each requested document ID."""
    blocks = read_table(spark, data_dir, "text_blocks").drop(
        "box", "score", "indexed_at"
    )
    matches = search.find_by_value(
        read_saved_searches(spark, data_dir, "document"), blocks, "doc_id"
    )
    return matches.select(
        "lookup_id",
        "block_id",
        "page_no",
        "block_no",
        "block_type",
        "text",
        "processed",
    )


def entity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents linked to each requested entity name."""
    edges = read_table(spark, data_dir, "graph_edges").drop("edge_id")
    matches = search.find_by_value(
        read_saved_searches(spark, data_dir, "entity"), edges, "entity"
    )
    return matches.groupBy("lookup_id", "category", "doc_id").agg(
        F.min("created_at").alias("linked_at")
    )


def match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of unfiltered results from each index."""

    def read_first_page(index_name: str, id_column: str) -> DataFrame:
        index = read_table(spark, data_dir, index_name).select(
            col(id_column).alias("id"), col("text").alias("content")
        )
        return search.first_page(index).select(lit(index_name).alias("index_name"), "*")

    return read_first_page("text_blocks", "block_id").union(
        read_first_page("articles", "article_id")
    )


def text_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks, titles and article texts that contain any term of each search, unranked."""
    blocks = read_repartitioned(spark, data_dir, "text_blocks").selectExpr(
        "block_id AS id", "'block_text' AS field_name", "text"
    )
    articles = read_repartitioned(spark, data_dir, "articles").selectExpr(
        "article_id AS id",
        "stack(2, 'article_title', title, 'article_text', text) AS (field_name, text)",
    )
    return search.match_terms(
        read_saved_searches(spark, data_dir, "terms"),
        blocks.union(articles),
        ["field_name", "id"],
    )


def search_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of the blocks and run each search using only the stored postings."""
    index = TermIndex(Warehouse.scratch(spark))
    index.add(read_repartitioned(spark, data_dir, "text_blocks"))
    return index.search(read_saved_searches(spark, data_dir, "terms"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten blocks for each search, ranked by BM25."""
    return search.rank_blocks(
        read_saved_searches(spark, data_dir, "terms"),
        read_repartitioned(spark, data_dir, "text_blocks"),
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks that contain each phrase, with a snippet around the first match."""
    return search.match_phrases(
        read_saved_searches(spark, data_dir, "phrase"),
        read_repartitioned(spark, data_dir, "text_blocks"),
    )


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks that match all terms of each search, allowing one edit per term for OCR errors."""
    return search.match_fuzzily(
        read_saved_searches(spark, data_dir, "terms"),
        read_repartitioned(spark, data_dir, "text_blocks"),
    )


def search_entity_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities for each search, ranked by number of matching documents."""
    blocks = read_repartitioned(spark, data_dir, "text_blocks")
    edges = read_table(spark, data_dir, "graph_edges")
    return search.entity_facets(
        read_saved_searches(spark, data_dir, "terms"), blocks, edges
    )
