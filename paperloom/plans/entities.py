"""Named entity recognition (NER) queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    try_element_at,
    zeroifnull,
)

from paperloom.jobs.entities import EntityJob
from paperloom.learning.evaluation import evaluate_tagger
from paperloom.operators import mentions, models, news
from paperloom.operators.entities import gazetteer_tagger
from paperloom.plans.defaults import default_scorer, default_tagger, read_repartitioned
from paperloom.sources.inputs import read_table
from paperloom.sources.warehouse import Warehouse


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 entities per category by document count."""
    blocks = read_repartitioned(spark, data_dir, "text_blocks")
    return mentions.top_entities(
        mentions.document_mentions(blocks, default_tagger(spark, data_dir))
    )


def incremental_ner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the entity job on a copy of the block index and return the published mentions."""
    job = EntityJob(Warehouse.scratch(spark), default_tagger(spark, data_dir))
    job.index.add(read_table(spark, data_dir, "text_blocks"))
    job.run()
    return job.mentions.read().drop("page_no")


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entities and their offsets from each article's title and text."""
    key_cols = ["article_id", "field_name"]
    fields = read_repartitioned(spark, data_dir, "articles").unpivot(
        "article_id", ["title", "text"], "field_name", "text"
    )
    return (
        default_tagger(spark, data_dir)
        .spans(fields, key_cols)
        .select(*key_cols, "start_pos", "end_pos", "entity", "category")
    )


def locate_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bounding box per line for each mention on the scanned pages, for highlighting or redaction."""
    return mentions.locate_mentions(
        read_table(spark, data_dir, "ocr_words"), default_tagger(spark, data_dir)
    )


def sql_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call entity extraction from SQL and return each block's entities as a JSON array."""
    default_tagger(spark, data_dir).register(spark, "extract_entities")
    return spark.sql(
        """
        SELECT block_id, size(found) AS n_entities, to_json(found) AS entities
        FROM (SELECT block_id, extract_entities(text) AS found FROM {blocks})
        """,
        blocks=read_repartitioned(spark, data_dir, "text_blocks"),
    )


def apply_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a per-language model to each document, using the capitalised-words baseline for every language."""
    model_name = coalesce("lang", lit(models.DEFAULT_MODEL)).alias("model_name")
    texts = read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", model_name, "text"
    )
    return models.apply_model(
        texts, models.load_capitalised_words, "array<string>", col("model_name")
    ).select(
        "doc_id",
        "model_name",
        zeroifnull(array_size("result")).alias("n_entities"),
        try_element_at("result", lit(1)).alias("first_entity"),
        try_element_at("result", lit(-1)).alias("last_entity"),
    )


def gazetteer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the edges extracted from processed blocks by the first and current gazetteer editions."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    blocks = read_repartitioned(spark, data_dir, "text_blocks").filter("processed")
    return mentions.edge_changes(
        blocks,
        gazetteer_tagger(gazetteer.filter("edition = 1")),
        gazetteer_tagger(gazetteer),
    )


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news article sentiment by entity."""
    articles = read_table(spark, data_dir, "articles")
    return news.entity_sentiment(
        articles, default_tagger(spark, data_dir), default_scorer(spark, data_dir)
    )


def link_news_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each article's entities in the graph as of the article's scrape time."""
    articles = read_repartitioned(spark, data_dir, "articles")
    edges = read_table(spark, data_dir, "graph_edges")
    return news.link_news_entities(articles, default_tagger(spark, data_dir), edges)


def evaluate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gazetteer tagger's per-category precision and recall against hand-labelled spans."""
    return evaluate_tagger(
        read_repartitioned(spark, data_dir, "annotations"),
        default_tagger(spark, data_dir),
    )
