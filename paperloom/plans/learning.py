"""Queries that train, save and reload a model, then run inference on unseen rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from paperloom.learning.block_classifier import classify_blocks, train_classifier
from paperloom.learning.entity_tagger import LearnedTagger, train_tagger
from paperloom.learning.link_suggestions import get_latest_edges, suggest_links
from paperloom.learning.sentiment_model import (
    LearnedScorer,
    held_out_errors,
    train_scorer,
)
from paperloom.learning.topic_model import (
    assign_topics,
    describe_topics,
    train_topics,
    filter_articles_with_terms,
)
from paperloom.operators.graph.numbering import number_graph
from paperloom.operators.mentions import enrich
from paperloom.operators.news import get_latest_per_link
from paperloom.plans.defaults import read_repartitioned
from paperloom.schemas import EDGE_KEY
from paperloom.sources.inputs import read_table
from paperloom.sources.warehouse import Warehouse
from paperloom.storage import materialize

log = logging.getLogger(__name__)


def train_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an entity tagger on the training fold and return its predicted spans for the test fold."""
    train, test = _read_train_test_folds(spark, data_dir)
    model_path = Warehouse.scratch(spark).path("models/tagger")
    train_tagger(train, model_path)
    return LearnedTagger(spark, model_path).spans(
        test.select("sample_id", "text"), ["sample_id"]
    )


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on the training fold and score the test fold. Held-out errors are stored and logged."""
    train, test = _read_train_test_folds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    model_path = warehouse.path("models/scorer")
    train_scorer(train, model_path)
    predictions = materialize(
        LearnedScorer(model_path)
        .score(test.select("sample_id", "text"), ["sample_id"])
        .drop("text")
    )
    errors = held_out_errors(predictions, test, train)
    for measure, error, baseline_error in (
        warehouse.table("scorer_errors", errors.schema).replace(errors).collect()
    ):
        log.info(
            "%s: held-out error %.4f, against %.4f for the training mean",
            measure,
            error,
            baseline_error,
        )
    return predictions


def train_block_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a block classifier and predict types for unlabelled blocks and a 3/16 holdout of labelled blocks."""
    blocks = read_repartitioned(spark, data_dir, "text_blocks")
    is_held_out = col("block_id").rlike("^[012]") | isnull("block_type")
    model_path = Warehouse.scratch(spark).path("models/block_types")
    train_classifier(blocks.filter(~is_held_out), model_path)
    return classify_blocks(blocks.filter(is_held_out), model_path).select(
        "block_id", "block_type", "predicted_type", "confidence"
    )


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to the latest article per link, and store each topic's top 10 terms alongside the model."""
    articles = get_latest_per_link(
        filter_articles_with_terms(read_table(spark, data_dir, "articles"))
    )
    warehouse = Warehouse.scratch(spark)
    model_path = warehouse.path("models/topics")
    train_topics(articles, model_path)
    assignments = materialize(
        assign_topics(articles.select("link", "article_id", "text"), model_path)
    )
    warehouse.table("topic_terms", "topic_no int, rank_no int, term string").replace(
        describe_topics(assignments)
    )
    return assignments.drop("text")


def suggest_entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest 10 entities for each document with enough edges, holding out its latest edge from training."""
    edges = read_table(spark, data_dir, "graph_edges")
    held_out_edges = materialize(get_latest_edges(edges))
    return suggest_links(
        number_graph(edges.join(held_out_edges, EDGE_KEY, "left_anti")), held_out_edges
    )


def sql_caller_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict entities and sentiment for every labelled sample by calling both trained models from SQL."""
    tagger, scorer = _train_models(spark, data_dir)
    tagger.register(spark, "learned_entities")
    scorer.register(spark, "learned_sentiment")
    return spark.sql(
        """
        SELECT sample_id, size(found) AS n_entities, to_json(found) AS entities, tone.polarity, tone.subjectivity
        FROM (SELECT sample_id, learned_entities(text) AS found, learned_sentiment(text) AS tone FROM {samples})
        """,
        samples=read_repartitioned(spark, data_dir, "annotations"),
    )


def learned_model_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every block and article with entities and sentiment from models trained on the labelled samples."""

    def read_texts(table_name: str, id_column: str) -> DataFrame:
        return read_repartitioned(spark, data_dir, table_name).select(
            lit(table_name).alias("index_name"), col(id_column).alias("id"), "text"
        )

    all_texts = read_texts("text_blocks", "block_id").union(
        read_texts("articles", "article_id")
    )
    return enrich(all_texts, ["index_name", "id"], *_train_models(spark, data_dir))


def _train_models(
    spark: SparkSession, data_dir: str
) -> tuple[LearnedTagger, LearnedScorer]:
    train, _ = _read_train_test_folds(spark, data_dir)
    models_dir = Warehouse.scratch(spark).path("models")
    train_tagger(train, f"{models_dir}/tagger")
    train_scorer(train, f"{models_dir}/scorer")
    return LearnedTagger(spark, f"{models_dir}/tagger"), LearnedScorer(
        f"{models_dir}/scorer"
    )


def _read_train_test_folds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    samples = read_repartitioned(spark, data_dir, "annotations")
    return samples.filter("fold = 'train'"), samples.filter("fold = 'test'")
