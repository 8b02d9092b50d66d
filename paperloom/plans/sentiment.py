"""Queries that compute and track sentiment scores."""

from pyspark.sql import DataFrame, SparkSession

from paperloom.jobs.news import audit_deliveries
from paperloom.learning.evaluation import evaluate_scorer
from paperloom.operators import documents
from paperloom.operators.messages import SENTIMENT_REQUEST, decode
from paperloom.operators.sentiment import NEUTRAL, clean_segments
from paperloom.plans.defaults import default_scorer, read_repartitioned
from paperloom.sources.inputs import read_table, stream_table
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.sentiment import (
    SegmentSentimentStream,
    SentimentStream,
    SentimentWindows,
    SentimentWriteback,
)


def sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream, publish the results and return the scores for each request."""
    stream = SentimentStream(Warehouse.scratch(spark), default_scorer(spark, data_dir))
    stream.run(stream_table(spark, data_dir, "topic_records"))
    return stream.scores.read().select("record_id", "id", "polarity", "subjectivity")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request into segments and strip URLs, handles, hash signs, retweet markers and colons."""
    requests = decode(read_table(spark, data_dir, "topic_records"), SENTIMENT_REQUEST)
    return clean_segments(requests.select("record_id", "content"), "content")


def segment_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with text cleaning enabled and return the scores for each segment."""
    stream = SegmentSentimentStream(
        Warehouse.scratch(spark), default_scorer(spark, data_dir)
    )
    stream.run(stream_table(spark, data_dir, "topic_records"))
    return stream.scores.read().select(
        "record_id", "segment_no", "id", "n_hits", "polarity", "subjectivity"
    )


def sql_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article's title and body in Spark SQL and flag opposite polarities."""
    default_scorer(spark, data_dir).register(spark, "sentiment")
    return spark.sql(
        """
        SELECT
            article_id,
            headline.polarity AS title_polarity,
            headline.subjectivity AS title_subjectivity,
            story.polarity AS text_polarity,
            story.subjectivity AS text_subjectivity,
            sign(headline.polarity) * sign(story.polarity)
                * least(abs(headline.polarity), abs(story.polarity)) < -{neutral} AS opposed
        FROM (SELECT article_id, sentiment(title) AS headline, sentiment(text) AS story FROM {articles})
        """,
        articles=read_repartitioned(spark, data_dir, "articles"),
        neutral=NEUTRAL,
    )


def document_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment scores and most negative block of each scanned document."""
    return documents.document_sentiment(
        read_repartitioned(spark, data_dir, "text_blocks"),
        default_scorer(spark, data_dir),
    )


def sentiment_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the result stream into a copy of the news index, keeping the latest result per article."""
    stream = SentimentWriteback(Warehouse.scratch(spark))
    stream.index.add(read_table(spark, data_dir, "articles"))
    stream.run(stream_table(spark, data_dir, "topic_records"))
    return stream.index.read().select(
        "article_id", "link", "processed", "polarity", "subjectivity", "scored_at"
    )


def sentiment_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published sentiment results over six-hour windows that slide every two hours."""
    stream = SentimentWindows(Warehouse.scratch(spark))
    stream.run(stream_table(spark, data_dir, "topic_records"))
    return stream.windows()


def sentiment_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the news index with the sentiment topics and republish lost requests."""
    articles = read_table(spark, data_dir, "articles")
    records = read_table(spark, data_dir, "topic_records")
    return audit_deliveries(Warehouse.scratch(spark), articles, records)


def evaluate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon scorer's error metrics against manual annotations, grouped by opinion word count."""
    return evaluate_scorer(
        read_repartitioned(spark, data_dir, "annotations"),
        default_scorer(spark, data_dir),
    )
