"""Integrity and reconciliation checks for the indexes, topics and graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    some,
    when,
    zeroifnull,
)

from paperloom.operators.groups import count_by_value
from paperloom.operators.messages import (
    NEW_DOCUMENT,
    PROCESSED_DOCUMENT,
    SENTIMENT_REQUEST,
    SENTIMENT_RESULT,
    decode,
)
from paperloom.operators.uploads import upload_rejection_reason
from paperloom.schemas import EDGE_KEY, ENTITY_KEY


def find_key_violations(df: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """Return duplicate values of ``key`` with their ``n_rows`` and ``first_id``. Keys containing nulls are ignored."""
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(count("*").alias("n_rows"), F.min(id_col).alias("first_id"))
        .filter("n_rows > 1")
    )


def index_counts(blocks: DataFrame) -> DataFrame:
    """Summarize block index growth and the entity job's backlog by load date."""
    is_pending = ~col("processed")
    daily_counts = blocks.groupBy(col("indexed_at").cast("date").alias("load_day")).agg(
        count("*").alias("n_blocks"),
        count_distinct("doc_id").alias("n_documents"),
        count_if("processed").alias("n_processed"),
        count_if(is_pending).alias("n_pending"),
        count_if(isnull("processed")).alias("n_unflagged"),
        zeroifnull(F.sum(when(is_pending, length("text")))).alias("pending_chars"),
    )
    # This unpartitioned window runs in a single task, but has only one row per day regardless of index size.
    return daily_counts.withColumn(
        "index_count",
        F.sum("n_blocks").over(Window.orderBy(asc_nulls_last("load_day"))),
    )


def upload_progress(
    uploads: DataFrame, records: DataFrame, blocks: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the furthest pipeline ``stage`` each upload has reached, with its block and entity counts."""
    messages = decode(records, NEW_DOCUMENT, PROCESSED_DOCUMENT).groupBy("doc_id")
    stage_stats = (
        messages.agg(
            some(col("topic") == PROCESSED_DOCUMENT.topic).alias("is_laid_out")
        ),
        blocks.groupBy("doc_id").agg(
            count("*").alias("n_blocks"),
            count_if(~col("processed")).alias("n_pending"),
            count_if("processed").alias("n_processed"),
        ),
        edges.groupBy("doc_id").agg(count_distinct(*ENTITY_KEY).alias("n_entities")),
    )
    stage = (
        when(isnotnull("error"), "refused")
        .when(isnotnull("n_entities"), "in_graph")
        .when(col("n_processed") == col("n_blocks"), "tagged")
        .when(isnotnull("n_blocks") | col("is_laid_out"), "laid_out")
        .when(isnotnull("is_laid_out"), "announced")
        .otherwise("stored")
    )
    progress = uploads.select("doc_id", upload_rejection_reason().alias("error"))
    for stats in stage_stats:
        progress = progress.join(stats, "doc_id", "left")
    return progress.select(
        "doc_id", stage.alias("stage"), "n_blocks", "n_pending", "n_entities"
    ).fillna(0)


def sentiment_deliveries(articles: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each id in the news index or sentiment topics as 'scored', 'waiting', 'lost' or 'not_indexed'."""
    is_request = col("topic") == SENTIMENT_REQUEST.topic
    is_result = col("topic") == SENTIMENT_RESULT.topic
    article_id = when(is_request, col("id")).when(isnull("reason"), col("key_text"))
    messages = decode(records, SENTIMENT_REQUEST, SENTIMENT_RESULT).select(
        article_id.alias("id"), "topic"
    )
    status = (
        when(~some(isnull("topic")), "not_indexed")
        .when(some(is_result), "scored")
        .when(some(is_request), "waiting")
        .otherwise("lost")
    )
    return (
        messages.filter(isnotnull("id"))
        .unionByName(
            articles.select(col("article_id").alias("id")), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            count_if(is_request).alias("n_requests"),
            count_if(is_result).alias("n_results"),
            status.alias("status"),
        )
    )


def reconcile_graph(mention_records: DataFrame, edges: DataFrame) -> DataFrame:
    """Reconcile the edges published to the mention topic with the stored edges, per document.

    A published edge missing from the graph is 'lost' if any edge has been stored since it was sent, else 'pending'.
    """
    is_sent = isnotnull("sent_at")
    is_stored = isnotnull("created_at")
    is_overdue = coalesce(
        col("sent_at") <= edges.agg(F.max("created_at")).scalar(), lit(False)
    )
    state = (
        when(is_sent & is_stored, "both")
        .when(is_stored, "only_stored")
        .when(is_overdue, "lost")
        .otherwise("pending")
    )
    return (
        mention_records.select(*EDGE_KEY, "sent_at")
        .unionByName(edges.select(*EDGE_KEY, "created_at"), allowMissingColumns=True)
        .groupBy(*EDGE_KEY)
        .agg(F.min("sent_at").alias("sent_at"), F.min("created_at").alias("created_at"))
        .select("doc_id", state.alias("state"))
        .groupBy("doc_id")
        .agg(*count_by_value("state", "both", "only_stored", "lost", "pending"))
    )
