"""Summary statistics for graph nodes. Duplicate edges are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    struct,
    when,
)

from paperloom.operators.groups import with_group_stats
from paperloom.schemas import EDGE_KEY, ENTITY_KEY


def entity_profiles(edges: DataFrame) -> DataFrame:
    """Return each entity's document count, first and last seen times, and category statistics for its name."""
    # After aggregation a name has at most one row per category, so window partitions are small.
    name_window = Window.partitionBy("entity")
    return (
        edges.groupBy(*ENTITY_KEY)
        .agg(
            count_distinct("doc_id").alias("n_documents"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .select(
            "*",
            count("*").over(name_window).cast("int").alias("n_categories"),
            F.min(struct(-col("n_documents"), "category"))
            .over(name_window)
            .category.alias("main_category"),
            (col("n_documents") / F.sum("n_documents").over(name_window)).alias(
                "name_share"
            ),
        )
    )


def document_profiles(edges: DataFrame) -> DataFrame:
    """Return each document's entity counts and the rarest entity it shares with another document."""
    links = with_group_stats(
        edges.select(*EDGE_KEY).distinct(),
        ENTITY_KEY,
        {"reach": count("*")},
        ["doc_id"],
    )
    rarest_shared = F.min(when(col("reach") > 1, struct("reach", *ENTITY_KEY)))
    return links.groupBy("doc_id").agg(
        count("*").alias("n_entities"),
        size(collect_set("category")).alias("n_categories"),
        count_if(col("reach") == 1).alias("n_private"),
        rarest_shared.entity.alias("key_entity"),
        rarest_shared.category.alias("key_category"),
        rarest_shared.reach.alias("key_reach"),
    )
