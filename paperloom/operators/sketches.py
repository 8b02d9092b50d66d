"""Approximate aggregations using bounded-size sketches, where an exact result would require a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    json_tuple,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    trunc,
    xxhash64,
)

from paperloom.operators.layout import block_type, confident_detections
from paperloom.schemas import ENTITY_KEY
from paperloom.storage import materialize

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
_LOG_REGISTERS = 14
# A frequent-items sketch that tracks n items has a maximum error of about 2.7 / n of the total count.
_TRACKED_PER_ERROR = 10
_MERGE_GROUPS = 256
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def daily_reach(mention_records: DataFrame) -> DataFrame:
    """Return the mention count and HyperLogLog sketches of entities and documents per category and day."""
    # Hash the values first, because sketches ignore empty strings.
    return mention_records.groupBy(
        "category", col("sent_at").cast("date").alias("day")
    ).agg(
        count("*").alias("n_mentions"),
        hll_sketch_agg(xxhash64("entity"), _LOG_REGISTERS).alias("entities"),
        hll_sketch_agg(xxhash64("doc_id"), _LOG_REGISTERS).alias("documents"),
    )


def weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly estimates, plus all-time estimates with a null ``week_start``."""
    return (
        daily_sketches.withColumn("week_start", trunc("day", "week"))
        .groupingSets(
            [["category", "week_start"], ["category"]], "category", "week_start"
        )
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            hll_sketch_estimate(hll_union_agg("entities")).alias("approx_entities"),
            hll_sketch_estimate(hll_union_agg("documents")).alias("approx_documents"),
        )
    )


def heavy_entities(
    mentions: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find heavy hitters: all entities with at least ``min_share`` of mentions, none below ``min_share - max_error``.

    Each task keeps a frequent-items sketch whose size depends only on ``max_error``. The sketches are merged in
    groups, so no single task has to merge all of them, and the per-group counts are then summed.
    """
    n_tracked = lit(int(_TRACKED_PER_ERROR / max_error))
    frequent_items = call_function(
        "approx_top_k", to_json(struct(*ENTITY_KEY)), n_tracked, n_tracked
    )
    partial_counts = materialize(
        mentions.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(frequent_items.alias("frequent"), count("*").alias("n"))
    )
    return (
        partial_counts.select(inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("approx_mentions"))
        .select(json_tuple("item", *ENTITY_KEY).alias(*ENTITY_KEY), "approx_mentions")
        .withColumn("n_total", partial_counts.agg(F.sum("n")).scalar())
        .filter(col("approx_mentions") >= (min_share - max_error / 2) * col("n_total"))
    )


def score_quantiles(
    detections: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return approximate detection score percentiles per block type, with no score threshold applied."""
    scores = percentile_approx(
        "score", [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    return (
        confident_detections(detections, threshold=float("-inf"))
        .groupBy(coalesce(block_type(), lit("Unknown")).alias("block_type"))
        .agg(
            count("*").alias("n_scores"),
            map_from_arrays(lit(list(percentiles)), scores).alias("scores"),
        )
        .select(
            "block_type", "n_scores", explode("scores").alias("pct", "approx_score")
        )
        .select("block_type", "pct", "n_scores", "approx_score")
    )
