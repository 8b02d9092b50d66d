"""Exact set similarity joins on node neighbourhoods, using prefix filtering (Bayardo, Ma and Srikant, WWW 2007).

Two sets that share t items still have one in common after each excludes its t - 1 most frequent items (its
suffix), so candidate pairs are generated from the remaining items (the prefixes). Hub nodes, which would cause a
near-Cartesian join, fall in the suffixes. They are looked up only for candidate pairs, so they are still counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    xxhash64,
)

from paperloom.operators.graph.numbering import NumberedGraph
from paperloom.operators.groups import with_group_stats, with_position
from paperloom.schemas import ENTITY_KEY
from paperloom.storage import materialize

SETS_PER_TILE = 1_000
# Prevents floating-point error from rounding an integer-valued bound up to the next integer.
_TOLERANCE = 1e-9


def entity_cooccurrence(graph: NumberedGraph, min_shared: int = 3) -> DataFrame:
    """Return entity pairs that co-occur in at least ``min_shared`` documents, with their ``lift``."""
    members = graph.links.select(
        "entity_node", "entity_degree", "doc_node", "doc_degree"
    )
    pairs = find_overlapping_sets(
        members.toDF("set", "size", "item", "frequency"), min_shared
    )
    entity_names = graph.entities.select("entity_node", *ENTITY_KEY)
    lift = (
        col("n_shared")
        * float(graph.documents.count())
        / (col("size_a").cast("double") * col("size_b"))
    )
    return (
        pairs.join(entity_names.toDF("set_a", "entity_a", "category_a"), "set_a")
        .join(entity_names.toDF("set_b", "entity_b", "category_b"), "set_b")
        .select(
            "entity_a",
            "category_a",
            "entity_b",
            "category_b",
            "n_shared",
            lift.alias("lift"),
        )
    )


def related_documents(
    graph: NumberedGraph, min_shared: int = 4, min_similarity: float = 0.5
) -> DataFrame:
    """Return document pairs with at least ``min_shared`` common entities and ``min_similarity`` Jaccard similarity."""
    members = graph.links.select(
        "doc_node", "doc_degree", "entity_node", "entity_degree"
    )
    pairs = find_overlapping_sets(
        members.toDF("set", "size", "item", "frequency"), min_shared, min_similarity
    )
    doc_ids = graph.documents.select("doc_node", "doc_id")
    return (
        pairs.join(doc_ids.toDF("set_a", "doc_a"), "set_a")
        .join(doc_ids.toDF("set_b", "doc_b"), "set_b")
        .select("doc_a", "doc_b", "n_shared", "similarity")
    )


def find_overlapping_sets(
    members: DataFrame,
    min_shared: int,
    min_similarity: float = 0.0,
    tile_size: int = SETS_PER_TILE,
) -> DataFrame:
    """Return pairs ``set_a < set_b`` that meet both thresholds, with sizes, ``n_shared`` and Jaccard ``similarity``.

    ``members`` has one row per ``set`` and ``item``, with the set's ``size`` and the item's ``frequency``.
    """
    eligible = members.filter((col("size") >= min_shared) & (col("frequency") > 1))
    with_rarity = eligible.withColumn("rarity", -col("frequency"))
    suffix_length = (
        greatest(lit(min_shared), ceil(col("size") * min_similarity - _TOLERANCE)) - 1
    )
    ranked = materialize(
        with_position(with_rarity, ["set"], ["rarity", "item"], "n_commoner")
        .drop("frequency", "rarity")
        .withColumn("aside", col("n_commoner") < suffix_length)
    )

    def jaccard_similarity(n_shared: Column) -> Column:
        return n_shared / (col("size_a") + col("size_b") - n_shared)

    pair_cols = ["set_a", "set_b", "size_a", "size_b"]
    # Positional filter: after their rarest shared item, two sets can share at most the smaller remaining item count.
    max_overlap = F.max(least("n_commoner_a", "n_commoner_b")) + 1
    candidates = materialize(
        _join_on_prefixes(ranked.filter(~col("aside")), tile_size)
        .filter(jaccard_similarity(least("size_a", "size_b")) >= min_similarity)
        .groupBy(*pair_cols)
        .agg(count("*").alias("n_met"), max_overlap.alias("most_possible"))
        .filter(jaccard_similarity(col("most_possible")) >= min_similarity)
    )
    return (
        _count_shared(candidates, ranked, pair_cols)
        .withColumn("similarity", jaccard_similarity(col("n_shared")))
        .filter((col("n_shared") >= min_shared) & (col("similarity") >= min_similarity))
    )


def _join_on_prefixes(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Self-join sets on their prefix items. Frequent items are salted into tiles, one per task, to limit skew."""
    tiled = with_group_stats(
        prefixes, ["item"], {"n_tiles": ceil(count("*") / tile_size)}, ["set"]
    )

    def build_join_side(side: str, tile: Column) -> DataFrame:
        aliased_cols = (
            col(column).alias(f"{column}_{side}")
            for column in ("set", "size", "n_commoner")
        )
        return tiled.select("item", tile.alias("tile"), *aliased_cols)

    salted = build_join_side("a", pmod(xxhash64("set"), "n_tiles"))
    replicated = build_join_side("b", explode(sequence(lit(0), col("n_tiles") - 1)))
    return salted.join(replicated, ["item", "tile"]).filter("set_a < set_b")


def _count_shared(
    candidates: DataFrame, ranked: DataFrame, pair_cols: list[str]
) -> DataFrame:
    """Count each pair's shared items: its prefix matches plus suffix items of either set that the other contains."""
    both_directions = stack(lit(2), "set_a", "set_b", "set_b", "set_a").alias(
        "set", "other"
    )
    other_items = ranked.select(
        col("set").alias("other"), "item", col("aside").alias("aside_in_other")
    )
    # An item in both suffixes matches in both directions, so count it only from the set with the smaller ID.
    suffix_matches = (
        candidates.select(*pair_cols, both_directions)
        .join(ranked.filter("aside").select("set", "item"), "set")
        .join(other_items, ["other", "item"])
        .filter(~col("aside_in_other") | (col("set") < col("other")))
    )
    partial_counts = candidates.select(*pair_cols, "n_met").union(
        suffix_matches.select(*pair_cols, lit(1))
    )
    return partial_counts.groupBy(*pair_cols).agg(F.sum("n_met").alias("n_shared"))
