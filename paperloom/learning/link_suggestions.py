"""Link prediction: suggest entities that are likely relevant to a document but not yet linked to it.

Each document is assigned a few topics, each identified by one of its most informative entities. The model is the
fraction of each topic's documents linked to each entity. An entity's score for a document is its highest fraction
across the document's topics plus a small global popularity term, so every entity has a score. The cost scales
with the number of links, since documents are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    lit,
    max_by,
    sequence,
    struct,
)

from paperloom.operators.graph.numbering import NumberedGraph
from paperloom.operators.groups import top_per_group, with_group_stats, with_position
from paperloom.schemas import EDGE_KEY, ENTITY_KEY
from paperloom.storage import materialize

_TOPICS_PER_DOCUMENT = 4
_TOPIC_DEGREE = 8
# Pseudocount added to each topic's document count to smooth its entity frequencies.
_PRIOR_DOCUMENTS = 3
_POPULARITY_WEIGHT = 0.3
# Fallback topic assigned to every document. It scores entities by popularity alone.
_GLOBAL_TOPIC = -1


def suggest_links(graph: NumberedGraph, documents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unlinked entities for each ``doc_id`` in ``documents``.

    Each must rank in the top ``k + doc_degree`` for one of the document's topics, so truncating each
    topic's ranking at that depth still gives the exact result.
    """
    anchors = graph.anchors(_TOPICS_PER_DOCUMENT, _TOPIC_DEGREE)
    doc_topics = materialize(
        anchors.select("doc_node", col("entity_node").alias("theme"))
    )
    rankings = with_position(
        _topic_scores(graph, doc_topics), ["theme"], ["cost", "entity_node"], "place"
    )

    target_docs = graph.documents.join(documents, "doc_id", "left_semi")
    memberships = target_docs.join(doc_topics, "doc_node").unionByName(
        target_docs.withColumn("theme", lit(_GLOBAL_TOPIC))
    )
    rank_limit = col("doc_degree") + k
    candidates = (
        memberships.withColumn(
            "tier", explode(sequence(lit(1), _rank_bucket(rank_limit)))
        )
        .join(
            rankings.withColumn("tier", _rank_bucket(col("place"))), ["theme", "tier"]
        )
        .filter(col("place") < rank_limit)
        .join(graph.links, ["doc_node", "entity_node"], "left_anti")
        .groupBy("doc_node", "entity_node", "doc_id")
        .agg((-F.min("cost")).alias("score"))
    )
    top_candidates = top_per_group(
        candidates, ["doc_node"], [desc("score"), "entity_node"], k
    )
    return top_candidates.join(graph.entities, "entity_node").select(
        "doc_id", "rank_no", *ENTITY_KEY, "score"
    )


def get_latest_edges(edges: DataFrame, min_entities: int = 5) -> DataFrame:
    """Return the latest edge of each document with at least ``min_entities`` entities, for use as a holdout set."""
    return (
        edges.groupBy(*EDGE_KEY)
        .agg(F.max("edge_id").alias("edge_id"))
        .groupBy("doc_id")
        .agg(
            max_by(struct(*ENTITY_KEY), "edge_id").alias("newest"),
            count("*").alias("n_entities"),
        )
        .filter(col("n_entities") >= min_entities)
        .select("newest.*", "doc_id")
    )


def _rank_bucket(rank: Column) -> Column:
    """Assign ranks to buckets that double in size, so a top-N lookup is an equi-join for any N."""
    return length(F.bin(rank))


def _topic_scores(graph: NumberedGraph, doc_topics: DataFrame) -> DataFrame:
    """Return each topic's entities with their negated score as ``cost``, so the highest scores sort first."""
    popularity = (
        _POPULARITY_WEIGHT * col("entity_degree") / max(graph.documents.count(), 1)
    )
    smoothed_frequency = col("count") / (col("n_members") + _PRIOR_DOCUMENTS)
    topic_scores = (
        with_group_stats(doc_topics, ["theme"], {"n_members": count("*")}, ["doc_node"])
        .join(graph.links, "doc_node")
        .groupBy("theme", "n_members", "entity_node", "entity_degree")
        .count()
        .select(
            "theme", "entity_node", (-smoothed_frequency - popularity).alias("cost")
        )
    )
    return topic_scores.union(
        graph.entities.select(lit(_GLOBAL_TOPIC), "entity_node", -popularity)
    )
