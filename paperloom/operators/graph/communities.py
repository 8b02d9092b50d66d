"""Community detection by bipartite modularity optimization (Barber, Physical Review E, 2007).

Each document starts in the community of its most informative entity. Entities and documents are then updated
alternately: with one side fixed, each node on the other picks its best community independently, so an update is
one join and aggregation. Labels propagate only along links, so no community spans two connected components.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from paperloom.operators.graph.numbering import NumberedGraph
from paperloom.operators.groups import (
    first_per_group,
    find_hot_keys,
    salted_join,
    with_group_stats,
)
from paperloom.storage import MaterializationScope


def find_communities(
    graph: NumberedGraph, min_gain: float = 1e-3, seed_degree: int = 30
) -> DataFrame:
    """Assign each node a ``community``, iterating until modularity improves by less than ``min_gain``.

    Modularity never decreases, so termination is guaranteed. Seeds are entities with a degree near ``seed_degree``.
    """
    if min_gain <= 0:
        raise ValueError("the gain that is worth another pass must be positive")
    n_links = graph.links.count()
    reassign = partial(
        _assign_best_communities,
        graph.links,
        n_links,
        find_hot_keys(graph.nodes, ["node"], "degree"),
    )
    documents = graph.anchors(1, seed_degree).select(
        "doc_node", "doc_degree", col("entity_node").alias("community")
    )
    scope = MaterializationScope(graph.links.sparkSession)
    prev_modularity = -math.inf
    modularity = -1.0
    while modularity - prev_modularity >= min_gain:
        entities = scope.materialize(reassign(documents, fixed="doc", moving="entity"))
        documents = scope.materialize(reassign(entities, fixed="entity", moving="doc"))
        scope.release(keep_newest=2)
        prev_modularity = modularity
        modularity = (documents.agg(F.sum("gain")).first()[0] or 0) / max(n_links, 1)
    # Node IDs depend on the partitioning, so derive a stable community ID from the seed's name and category.
    community_ids = graph.entities.selectExpr(
        "entity_node AS seed", "xxhash64(entity, category) AS community"
    )
    members = documents.union(entities).toDF("node", "degree", "seed", "gain")
    members = salted_join(
        members,
        community_ids,
        ["seed"],
        find_hot_keys(members.groupBy("seed").count(), ["seed"]),
        ["node"],
    )
    return graph.nodes.join(members, "node").select(
        "node_kind", "node_name", "category", "community"
    )


def _assign_best_communities(
    links: DataFrame,
    n_links: int,
    hubs: list[int],
    placed: DataFrame,
    fixed: str,
    moving: str,
) -> DataFrame:
    """Assign each node on the ``moving`` side to the community with the highest modularity gain."""
    with_volume = with_group_stats(
        placed, ["community"], {"volume": F.sum(f"{fixed}_degree")}, [f"{fixed}_node"]
    )
    moving_cols = [f"{moving}_node", f"{moving}_degree"]
    neighbours = salted_join(links, with_volume, [f"{fixed}_node"], hubs, moving_cols)
    link_counts = neighbours.groupBy(*moving_cols, "community", "volume").count()
    gain = col("count") - col("volume") / n_links * col(f"{moving}_degree")
    assignments = first_per_group(
        link_counts.withColumn("gain", gain), moving_cols, [desc("gain"), "community"]
    )
    return assignments.select(*moving_cols, "community", "gain")
