"""Multi-source shortest paths.

In each iteration, tasks relax their chunk of links until it converges, and each node keeps its best candidate
distance. Links behind the frontier are then pruned. Once the dense core is settled, the remaining graph splits
into chains. Every few iterations the links are repartitioned by component, so that one task can traverse a whole
chain in a single iteration.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from paperloom.operators.graph.components import connected_components
from paperloom.operators.graph.numbering import (
    LINKS_PER_CHUNK,
    NumberedGraph,
    map_link_chunks,
)
from paperloom.operators.groups import find_hot_keys, salted_join, with_group_stats
from paperloom.schemas import ENTITY_KEY
from paperloom.storage import MaterializationScope, materialize

# Sentinel larger than any real distance, but small enough to pack into 63 bits with a source's rank within a chunk.
_UNREACHED = 2**36
_PASSES_PER_REPARTITION = 4


def nearest_sources(
    links: DataFrame, sources: DataFrame, chunk_size: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` (the smallest on ties) and ``distance`` in links.

    ``links`` has two bigint columns, and ``sources`` has one bigint ``source`` for each starting ``node``.
    """
    unreached = struct(
        lit(_UNREACHED).alias("distance"), lit(0).cast("bigint").alias("source")
    )
    active_links = links.toDF("a", "b").withColumns(
        {"a_label": unreached, "b_label": unreached}
    )
    hot_keys = find_hot_keys(
        active_links.selectExpr("explode(array(a, b)) AS node").groupBy("node").count(),
        ["node"],
    )
    updates = [
        _min_label_per_node(sources.withColumn("distance", lit(0).cast("bigint")))
    ]
    frontier = 0
    scope = MaterializationScope(links.sparkSession)
    while frontier is not None:
        for endpoint in "ab":
            joined = salted_join(
                active_links,
                updates[-1].toDF(endpoint, "offer"),
                [endpoint],
                hot_keys,
                ["a", "b"],
                "left",
            )
            active_links = joined.withColumn(
                f"{endpoint}_label", coalesce("offer", f"{endpoint}_label")
            ).drop("offer")
        active_links = scope.materialize(
            active_links.where(
                least("a_label.distance", "b_label.distance") >= frontier
            )
        )
        if len(updates) % _PASSES_PER_REPARTITION == 0:
            active_links = _partition_by_component(
                active_links, hot_keys, chunk_size, scope
            )
        scope.release(keep_newest=1)
        labelled_links = active_links.select("a", "b", "a_label.*", "b_label.*").toDF(
            "a", "b", "a_distance", "a_source", "b_distance", "b_source"
        )
        candidates = map_link_chunks(
            labelled_links, _relax, ["node", "distance", "source"], chunk_size
        )
        updates.append(materialize(_min_label_per_node(candidates)))
        frontier = updates[-1].agg(F.min("label.distance")).first()[0]
    scope.release()
    all_updates = reduce(DataFrame.unionByName, updates).select("node", "label.*")
    return _min_label_per_node(all_updates).select("node", "label.*")


def entity_hops(graph: NumberedGraph, watch_list: DataFrame) -> DataFrame:
    """Return each entity's distance, in documents, to the nearest ``watch_list`` entry (``lookup_id``, ``wanted``)."""
    watched_entities = graph.entities.join(watch_list, col("entity") == col("wanted"))
    sources = watched_entities.select(
        col("entity_node").alias("node"), col("lookup_id").alias("source")
    )
    distances = nearest_sources(graph.links.select("doc_node", "entity_node"), sources)
    return graph.entities.join(
        distances, col("entity_node") == col("node"), "left"
    ).select(
        *ENTITY_KEY,
        (col("distance") / 2).cast("int").alias("hops"),
        col("source").alias("lookup_id"),
    )


def _partition_by_component(
    links: DataFrame, hot_keys: list[int], chunk_size: int, scope: MaterializationScope
) -> DataFrame:
    """Co-locate the links of each connected component. Components larger than a chunk are split across tasks."""
    components = connected_components(links.select("a", "b")).toDF("a", "part")
    component_links = scope.materialize(
        salted_join(links, components, ["a"], hot_keys, ["b"])
    )
    with_stats = with_group_stats(
        component_links,
        ["part"],
        {"n_chunks": ceil(count("*") / chunk_size)},
        ["a", "b"],
    )
    partitioned = with_stats.repartition(
        "part", pmod(xxhash64("a", "b"), "n_chunks")
    ).sortWithinPartitions("part")
    return scope.materialize(partitioned.select(links.columns))


def _min_label_per_node(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(
        F.min(struct("distance", "source")).alias("label")
    )


def _relax(
    a: np.ndarray,
    b: np.ndarray,
    a_distance: np.ndarray,
    a_source: np.ndarray,
    b_distance: np.ndarray,
    b_source: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Relax the links until convergence and return the improved nodes with their new distance and source."""
    endpoints, nodes = pd.factorize(np.concatenate([a, b]))
    sources, source_rank = np.unique(
        np.concatenate([a_source, b_source]), return_inverse=True
    )
    initial_labels = np.empty(len(nodes), np.int64)
    initial_labels[endpoints] = (
        np.concatenate([a_distance, b_distance]) * len(sources) + source_rank
    )

    neighbours = np.roll(endpoints, len(a))[np.argsort(endpoints)]
    degree = np.bincount(endpoints)
    neighbour_offsets = np.cumsum(degree) - degree

    labels = initial_labels.copy()
    active = np.flatnonzero(labels < _UNREACHED * len(sources))
    while active.size:
        counts = degree[active]
        shifts = np.repeat(
            neighbour_offsets[active] - (np.cumsum(counts) - counts), counts
        )
        targets = neighbours[shifts + np.arange(len(shifts))]
        candidate_labels = np.repeat(labels[active] + len(sources), counts)
        active = np.unique(targets[candidate_labels < labels[targets]])
        np.minimum.at(labels, targets, candidate_labels)
    improved = labels < initial_labels
    return (
        nodes[improved],
        labels[improved] // len(sources),
        sources[labels[improved] % len(sources)],
    )
