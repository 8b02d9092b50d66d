"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a leader, the node with the lowest random priority known to be connected to it,
and contracts the graph to those leaders. The graph shrinks by a constant factor per iteration, regardless of its
diameter. Tasks compute the full local components of their chunk of links, not just direct neighbours.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    min_by,
    size,
    when,
)

from paperloom.operators.graph.numbering import (
    LINKS_PER_CHUNK,
    NumberedGraph,
    map_link_chunks,
)
from paperloom.operators.groups import find_hot_keys, salted_join, with_group_stats
from paperloom.storage import materialize


def connected_components(
    links: DataFrame, chunk_size: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to the representative node of its ``component``. ``links`` has two bigint columns."""
    levels: list[DataFrame] = []
    while True:
        contract_chunk = partial(_contract_local_components, seed=len(levels))
        local_roots = map_link_chunks(
            links, contract_chunk, ["node", "root", "priority"], chunk_size
        )
        leader = min_by("root", "priority").alias("leader")
        # A node has at most one root per chunk. Nodes with a single root need no further iteration.
        level = materialize(
            local_roots.groupBy("node").agg(leader, collect_set("root").alias("roots"))
        )
        levels.append(level.select("node", "leader"))
        if level.where(size("roots") > 1).isEmpty():
            break
        links = (
            level.select("leader", explode("roots").alias("root"))
            .distinct()
            .join(levels[-1].toDF("root", "other"), "root")
            .where("leader != other")
            .select(
                least("leader", "other").alias("low"),
                greatest("leader", "other").alias("high"),
            )
            .distinct()
            # Sort for deterministic chunks, so a retried task's roots are consistent with output already consumed.
            .sortWithinPartitions("low", "high")
        )

    components = levels.pop().toDF("node", "component")
    for level in reversed(levels):
        hot_keys = find_hot_keys(level.groupBy("leader").count(), ["leader"])
        joined = salted_join(
            level,
            components.withColumnRenamed("node", "leader"),
            ["leader"],
            hot_keys,
            ["node"],
            "left",
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def document_components(graph: NumberedGraph) -> DataFrame:
    """Return each document's component, identified by its smallest ``doc_id``, with document and entity counts."""
    members = graph.nodes.join(
        connected_components(graph.links.select("doc_node", "entity_node")), "node"
    )
    doc_id = when(col("node_kind") == "document", col("node_name"))
    stats = {
        "component_id": F.min("doc_id"),
        "n_documents": count("doc_id"),
        "n_entities": count_if(isnull("doc_id")),
    }
    with_stats = with_group_stats(
        members.withColumn("doc_id", doc_id), ["component"], stats, ["node"]
    )
    return with_stats.where(isnotnull("doc_id")).select("doc_id", *stats)


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return updated union-find roots (each component's smallest node) after linking ``left`` to ``right``."""
    roots, left, right = roots.copy(), roots[left], roots[right]
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _contract_local_components(
    left: np.ndarray, right: np.ndarray, seed: int
) -> tuple[np.ndarray, ...]:
    """Return each node in the chunk, the lowest-priority node of its local component, and that priority."""
    endpoints, nodes = pd.factorize(np.concatenate([left, right]))
    priority = pd.util.hash_array(nodes + seed).view(np.int64)
    priority_order = np.argsort(priority)
    left, right = np.split(np.argsort(priority_order)[endpoints], 2)
    roots = merge_roots(np.arange(len(nodes)), left, right)
    return (
        nodes[priority_order],
        nodes[priority_order[roots]],
        priority[priority_order[roots]],
    )
