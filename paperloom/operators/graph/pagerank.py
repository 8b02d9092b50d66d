"""PageRank of the entities in the undirected graph of entities and documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from paperloom.operators.graph.numbering import NumberedGraph
from paperloom.schemas import ENTITY_KEY
from paperloom.storage import materialize

NEIGHBOURS_PER_PART = 10_000
_CHECKPOINT_INTERVAL = 5


def entity_pagerank(
    graph: NumberedGraph,
    iterations: int = 20,
    damping: float = 0.85,
    part_size: int = NEIGHBOURS_PER_PART,
) -> DataFrame:
    """Compute each entity's PageRank with ``iterations`` synchronous updates from uniform initial ranks.

    The graph is bipartite, so entity ranks depend only on the previous iteration's document ranks, and vice
    versa. Each iteration therefore updates only one side. Adjacency lists are split into chunks of about
    ``part_size`` neighbours to distribute high-degree nodes across tasks.
    """

    def count_parts(degree_col: str) -> Column:
        return ceil(col(degree_col) / part_size).alias("n_parts")

    def build_adjacency(src: str, dst: str) -> DataFrame:
        part = pmod(xxhash64(f"{dst}_node"), count_parts(f"{src}_degree")).alias("part")
        neighbour = struct(
            col(f"{dst}_node").alias("node"), count_parts(f"{dst}_degree")
        )
        parts = graph.links.groupBy(
            col(f"{src}_node").alias("node"), part, col(f"{src}_degree").alias("degree")
        )
        return materialize(parts.agg(collect_list(neighbour).alias("neighbours")))

    n_nodes = max(graph.nodes.count(), 1)
    adjacency_by_side = [
        build_adjacency("entity", "doc"),
        build_adjacency("doc", "entity"),
    ]
    initial_nodes = graph.nodes.filter(
        col("node_kind") == ("document" if iterations % 2 else "entity")
    )
    ranks = initial_nodes.select(
        "node", count_parts("degree"), lit(1 / n_nodes).alias("pagerank")
    )
    for remaining in range(iterations, 0, -1):
        ranks = (
            ranks.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
            .join(adjacency_by_side[remaining % 2], ["node", "part"])
            .select(
                inline("neighbours"), (col("pagerank") / col("degree")).alias("share")
            )
            .groupBy("node", "n_parts")
            .agg(((1 - damping) / n_nodes + damping * F.sum("share")).alias("pagerank"))
        )
        if remaining % _CHECKPOINT_INTERVAL == 1:
            ranks = materialize(ranks)
    return graph.entities.join(ranks, col("entity_node") == col("node")).select(
        *ENTITY_KEY, col("entity_degree").alias("n_documents"), "pagerank"
    )
