"""Assign integer node IDs to the entity graph, so iterative algorithms shuffle integers instead of strings."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    ln,
    monotonically_increasing_id,
    stack,
)

from paperloom.operators.groups import find_hot_keys, salted_join, top_per_group
from paperloom.schemas import EDGE_KEY, ENTITY_KEY
from paperloom.session import ship_package
from paperloom.storage import materialize

LINKS_PER_CHUNK = 1_000_000


@dataclass(frozen=True)
class NumberedGraph:
    """A graph whose ``nodes`` have IDs in name order and whose ``links`` hold each endpoint's ID and degree."""

    nodes: DataFrame
    links: DataFrame

    @property
    def documents(self) -> DataFrame:
        """Document nodes, with columns ``doc_node``, ``doc_id`` and ``doc_degree``."""
        return _select_document_nodes(self.nodes)

    @property
    def entities(self) -> DataFrame:
        """Entity nodes, with columns ``entity_node``, ``entity``, ``category`` and ``entity_degree``."""
        return _select_entity_nodes(self.nodes)

    def anchors(self, k: int, target_degree: int) -> DataFrame:
        """Return the links to each document's ``k`` most informative entities.

        Entities are ranked by how close their degree is to ``target_degree`` on a log scale, which penalizes
        both very rare and very common entities.
        """
        log_distance = F.abs(ln(col("entity_degree") / target_degree))
        return top_per_group(
            self.links, ["doc_node"], [log_distance, "entity_node"], k
        ).drop("rank_no")


def number_graph(edges: DataFrame) -> NumberedGraph:
    """Build a graph with integer node IDs from (``entity``, ``category``, ``doc_id``) edges, dropping duplicates."""
    distinct_edges = edges.select(*EDGE_KEY).distinct()
    endpoints = stack(
        lit(2), lit("document"), "doc_id", lit(""), lit("entity"), *ENTITY_KEY
    )
    node_key = ["node_kind", "node_name", "category"]
    degrees = (
        distinct_edges.select(endpoints.alias(*node_key))
        .groupBy(*node_key)
        .agg(count("*").alias("degree"))
    )
    nodes = materialize(
        degrees.orderBy(*node_key).withColumn("node", monotonically_increasing_id())
    )
    entities = _select_entity_nodes(nodes)
    documents = _select_document_nodes(nodes)
    links = salted_join(
        distinct_edges,
        entities,
        ENTITY_KEY,
        find_hot_keys(entities, ENTITY_KEY, "entity_degree"),
        ["doc_id"],
    )
    links = salted_join(
        links,
        documents,
        ["doc_id"],
        find_hot_keys(documents, ["doc_id"], "doc_degree"),
        ["entity_node"],
    )
    return NumberedGraph(nodes, materialize(links.drop(*EDGE_KEY)))


def map_link_chunks(
    links: DataFrame,
    compute: Callable[..., tuple[np.ndarray, ...]],
    columns: list[str],
    chunk_size: int,
) -> DataFrame:
    """Apply ``compute`` to each partition's integer columns as NumPy arrays, about ``chunk_size`` rows at a time."""

    def process_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        arrays = compute(
            *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        )
        return pa.record_batch(list(arrays), names=columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                if sum(map(len, chunk)) >= chunk_size:
                    yield process_chunk(chunk)
                    chunk = []
        if chunk:
            yield process_chunk(chunk)

    ship_package(links.sparkSession)
    return links.mapInArrow(
        process_partition, ", ".join(f"{column} bigint" for column in columns)
    )


def _select_document_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter("node_kind = 'document'").selectExpr(
        "node AS doc_node", "node_name AS doc_id", "degree AS doc_degree"
    )


def _select_entity_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter("node_kind = 'entity'").selectExpr(
        "node AS entity_node",
        "node_name AS entity",
        "category",
        "degree AS entity_degree",
    )
