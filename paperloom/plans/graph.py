"""Entity graph analytics queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paperloom.jobs.graph import project_rows
from paperloom.operators.graph import (
    aliases,
    communities,
    components,
    distances,
    overlaps,
    pagerank,
    profiles,
)
from paperloom.operators.graph.numbering import NumberedGraph, number_graph
from paperloom.plans.defaults import read_saved_searches
from paperloom.sources.inputs import read_table
from paperloom.sources.stores import GraphSchema, NodeType
from paperloom.sources.warehouse import Warehouse

FAMILIES = GraphSchema(
    NodeType("Person", ("c_name", "c_nationkey")),
    "BELONGS_TO",
    NodeType("Family", ("c_nationkey",)),
)


def entity_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each entity: document count, first and last seen times, and categories that share its name."""
    return profiles.entity_profiles(read_table(spark, data_dir, "graph_edges"))


def document_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each document: entity counts and the rarest entity it shares with other documents."""
    return profiles.document_profiles(read_table(spark, data_dir, "graph_edges"))


def project_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers into a Person-Family graph and return its nodes and edges."""
    graph = project_rows(
        Warehouse.scratch(spark), read_table(spark, data_dir, "customer"), FAMILIES
    )
    persons = graph.sources.read().select(
        lit(FAMILIES.source.label), "c_name", "c_nationkey"
    )
    families = graph.targets.read().select(
        lit(FAMILIES.target.label), lit(None), "c_nationkey"
    )
    edges = graph.edges.read().select(lit(FAMILIES.relation), "c_name", "c_nationkey")
    return (
        persons.union(families)
        .union(edges)
        .toDF("element", "person_name", "family_key")
    )


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity pairs that co-occur in at least three documents."""
    return overlaps.entity_cooccurrence(_load_graph(spark, data_dir))


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document pairs whose entity sets have high Jaccard similarity."""
    return overlaps.related_documents(_load_graph(spark, data_dir))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of documents linked by shared entities."""
    return components.document_components(_load_graph(spark, data_dir))


def entity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank using 20 iterations."""
    return pagerank.entity_pagerank(_load_graph(spark, data_dir))


def entity_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's shortest-path distance, in document hops, to the nearest watchlist entity."""
    return distances.entity_hops(
        _load_graph(spark, data_dir), read_saved_searches(spark, data_dir, "entity")
    )


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run community detection on the document-entity graph."""
    return communities.find_communities(_load_graph(spark, data_dir))


def entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity name to its canonical spelling."""
    return aliases.entity_aliases(read_table(spark, data_dir, "graph_edges"))


def _load_graph(spark: SparkSession, data_dir: str) -> NumberedGraph:
    return number_graph(read_table(spark, data_dir, "graph_edges"))
