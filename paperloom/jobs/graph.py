"""Merge arbitrary tables into a graph and maintain summaries of the mention topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, isnull

from paperloom.operators.sketches import daily_reach
from paperloom.sources.stores import GraphSchema, GraphStore
from paperloom.sources.warehouse import Warehouse


def project_rows(warehouse: Warehouse, df: DataFrame, shape: GraphSchema) -> GraphStore:
    """Merge rows into a graph with the given schema, quarantining rows with a null key in ``rejected/<relation>``."""
    has_null_key = array_contains(array(*map(isnull, shape.edge_key)), True)
    rejected = warehouse.table(f"rejected/{shape.relation}", df.schema.toNullable())
    rejected.append(df.filter(has_null_key).exceptAll(rejected.read()))
    graph = GraphStore(warehouse, shape, df.schema)
    graph.merge(df.filter(~has_null_key))
    return graph


def store_daily_reach(warehouse: Warehouse, mention_records: DataFrame) -> DataFrame:
    """Upsert summaries by category and day, fully replacing matching rows. Returns all stored summaries."""
    schema = "category string, day date, n_mentions bigint, entities binary, documents binary"
    summaries = warehouse.keyed_table("daily_reach", schema, ["category", "day"])
    summaries.upsert(daily_reach(mention_records))
    return summaries.read()
