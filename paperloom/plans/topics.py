"""Queries over the log of topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from paperloom.jobs.graph import store_daily_reach
from paperloom.operators import audits, sketches
from paperloom.operators.messages import (
    MENTION,
    MESSAGE_TYPES,
    filter_complete_messages,
    decode_log,
)
from paperloom.sources.inputs import read_table, stream_table
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.mentions import (
    BurstStream,
    GraphStream,
    NewEntityStream,
    TrendingStream,
)
from paperloom.streaming.relay import DeadLetterStream


def topic_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the full log, returning the fields of all five topics as typed columns."""
    fields = dict.fromkeys(
        column
        for message_type in MESSAGE_TYPES
        for column in message_type.fields.values()
    )
    decoded = decode_log(read_table(spark, data_dir, "topic_records"))
    return decoded.select("record_id", "topic", "key_text", "is_object", *fields)


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into valid and invalid records and return the invalid ones with their rejection reason."""
    stream = DeadLetterStream(Warehouse.scratch(spark))
    stream.run(stream_table(spark, data_dir, "topic_records"))
    size_bytes = length("msg_value").cast("bigint").alias("size_bytes")
    return stream.quarantine.read().select(
        "record_id",
        "topic",
        "partition_no",
        "offset_no",
        "reason",
        "field_name",
        size_bytes,
    )


def graph_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the mention stream into a copy of the graph and return all edges, flagging those the stream added."""
    stream = GraphStream(Warehouse.scratch(spark))
    stream.graph.merge(read_table(spark, data_dir, "graph_edges"))
    stream.run(stream_table(spark, data_dir, "topic_records"))
    edges = stream.graph.edges
    initial_commit, *stream_commits = edges.commits()
    existing_edges = edges.read_commits([initial_commit]).withColumn(
        "is_new", lit(False)
    )
    return existing_edges.union(
        edges.read_commits(stream_commits).withColumn("is_new", lit(True))
    )


def graph_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published mentions with the graph, counting stored, lost and pending edges per document."""
    return audits.reconcile_graph(
        _read_mentions(spark, data_dir), read_table(spark, data_dir, "graph_edges")
    )


def trending_entities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten entities by day-over-day increase in document count."""
    stream = TrendingStream(Warehouse.scratch(spark))
    stream.run(stream_table(spark, data_dir, "topic_records"))
    return stream.risers()


def new_entities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once for each entity that is not in the graph and return its first occurrence."""
    stream = NewEntityStream(
        Warehouse.scratch(spark), read_table(spark, data_dir, "graph_edges")
    )
    stream.run(stream_table(spark, data_dir, "topic_records"))
    return stream.sightings()


def entity_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each entity's mentions and return the sessions that span multiple documents."""
    stream = BurstStream(Warehouse.scratch(spark))
    stream.run(stream_table(spark, data_dir, "topic_records"))
    return stream.bursts()


def approx_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entity and document counts per category and week by merging stored daily sketches."""
    return sketches.weekly_reach(
        store_daily_reach(Warehouse.scratch(spark), _read_mentions(spark, data_dir))
    )


def heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: entities that account for at least 0.5% of all mentions."""
    return sketches.heavy_entities(_read_mentions(spark, data_dir))


def _read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_messages(
        read_table(spark, data_dir, "topic_records"), MENTION
    )
