"""Streaming jobs that merge the mention topic into the graph and detect new, trending and bursting entities.

These jobs accept arbitrarily late records, so none uses a watermark.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from paperloom.functions.times import MICROS_PER_MINUTE, epoch_micros, micros_between
from paperloom.operators.groups import (
    join_lookup,
    build_pushdown_filter,
    filter_by_keys,
    top_per_group,
)
from paperloom.operators.messages import (
    MENTION,
    MessageType,
    filter_complete_messages,
    decode,
)
from paperloom.schemas import EDGE_KEY, ENTITY_KEY
from paperloom.session import run_concurrently
from paperloom.sources.stores import GraphStore
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.base import StreamJob, TableSource, current_rows

NEW_ENTITY = MessageType("new-entity", {"entity": "entity", "category": "category"})
_ENTITY_NODE_SCHEMA = "entity string, category string"


class GraphStream(StreamJob):
    """Inserts each mention's nodes and edge into the graph if absent. Invalid messages are quarantined."""

    name = "graph"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.graph = GraphStore(warehouse)

    def prepare(self, source: DataFrame) -> DataFrame:
        return decode(source, MENTION)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: self.quarantine.append(batch.filter(isnotnull("reason")), label),
            lambda: self.graph.merge(batch.filter(isnull("reason")), label),
        )


class NewEntityStream(StreamJob):
    """Publishes one alert per entity missing from the graph and tracks its earliest mention.

    ``known_edges`` is read once, for the first batch. After that, a batch looks up only its own entities and documents.
    """

    name = "new_entities"

    def __init__(self, warehouse: Warehouse, known_edges: TableSource):
        super().__init__(warehouse)
        self.known_edges = known_edges
        self.known = warehouse.table(
            "known_entities", _ENTITY_NODE_SCHEMA, sorted_by=["entity"]
        )
        self.sighted = warehouse.table(
            "sighted_edges",
            f"{_ENTITY_NODE_SCHEMA}, doc_id string",
            sorted_by=["doc_id"],
        )
        schema = f"{_ENTITY_NODE_SCHEMA}, first_seen timestamp_ntz, first_record_id bigint, first_doc_id string, n_documents bigint"
        self.first_sightings = warehouse.keyed_table(
            "first_sightings", schema, ENTITY_KEY
        )
        self.alerted = warehouse.table(
            "alerted_entities", _ENTITY_NODE_SCHEMA, sorted_by=["entity"]
        )
        self.topic = warehouse.topic(NEW_ENTITY)

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_complete_messages(source, MENTION).select(
            *EDGE_KEY, "sent_at", "record_id"
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.known.append(
            current_rows(self.known_edges).select(*ENTITY_KEY).distinct(), "seed"
        )
        unmatched = batch.join(
            filter_by_keys(self.known.lookup(batch), batch, ENTITY_KEY),
            ENTITY_KEY,
            "left_anti",
        )
        first_seen_cols = {
            "sent_at": "first_seen",
            "record_id": "first_record_id",
            "doc_id": "first_doc_id",
        }
        new_edges = self.sighted.add_to_set(unmatched, label).withColumn(
            "n_documents", lit(1)
        )
        earliest = F.min(
            when(isnotnull("first_seen"), struct(*first_seen_cols.values()))
        )
        first_mentions = self.first_sightings.upsert(
            filter_by_keys(
                self.first_sightings.lookup(unmatched), unmatched, ENTITY_KEY
            )
            .unionByName(
                unmatched.withColumnsRenamed(first_seen_cols), allowMissingColumns=True
            )
            .unionByName(new_edges, allowMissingColumns=True)
            .groupBy(*ENTITY_KEY)
            .agg(earliest.alias("earliest"), F.sum("n_documents").alias("n_documents"))
            .select("*", "earliest.*"),
            label,
        )
        self.topic.publish(self.alerted.add_to_set(first_mentions, label), label)

    def sightings(self) -> DataFrame:
        """Return each new entity with the timestamp and document of its first mention, and its document count."""
        return self.first_sightings.read().drop("first_record_id")


class TrendingStream(StreamJob):
    """Maintains distinct document counts per entity and day in ``daily_counts``."""

    name = "trending"
    is_stateful = True
    _KEY = ["event_day", *ENTITY_KEY]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.daily_counts = warehouse.keyed_table(
            "daily_entity_counts",
            f"event_day date, {_ENTITY_NODE_SCHEMA}, n_documents bigint",
            self._KEY,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        mentions = filter_complete_messages(source, MENTION).select(
            col("sent_at").cast("date").alias("event_day"), *EDGE_KEY
        )
        return (
            mentions.dropDuplicates()
            .groupBy(*self._KEY)
            .agg(count("*").alias("n_documents"))
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.daily_counts.upsert(batch, label)

    def risers(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` entities per day by day-over-day increase in document count."""
        # Each entity has one row per calendar day, so window partitions are small.
        prev_day = (
            Window.partitionBy(*ENTITY_KEY)
            .orderBy(unix_date("event_day"))
            .rangeBetween(-1, -1)
        )
        increase = col("n_documents") - col("n_before")
        counts = self.daily_counts.read().withColumn(
            "n_before", zeroifnull(F.max("n_documents").over(prev_day))
        )
        ranked = top_per_group(
            counts.filter(increase > 0),
            ["event_day"],
            [increase.desc(), *ENTITY_KEY],
            k,
        )
        return ranked.select(
            "event_day", "rank_no", *ENTITY_KEY, "n_documents", "n_before"
        )


class BurstStream(StreamJob):
    """Sessionizes each entity's mentions across documents, starting a new session after a gap over ``gap_minutes``.

    Time is bucketed into slots as long as the gap. Mentions in one slot always belong to the same session, so they
    are pre-aggregated and only slots are sorted, however often an entity is mentioned. Each batch recomputes only
    the sessions of its own entities that come within one gap of its time range.
    """

    name = "bursts"
    _KEY = [*ENTITY_KEY, "started_at"]
    _SPAN = "started_at timestamp_ntz, ended_at timestamp_ntz, n_mentions bigint"

    def __init__(
        self, warehouse: Warehouse, gap_minutes: int = 60, min_documents: int = 2
    ):
        super().__init__(warehouse)
        self.gap = gap_minutes * MICROS_PER_MINUTE
        self.min_documents = min_documents
        schema = f"{_ENTITY_NODE_SCHEMA}, doc_id string, slot bigint, {self._SPAN}"
        self.slots = warehouse.table(
            "mention_slots", schema, sorted_by=["entity", "slot"]
        )
        schema = (
            f"{_ENTITY_NODE_SCHEMA}, {self._SPAN}, n_documents bigint, last_slot bigint"
        )
        self.stretches = warehouse.keyed_table("entity_bursts", schema, self._KEY)

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_complete_messages(source, MENTION).select(
            *EDGE_KEY,
            self._slot("sent_at").alias("slot"),
            col("sent_at").alias("started_at"),
            col("sent_at").alias("ended_at"),
            lit(1).alias("n_mentions"),
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        new_slots = self.slots.append(_aggregate_spans(batch, *EDGE_KEY, "slot"), label)
        # Data skipping works on slot numbers but not on timestamp_ntz columns.
        entity_filter, (first, last) = build_pushdown_filter(
            new_slots, "entity"
        ), self._slot_range(new_slots, margin=1)
        candidates = self.stretches.read(entity_filter & (col("last_slot") >= first))
        candidates = candidates.filter(
            isnotnull("n_mentions") & (self._slot("started_at") <= last)
        )
        old_sessions = filter_by_keys(candidates, new_slots, ENTITY_KEY)
        affected = new_slots.unionByName(old_sessions, allowMissingColumns=True)
        bounds = _aggregate_spans(affected, *ENTITY_KEY).selectExpr(
            *ENTITY_KEY, "started_at AS since", "ended_at AS until"
        )
        slots = self.slots.read(
            entity_filter & col("slot").between(*self._slot_range(affected))
        )
        new_sessions = self._stitch(
            join_lookup(slots, bounds, ENTITY_KEY).filter(
                "started_at BETWEEN since AND until"
            )
        )
        # If a late mention merges a session into an earlier one, overwrite it with a tombstone (key and slot only).
        old_counts = old_sessions.selectExpr(
            *self._KEY, "n_mentions AS n_before", "last_slot"
        )
        joined = new_sessions.join(old_counts, self._KEY, "full")
        joined = joined.withColumn(
            "last_slot", coalesce(self._slot("ended_at"), "last_slot")
        )
        self.stretches.upsert(
            joined.filter("n_mentions IS DISTINCT FROM n_before"), label
        )

    def bursts(self) -> DataFrame:
        """Return all sessions with at least ``min_documents`` documents, including those still open."""
        return (
            self.stretches.read()
            .filter(col("n_documents") >= self.min_documents)
            .drop("last_slot")
        )

    def _slot(self, time_col: Column | str) -> Column:
        return floor(epoch_micros(time_col) / self.gap)

    def _slot_range(
        self, spans: DataFrame, margin: int = 0
    ) -> tuple[int | None, int | None]:
        return spans.agg(
            self._slot(F.min("started_at")) - margin,
            self._slot(F.max("ended_at")) + margin,
        ).first()

    def _stitch(self, slots: DataFrame) -> DataFrame:
        slot_window = Window.partitionBy(*ENTITY_KEY).orderBy("slot")
        slot_to_session = (
            _aggregate_spans(slots, *ENTITY_KEY, "slot")
            .withColumn(
                "after_gap",
                micros_between(lag("ended_at").over(slot_window), "started_at")
                > self.gap,
            )
            .select(
                *ENTITY_KEY,
                "slot",
                count_if("after_gap").over(slot_window).alias("stretch_no"),
            )
        )
        per_document = _aggregate_spans(
            slots.join(slot_to_session, [*ENTITY_KEY, "slot"]), *EDGE_KEY, "stretch_no"
        )
        return _aggregate_spans(
            per_document, *ENTITY_KEY, "stretch_no"
        ).withColumnRenamed("n_parts", "n_documents")


def _aggregate_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_mentions").alias("n_mentions"),
        count("*").alias("n_parts"),
    )
