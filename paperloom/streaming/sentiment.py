"""Streaming jobs that score sentiment requests, write results back to the news index and aggregate them by window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when, window

from paperloom.functions.times import epoch_micros
from paperloom.operators.groups import filter_by_keys
from paperloom.operators.messages import SENTIMENT_REQUEST, SENTIMENT_RESULT, decode
from paperloom.operators.sentiment import Scorer, clean_segments
from paperloom.session import run_concurrently
from paperloom.sources.inputs import repartition_small_scan
from paperloom.sources.stores import NewsIndex
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.base import StreamJob

_RECORD_KEY = ["record_id", "partition_no", "offset_no"]
_SCORES_SCHEMA = "record_id bigint, partition_no int, offset_no bigint, id string, polarity double, subjectivity double"


class SentimentStream(StreamJob):
    """Scores each request's raw content and publishes the result keyed by request ID.

    ``scores`` links each result to its request record. Values that aren't JSON objects are quarantined.
    """

    name = "sentiment"
    schema = _SCORES_SCHEMA

    def __init__(self, warehouse: Warehouse, scorer: Scorer):
        super().__init__(warehouse)
        self.scorer = scorer
        self.scores = warehouse.table(f"{self.name}_scores", self.schema)
        self.topic = warehouse.topic(SENTIMENT_RESULT)

    def prepare(self, source: DataFrame) -> DataFrame:
        return decode(source, SENTIMENT_REQUEST)

    def score(self, requests: DataFrame) -> DataFrame:
        return self.scorer.score(
            requests.withColumnRenamed("content", "text"), _RECORD_KEY
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        requests = (
            repartition_small_scan(batch)
            .filter("is_object")
            .select(*_RECORD_KEY, "id", "content")
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.quarantine.append(batch.filter(~col("is_object")), label),
            lambda: self.topic.publish(
                self.scores.append(self.score(requests), label), label
            ),
        )


class SegmentSentimentStream(SentimentStream):
    """Cleans each request as a social media post and publishes one result per segment."""

    name = "segment_sentiment"
    schema = f"{_SCORES_SCHEMA}, segment_no int, n_hits int"

    def score(self, requests: DataFrame) -> DataFrame:
        segments = clean_segments(requests, "content").withColumnRenamed(
            "cleaned", "text"
        )
        scored = self.scorer.score(segments, [*_RECORD_KEY, "segment_no"])
        return (
            scored
            if "n_hits" in scored.columns
            else scored.withColumn("n_hits", lit(None).cast("int"))
        )


class SentimentWriteback(StreamJob):
    """Merges results into the news index. Invalid records and those with unknown article IDs are quarantined."""

    name = "sentiment_writeback"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.index = NewsIndex(warehouse)

    def prepare(self, source: DataFrame) -> DataFrame:
        return _decode_results(source)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        valid = batch.filter(isnull("reason")).withColumns(
            {"article_id": "key_text", "scored_at": "sent_at"}
        )
        known_ids = filter_by_keys(
            self.index.articles.lookup(valid).select("article_id"),
            valid,
            ["article_id"],
        )
        unmatched = valid.join(known_ids, "article_id", "left_anti").withColumn(
            "reason", lit("unknown_id")
        )
        self.quarantine.append(
            batch.filter(isnotnull("reason")).unionByName(
                unmatched.select(batch.columns)
            ),
            label,
        )
        self.index.add_scores(valid.join(known_ids, "article_id", "left_semi"), label)


class SentimentWindows(StreamJob):
    """Aggregates sentiment over sliding windows. Results are deduplicated, keeping the earliest timestamp.

    If an earlier duplicate arrives late, the result is retracted from its previous windows and added to the new ones.
    """

    name = "sentiment_windows"
    _RESULT = ["key_text", "polarity", "subjectivity"]
    # Data skipping works on start_micros but not on window_start, which is a timestamp_ntz.
    _WINDOW = ["start_micros", "window_start"]
    _TOTALS = ["n_results", "n_negative", "polarity_sum", "subjectivity_sum"]

    def __init__(
        self, warehouse: Warehouse, length: str = "6 hours", slide: str = "2 hours"
    ):
        super().__init__(warehouse)
        self.length, self.slide = length, slide
        self.results = warehouse.keyed_table(
            "distinct_results",
            "key_text string, polarity double, subjectivity double, sent_at timestamp_ntz, moved_from timestamp_ntz",
            self._RESULT,
        )
        self.totals = warehouse.keyed_table(
            "sentiment_windows",
            "start_micros bigint, window_start timestamp_ntz, n_results bigint, n_negative bigint, "
            "polarity_sum double, subjectivity_sum double",
            self._WINDOW,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            _decode_results(source)
            .filter(isnull("reason"))
            .select(*self._RESULT, "sent_at")
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        existing_results = self.results.lookup(batch).select(
            *self._RESULT, col("sent_at").alias("moved_from")
        )
        updates = self.results.upsert(
            batch.groupBy(*self._RESULT)
            .agg(F.min("sent_at").alias("sent_at"))
            .join(
                filter_by_keys(existing_results, batch, self._RESULT),
                self._RESULT,
                "left",
            )
            .filter("moved_from IS NULL OR sent_at < moved_from"),
            label,
        )
        deltas = self._contributions(updates, "sent_at", 1).unionByName(
            self._contributions(updates, "moved_from", -1)
        )
        in_range = col("start_micros").between(
            *deltas.agg(F.min("start_micros"), F.max("start_micros")).first()
        )
        existing_totals = filter_by_keys(
            self.totals.read(in_range), deltas, self._WINDOW
        )
        sums = (F.sum(name).alias(name) for name in self._TOTALS)
        self.totals.upsert(
            deltas.unionByName(existing_totals).groupBy(*self._WINDOW).agg(*sums), label
        )

    def windows(self) -> DataFrame:
        """Return the counts and mean scores for each non-empty window."""
        means = (
            (col(f"{score}_sum") / col("n_results")).alias(f"mean_{score}")
            for score in self._RESULT[1:]
        )
        return (
            self.totals.read()
            .filter("n_results > 0")
            .select("window_start", "n_results", "n_negative", *means)
        )

    def _contributions(self, results: DataFrame, time_col: str, sign: int) -> DataFrame:
        metrics = (
            lit(1),
            (col("polarity") < 0).cast("int"),
            col("polarity"),
            col("subjectivity"),
        )
        return results.select(
            window(time_col, self.length, self.slide).start.alias("window_start"),
            *(
                (metric * sign).alias(name)
                for metric, name in zip(metrics, self._TOTALS)
            ),
        ).withColumn("start_micros", epoch_micros("window_start"))


def _decode_results(records: DataFrame) -> DataFrame:
    """Decode sentiment results, also marking those without a key as invalid since they can't match an article."""
    reason = coalesce("reason", when(isnull("key_text"), "missing_key"))
    return decode(records, SENTIMENT_RESULT).withColumn("reason", reason)
