"""Base class and helpers for streaming jobs: checkpointing, bounded runs and idempotent writes."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paperloom.settings import with_defaults
from paperloom.sources.tables import generate_commit_label
from paperloom.sources.warehouse import Warehouse

_STREAM_CONF = {
    # These jobs accept arbitrarily late data, so their state has no watermark and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A batch is cached only for its two or three writes. Compressing it costs as much as decoding it again.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_POLL_SECONDS = 0.05

type TableSource = DataFrame | Callable[[], DataFrame]


def current_rows(table: TableSource) -> DataFrame:
    """Return ``table`` if it is a DataFrame, otherwise call it to read the current rows."""
    return table if isinstance(table, DataFrame) else table()


def await_termination(query: StreamingQuery, time_limit: float | None = None) -> None:
    """Wait for a query to terminate, or stop it after ``time_limit`` seconds. Query failures are propagated.

    The in-flight micro-batch is allowed to finish, so runs make progress however long a batch takes.
    """
    try:
        if time_limit is None:
            query.awaitTermination()
            return
        deadline, previous_timestamp = time.monotonic() + time_limit, None
        while not query.awaitTermination(_POLL_SECONDS):
            latest_timestamp = (progress := query.lastProgress) and progress.timestamp
            if time.monotonic() < deadline:
                previous_timestamp = latest_timestamp
            elif latest_timestamp != previous_timestamp or query.status[
                "message"
            ].startswith("Waiting"):
                return
    finally:
        query.stop()


class StreamJob(ABC):
    """A streaming query that writes its micro-batches to warehouse tables.

    After a crash, Spark replays the unfinished batch. To keep writes idempotent, each batch has a label that is
    stable across retries, and tables skip writes whose label is already committed.
    """

    name: str
    # Whether ``prepare`` ends in an aggregation, in which case each batch holds only the updated rows.
    is_stateful = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.quarantine = warehouse.quarantine(self.name)

    @abstractmethod
    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to ``source``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of the output of ``prepare``."""

    def start(
        self, source: DataFrame, checkpoint: str | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from ``checkpoint``, which defaults to a directory in the warehouse.

        The query stops after processing all available data, unless ``every`` sets a trigger interval like '1 minute'.
        """
        writer = (
            self.prepare(source)
            .writeStream.outputMode("update" if self.is_stateful else "append")
            .option(
                "checkpointLocation",
                checkpoint or self.warehouse.path(f"checkpoints/{self.name}"),
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._handle)
        )
        with with_defaults(source.sparkSession, _STREAM_CONF):
            return writer.start()

    def run(
        self,
        source: DataFrame,
        checkpoint: str | None = None,
        every: str | None = None,
        time_limit: float | None = None,
    ) -> None:
        """Call :meth:`start`, then block on :func:`await_termination`. The next run resumes from the checkpoint."""
        await_termination(self.start(source, checkpoint, every), time_limit)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_stateful:
            # State is committed only if the batch is consumed, so replays can't be skipped. They upsert the same rows.
            self.write_batch(batch_df, generate_commit_label())
            return
        # The query id is stored in the checkpoint, so labels stay unique if a job gets a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_df.persist()
        try:
            self.write_batch(batch_df, f"{query_id}-{batch_id}")
        finally:
            batch_df.unpersist()
