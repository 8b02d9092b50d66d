"""Dead-letter routing for invalid topic records, and topic forwarding to external systems."""

import logging
import time
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from paperloom.operators.messages import decode_log
from paperloom.schemas import TOPIC_RECORDS_SCHEMA
from paperloom.sources.endpoints import Endpoint
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.base import StreamJob, await_termination

DEFAULT_TIME_LIMIT_SECONDS = 240.0

log = logging.getLogger(__name__)


class DeadLetterStream(StreamJob):
    """Routes records unchanged: valid ones to ``usable``, partitioned by topic, others to quarantine with a reason."""

    name = "dead_letters"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.usable = warehouse.table(
            "usable_records", TOPIC_RECORDS_SCHEMA, partition_by=["topic"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return decode_log(source).select(self.quarantine.schema.names)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.usable.append(batch.filter(isnull("reason")), label)
        self.quarantine.append(batch.filter(isnotnull("reason")), label)


def relay_topic(
    records: DataFrame,
    sink: Endpoint,
    checkpoint: str,
    topics: Sequence[str] | None = None,
    time_limit: float = DEFAULT_TIME_LIMIT_SECONDS,
    retry_pause: float = 5.0,
) -> None:
    """Stream records from ``topics`` (default: all) to ``sink`` for ``time_limit`` seconds, which may be infinite.

    The sink receives all columns, with the message as ``key`` and ``value``. Delivery is exactly-once for file sinks
    and at-least-once for Kafka. A failed delivery is retried until the time limit, and then by the next run.
    """
    filtered = (
        records if topics is None else records.filter(col("topic").isin(list(topics)))
    )
    writer = sink.stream_writer(
        filtered.withColumnsRenamed({"msg_key": "key", "msg_value": "value"})
    )
    deadline = time.monotonic() + time_limit
    while True:
        try:
            await_termination(
                writer.start(checkpointLocation=checkpoint), deadline - time.monotonic()
            )
            return
        except StreamingQueryException as exc:
            if time.monotonic() + retry_pause >= deadline:
                raise
            log.warning("a delivery failed and will be tried again: %s", exc)
            time.sleep(retry_pause)
