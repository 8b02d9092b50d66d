"""Topics: append-only logs of keyed messages.

Jobs publish to table-backed topics, which detect and skip duplicate writes. Each topic table is also a
streaming source for downstream jobs. Kafka is used at the pipeline boundaries: :func:`read_kafka_stream` reads
from it, and :func:`paperloom.streaming.relay.relay_topic` forwards a topic to it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from paperloom.functions.times import utc_now
from paperloom.operators.messages import MessageType, encode
from paperloom.schemas import TOPIC_RECORDS_SCHEMA
from paperloom.sources.inputs import stream_parquet
from paperloom.sources.tables import Table


class Topic(Table):
    """A table-backed topic. Each commit is a topic partition, within which offsets are unique."""

    def __init__(self, spark: SparkSession, path: str, kind: MessageType):
        super().__init__(spark, path, TOPIC_RECORDS_SCHEMA)
        self.kind = kind

    def publish(self, df: DataFrame, label: str | None = None) -> None:
        """Publish one message per row, unless ``label`` has been published already."""
        metadata_cols = {
            "topic": lit(self.kind.topic),
            "partition_no": lit(
                max((commit.number for commit in self.commits()), default=0)
            ),
            "offset_no": monotonically_increasing_id(),
            "sent_at": utc_now(),
        }
        self.append(
            encode(df, self.kind)
            .withColumns(metadata_cols)
            .withColumn("record_id", _record_id()),
            label,
        )

    def announce(
        self,
        table: Table,
        to_messages: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Publish a message for each row appended to ``table`` that hasn't been published yet.

        Only committed rows are published. Rows committed just before a crash are published by the next run.
        """
        for backlog in table.backlogs(self):
            self.publish(to_messages(backlog.new_rows()), backlog.label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        raise TypeError(
            "a topic is never rewritten: its consumers would take the new files for new messages"
        )

    def stream(self) -> DataFrame:
        """Stream the topic's records, starting from the earliest."""
        return stream_parquet(self.spark, self.create().path, TOPIC_RECORDS_SCHEMA)


def read_kafka_stream(
    spark: SparkSession, servers: str, topics: Sequence[str]
) -> DataFrame:
    """Stream Kafka topics from the earliest offsets. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return from_kafka_columns(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic record schema."""
    records_df = kafka_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        convert_timezone(
            None, lit("UTC"), col("timestamp").cast("timestamp_ntz")
        ).alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
    return records_df.select(_record_id().alias("record_id"), "*")


def _record_id() -> Column:
    return xxhash64("topic", "partition_no", "offset_no")
