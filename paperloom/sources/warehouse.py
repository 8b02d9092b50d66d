"""The root directory for tables and topics. Jobs that share a warehouse can consume each other's output."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from paperloom.operators.messages import MessageType
from paperloom.schemas import TOPIC_RECORDS_SCHEMA
from paperloom.sources.tables import KeyedTable, Table, open_table
from paperloom.sources.topics import Topic
from paperloom.storage import create_scratch_dir

QUARANTINE_SCHEMA = f"{TOPIC_RECORDS_SCHEMA}, reason string, field_name string"


@dataclass(frozen=True)
class Warehouse:
    """Resolves tables by name under ``root``. Tables are created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary warehouse that is deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self,
        name: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by, sorted_by)

    def keyed_table(
        self, name: str, schema: str | StructType, key: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key)

    def open(self, name: str) -> Table:
        """Open an existing table or topic."""
        prefix, _, topic_name = name.partition("/")
        return (
            self.topic(MessageType(topic_name, {}))
            if prefix == "topics"
            else open_table(self.spark, self.path(name))
        )

    def topic(self, message_type: MessageType) -> Topic:
        return Topic(
            self.spark, self.path(f"topics/{message_type.topic}"), message_type
        )

    def quarantine(self, job_name: str) -> Table:
        """Return a job's dead-letter table, which holds the raw bytes of rejected records and the rejection reason."""
        return self.table(f"quarantine/{job_name}", QUARANTINE_SCHEMA)
