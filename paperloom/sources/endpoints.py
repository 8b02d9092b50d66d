"""External sources and sinks, managed by the caller outside any warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

_UNTYPED_FORMATS = ("json", "csv", "xml")


@dataclass(frozen=True)
class Endpoint:
    """Any Spark data source, such as ``json`` or a connector's name, with its location and options."""

    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, text_schema: str) -> DataFrame:
        """Load the source. Untyped formats use ``text_schema`` instead of schema inference."""
        reader = spark.read.format(self.format).options(**self._all_options())
        return (
            reader.schema(text_schema) if self.format in _UNTYPED_FORMATS else reader
        ).load()

    def append(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self._all_options()).mode(
            "append"
        ).save()

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format(self.format).options(**self._all_options())

    def _all_options(self) -> dict[str, str]:
        return {**self.options, **({"path": self.path} if self.path else {})}
