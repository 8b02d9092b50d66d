"""Read and write the indexes as JSON Lines, in a search engine's bulk import/export format."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from paperloom.schemas import ARTICLES_SCHEMA, TEXT_BLOCKS_SCHEMA


@dataclass(frozen=True)
class RecordFormat:
    """An index's name, its DDL schema (id column first), and the mapping from ``_source`` fields to columns."""

    index_name: str
    columns: str
    fields: Mapping[str, str]

    def write(self, df: DataFrame, path: str, index_name: str | None = None) -> None:
        """Write JSON Lines to a new directory. By convention, ``processed`` is the string "false" or boolean true."""
        processed_flag = expr(
            "CASE processed WHEN true THEN true::variant WHEN false THEN 'false'::variant END"
        )
        records_df = df.withColumn("processed", processed_flag).select(
            lit(index_name or self.index_name).alias("_index"),
            col(StructType.fromDDL(self.columns).names[0]).alias("_id"),
            struct(
                *(col(column).alias(field) for field, column in self.fields.items())
            ).alias("_source"),
        )
        records_df.write.json(path, ignoreNullFields=False)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` recursively into the raw ``line``, ``is_usable`` and the parsed columns (null if missing)."""
        schema = StructType.fromDDL(self.columns)
        source_schema = StructType()
        for field, column in self.fields.items():
            source_schema.add(
                field, "string" if column == "processed" else schema[column].dataType
            )
        record_schema = (
            StructType()
            .add("_id", "string")
            .add("_source", source_schema)
            .add("damaged", "string")
        )
        parsed = from_json(
            "value", record_schema, {"columnNameOfCorruptRecord": "damaged"}
        )
        records_df = spark.read.text(path, recursiveFileLookup=True).select(
            "value", inline(array(parsed))
        )

        exprs = {column: col("_source")[field] for field, column in self.fields.items()}
        exprs[schema.names[0]] = col("_id")
        is_valid_flag = coalesce(exprs["processed"].isin("true", "false"), lit(True))
        return records_df.select(
            col("value").alias("line"),
            (
                isnull("damaged")
                & isnotnull("_id")
                & isnotnull("_source")
                & is_valid_flag
            ).alias("is_usable"),
            *(
                exprs.get(column.name, lit(None))
                .try_cast(column.dataType)
                .alias(column.name)
                for column in schema
            ),
        )


BLOCK_RECORD_FORMAT = RecordFormat(
    "document-index",
    TEXT_BLOCKS_SCHEMA,
    {
        "Doc_id": "doc_id",
        "Co-ordinates": "box",
        "Text": "text",
        "Type": "block_type",
        "Score": "score",
        "Processed": "processed",
    },
)
ARTICLE_RECORD_FORMAT = RecordFormat(
    "news-index",
    ARTICLES_SCHEMA,
    {"Link": "link", "Title": "title", "Text": "text", "Processed": "processed"},
)
