"""Helpers for running vectorized code on size-bounded chunks of texts, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, posexplode
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from paperloom.llm.kernels.arrays import bounded_slices
from paperloom.session import ship_package

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices covering at most ``max_bytes`` of text each. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def map_text_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of rows bounded by ``text`` size. It must return the columns of ``schema``."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[list]:
        return (func(batch[chunk]) for chunk in slice_by_bytes(batch["text"]))

    return map_batches(df, process_batch, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[list]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It yields zero or more lists of columns matching ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns, schema=arrow_schema)
            for batch in batches
            for columns in func(batch)
        )

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to each group. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), schema=arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], list],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but also pass ``func`` the rows of ``right`` that match the group's keys."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            pa.table(func(left_group, right_group), schema=arrow_schema)
            if len(left_group)
            else arrow_schema.empty_table()
        )

    ship_package(left.sparkSession)
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], object],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which takes a chunk of texts and returns one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[chunk]), arrow_type)
            for chunk in slice_by_bytes(texts, max_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    ship_package(spark)
    return arrow_udf(run, return_type)


def sum_vectors(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum a column of arrays of size ``length`` element-wise, aggregating in Spark so only the total is collected."""
    elements = vectors.select(
        posexplode(vectors.columns[0]).alias("cell", "value")
    ).where("value != 0")
    sums = elements.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(length)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
