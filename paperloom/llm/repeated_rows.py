"""Skew handling for tables with many fully identical rows, including their ids.

No key distinguishes these rows, so a shuffle cannot spread them across tasks. They are instead collapsed with a
map-side count, and their results are replicated afterwards.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from paperloom.operators.groups import MAX_BROADCAST_ROWS
from paperloom.storage import MaterializationScope, materialize

# Maximum number of copies of a result row that a task generates at a time.
COPIES_PER_BLOCK = 64


def compute_with_collapsed_duplicates(
    df: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Apply ``compute`` to at most two copies of each row, then expand the results to one per input row.

    Keeping two copies lets ``compute`` still detect duplicates. It must preserve the input column ``n_copies``, the
    number of original rows that each row represents. ``max_broadcast_rows`` affects only performance.
    """
    row_hash = xxhash64(*df.columns)
    one = lit(1).cast("bigint")
    with MaterializationScope(df.sparkSession) as scope:
        hot_keys = scope.materialize(
            df.groupBy(row_hash.alias("row_hash")).count().filter("count > 2")
        )
        n_hot_keys = hot_keys.count()
        if not n_hot_keys:
            return compute(df.withColumn("n_copies", one)).drop("n_copies")
        if n_hot_keys <= max_broadcast_rows:
            join_condition = row_hash == col("row_hash")
            regular, skewed = (
                df.join(broadcast(hot_keys), join_condition, how)
                for how in ("left_anti", "left_semi")
            )
        else:
            regular, skewed = df.filter(lit(False)), df
        n_copies = explode(array_remove(array(one, col("count") - 1), 0)).alias(
            "n_copies"
        )
        collapsed = scope.materialize(
            skewed.groupBy(*df.columns).count().select(*df.columns, n_copies)
        )
        return _expand_duplicates(
            materialize(
                compute(regular.withColumn("n_copies", one).unionByName(collapsed))
            )
        )


def _expand_duplicates(results: DataFrame) -> DataFrame:
    """Replicate each row ``n_copies`` times. Only rows with multiple copies are shuffled, once per block of copies."""
    n_copies = col("n_copies")
    start = col("first_copy")
    n_partitions = int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_starts = explode(sequence(lit(0), n_copies - 1, lit(COPIES_PER_BLOCK)))
    blocks = results.filter(n_copies > 1).withColumn(
        "row_hash", xxhash64(*results.columns)
    )
    blocks = blocks.withColumn("first_copy", block_starts).repartition(
        n_partitions, "row_hash", "first_copy"
    )
    copies = blocks.withColumn(
        "copy_no",
        explode(sequence(start, least(start + COPIES_PER_BLOCK, n_copies) - 1)),
    )
    return (
        results.filter(n_copies == 1)
        .unionByName(copies.select(*results.columns))
        .drop("n_copies")
    )
