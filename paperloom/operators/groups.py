"""Per-group operations that stay parallel on skewed data.

A regular window function processes a whole group in one task. Use these helpers instead when group size is
unbounded, such as scrapes of a live page, documents mentioning a popular entity, or pages of a single-file archive.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

from paperloom.functions.literals import sql_string
from paperloom.storage import materialize

SLICE = "slice_no"
MAX_BROADCAST_ROWS = 200_000
MAX_PUSHED_KEYS = 1_000
HOT_KEY_ROWS = 100_000
_MAX_HOT_KEYS = 1_000
_MAX_PUSHED_KEY_LENGTH = 1_000
_MAX_SALTS = 1024


def count_by_value(column: str, *values: str) -> list[Column]:
    """Build one ``n_<value>`` aggregate per value, counting the rows where ``column`` equals that value."""
    return [count_if(col(column) == value).alias(f"n_{value}") for value in values]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark applies rank limits of up to 1,000 before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("rank_no")


def broadcast_if_small(
    df: DataFrame, limit: int = MAX_BROADCAST_ROWS, size: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its ``size`` (row count by default) is at most ``limit``."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    (actual_size,) = df.agg(count("*") if size is None else size).first()
    return broadcast(df) if (actual_size or 0) <= limit else df


def count_batches(df: DataFrame, batch_bytes: int) -> int:
    """Return the number of batches of ``batch_bytes`` needed to hold the ``text`` column."""
    (n_bytes,) = df.agg(F.sum(octet_length("text"))).first()
    return math.ceil((n_bytes or 0) / batch_bytes)


def salt(df: DataFrame, *salt_cols: Column | str) -> Column:
    """Build a hash-based salt that distributes a large group's rows across shuffle partitions."""
    return pmod(xxhash64(*salt_cols), lit(_get_salt_count(df)))


def _get_salt_count(df: DataFrame) -> int:
    return min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )


def find_hot_keys(
    group_sizes: DataFrame, keys: Sequence[str], size: str = "count"
) -> list[int]:
    """Return the hot key hashes for :func:`salted_join`, given one row per group with a ``size`` column.

    Any omitted group is either small or holds less than 0.1% of all rows.
    """
    largest = (
        group_sizes.filter(col(size) > HOT_KEY_ROWS)
        .orderBy(desc(size))
        .select(xxhash64(*keys))
    )
    return [key_hash for (key_hash,) in largest.take(_MAX_HOT_KEYS)]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_key_hashes: Sequence[int],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the keys from :func:`find_hot_keys` to distribute them across tasks.

    Rows with a hot key are salted by ``salt_cols``, and only their lookup rows are replicated, once per salt.
    The choice of hot keys affects performance, not the result.
    """
    if not hot_key_hashes:
        return df.join(lookup, list(keys), how)
    is_hot = xxhash64(*keys).isin(*hot_key_hashes)
    salted = df.withColumn("_salt", when(is_hot, salt(df, *salt_cols)).otherwise(0))
    salts = sequence(lit(0), when(is_hot, _get_salt_count(df) - 1).otherwise(0))
    return salted.join(
        lookup.withColumn("_salt", explode(salts)), [*keys, "_salt"], how
    ).drop("_salt")


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that keeps at least the rows whose ``column`` value appears in ``df``.

    A small number of short strings becomes an IN list, which lets the scan skip files and pages. Any other input
    gives an always-true predicate. The filter only reduces I/O, so the caller must still perform the join.
    """
    if df.schema[column].dataType != StringType():
        return lit(True)
    pushable_key = when(length(column) <= _MAX_PUSHED_KEY_LENGTH, col(column))
    values = [
        value
        for (value,) in df.dropna(subset=column)
        .select(pushable_key)
        .take(MAX_PUSHED_KEYS + 1)
    ]
    if len(values) > MAX_PUSHED_KEYS or None in values:
        return lit(True)
    return (
        F.expr(f"`{column}` IN ({', '.join(map(sql_string, set(values)))})")
        if values
        else lit(False)
    )


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose keys appear in ``keys_df``.

    An outer or anti-join can't broadcast its preserved side. Prefiltering the other side with a semi-join avoids
    shuffling the large table, as long as the key set is small enough for Spark to broadcast.
    """
    return join_lookup(table, keys_df.select(*keys).distinct(), keys, "left_semi")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup that has just been grouped by the join keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, so the lookup
    is rebalanced to discard its existing partitioning.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to each row. Keys must not be null.

    Rows are salted by ``salt_cols``, and each group's aggregates are replicated once per distinct salt in the
    group. Large groups are therefore joined across many tasks, while single-row groups need no replication.
    """
    salted = df.withColumn("_salt", salt(df, *salt_cols))
    group_stats = salted.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"),
        *(expr.alias(name) for name, expr in stats.items()),
    )
    return salted.join(
        group_stats.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def slice_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the groups into ordered slices and store the partition ID in ``slice_no``.

    Range boundaries are sampled, so the result is materialized to ensure every consumer sees the same slices.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(SLICE, spark_partition_id())
    )


def with_preceding_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row. Keys must not be null.

    ``slice_no`` must be non-decreasing in each group's sort order; see :func:`slice_groups`. The row window covers
    a single slice, and earlier slices contribute through one summary row each. The first row of a group gets
    sums of 0 and null maxima.
    """
    sums, maxima = sums or {}, maxima or {}
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    slice_window = (
        Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(*preceding_frame)
    )
    measures = [(name, F.sum, expr) for name, expr in sums.items()]
    measures += [(name, F.max, expr) for name, expr in maxima.items()]

    preceding_slice_stats = (
        sliced.groupBy(*keys, SLICE)
        .agg(*(agg_fn(expr).alias(name) for name, agg_fn, expr in measures))
        .select(
            *keys,
            SLICE,
            *(
                agg_fn(name).over(slice_window).alias(f"_{name}")
                for name, agg_fn, _ in measures
            ),
        )
    )
    return (
        sliced.withColumns(
            {name: agg_fn(expr).over(row_window) for name, agg_fn, expr in measures}
        )
        .join(preceding_slice_stats, [*keys, SLICE], "left")
        .withColumns({name: zeroifnull(name) + zeroifnull(f"_{name}") for name in sums})
        .withColumns({name: greatest(name, f"_{name}") for name in maxima})
        .drop(*(f"_{name}" for name, _, _ in measures))
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 0-based row number within each group."""
    return with_preceding_aggregates(
        slice_groups(df, keys, order), keys, order, sums={name: lit(1)}
    ).drop(SLICE)
