"""Hamming-distance self-join on 64-bit fingerprints that avoids an all-pairs comparison.

Each fingerprint is indexed in one bucket per bit group ("part") and probes the buckets within its own thresholds.
Skewed buckets are split into tiles of bounded size, which are spread across tasks. Each task verifies its candidates
and returns a spanning forest of the matches, so a cluster of near duplicates never emits all of its pairs.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from paperloom.llm.batches import map_batches, map_groups, sum_vectors
from paperloom.llm.kernels import arrays, pigeonhole
from paperloom.llm.kernels.pigeonhole import N_BITS, SearchPlan
from paperloom.operators.graph.components import merge_roots
from paperloom.operators.groups import broadcast_if_small
from paperloom.session import ship_package
from paperloom.storage import MaterializationScope, materialize

TILE_SIZE = 1024
_ENTRIES_PER_TASK = 100_000
_ROWS_PER_CHUNK = 500_000
_ENTRY_SCHEMA = "bucket bigint, is_probe boolean, fingerprint bigint"


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges spanning the connected components of the Hamming graph of distinct ``fingerprint`` values.

    Two values are adjacent if they differ in at most ``max_distance`` bits. The input is read several times, so it
    should be materialized. ``n_parts`` and ``tile_size`` only affect performance.
    """
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.select("fingerprint")
    plan = spark.sparkContext.broadcast(
        plan_search(fingerprints, max_distance, n_parts)
    )
    with MaterializationScope(spark) as scope:
        entries = scope.materialize(
            map_batches(fingerprints, partial(_entries, plan), _ENTRY_SCHEMA)
        )
        sides = {"n_rows": col("is_probe"), "n_columns": ~col("is_probe")}
        grids = entries.groupBy("bucket").agg(
            *(ceil(count_if(s) / tile_size).alias(n) for n, s in sides.items())
        )
        skewed_buckets = scope.materialize(grids.filter(greatest(*sides) > 1))
        (n_replicas,) = skewed_buckets.agg(
            F.sum(col("n_rows") * col("n_columns") * 2 * tile_size)
        ).first()
        n_tasks = math.ceil(
            (entries.count() + (n_replicas or 0) + 1) / _ENTRIES_PER_TASK
        )
        n_tasks = max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        tiled = _assign_tiles(
            entries.join(broadcast_if_small(skewed_buckets), "bucket", "left").fillna(
                1, list(sides)
            )
        )
        tasks = tiled.withColumn("task", pmod("tile", lit(n_tasks)))
        verify = partial(_verify_candidates, max_distance=max_distance)
        return materialize(
            map_groups(tasks, ["task"], verify, "fingerprint bigint, other bigint")
        )


def plan_search(
    fingerprints: DataFrame, max_distance: int, n_parts: int | None = None
) -> SearchPlan:
    """Build a search plan by grouping correlated bits and computing each group's histograms over all fingerprints."""

    def sum_statistic(
        statistic: Callable[[np.ndarray], np.ndarray], length: int
    ) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (statistic(_fingerprints_as_uint64(batch)) for batch in batches),
                np.zeros(length),
            )
            yield pa.record_batch([[total]], ["total"])

        return sum_vectors(
            fingerprints.mapInArrow(sum_partition, "total array<double>"), length
        )

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = pigeonhole.bit_matrix(values).astype(np.float64)
        return np.append(len(values), bits.T @ bits)

    ship_package(fingerprints.sparkSession)
    totals = sum_statistic(count_cooccurrences, 1 + N_BITS**2)
    n_fingerprints = int(totals[0])
    n_parts = n_parts or pigeonhole.choose_num_parts(n_fingerprints, max_distance)
    parts = pigeonhole.group_correlated_bits(
        totals[1:].reshape(N_BITS, N_BITS), n_fingerprints, n_parts
    )
    segments = [
        segment for part in parts for segment in pigeonhole.split_into_segments(part)
    ]
    end_offsets = np.cumsum([1 << len(segment) for segment in segments])

    def build_histograms(values: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                np.bincount(
                    pigeonhole.extract_bits(values, bits), minlength=1 << len(bits)
                )
                for bits in segments
            ]
        )

    histograms = np.split(
        sum_statistic(build_histograms, end_offsets[-1]), end_offsets[:-1]
    )
    neighbours = {
        bits: pigeonhole.neighbour_counts(hist, max_distance)
        for bits, hist in zip(segments, histograms)
    }
    return SearchPlan(parts, neighbours, n_fingerprints, max_distance)


def _fingerprints_as_uint64(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _entries(plan: Broadcast, batch: pa.RecordBatch) -> Iterator[list]:
    """Yield the index-side and probe-side bucket entries for each fingerprint."""

    def generate_entries(
        values: np.ndarray, part: pigeonhole.Bits, threshold: int, is_probe: bool
    ) -> Iterator[list]:
        mask = pigeonhole.bit_mask(part)
        flips = pigeonhole.flips(part, threshold)
        for chunk in np.array_split(
            values, math.ceil(len(values) * len(flips) / _ROWS_PER_CHUNK)
        ):
            buckets = arrays.mix64(((chunk & mask)[:, None] ^ flips).ravel()) ^ mask
            yield [
                buckets.view(np.int64),
                np.full(len(buckets), is_probe),
                chunk.repeat(len(flips)).view(np.int64),
            ]

    values = _fingerprints_as_uint64(batch)
    for part, thresholds in zip(plan.value.parts, plan.value.thresholds(values)):
        yield from generate_entries(values, part, 0, is_probe=False)
        for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
            yield from generate_entries(
                values[thresholds == threshold], part, threshold, is_probe=True
            )


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each probe across one row of its bucket's tile grid, and each index entry across one column."""
    is_probe = col("is_probe")
    n_salts = when(is_probe, col("n_rows")).otherwise(col("n_columns"))
    n_replicas = when(is_probe, col("n_columns")).otherwise(col("n_rows"))
    replicas = entries.filter(n_replicas > 0).withColumn(
        "across", explode(sequence(lit(0), n_replicas - 1))
    )
    salt = pmod(xxhash64("fingerprint"), n_salts)
    tile = when(is_probe, xxhash64("bucket", salt, "across")).otherwise(
        xxhash64("bucket", "across", salt)
    )
    return replicas.select(tile.alias("tile"), "is_probe", "fingerprint")


def _verify_candidates(entries: pa.Table, max_distance: int) -> list:
    """Compare each probe with the smaller fingerprints indexed in its tile.

    Pairs with larger fingerprints are covered by those fingerprints' own probes.
    """
    values, value_ids = np.unique(_fingerprints_as_uint64(entries), return_inverse=True)
    tile_offsets = np.unique(entries["tile"].to_numpy(), return_inverse=True)[1] * len(
        values
    )
    is_probe = entries["is_probe"].to_numpy()
    index = np.sort((tile_offsets + value_ids)[~is_probe])
    probes = value_ids[is_probe]
    starts = np.searchsorted(index, tile_offsets[is_probe])
    n_candidates = np.searchsorted(index, tile_offsets[is_probe] + probes) - starts
    index %= len(values)

    roots = np.arange(len(values))
    for chunk in arrays.bounded_slices(n_candidates, _ROWS_PER_CHUNK):
        left = probes[chunk].repeat(n_candidates[chunk])
        right = index[arrays.concat_ranges(starts[chunk], n_candidates[chunk])]
        is_match = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        roots = merge_roots(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return [values[non_roots].view(np.int64), values[roots[non_roots]].view(np.int64)]
