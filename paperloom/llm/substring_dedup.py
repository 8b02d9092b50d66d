"""Substring deduplication: remove every passage that occurs more than once in a corpus.

A count-min sketch prefilter finds candidate duplicate windows. A second pass groups only those candidates by their
exact text to eliminate the sketch's false positives. The remaining candidates are confirmed duplicates.

To reduce shuffle size in that pass, adjacent windows are merged into one run of words. Runs are partitioned by anchor:
the minimum hash of the short n-grams in a window. Equal windows have equal anchors, so they are always co-located.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from paperloom.llm.batches import map_text_slices
from paperloom.llm.kernels import arrays
from paperloom.llm.kernels.words import Words, binary_array
from paperloom.llm.repeat_filter import find_candidate_windows
from paperloom.llm.repeated_rows import compute_with_collapsed_duplicates
from paperloom.llm.rows import ROW_KEY, text_hash
from paperloom.operators.groups import broadcast_if_small
from paperloom.sources.inputs import repartition_small_scan
from paperloom.storage import MaterializationScope, materialize

MAX_ANCHOR_BYTES = 1 << 19
_RUNS_SCHEMA = "anchor bigint, run string, address bigint, text_hash bigint, start int"
_RESULT = "doc_id bigint, n_words bigint, n_removed bigint, text string, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
    **sketch_options,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs elsewhere, in the same document or another.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by single spaces as ``text``, and the
    ``removed`` ranges of word positions, for every row. Words are split on ASCII whitespace and compared without
    normalization. A null text has no words. Duplicate rows match each other, so all their windows are removed. Null
    ids are allowed, other columns are ignored, and empty input produces empty output.

    ``max_anchor_bytes`` and the options passed to :func:`find_candidate_windows` affect only performance.
    """
    remove = partial(
        _remove_passages,
        window=window,
        max_anchor_bytes=max_anchor_bytes,
        **sketch_options,
    )
    return compute_with_collapsed_duplicates(docs.select("doc_id", "text"), remove)


def _remove_passages(
    docs: DataFrame, window: int, max_anchor_bytes: int, **sketch_options
) -> DataFrame:
    texts = docs.select("doc_id", text_hash(), "text", "n_copies").withColumn(
        "address", xxhash64(*ROW_KEY)
    )
    candidates = materialize(
        find_candidate_windows(repartition_small_scan(texts), window, **sketch_options)
    )
    annotated = texts.join(candidates, "address", "left")
    with MaterializationScope(docs.sparkSession) as scope:
        runs = map_text_slices(
            annotated.filter(isnotnull("suspects")),
            partial(_find_candidate_runs, window=window),
            _RUNS_SCHEMA,
        )
        runs = scope.materialize(
            runs.groupBy("anchor", "run").agg(
                count("*").alias("n"), *_singleton_position_aggs()
            )
        )
        false_positives = materialize(
            _find_unique_windows(runs, window, max_anchor_bytes)
        )
    false_positives = false_positives.groupBy("address").agg(
        collect_list(struct("text_hash", "start")).alias("cleared")
    )
    verified = annotated.join(false_positives, "address", "left")
    return map_text_slices(
        verified,
        partial(_remove_duplicate_windows, window=window),
        f"{_RESULT}, n_copies bigint",
    )


def _singleton_position_aggs() -> list:
    """Return aggregates that select the position of a single-row group. They are meaningless for larger groups."""
    return [F.min(name).alias(name) for name in ("address", "text_hash", "start")]


def _find_unique_windows(
    runs: DataFrame, window: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the positions of windows that occur exactly once across all runs, counting each run ``n`` times."""

    def find_singletons(runs: DataFrame) -> DataFrame:
        runs = runs.withColumn("run", split("run", " "))
        windows = runs.withColumn(
            "offset", explode(sequence(lit(0), size("run") - window))
        )
        words = concat_ws(" ", F.slice("run", col("offset") + 1, window))
        windows = windows.withColumns(
            {"words": words, "start": col("start") + col("offset")}
        )
        groups = windows.groupBy("anchor", "words").agg(
            F.sum("n").alias("n"), *_singleton_position_aggs()
        )
        return groups.filter("n = 1").select("address", "text_hash", "start")

    def find_singletons_by_anchor(runs: DataFrame) -> DataFrame:
        # An anchor whose runs are all duplicated has no unique window. This prunes most duplicate documents early.
        partitioned = runs.withColumn(
            "fewest", F.min("n").over(Window.partitionBy("anchor"))
        )
        return find_singletons(partitioned.filter("fewest = 1"))

    sizes = runs.groupBy("anchor").agg(F.sum(octet_length("run")).alias("n_bytes"))
    hot_anchors = materialize(sizes.filter(col("n_bytes") > max_anchor_bytes))
    if hot_anchors.isEmpty():
        return find_singletons_by_anchor(runs)
    # To avoid skew, don't co-locate the runs of a hot anchor. Their windows are counted map-side, then shuffled.
    hot_anchors = broadcast_if_small(hot_anchors)
    regular, skewed = (
        runs.join(hot_anchors, "anchor", how) for how in ("left_anti", "left_semi")
    )
    return find_singletons_by_anchor(regular).union(find_singletons(skewed))


def _candidate_start_mask(
    batch: pa.RecordBatch, words: Words, window: int
) -> np.ndarray:
    """Return a boolean mask of the words that start a candidate window."""
    candidates, n_ranges = arrays.flatten_lists(batch["suspects"])
    text_idx = arrays.row_indices(n_ranges)
    starts, lengths = (field.to_numpy() for field in candidates.flatten())
    lengths = np.clip(words.per_text[text_idx] - window + 1 - starts, 0, lengths)
    is_candidate = np.zeros(len(words), bool)
    is_candidate[arrays.concat_ranges(words.first[text_idx] + starts, lengths)] = True
    return is_candidate


def _compute_anchors(words: Words, window: int) -> np.ndarray:
    """Return the minimum n-gram hash in the window starting at each word, where n is a quarter of the window size."""
    ngram_size = max(1, window // 4)
    starts = np.arange(len(words) - ngram_size + 1)
    min_hashes = arrays.SpanHasher(words.hashes())(starts, starts + ngram_size)
    span = ngram_size
    while span < window:
        step = min(span - ngram_size + 1, window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes.view(np.int64)


def _find_candidate_runs(batch: pa.RecordBatch, window: int) -> list:
    """Return the maximal runs of adjacent candidate windows that share an anchor."""
    words = Words.of(batch["text"])
    starts = np.flatnonzero(_candidate_start_mask(batch, words, window))
    anchors = _compute_anchors(words, window)[starts]
    text_idx = arrays.row_indices(words.per_text)[starts]
    runs = arrays.run_offsets(anchors, text_idx, starts - np.arange(len(starts)))
    first = starts[runs[:-1]]
    last = starts[runs[1:] - 1]
    run_text_idx = text_idx[runs[:-1]]
    phrases = pa.array(words.phrases(first, last + window), pa.binary()).view(
        pa.string()
    )
    key_columns = (batch[name].take(run_text_idx) for name in ("address", "text_hash"))
    return [
        anchors[runs[:-1]],
        phrases,
        *key_columns,
        first - words.first[run_text_idx],
    ]


def _remove_duplicate_windows(batch: pa.RecordBatch, window: int) -> list:
    words = Words.of(batch["text"])
    is_duplicate = _candidate_start_mask(batch, words, window)
    false_positives, n_false_positives = arrays.flatten_lists(batch["cleared"])
    text_idx = arrays.row_indices(n_false_positives)
    hashes, starts = (field.to_numpy() for field in false_positives.flatten())
    is_duplicate[
        (words.first[text_idx] + starts)[
            hashes == batch["text_hash"].to_numpy()[text_idx]
        ]
    ] = False
    is_removed = arrays.coverage_mask(np.flatnonzero(is_duplicate), window, len(words))

    sizes = np.diff(words.starts)
    offsets = arrays.lengths_to_offsets(
        arrays.row_sums(sizes * ~is_removed, words.first)
    )
    cleaned = (
        binary_array(words.data[np.repeat(~is_removed, sizes)], offsets)
        .cast(pa.binary())
        .view(pa.string())
    )
    n_removed = arrays.row_sums(is_removed, words.first)
    removed = _build_removed_ranges(is_removed, words)
    return [
        batch["doc_id"],
        words.per_text,
        n_removed,
        pc.ascii_rtrim(cleaned, " "),
        removed,
        batch["n_copies"],
    ]


def _build_removed_ranges(is_removed: np.ndarray, words: Words) -> pa.Array:
    text_idx = arrays.row_indices(words.per_text)
    runs = arrays.run_offsets(is_removed, text_idx)
    is_removed_run = is_removed[runs[:-1]]
    run_text_idx = text_idx[runs[:-1][is_removed_run]]
    bounds = [
        (bound[is_removed_run] - words.first[run_text_idx]).astype(np.int32)
        for bound in (runs[:-1], runs[1:])
    ]
    list_offsets = np.searchsorted(run_text_idx, np.arange(len(words.first)))
    return arrays.list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), list_offsets
    )
