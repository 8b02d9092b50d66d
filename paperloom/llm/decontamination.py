"""Benchmark contamination detection using spaced-seed hashing (Ma, Tromp and Li, Bioinformatics 2002).

A mask selects a subset of the words in a short window. Documents and benchmark items are hashed with each mask
at every position and joined on the hashes. Each hit aligns an item with a document, and the two are then
compared word by word. Only built-in Spark functions are used.
"""

import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from paperloom.llm.rows import ROW_KEY, text_hash, exclude_rows
from paperloom.operators.groups import broadcast_if_small
from paperloom.storage import materialize

MAX_BROADCAST_SEEDS = 1_000_000
_WORD = r"[\p{L}\p{N}]+"
# For any single substitution in a seven-word window, some placement of this mask skips the substituted word.
_SHORT_MASK, _SHORT_WINDOW = "11011", 7


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching configuration. An overlap is ``window`` consecutive words with up to ``substitutions`` mismatches.

    A mask selects the words at its 1 bits. For every combination of substitutions, some mask must fit in the window
    without selecting any of them. This is validated on construction, so the seeds produce no false negatives.

    An item shorter than the window must match in full. If it has at least seven words, one may differ, unless
    ``substitutions`` is 0. Items below ``min_words`` are treated as common phrases and reported instead of searched.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1101111", "110010111")
    min_words: int = 4

    def __post_init__(self):
        if self.min_words < 1:
            raise ValueError("min_words must be at least 1")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return the masks that find every overlap with an item of this length, or none if it is too short."""
        if n_words >= self.window:
            return tuple(self.masks)
        if n_words < self.min_words:
            return ()
        return (_SHORT_MASK if n_words >= _SHORT_WINDOW else "1" * n_words,)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find the longest overlap for each matching pair of document and benchmark item.

    Returns ``doc_id``, ``item_id``, the overlap's ``first_word`` in the document (0-based), its ``n_words`` and
    ``n_substituted``, its ``item_share``, and ``text_hash``. Words are case-insensitive runs of letters and digits, so
    punctuation and whitespace don't prevent a match. An item shorter than the window must match in full (see
    :class:`SpacedSeeds`), and any :func:`unsearched_items` trigger a warning. Null texts never match, duplicate rows
    are reported once, null ids are treated as regular ids, other columns are ignored, and empty input returns no rows.
    """
    items = benchmark.select(
        "item_id", xxhash64("text").alias("item_hash"), _tokenize_text().alias("words")
    )
    items = materialize(items.distinct())
    counts_by_length = dict(
        items.groupBy(least(size("words"), lit(seeds.window))).count().collect()
    )
    if n_unsearched := sum(
        n for length, n in counts_by_length.items() if not seeds.masks_for(length)
    ):
        warnings.warn(
            f"{n_unsearched} benchmark items are too short to search for; see unsearched_items",
            stacklevel=2,
        )
    texts = docs.select("doc_id", text_hash(), "text")
    aligned = _align_hits(texts, _seed_hits(texts, items, seeds, counts_by_length))
    compared = aligned.join(
        items, expr("item.item_id <=> item_id AND item.item_hash = item_hash")
    )
    word_matches = zip_with(
        "passage",
        F.slice("words", col("skipped") + 1, size("passage")),
        lambda a, b: a == b,
    )
    compared = compared.select(
        *ROW_KEY, "item_id", "item.n_words", "start", word_matches.alias("agrees")
    )

    spans = compared.select(
        "*", inline(_fuzzy_match_spans(col("agrees"), seeds.substitutions))
    )
    max_substitutions = when(col("n_words") >= _SHORT_WINDOW, 1).otherwise(0)
    is_full_match = (col("length") == col("n_words")) & (
        col("n_substituted") <= max_substitutions
    )
    overlap = struct(
        col("length").alias("n_words"),
        (-col("n_substituted")).alias("closeness"),
        (-col("start") - col("offset")).alias("earliness"),
        (col("length") / col("n_words")).alias("item_share"),
    )
    return (
        spans.filter((col("length") >= seeds.window) | is_full_match)
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.max(overlap).alias("best"))
        .selectExpr(
            "doc_id",
            "item_id",
            "-best.earliness AS first_word",
            "best.n_words",
            "-best.closeness AS n_substituted",
            "best.item_share",
            "text_hash",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_benchmark_overlaps`, preserving all columns."""
    return exclude_rows(docs, find_benchmark_overlaps(docs, benchmark, seeds))


def unsearched_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the ``item_id``, ``text`` and ``n_words`` of each distinct item that is too short to search for."""
    item_lengths = benchmark.select(
        "item_id", "text", size(_tokenize_text()).alias("n_words")
    )
    return item_lengths.filter(
        col("n_words") < min(seeds.min_words, seeds.window)
    ).distinct()


def _tokenize_text() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD), 0)


def _with_seeds(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Explode to one row per ``position`` in ``words`` and mask that fits there, with the masked hash as ``seed``."""
    position = col("position")
    n_words = size("words")

    def hash_seed(mask: str) -> Column:
        selected_words = (
            get("words", position + offset) for offset in _mask_offsets(mask)
        )
        return when(
            position + len(mask) <= n_words, xxhash64(lit(mask), *selected_words)
        )

    positions = sequence(lit(0), greatest(n_words - min(map(len, masks)), lit(0)))
    seeded = df.withColumn("position", explode(positions)).withColumn(
        "seed", explode(array(*map(hash_seed, masks)))
    )
    return seeded.filter(isnotnull("seed"))


def _seed_hits(
    texts: DataFrame, items: DataFrame, seeds: SpacedSeeds, lengths: Iterable[int]
) -> DataFrame:
    """Return the distinct candidate alignments (document, ``item``, ``shift``) with at least one matching seed."""
    item = struct("item_id", "item_hash", size("words").alias("n_words")).alias("item")
    # Hash documents with the short-item masks only if the benchmark contains such items.
    lengths_by_masks = {seeds.masks_for(seeds.window): {seeds.window}}
    for length in filter(seeds.masks_for, lengths):
        lengths_by_masks.setdefault(seeds.masks_for(length), set()).add(length)
    item_length = least(size("words"), lit(seeds.window))
    item_seed_dfs = (
        _with_seeds(items.filter(item_length.isin(group_lengths)), masks)
        for masks, group_lengths in lengths_by_masks.items()
    )
    seed_index = materialize(
        reduce(DataFrame.union, item_seed_dfs).select(
            "seed", item, col("position").alias("item_position")
        )
    )
    masks = sorted(set().union(*lengths_by_masks))
    doc_seeds = _with_seeds(
        texts.select(*ROW_KEY, _tokenize_text().alias("words")), masks
    ).drop("words")
    hits = doc_seeds.join(broadcast_if_small(seed_index, MAX_BROADCAST_SEEDS), "seed")
    return hits.select(
        *ROW_KEY, "item", (col("position") - col("item_position")).alias("shift")
    ).distinct()


def _align_hits(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each hit's aligned document ``passage``, its ``start``, and the count of leading item words ``skipped``."""
    # Bucket the hits so a document is tokenized once per bucket instead of once per hit.
    bucket = pmod(xxhash64("item"), lit(16))
    bucketed_hits = hits.groupBy(*ROW_KEY, bucket).agg(
        collect_list(struct("item", "shift")).alias("hits")
    )
    bucketed_hits = materialize(
        bucketed_hits.selectExpr("doc_id AS hit_id", "text_hash AS hit_hash", "hits")
    )
    n_hits = F.sum(size("hits"))
    join_condition = col("doc_id").eqNullSafe(col("hit_id")) & (
        col("text_hash") == col("hit_hash")
    )
    matched = texts.join(broadcast_if_small(bucketed_hits, size=n_hits), join_condition)
    matched = matched.select(*ROW_KEY, _tokenize_text().alias("words"), "hits").select(
        *ROW_KEY, "words", inline("hits")
    )
    start = greatest("shift", lit(0))
    skipped = greatest(-col("shift"), lit(0))
    passage = F.slice("words", start + 1, col("item.n_words") - skipped)
    return matched.select(
        *ROW_KEY,
        "item",
        start.alias("start"),
        skipped.alias("skipped"),
        passage.alias("passage"),
    )


def _fuzzy_match_spans(word_matches: Column, max_substitutions: int) -> Column:
    """Return the ``offset``, ``length`` and ``n_substituted`` of each maximal span within ``max_substitutions``."""
    mismatches = array_compact(
        transform(word_matches, lambda is_match, i: when(~is_match, i))
    )
    boundaries = concat(array(lit(-1)), mismatches, array(size(word_matches)))

    def build_spans(boundaries: Column) -> Column:
        n_substituted = least(size(boundaries) - 2, lit(max_substitutions))
        return transform(
            F.slice(boundaries, 1, size(boundaries) - n_substituted - 1),
            lambda boundary, i: struct(
                (boundary + 1).alias("offset"),
                (get(boundaries, i + n_substituted + 1) - boundary - 1).alias("length"),
                n_substituted.alias("n_substituted"),
            ),
        )

    # Wrap the boundaries in a single-element array so they are evaluated once instead of once per reference.
    return flatten(transform(array(boundaries), build_spans))
