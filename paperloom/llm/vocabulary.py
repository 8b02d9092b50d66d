"""Exact corpus word counts, and the size-bounded vocabulary that tasks use to encode text.

A text is tokenized into ASCII-lowercased words followed by one end token. Each of the most frequent words has a
dedicated unit in the language model. All other words, including out-of-vocabulary words, map to shared units by their
two-byte suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, when

from paperloom.llm.batches import map_batches, slice_by_bytes
from paperloom.llm.kernels.arrays import lengths_to_offsets
from paperloom.llm.kernels.gru import END
from paperloom.llm.kernels.words import SPACE, Words, to_utf8_bytes
from paperloom.storage import materialize

WORD_PIECE_BYTES = 16 << 20
_MAX_COMMON_WORD_BYTES = 64
_N_SUFFIXES = 1 << 16


def count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` as bytes, with its suffix ``ending`` and count ``n``. The end token is the empty word."""
    partial_counts = map_batches(
        texts.select("text"), _count_batch, "word binary, ending int, n bigint"
    )
    return materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as ``units``, including end tokens, with each word's index in the common words (-1 if rare)."""

    units: np.ndarray
    word_offsets: np.ndarray
    common_rows: np.ndarray
    rare_words: pa.Array

    @property
    def unit_offsets(self) -> np.ndarray:
        return self.word_offsets + np.arange(len(self.word_offsets))


@dataclass(frozen=True)
class Vocabulary:
    """The ``common`` words with their counts and units, plus a suffix-to-unit mapping for all other words.

    ``mass`` is the sum of each unit's add-one smoothed word counts, plus one if the unit covers unknown words.
    """

    n_tokens: int
    n_distinct: int
    n_texts: int
    common: pa.Array
    common_counts: np.ndarray
    common_units: np.ndarray
    ending_units: np.ndarray
    frequencies: np.ndarray
    mass: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, n_units: int, max_common: int) -> Self:
        is_end = length("word") == 0
        totals = counts.groupBy(when(is_end, _N_SUFFIXES).otherwise(col("ending"))).agg(
            F.sum("n"), count("*")
        )
        suffixes, *columns = (column.to_numpy() for column in totals.toArrow().columns)
        suffix_totals = np.zeros((2, _N_SUFFIXES + 1), np.int64)
        suffix_totals[:, suffixes] = columns
        (n_tokens, n_distinct), n_texts = suffix_totals.sum(1).tolist(), int(
            suffix_totals[0, -1]
        )
        shared_tokens, shared_words = suffix_totals[:, :-1]

        common = _most_frequent_words(
            counts.filter(length("word").between(1, _MAX_COMMON_WORD_BYTES)), max_common
        )
        common_counts = common["n"].to_numpy()
        common_suffixes = common["ending"].to_numpy()
        n_dedicated = min(len(common), n_units * 3 // 4 - 1)
        np.subtract.at(
            shared_tokens, common_suffixes[:n_dedicated], common_counts[:n_dedicated]
        )
        np.subtract.at(shared_words, common_suffixes[:n_dedicated], 1)

        # Initial unit order: end token, dedicated words, suffix buckets. The last bucket holds all rarer suffixes.
        n_shared = min(n_units - 1 - n_dedicated, np.count_nonzero(shared_tokens) + 1)
        buckets = np.minimum(
            np.argsort(np.argsort(-shared_tokens, kind="stable")), n_shared - 1
        )
        dedicated_counts = np.append(n_texts, common_counts[:n_dedicated])
        padding = np.zeros(n_units - len(dedicated_counts) - n_shared)
        frequencies = np.concatenate(
            [dedicated_counts + 1, np.bincount(buckets, shared_tokens) + 1, padding]
        )
        mass = np.concatenate(
            [
                dedicated_counts + 1,
                np.bincount(buckets, shared_tokens + shared_words) + 1,
                padding + 1,
            ]
        )

        # Renumber units by frequency so that each class contains units of similar probability.
        order = np.append(END, 1 + np.argsort(-frequencies[1:], kind="stable"))
        unit_ids = np.argsort(order).astype(np.uint16)
        suffix_units = unit_ids[len(dedicated_counts) + buckets]
        common_units = np.append(
            unit_ids[1 : len(dedicated_counts)],
            suffix_units[common_suffixes[n_dedicated:]],
        )
        words = common["word"].combine_chunks().cast(pa.large_binary())
        tables = (
            words,
            common_counts,
            common_units,
            suffix_units,
            frequencies[order],
            mass[order],
        )
        return cls(n_tokens, n_distinct, n_texts, *tables)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        words, offsets = _split_words(texts)
        common_rows = pc.index_in(words, self.common).fill_null(-1).to_numpy()
        rare_words = words.filter(common_rows < 0).combine_chunks()
        units = np.append(self.common_units, np.uint16(END))[common_rows]
        units[common_rows < 0] = self.ending_units[_encode_suffixes(rare_words)]
        return EncodedTexts(
            np.insert(units, offsets[1:], END), offsets, common_rows, rare_words
        )


def _split_words(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and each text's offset into it."""
    chunks = (
        Words.of(pc.ascii_lower(texts[text_slice]))
        for text_slice in slice_by_bytes(texts)
    )
    words, counts = zip(*((chunk.to_arrow(), chunk.per_text) for chunk in chunks))
    return pa.chunked_array(words), lengths_to_offsets(np.concatenate(counts))


def _encode_suffixes(words: pa.Array) -> np.ndarray:
    """Encode the last two bytes of each word as an integer. Single-byte words are left-padded with a space."""
    data, offsets = to_utf8_bytes(words)
    penultimate = np.where(np.diff(offsets) > 1, data[offsets[1:] - 2], SPACE)
    return penultimate.astype(np.int32) << 8 | data[offsets[1:] - 1]


def _count_batch(batch: pa.RecordBatch) -> Iterator[list]:
    yield [[b""], [0], [batch.num_rows]]
    for text_slice in slice_by_bytes(batch["text"], WORD_PIECE_BYTES):
        words, counts = pc.value_counts(
            _split_words(batch["text"][text_slice])[0]
        ).flatten()
        yield [words, _encode_suffixes(words), counts]


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words by descending count. Words tied at the cutoff are dropped unless they all fit."""
    histogram = (
        counts.groupBy("n").count().orderBy(desc("n")).limit(limit + 1).toArrow()
    )
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    frequent = counts.filter(col("n") > int(excluded_counts.max(initial=0))).toArrow()
    return frequent.sort_by([("n", "descending"), ("word", "ascending")])
