"""Counting tokens with finite-state transducers that are compiled from a byte-level BPE tokenizer's file."""

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from paperloom import storage
from paperloom.llm.batches import make_text_udf
from paperloom.llm.kernels import arrays
from paperloom.llm.kernels.transducers import (
    SPECIAL_CHAR_CLASSES,
    CharClass,
    BpeTokenCounter,
    pretoken_starts,
)
from paperloom.llm.kernels.words import binary_array, to_code_points, to_utf8_bytes
from paperloom.sources.inputs import repartition_small_scan

_PIECE_BYTES = 2 << 20
# Bytes that map to themselves in a tokenizer file. All other bytes map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass
class TokenCounter:
    """Counts tokens using a tokenizer's ``merges`` (one per line, encoded as in its file) and ``added_tokens``."""

    merges: str
    added_tokens: list[str]

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Self:
        """Read a ``tokenizer.json``. A path without a scheme is treated as local."""
        return cls.from_json(
            storage.read_bytes(
                spark, path if "://" in path else Path(path).resolve().as_uri()
            )
        )

    @classmethod
    def from_json(cls, content: bytes) -> Self:
        """Raises ``ValueError`` for a tokenizer that is not plain byte-level BPE, whose counts would be wrong."""
        spec = json.loads(content)
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens", [])
        unsupported = [
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or spec.get("normalizer"),
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                [
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ],
            ),
            *(
                token.get(option)
                for token in added
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported):
            raise ValueError(
                "only byte-level BPE without normalisation or other options can be compiled"
            )
        merges = (
            merge if isinstance(merge, str) else " ".join(merge)
            for merge in model["merges"]
        )
        return cls("\n".join(merges), [token["content"] for token in added])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. Each added token counts as one and splits the text around it."""
        if not self.added_tokens:
            return self._count_plain(texts)
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        pattern = "|".join(
            "".join(rf"\x{{{ord(char):x}}}" for char in token)
            for token in longest_first
        )
        segments, n_segments = arrays.flatten_lists(
            pc.split_pattern_regex(texts.fill_null(""), pattern)
        )
        return (
            arrays.row_sums(
                self._count_plain(segments), arrays.lengths_to_offsets(n_segments)
            )
            + n_segments
            - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        (data, offsets), (code_points, char_offsets) = to_utf8_bytes(
            texts
        ), to_code_points(texts)
        char_classes = np.insert(
            self._kinds_of(code_points), char_offsets[1:], CharClass.END
        )
        is_start = np.ones(len(data) + 1, bool)
        is_start[:-1] = is_first_byte = data & 0xC0 != 0x80
        is_start[:-1][is_first_byte] = pretoken_starts(char_classes)[
            char_classes != CharClass.END
        ]
        starts = np.flatnonzero(is_start)
        # BPE merges never cross pre-token boundaries, so each distinct pre-token only needs to be processed once.
        pretokens = binary_array(data, starts).dictionary_encode()
        counts = np.array(
            self._merger.counts(pretokens.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return arrays.row_sums(
            counts[pretokens.indices.to_numpy()], np.searchsorted(starts, offsets)
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._known_kinds[code_points]
        is_uncached = char_classes == CharClass.END
        for code_point in np.unique(code_points[is_uncached]).tolist():
            self._known_kinds[code_point] = _classify_character(chr(code_point))
        char_classes[is_uncached] = self._known_kinds[code_points[is_uncached]]
        return char_classes

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, CharClass.END, np.uint8)

    @cached_property
    def _merger(self) -> BpeTokenCounter:
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(zip(count(0x100), non_printable))
        pairs = (line.split(" ") for line in self.merges.split("\n") if line)
        return BpeTokenCounter(
            [
                tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
                for pair in pairs
            ]
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the ``n_tokens`` column, without shuffling rows or truncating texts.

    Counts match the ``tokenizers`` library, excluding BOS and EOS tokens. Null or empty texts have zero tokens, and
    invalid UTF-8 bytes are treated as U+FFFD. Every row is counted, regardless of its other columns.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        TokenCounter.from_file(spark, tokenizer_path)
    )
    count_udf = make_text_udf(
        spark, lambda texts: counter.value.count(texts), "bigint", _PIECE_BYTES
    )
    return repartition_small_scan(docs).withColumn(
        "n_tokens", count_udf(make_valid_utf8("text"))
    )


def _classify_character(char: str) -> CharClass:
    """Classify a character using the tokenizer library's Unicode version, which may differ from Python's."""
    if char in SPECIAL_CHAR_CLASSES:
        return SPECIAL_CHAR_CLASSES[char]
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {"a": CharClass.LETTER, "1": CharClass.DIGIT, "!": CharClass.OTHER}
    return next(
        (
            char_class
            for example, char_class in examples.items()
            if len(split(example + char)) == 1
        ),
        CharClass.BLANK,
    )
