"""Lexicon-based polarity and subjectivity scoring, following De Smedt and Daelemans, "Pattern for Python" (2012).

Each opinion word in a text is a hit. An intensifier immediately before it multiplies both of its scores, and a
negator immediately before the word, or before that intensifier, multiplies its polarity by -0.5. Hits are clamped
to their valid ranges and averaged. Both scores are 0 for text with no hits, and null for null text.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    inline,
    isnotnull,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from paperloom.functions.literals import sql_lookup
from paperloom.functions.loading import WorkerCachedLoader, distribute_table
from paperloom.functions.text import split_segments, strip_noise, terms, terms_sql
from paperloom.operators.groups import find_hot_keys, salted_join

NEGATION = -0.5
# A polarity within this tolerance of 0 is rounding error, and counts as neither positive nor negative.
NEUTRAL = 1e-12
MAX_INLINE_WORDS = 50_000

# Sample one in this many texts up front to estimate which words are hot keys that would skew the join.
_TEXTS_PER_PROBE = 100
_ENTRY_FIELDS = ["kind", "polarity", "subjectivity", "factor"]
_ENTRY_TYPE = (
    "struct<kind: string, polarity: double, subjectivity: double, factor: double>"
)


class Scorer(ABC):
    """Scores the sentiment of the ``text`` column for rows identified by ``key``."""

    @abstractmethod
    def score(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``polarity`` (-1 to 1) and ``subjectivity`` (0 to 1) columns. Both are null for null text."""

    @abstractmethod
    def register(self, spark: SparkSession, name: str = "sentiment") -> None:
        """Register ``name(text)`` as a SQL function that returns both scores in a struct."""


def lexicon_scorer(
    lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> Scorer:
    """Build a scorer that also outputs ``n_hits``, ``polarity_sum`` and ``subjectivity_sum`` for aggregating texts.

    A lexicon with at most ``max_inline_words`` entries is inlined to avoid a shuffle. A larger one is joined
    to the text's tokens. Both produce the same scores.
    """
    entries = lexicon.select("word", struct(*_ENTRY_FIELDS).alias("entry")).distinct()
    first_entries = entries.take(max_inline_words + 1)
    if len(first_entries) > max_inline_words:
        return JoinScorer(entries)
    return InlineScorer({word: entry.asDict() for word, entry in first_entries})


class InlineScorer(Scorer):
    """Looks up words in a small lexicon embedded in the SQL expression."""

    def __init__(self, entries: Mapping[str, Mapping]):
        entries_sql = f"transform({terms_sql('text')}, word -> {sql_lookup(entries, _ENTRY_TYPE, 'word')})"
        self._totals_sql = _totals_sql(entries_sql)

    def score(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return df.select("*", inline(expr(self._totals_sql)))

    def register(self, spark: SparkSession, name: str = "sentiment") -> None:
        _register_scoring_function(spark, name, self._totals_sql)


class JoinScorer(Scorer):
    """Looks up words in a lexicon of any size by joining it to the tokens.

    The registered SQL function can't use a join, so it looks up tokens in a lexicon loaded once per worker.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries

    def score(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        words = df.select(
            *key, isnotnull("text").alias("has_text"), posexplode_outer(terms("text"))
        )
        sorted_entries = sort_array(collect_list(struct("pos", "entry"))).entry
        sample = df.sample(1 / _TEXTS_PER_PROBE, seed=0).select(
            explode_outer(terms("text"))
        )
        hot_keys = find_hot_keys(
            sample.groupBy("col").agg((count("*") * _TEXTS_PER_PROBE).alias("count")),
            ["col"],
        )
        totals = (
            salted_join(
                words,
                self._entries.withColumnRenamed("word", "col"),
                ["col"],
                hot_keys,
                [*key, "pos"],
                "left",
            )
            .groupBy(*key, "has_text")
            .agg(when(col("has_text"), sorted_entries).alias("looked_up"))
            .select(*key, inline(expr(_totals_sql("looked_up"))))
        )
        return df.join(totals, list(key))

    def register(self, spark: SparkSession, name: str = "sentiment") -> None:
        get_lexicon = WorkerCachedLoader(distribute_table(self._entries))

        @arrow_udf(f"array<{_ENTRY_TYPE}>")
        def lookup_entries(words: pa.Array) -> pa.Array:
            entries = (
                get_lexicon()["entry"]
                .take(pc.index_in(words.values, get_lexicon()["word"]))
                .combine_chunks()
            )
            return pa.ListArray.from_arrays(
                words.offsets, entries, mask=words.is_null()
            )

        spark.udf.register(f"{name}_entries", lookup_entries)
        _register_scoring_function(
            spark, name, _totals_sql(f"`{name}_entries`({terms_sql('text')})")
        )


def _register_scoring_function(spark: SparkSession, name: str, totals_sql: str) -> None:
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(text STRING)
        RETURNS STRUCT<polarity: DOUBLE, subjectivity: DOUBLE>
        RETURN transform({totals_sql}, totals -> struct(totals.polarity, totals.subjectivity))[0]
    """)


def _totals_sql(entries_sql: str) -> str:
    """Build SQL that aggregates a text's lexicon entries (null for unknown words) into an array of one struct.

    Wrapping the entries in a single-element array binds them to a lambda variable, so they are evaluated once.
    """
    is_intensified = "get(entries, i - 1).kind = 'intensifier'"
    boost = f"if({is_intensified}, get(entries, i - 1).factor, 1d)"
    negation_factor = f"if(get(entries, i - if({is_intensified}, 2, 1)).kind = 'negator', {NEGATION}d, 1d)"
    hit = f"""named_struct(
        'polarity', greatest(-1d, least(1d, entry.polarity * {boost} * {negation_factor})),
        'subjectivity', greatest(0d, least(1d, entry.subjectivity * {boost})))"""
    return f"""transform(array({entries_sql}), entries -> aggregate(
        transform(entries, (entry, i) -> if(entry.kind = 'opinion', {hit}, null)),
        named_struct('n', 0, 'polarity', 0d, 'subjectivity', 0d),
        (total, hit) -> if(hit IS NULL, total, named_struct(
            'n', total.n + 1,
            'polarity', total.polarity + hit.polarity,
            'subjectivity', total.subjectivity + hit.subjectivity)),
        total -> named_struct(
            'n_hits', total.n,
            'polarity_sum', total.polarity,
            'subjectivity_sum', total.subjectivity,
            'polarity', total.polarity / greatest(total.n, 1),
            'subjectivity', total.subjectivity / greatest(total.n, 1))))"""


def is_positive(polarity: str) -> Column:
    return col(polarity) > NEUTRAL


def is_negative(polarity: str) -> Column:
    return col(polarity) < -NEUTRAL


def clean_segments(posts: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into one row per segment, replacing it with a 0-based ``segment_no`` and ``cleaned`` text."""
    segments = posts.select(
        "*", posexplode(split_segments(column)).alias("segment_no", "cleaned")
    )
    return segments.drop(column).withColumn("cleaned", strip_noise("cleaned"))
