"""Gazetteer-based named entity recognition.

Mentions are the leftmost-longest token sequences that match a gazetteer phrase. Matching is case-sensitive and
ignores the separators between tokens. A token of ASCII digits outside any phrase match is tagged CARDINAL.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from paperloom.functions.literals import longest_match_regex, sql_lookup, sql_string
from paperloom.functions.loading import WorkerCachedLoader, distribute_table
from paperloom.functions.text import (
    GAP_CHAR,
    TOKEN_CHAR,
    normalize_entity,
    tokens_with_separators,
    tokens,
)
from paperloom.operators.groups import join_lookup
from paperloom.session import ship_package

CARDINAL = "CARDINAL"
MAX_INLINE_PHRASES = 50_000
MAX_INLINE_PHRASE_LENGTH = 1_000


class Tagger(ABC):
    """Base class for extracting entities from the ``text`` column of rows uniquely identified by ``key_cols``.

    Results keep every input column except ``text``. Text that is null or has no entities produces no rows.
    """

    @abstractmethod
    def spans(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return one row per mention: ``start_pos`` and ``end_pos`` in code points, ``entity`` and ``category``."""

    def mentions(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return one row per mention: zero-based ``mention_no``, ``entity`` and ``category``."""
        mention_no = (
            row_number().over(Window.partitionBy(*key_cols).orderBy("start_pos")) - 1
        )
        return (
            self.spans(df, key_cols)
            .withColumn("mention_no", mention_no)
            .drop("start_pos", "end_pos")
        )

    @abstractmethod
    def register(self, spark: SparkSession, name: str = "extract_entities") -> None:
        """Register the SQL function ``name(text)``, which returns an array of mentions (empty for null text)."""


def register_finder(
    spark: SparkSession,
    name: str,
    find_mentions: Callable[[list[str]], Iterable[Iterable[tuple]]],
) -> None:
    """Register ``find_mentions`` as a SQL UDF. It maps non-null texts to each text's (entity, category) pairs."""
    mention_type = pa.struct([("entity", pa.string()), ("category", pa.string())])

    @arrow_udf("array<struct<entity: string, category: string>>")
    def extract_mentions(texts: pa.Array) -> pa.Array:
        results = iter(find_mentions(texts.drop_null().to_pylist()))
        pairs_per_row = (
            next(results) if has_text else ()
            for has_text in texts.is_valid().to_pylist()
        )
        normalized = [
            [(entity.replace("\n", ","), category) for entity, category in pairs]
            for pairs in pairs_per_row
        ]
        return pa.array(normalized, pa.list_(mention_type))

    ship_package(spark)
    spark.udf.register(name, extract_mentions)


def gazetteer_tagger(
    gazetteer: DataFrame, max_inline_phrases: int = MAX_INLINE_PHRASES
) -> Tagger:
    """Build a tagger from a table of ``phrase`` and ``category``. Duplicate phrases keep the smallest category.

    A gazetteer within the phrase count and length limits is matched inline, without a shuffle. A larger one
    is joined to the tokenized text. Both strategies return the same mentions.
    """
    phrases = gazetteer.select(
        array_join(tokens("phrase"), " ").alias("phrase"), "category"
    ).filter("phrase != ''")
    phrases = phrases.groupBy("phrase").agg(F.min("category").alias("category"))
    inlinable_phrase = when(
        F.length("phrase") <= MAX_INLINE_PHRASE_LENGTH, col("phrase")
    )
    entries = phrases.select(inlinable_phrase, "category").take(max_inline_phrases + 1)
    if len(entries) > max_inline_phrases or any(
        phrase is None for phrase, _ in entries
    ):
        return JoinTagger(phrases)
    return InlineTagger(dict(sorted(entries)))


class InlineTagger(Tagger):
    """Tagger that compiles a small gazetteer, a mapping of space-joined tokens to categories, into one regex."""

    def __init__(self, categories: Mapping[str, str]):
        first_chars = "".join(sorted({phrase[0] for phrase in categories}))
        phrase_pattern = longest_match_regex(sorted(categories)).replace(
            " ", f"{GAP_CHAR}++"
        )
        # Each match resumes where the previous one ended, skips whole tokens and captures the next mention in group 1.
        skip_pattern = rf"\G{GAP_CHAR}*+(?>{TOKEN_CHAR}++{GAP_CHAR}*+)*?"
        self._pattern = rf"{skip_pattern}(?=[0-9{first_chars}])({phrase_pattern}|[0-9]+)(?!{TOKEN_CHAR})"
        lookup_key_sql = f"regexp_replace(entity, {sql_string(f'{GAP_CHAR}+')}, ' ')"
        self._category_sql = f"coalesce({sql_lookup(categories, 'string', lookup_key_sql)}, '{CARDINAL}')"

    def mentions(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return self._labelled(
            df.select("*", posexplode(self._matches(1)).alias("mention_no", "entity"))
        )

    def spans(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        match_lengths = transform(self._matches(0), lambda match: F.length(match))
        matches = arrays_zip(
            match_lengths.alias("advance"), self._matches(1).alias("entity")
        )
        end = (
            F.sum("_match.advance")
            .over(Window.partitionBy(*key_cols).orderBy("_number"))
            .cast("int")
        )
        return self._labelled(
            df.select("*", posexplode(matches).alias("_number", "_match"))
            .withColumns(
                {
                    "start_pos": end - F.length("_match.entity"),
                    "end_pos": end,
                    "entity": "_match.entity",
                }
            )
            .drop("_number", "_match")
        )

    def register(self, spark: SparkSession, name: str = "extract_entities") -> None:
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(text STRING)
            RETURNS ARRAY<STRUCT<entity: STRING, category: STRING>>
            RETURN transform(
                regexp_extract_all(coalesce(text, ''), {sql_string(self._pattern)}, 1),
                entity -> named_struct('entity', replace(entity, '\\n', ','), 'category', {self._category_sql})
            )
        """)

    def _matches(self, group: int) -> Column:
        return regexp_extract_all("text", lit(self._pattern), group)

    def _labelled(self, matches: DataFrame) -> DataFrame:
        labels = {
            "entity": normalize_entity("entity"),
            "category": expr(self._category_sql),
        }
        return matches.drop("text").withColumns(labels)


class JoinTagger(Tagger):
    """Tagger that joins token n-grams to a gazetteer of any size. Phrases must be distinct, space-joined tokens.

    A SQL UDF can't perform a join, so the registered function loads the gazetteer once per worker instead.
    """

    def __init__(self, phrases: DataFrame):
        self._phrases = phrases
        lengths = phrases.select(size(split("phrase", " "))).distinct().collect()
        self._lengths = sorted({1, *(length for (length,) in lengths)})

    def register(self, spark: SparkSession, name: str = "extract_entities") -> None:
        get_finder = WorkerCachedLoader(
            partial(_PhraseFinder, distribute_table(self._phrases))
        )
        register_finder(spark, name, lambda texts: map(get_finder(), texts))

    def spans(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        matches = _select_leftmost_longest(self._candidates(df, key_cols), key_cols)
        return (
            df.drop("text")
            .join(matches, list(key_cols))
            .withColumn("entity", normalize_entity("entity"))
        )

    def _candidates(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        token_window = Window.partitionBy(*key_cols).orderBy("token_no")
        tokenized = df.select(
            *key_cols,
            posexplode(tokens_with_separators("text")).alias("token_no", "stretch"),
        ).select(
            *key_cols,
            (F.sum(F.length("stretch")).over(token_window) - F.length("stretch")).alias(
                "offset"
            ),
            collect_list("stretch")
            .over(token_window.rowsBetween(0, self._lengths[-1] - 1))
            .alias("ahead"),
        )
        lengths = F.filter(lit(self._lengths), lambda length: length <= size("ahead"))
        ngrams = transform(
            lengths, lambda length: array_join(F.slice("ahead", 1, length), "")
        )
        phrases = tokenized.select(
            *key_cols, "offset", explode(ngrams).alias("run")
        ).select(
            *key_cols,
            (col("offset") + F.length("run")).cast("int").alias("end_pos"),
            regexp_replace("run", f"^{GAP_CHAR}+", "").alias("entity"),
            array_join(tokens("run"), " ").alias("phrase"),
        )
        return (
            join_lookup(phrases, self._phrases, ["phrase"], "left")
            .filter(col("category").isNotNull() | col("phrase").rlike(r"^[0-9]+\z"))
            .select(
                *key_cols,
                (col("end_pos") - F.length("entity")).alias("start_pos"),
                "end_pos",
                "entity",
                coalesce("category", lit(CARDINAL)).alias("category"),
            )
        )


class _PhraseFinder:
    """Match a single text against an in-memory gazetteer."""

    _TOKEN = regex.compile(f"({TOKEN_CHAR}+)")

    def __init__(self, read_phrases: Callable[[], pa.Table]):
        self._categories = dict(zip(*read_phrases().to_pydict().values()))
        self._lengths: dict[str, set[int]] = {}
        for phrase in self._categories:
            self._lengths.setdefault(phrase.partition(" ")[0], set()).add(
                phrase.count(" ") + 1
            )

    def __call__(self, text: str) -> Iterator[tuple[str, str]]:
        parts = self._TOKEN.split(text)
        words, pos = parts[1::2], 0
        while pos < len(words):
            ngrams = (
                words[pos : pos + length]
                for length in self._lengths.get(words[pos], ())
            )
            if match := max(
                (ngram for ngram in ngrams if " ".join(ngram) in self._categories),
                key=len,
                default=None,
            ):
                yield "".join(
                    parts[2 * pos + 1 : 2 * (pos + len(match))]
                ), self._categories[" ".join(match)]
            elif words[pos].isascii() and words[pos].isdigit():
                yield words[pos], CARDINAL
            pos += len(match) if match else 1


def _select_leftmost_longest(
    candidates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Select non-overlapping leftmost-longest spans, scanning sequentially only within groups of overlapping spans."""
    span_window = Window.partitionBy(*key_cols).orderBy("start_pos", desc("end_pos"))
    prev_max_end = F.max("end_pos").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        "start_pos",
        (-col("end_pos")).alias("longest_first"),
        "end_pos",
        "entity",
        "category",
    )
    selected_spans = aggregate(
        "chain",
        F.slice("chain", 1, 1),
        lambda acc, next_span: when(
            next_span.start_pos >= element_at(acc, -1).end_pos,
            concat(acc, array(next_span)),
        ).otherwise(acc),
    )
    return (
        candidates.withColumn("opens_chain", col("start_pos") >= prev_max_end)
        .withColumn("chain_no", count_if("opens_chain").over(span_window))
        .groupBy(*key_cols, "chain_no")
        .agg(sort_array(collect_list(span)).alias("chain"))
        .select(*key_cols, inline(selected_spans))
        .drop("longest_first")
    )
