"""A named entity tagger trained on labelled spans.

A Naive Bayes classifier assigns each token a BIO label (beginning, inside or outside an entity of some category)
from the token, its neighbours, their word shapes and the separators between them. A lower-case word is classified
only if it appeared inside an entity during training, which skips most of the text. Training is a count aggregation
and the model is a table of counts, so it is exact, deterministic, and can scale beyond a single machine.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    length,
    lit,
    ln,
    min_by,
    pmod,
    posexplode_outer,
    regexp_extract,
    right,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from paperloom.functions.loading import WorkerCachedLoader, distribute_memmap_columns
from paperloom.functions.text import (
    GAP_CHAR,
    TOKEN_CHAR,
    normalize_entity,
    tokens_with_separators,
    tokens,
)
from paperloom.operators.entities import Tagger, register_finder
from paperloom.operators.groups import broadcast_if_small, count_batches
from paperloom.session import ship_package

MAX_BROADCAST_FEATURES = 300_000
TEXT_BYTES_PER_BATCH = 4 << 20
_BATCH_COLUMN = "_batch"
_OUTSIDE, _BEGINS, _CONTINUES = "O", "B", "I"
_SMOOTHING = 0.05
_TOKENS_PER_CHUNK = 4096
_SHAPES = {
    "lower": r"^\p{Ll}",
    "digits": r"^\p{N}+$",
    "capitals": r"^\p{Lu}{2,}$",
    "title": r"^\p{Lu}",
}
# Each feature combines (attribute, token offset) pairs. Positive offsets look ahead; "gap" is the preceding separator.
_FEATURES = (
    (("shape", 0),),
    (("word", 0),),
    (("shape", 0), ("ending", 0)),
    (("word", -1), ("word", 0)),
    (("word", 0), ("word", 1)),
    (("word", -1), ("gap", 0), ("shape", 0)),
    (("shape", 0), ("gap", 1), ("word", 1)),
    (("shape", -1), ("word", 0), ("shape", 1)),
    (("word", -2), ("shape", -1), ("gap", 0), ("shape", 0)),
    (("shape", -1), ("gap", 0), ("shape", 0), ("gap", 1), ("shape", 1)),
)
_FEATURE_COLUMNS = [f"feature_{i}" for i in range(len(_FEATURES))]
_OFFSETS = sorted({offset for feature in _FEATURES for _, offset in feature})


def train_tagger(samples: DataFrame, path: str) -> None:
    """Train on ``sample_id``, ``text`` and ``spans``, and save the model to a new directory.

    Rows with null spans are treated as unlabelled. Spans with a null field or out-of-bounds offsets are ignored.
    """
    labelled = samples.filter("text IS NOT NULL AND spans IS NOT NULL")
    start, end = col("start_pos"), col("end_pos")
    spans = labelled.select("sample_id", "text", inline("spans")).filter(
        (start >= 0) & (start < end) & (end <= length("text")) & isnotnull("category")
    )
    words = spans.select(
        explode(tokens(substr("text", start + 1, end - start))).alias("word")
    )
    words.select(_candidate_key(col("word")).alias("gate")).distinct().write.parquet(
        f"{path}/gates"
    )

    labels = (
        spans.withColumn("position", explode(sequence(start, end - 1)))
        .withColumn(
            "role", when(col("position") == start, _BEGINS).otherwise(_CONTINUES)
        )
        .groupBy("sample_id", col("position").alias("start_pos"))
        .agg(F.min(concat("role", "category")).alias("label"))
    )
    counts = (
        _candidates(
            labelled,
            ["sample_id"],
            _n_batches(labelled),
            _read_candidate_keys(samples.sparkSession, path),
        )
        .join(labels, ["sample_id", "start_pos"], "left")
        .select(
            explode(array(*_FEATURE_COLUMNS)).alias("feature"),
            coalesce("label", lit(_OUTSIDE)).alias("label"),
        )
        .groupBy("feature", "label")
        .count()
    )
    counts.write.parquet(f"{path}/counts")


@dataclass(frozen=True)
class _LabelParams:
    """Per-label ``names``, ``priors`` and ``unseen``, the weight of a known feature never observed with that label.

    Priors and weights are single precision, so their double-precision sums are exact in any order.
    """

    names: list[str]
    priors: np.ndarray
    unseen: np.ndarray

    def likeliest(
        self, features: np.ndarray, weights: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        """Return the index of the most likely label for each row of features.

        ``weights`` must be sorted by feature. Unknown features do not affect the score.
        """
        predictions = np.empty(len(features), np.int64)
        for start in range(0, len(features), _TOKENS_PER_CHUNK):
            chunk = slice(start, start + _TOKENS_PER_CHUNK)
            unique_features, inverse = np.unique(features[chunk], return_inverse=True)
            run_starts, run_lengths = _find_sorted_runs(
                weights["feature"], unique_features
            )
            feature_idx = np.arange(len(unique_features)).repeat(run_lengths)
            weight_idx = (
                np.arange(len(feature_idx))
                + (run_starts + run_lengths - run_lengths.cumsum())[feature_idx]
            )
            weight_matrix = (run_lengths > 0)[:, None] * self.unseen
            weight_matrix[feature_idx, weights["label_no"][weight_idx]] = weights[
                "weight"
            ][weight_idx]
            predictions[chunk] = (
                weight_matrix[inverse].sum(1, np.float64) + self.priors
            ).argmax(1)
        return predictions


class LearnedTagger(Tagger):
    """Tags entities with a model saved by :func:`train_tagger`. A span's ``entity`` is the exact substring it covers.

    Texts are hash-partitioned into batches of a few megabytes. Each batch's distinct features are joined with the
    model to look up only the weights it needs. This avoids shuffling tokens or their scores before labelling, and no
    task needs the whole model. Models with up to ``max_broadcast`` weights are broadcast for that join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_broadcast: int = MAX_BROADCAST_FEATURES,
    ):
        counts = spark.read.schema(
            "feature bigint, label string, count bigint"
        ).parquet(f"{path}/counts")
        totals = dict(counts.groupBy("label").agg(F.sum("count")).collect()) or {
            _OUTSIDE: 1
        }
        n_entries, names = counts.count(), sorted(totals)
        norms = [totals[name] + _SMOOTHING * n_entries for name in names]
        priors = np.log([totals[name] for name in names])
        unseen = np.log(np.divide(_SMOOTHING, norms))
        label_no = (array_position(lit(names), col("label")) - 1).cast("int")
        weight = ln((col("count") + _SMOOTHING) / get(lit(norms), label_no)).cast(
            "float"
        )
        self._labels = _LabelParams(
            names, priors.astype(np.float32), unseen.astype(np.float32)
        )
        self._weights = counts.select(
            "feature", label_no.alias("label_no"), weight.alias("weight")
        )
        self._is_small = n_entries <= max_broadcast
        self._gates = _read_candidate_keys(spark, path)

    def register(self, spark: SparkSession, name: str = "extract_entities") -> None:
        load_key_hashes = distribute_memmap_columns(
            self._gates.select(xxhash64("gate").alias("gate")), "gate"
        )
        load_tagger = WorkerCachedLoader(
            partial(
                _SingleTextTagger,
                distribute_memmap_columns(self._weights, "feature"),
                load_key_hashes,
                self._labels,
            )
        )
        register_finder(spark, name, lambda texts: map(load_tagger(), texts))

    def spans(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        mentions = self._find(df, key, "start_pos")
        end = (col("start_pos") + length("entity")).alias("end_pos")
        return mentions.select(
            *df.drop("text").columns, "start_pos", end, "entity", "category"
        )

    def mentions(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return self._find(df, key).withColumn("entity", normalize_entity("entity"))

    def _label(
        self, candidates: DataFrame, token_columns: list[str], n_batches: int
    ) -> DataFrame:
        """Return ``token_columns`` and the predicted ``label`` for candidates classified as part of an entity."""
        labels = self._labels

        def label_batch(batch: pa.Table, weights: pa.Table) -> pa.Table:
            features = np.column_stack(
                [batch[name].to_numpy() for name in _FEATURE_COLUMNS]
            )
            order = np.argsort(weights["feature"].to_numpy())
            predictions = labels.likeliest(
                features,
                {
                    name: weights[name].to_numpy()[order]
                    for name in weights.column_names
                },
            )
            return batch.select(token_columns).append_column(
                "label", pa.array(labels.names).take(predictions)
            )

        batch_features = candidates.select(
            _BATCH_COLUMN, explode(array(*_FEATURE_COLUMNS)).alias("feature")
        ).distinct()
        batch_weights = batch_features.join(
            broadcast(self._weights) if self._is_small else self._weights, "feature"
        )
        ship_package(candidates.sparkSession)
        return (
            candidates.select(_BATCH_COLUMN, *token_columns, *_FEATURE_COLUMNS)
            .groupBy(_BATCH_COLUMN)
            .cogroup(
                batch_weights.withColumnRenamed(_BATCH_COLUMN, "asker")
                .repartitionById(n_batches, "asker")
                .groupBy("asker")
            )
            .applyInArrow(
                label_batch,
                candidates.select(
                    *token_columns, lit("").alias("label")
                ).schema.toNullable(),
            )
            .filter(col("label") != _OUTSIDE)
        )

    def _find(
        self, df: DataFrame, key: Sequence[str], *position_columns: str
    ) -> DataFrame:
        """Merge labelled tokens into mentions. A full token sort runs only if a position column is requested."""
        n_batches = _n_batches(df)
        token_columns = [*key, "token_no", "gap", "word", *position_columns]
        labelled = self._label(
            _candidates(df, key, n_batches, self._gates), token_columns, n_batches
        )
        token_window = Window.partitionBy(*key).orderBy("token_no")
        is_adjacent = lag("token_no").over(token_window).eqNullSafe(col("token_no") - 1)
        token_text = (
            when(col("continues"), concat("gap", "word"))
            .otherwise(col("word"))
            .alias("piece")
        )
        mentions = (
            labelled.withColumn(
                "continues", is_adjacent & col("label").startswith(_CONTINUES)
            )
            .withColumn(
                "mention_no",
                (count_if(~col("continues")).over(token_window) - 1).cast("int"),
            )
            .groupBy(*key, "mention_no")
            .agg(
                array_join(
                    sort_array(collect_list(struct("token_no", token_text))).piece, ""
                ).alias("entity"),
                substr(min_by("label", "token_no"), lit(2)).alias("category"),
                *(F.min(column).alias(column) for column in position_columns),
            )
        )
        return df.drop("text").join(mentions, list(key))


class _SingleTextTagger:
    """Tags a single text the same way :class:`LearnedTagger` tags a DataFrame.

    A SQL function can't join, so this binary-searches the sorted model, memory-mapped from the executor's disk.
    """

    _STRETCH = regex.compile(rf"\G({GAP_CHAR}*+)({TOKEN_CHAR}++)")
    _SHAPE = regex.compile(
        "|".join(f"(?P<{name}>{pattern})" for name, pattern in _SHAPES.items()) + "|"
    )
    _BEYOND_TEXT = dict.fromkeys(["gap", "word", "shape"], "")

    def __init__(
        self,
        load_weights: Callable[[], dict],
        load_key_hashes: Callable[[], dict],
        labels: _LabelParams,
    ):
        self._weights = load_weights()
        self._gates = load_key_hashes()["gate"]
        self._labels = labels

    def __call__(self, text: str) -> Iterator[tuple[str, str]]:
        token_attrs = {
            i: {
                "gap": separator,
                "word": word,
                "shape": self._SHAPE.match(word).lastgroup or "",
                "ending": word[-3:],
            }
            for i, (separator, word) in enumerate(self._STRETCH.findall(text))
        }
        key_hashes = _hashes(
            [token["word"] if token["shape"] == "lower" else ""]
            for token in token_attrs.values()
        )
        candidate_idx = np.flatnonzero(
            _find_sorted_runs(self._gates, key_hashes)[1]
        ).tolist()
        features = _hashes(
            [
                name,
                *[
                    token_attrs.get(i + offset, self._BEYOND_TEXT)[attr]
                    for attr, offset in feature
                ],
            ]
            for i in candidate_idx
            for name, feature in zip(_FEATURE_COLUMNS, _FEATURES)
        )
        mentions, prev_idx = [], None
        for i, label_no in zip(
            candidate_idx,
            self._labels.likeliest(features.reshape(-1, len(_FEATURES)), self._weights),
        ):
            if (label := self._labels.names[label_no]) != _OUTSIDE:
                if prev_idx == i - 1 and label.startswith(_CONTINUES):
                    mentions[-1][0].append(
                        token_attrs[i]["gap"] + token_attrs[i]["word"]
                    )
                else:
                    mentions.append(([token_attrs[i]["word"]], label[1:]))
                prev_idx = i
        return (("".join(parts), category) for parts, category in mentions)


def _hashes(rows: Iterator[list[str]]) -> np.ndarray:
    """Compute Spark's ``xxhash64`` for each row. The initial seed is 42, and each value's hash seeds the next."""

    def hash_row(values: list[str]) -> int:
        digest = 42
        for value in values:
            digest = xxh64_intdigest(value.encode(), digest)
        return digest

    return np.fromiter(map(hash_row, rows), np.uint64).view(np.int64)


def _find_sorted_runs(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each value in a sorted array."""
    starts = sorted_array.searchsorted(values)
    return starts, sorted_array.searchsorted(values, "right") - starts


def _candidate_key(word: Column) -> Column:
    """Return the join key for candidate filtering: the word itself if lower-case, otherwise an empty string."""
    return when(word.rlike(_SHAPES["lower"]), word).otherwise("")


def _read_candidate_keys(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("gate string").parquet(f"{path}/gates")


def _n_batches(df: DataFrame) -> int:
    return max(
        count_batches(df, TEXT_BYTES_PER_BATCH),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _candidates(
    df: DataFrame, key: Sequence[str], n_batches: int, candidate_keys: DataFrame
) -> DataFrame:
    """Return the tokens that match ``candidate_keys``, partitioned by batch.

    Each row has the token's position, ``word``, preceding separator (``gap``) and hashed features.
    """

    def extract_word(segment: Column | str) -> Column:
        return regexp_extract(segment, f"{TOKEN_CHAR}+", 0)

    def offset_name(name: str, offset: int) -> str:
        return f"{name}_{_OFFSETS.index(offset)}" if offset else name

    def classify_shape(word: str) -> Column:
        return coalesce(
            *(
                when(col(word).rlike(pattern), name)
                for name, pattern in _SHAPES.items()
            ),
            lit(""),
        )

    end_pos = F.sum(length("stretch")).over(
        Window.partitionBy(_BATCH_COLUMN, *key).orderBy("token_no")
    )
    is_candidate = (_candidate_key(extract_word("stretch")) == col("gate")) & isnotnull(
        "stretch"
    )
    context_columns = {
        offset_name("stretch", n): coalesce(
            get("stretches", col("token_no") + n), lit("")
        )
        for n in _OFFSETS
        if n
    }
    features = (
        xxhash64(lit(name), *(offset_name(*component) for component in feature)).alias(
            name
        )
        for name, feature in zip(_FEATURE_COLUMNS, _FEATURES)
    )
    return (
        df.select(
            pmod(xxhash64(*key), lit(n_batches)).cast("int").alias(_BATCH_COLUMN),
            *key,
            "text",
        )
        .repartitionById(n_batches, _BATCH_COLUMN)
        .select(_BATCH_COLUMN, *key, tokens_with_separators("text").alias("stretches"))
        .select("*", posexplode_outer("stretches").alias("token_no", "stretch"))
        .withColumns(context_columns)
        .withColumn("ends_at", end_pos)
        .join(broadcast_if_small(candidate_keys), is_candidate, "left_semi")
        .withColumns(
            {
                offset_name("word", n): extract_word(offset_name("stretch", n))
                for n in _OFFSETS
            }
        )
        .withColumns(
            {
                offset_name("gap", n): regexp_extract(
                    offset_name("stretch", n), f"^{GAP_CHAR}*", 0
                )
                for n in _OFFSETS
            }
        )
        .withColumns(
            {
                offset_name("shape", n): classify_shape(offset_name("word", n))
                for n in _OFFSETS
            }
        )
        .withColumn("ending", right("word", lit(3)))
        .withColumn("start_pos", (col("ends_at") - length("word")).cast("int"))
        .select(_BATCH_COLUMN, *key, "token_no", "start_pos", "gap", "word", *features)
    )
