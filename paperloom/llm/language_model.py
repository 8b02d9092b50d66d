"""Score full documents with a GRU language model trained on the corpus itself.

The network predicts each token's unit (word class) from all preceding tokens in the document. Within a shared unit, a
word's probability is proportional to its exact corpus count with add-one smoothing. Only the common word counts are
broadcast; rare words grow in number with the corpus, so their counts stay in a DataFrame and are joined.

Training runs for one epoch, split into phases. In each phase, every shard trains from the same weights using truncated
backpropagation, and the results are averaged (McDonald, Hall and Mann, NAACL 2010). Texts are assigned to shards by
hash, so the model does not depend on how the input is partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    pmod,
    xxhash64,
    zeroifnull,
)

from paperloom.llm.batches import (
    map_batches,
    map_groups,
    slice_by_bytes,
    sum_vectors,
    make_text_udf,
)
from paperloom.llm.kernels import gru
from paperloom.llm.kernels.arrays import list_array, lengths_to_offsets, row_sums
from paperloom.llm.kernels.words import binary_array, to_utf8_bytes
from paperloom.llm.model_files import read_arrays, write_arrays
from paperloom.llm.rows import with_row_ids
from paperloom.llm.vocabulary import WORD_PIECE_BYTES, Vocabulary, count_words
from paperloom.sources.inputs import repartition_small_scan

_ENCODED_SCHEMA = (
    "doc_id bigint, draw bigint, is_training boolean, units binary, "
    "n_tokens bigint, n_known bigint, log_counts double, log_mass double, rare_words array<binary>"
)
# Score in large batches, since throughput improves with the number of texts processed in parallel.
_SCORING_BYTES = 32 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``window`` is the truncated backpropagation length. Each shard makes about ``steps_per_shard`` updates.
    """

    shape: gru.ModelShape = gru.ModelShape()
    window: int = 16
    phases: int = 4
    tokens_per_shard: int = 1_000_000
    steps_per_shard: int = 200
    learning_rate: float = 0.02
    max_common_words: int = 1 << 19
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    vocabulary: Vocabulary
    weights: gru.Weights

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by :meth:`save`. Word counts are read lazily from ``model_dir`` at scoring time."""
        saved = read_arrays(spark, model_dir)
        counts_df = spark.read.parquet(f"{model_dir}/counts")
        weights = gru.Weights(gru.ModelShape(*saved["shape"].tolist()), saved["vector"])
        return cls(
            counts_df,
            Vocabulary.of(counts_df, weights.shape.n_units, int(saved["n_common"])),
            weights,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to a new directory. Weights are written last so that a partial save cannot be loaded."""
        self.counts.write.parquet(f"{model_dir}/counts")
        metadata = {
            "shape": astuple(self.weights.shape),
            "n_common": len(self.vocabulary.common),
        }
        write_arrays(spark, model_dir, {**metadata, "vector": self.weights.vector})

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each full text's log10 probability as ``score``, and its add-one unigram baseline as ``base_score``.

        Also returns ``doc_id``, ``n_tokens`` and ``n_known``, the number of tokens seen in training. A null or empty
        text is scored as a single end token. Every row is scored regardless of its ID. Other columns are ignored, and
        empty input produces an empty result.
        """
        return _score_encoded(
            self, _encode(_prepare_texts(docs_df, lit(False), seed=0), self.vocabulary)
        )


def train_language_model(
    docs_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on every full text, including duplicates. Nulls count as empty, and empty input gives a uniform model."""
    return train_and_score(docs_df, lit(True), training)[0]


def train_and_score(
    docs_df: DataFrame, learn_from: Column, training: TrainingConfig = TrainingConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Return a model trained on the rows matching ``learn_from`` and scores for all rows, in only two text scans."""
    texts = _prepare_texts(docs_df, learn_from, training.seed)
    counts_df = count_words(texts.filter("is_training"))
    vocabulary = Vocabulary.of(
        counts_df, training.shape.n_units, training.max_common_words
    )
    encoded_df = _encode(texts, vocabulary)
    model = LanguageModel(
        counts_df,
        vocabulary,
        _train(encoded_df.filter("is_training"), vocabulary, training),
    )
    return model, _score_encoded(model, encoded_df)


def _prepare_texts(docs_df: DataFrame, is_training: Column, seed: int) -> DataFrame:
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    return repartition_small_scan(
        docs_df.select(
            "doc_id", row_hash.alias("draw"), is_training.alias("is_training"), "text"
        )
    )


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode texts as units and rare words, precomputing score terms that need neither rare words nor the network."""
    vocabulary_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)
    return with_row_ids(
        map_batches(
            texts, partial(_encode_batch, vocabulary_broadcast), _ENCODED_SCHEMA
        )
    )


def _encode_batch(shared: Broadcast, batch: pa.RecordBatch) -> Iterator[list]:
    vocabulary = shared.value
    log_common_counts = np.append(np.log10(vocabulary.common_counts + 1), 0)
    for row_slice in slice_by_bytes(batch["text"], WORD_PIECE_BYTES):
        encoded = vocabulary.encode(batch["text"][row_slice])
        n_tokens = np.diff(encoded.unit_offsets)
        n_rare = row_sums(encoded.common_rows < 0, encoded.word_offsets)
        log_counts = row_sums(
            log_common_counts[encoded.common_rows], encoded.word_offsets, np.float64
        )
        yield [
            *batch[row_slice].columns[:-1],
            binary_array(encoded.units, encoded.units.itemsize * encoded.unit_offsets),
            n_tokens,
            n_tokens - n_rare - (vocabulary.n_texts == 0),
            log_counts + math.log10(vocabulary.n_texts + 1),
            row_sums(
                np.log10(vocabulary.mass)[encoded.units],
                encoded.unit_offsets,
                np.float64,
            ),
            list_array(
                encoded.rare_words.cast(pa.binary()), lengths_to_offsets(n_rare)
            ),
        ]


def _train(
    encoded_df: DataFrame, vocabulary: Vocabulary, training: TrainingConfig
) -> gru.Weights:
    weights = gru.Weights.initial(training.shape, vocabulary.frequencies, training.seed)
    n_shards = training.phases * max(
        1, math.ceil(vocabulary.n_tokens / training.phases / training.tokens_per_shard)
    )
    sharded_df = encoded_df.select(
        "draw", "units", pmod("draw", lit(n_shards)).alias("shard")
    )
    for phase in range(training.phases):
        phase_df = sharded_df.filter(col("shard") % training.phases == phase)
        learning_rate = training.learning_rate * (1 - phase / training.phases)
        train_fn = partial(
            _train_shard, start=weights.vector, training=training, rate=learning_rate
        )
        total = sum_vectors(
            map_groups(phase_df, ["shard"], train_fn, "change array<double>"),
            len(weights.vector) + 1,
        )
        weights = gru.Weights(
            training.shape,
            (weights.vector + total[1:] / max(total[0], 1)).astype(np.float32),
        )
    return weights


def _train_shard(
    shard: pa.Table, start: np.ndarray, training: TrainingConfig, rate: float
) -> list:
    """Train on one shard and return its token count, followed by its weight deltas scaled by that count."""
    units = np.frombuffer(
        b"".join(shard.sort_by("draw")["units"].to_pylist()), np.uint16
    )
    trained = gru.train(
        gru.Weights(training.shape, start),
        units,
        training.window,
        training.steps_per_shard,
        rate,
    )
    return [[len(units) * np.append(1.0, trained.vector - start)]]


def _score_encoded(model: LanguageModel, encoded_df: DataFrame) -> DataFrame:
    score_fn = partial(
        _log_likelihoods, shape=model.weights.shape, vector=model.weights.vector
    )
    log_units = make_text_udf(
        encoded_df.sparkSession, score_fn, "double", _SCORING_BYTES
    )("units") - col("log_mass")
    rare_counts_df = (
        encoded_df.select("row_no", explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row_no")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("n") + 1)).alias("log_rare_counts"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("log_rare_counts")
    log_total = math.log10(model.vocabulary.n_tokens + model.vocabulary.n_distinct + 1)
    scored_df = encoded_df.withColumn("log_units", log_units).join(
        rare_counts_df, "row_no", "left"
    )
    return scored_df.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_units")).alias("score"),
    )


def _log_likelihoods(
    texts: pa.Array, shape: gru.ModelShape, vector: np.ndarray
) -> np.ndarray:
    data, offsets = to_utf8_bytes(texts)
    return gru.log_likelihoods(
        gru.Weights(shape, vector), data.view(np.uint16), offsets // 2
    ) / math.log(10)
