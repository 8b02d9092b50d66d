import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paperloom.llm import queries
from paperloom.llm.kernels import gru
from paperloom.llm.language_model import TrainingConfig, train_language_model
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

TINY_SHAPE = gru.ModelShape(n_classes=3, class_size=4, embedding=3, hidden=5)


def make_valid_weights(vector: np.ndarray) -> gru.Weights:
    weights = gru.Weights(TINY_SHAPE, vector)
    weights.separate_shares()
    return weights


@pytest.fixture
def weights() -> gru.Weights:
    return make_valid_weights(
        np.random.default_rng(1).normal(0, 0.7, len(gru.Weights(TINY_SHAPE).vector))
    )


def reference_gru_score(weights: gru.Weights, units) -> float:
    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(weights.shape.hidden), 0.0
    for prev_unit, unit in zip([gru.END, *units], units):
        preactivations = np.split(
            weights.gates @ np.concatenate([state, weights.embedding[prev_unit], [1]]),
            4,
        )
        reset, update = (1 / (1 + np.exp(-gate)) for gate in preactivations[:2])
        state = update * state + (1 - update) * np.tanh(
            preactivations[2] + reset * preactivations[3]
        )
        class_id, member_id = divmod(int(unit), weights.shape.class_size)
        total += log_softmax(weights.to_class @ state + weights.class_bias[:, 0])[
            class_id
        ]
        total += log_softmax(
            weights.to_member[class_id] @ state + weights.member_bias[class_id, :, 0]
        )[member_id]
    return total


def reference_ngram_scores(
    training: list[tuple], eval_rows: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return [*split_words(ascii_lower(text)), ""]

    counts = Counter(token for _, text in training for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    doc_token_counts = (
        (doc_id, [counts[token] for token in tokenize(text)])
        for doc_id, text in eval_rows
    )
    results = (
        (
            i,
            len(freqs),
            np.count_nonzero(freqs),
            math.fsum(math.log10((n + 1) / total) for n in freqs),
        )
        for i, freqs in doc_token_counts
    )
    return [(*row[:3], pytest.approx(row[3])) for row in sort_rows(results)]


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(2)
    window = (
        *rng.integers(0, TINY_SHAPE.n_units, (2, 7, 4)),
        rng.normal(size=(TINY_SHAPE.hidden, 4)),
    )

    def compute_loss(delta: np.ndarray) -> float:
        return gru.window_gradient(make_valid_weights(weights.vector + delta), *window)[
            0
        ]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in np.eye(len(weights.vector)) * 1e-6
    ]
    assert gru.window_gradient(weights, *window)[1] == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_hidden_state_persists_across_windows(weights):
    rng = np.random.default_rng(3)
    texts = [
        np.append(rng.integers(1, TINY_SHAPE.n_units, n), gru.END)
        for n in [0, 9000, *rng.integers(0, 60, 300)]
    ]
    log_likelihoods = gru.log_likelihoods(
        weights, np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    assert log_likelihoods == pytest.approx(
        [reference_gru_score(weights, text) for text in texts]
    )


def test_counts_are_exact_for_broadcast_and_joined_words(spark, as_on_a_cluster):
    train_rows = [
        *(
            (i, "The the THE end É é " * 5 + generate_text(i % 7, 30))
            for i in range(20)
        ),
        *make_edge_case_rows(),
    ]
    eval_rows = [*train_rows, (50, "the unseen ÉND")]
    model = train_language_model(
        with_conflicting_columns(documents(train_rows)),
        TrainingConfig(max_common_words=4, phases=1),
    )
    scores = rows(model.score(with_conflicting_columns(documents(eval_rows))))
    assert [row[:4] for row in scores] == reference_ngram_scores(train_rows, eval_rows)
    assert all(-math.inf < row[4] < 0 for row in scores)


def test_probabilities_sum_to_one_and_score_is_log_likelihood(spark):
    text = "a a a a b b b c c " * 3 + generate_text(1, 30)
    model = train_language_model(
        documents([(1, text)]),
        TrainingConfig(shape=TINY_SHAPE, max_common_words=3, phases=1),
    )
    vocabulary = model.vocabulary
    counts = Counter(split_words(text))

    def encode(text: str) -> np.ndarray:
        return vocabulary.encode(pa.array([text])).units

    emission_probs = {
        word: (n + 1) / vocabulary.mass[encode(word)[0]]
        for word, n in {**counts, "": 1}.items()
    }
    known_prob = sum(
        math.exp(reference_gru_score(model.weights, encode(word)[:1])) * prob
        for word, prob in emission_probs.items()
    )
    unknown_prob = sum(
        math.exp(reference_gru_score(model.weights, [u])) / vocabulary.mass[u]
        for u in set(vocabulary.ending_units)
    )
    assert known_prob + unknown_prob == pytest.approx(1, abs=1e-5)
    expected = reference_gru_score(model.weights, encode(text)) + sum(
        math.log(emission_probs[word]) for word in split_words(text)
    )
    assert model.score(documents([(1, text)])).first().score == pytest.approx(
        expected / math.log(10), rel=1e-5
    )


def test_model_learns_word_order_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    cycle = generate_text(2, 12).split()
    records = [(i, " ".join((cycle * 9)[rng.randrange(12) :])) for i in range(200)]
    model, repartitioned_model = (
        train_language_model(documents(records, n), TrainingConfig(phases=2))
        for n in (2, 11)
    )
    forward_row, reversed_row = rows(
        model.score(
            documents([(1, " ".join(cycle * 3)), (2, " ".join(cycle[::-1] * 3))])
        )
    )
    assert (
        forward_row[3] == pytest.approx(reversed_row[3])
        and reversed_row[4] < forward_row[3] < 4 * forward_row[4]
    )
    assert np.array_equal(model.weights.vector, repartitioned_model.weights.vector)


def test_empty_tables(spark):
    model = train_language_model(documents([]), TrainingConfig(phases=1))
    assert model.score(documents([])).isEmpty()
    assert rows(model.score(documents([(1, "a b")]))) == [
        (1, 3, 0, 0.0, pytest.approx(3 * math.log10(0.5), abs=1e-4))
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    records = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    train_rows = [row for row in records if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    assert rows(
        scores.select(["doc_id", "n_tokens", "n_known", "base_score"])
    ) == reference_ngram_scores(train_rows, records)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert len(held_out) == len(records) - len(train_rows)
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.25
