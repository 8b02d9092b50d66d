import numpy as np
import pyarrow as pa
import pytest

from paperloom.llm import quality, queries
from paperloom.llm.kernels.boosting import BoostingConfig, fit_forest
from paperloom.llm.kernels.text_statistics import feature_matrix, text_statistics
from paperloom.llm.quality import train_quality_classifier
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows

# Rows with odd IDs contain synthetic low-quality text, with symbols between words.
LABELLED_ROWS = [
    (i, generate_text(i, 50).replace(" ", "$$$ " if i % 2 else " ")) for i in range(120)
]


def labels(*extra_rows: tuple):
    return make_df(
        "doc_id bigint, quality int",
        [*((i, 1 - i % 2) for i, _ in LABELLED_ROWS), *extra_rows],
    )


def test_forest_learns_xor_and_vectorized_predictions_match_tree_traversal():
    features = np.random.default_rng(1).random((4000, 5), np.float32)
    targets = ((features[:, 0] > 0.3) ^ (features[:, 3] > 0.6)).astype(int)
    forest = fit_forest(features[:3000], targets[:3000], BoostingConfig(n_trees=30))
    predicted = forest.predict(features[3000:])
    assert ((predicted > 0.5) == targets[3000:]).mean() > 0.97

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    log_odds = np.array(
        [
            forest.prior + sum(get_leaf_value(tree, row) for tree in range(30))
            for row in features[3000:3100]
        ]
    )
    assert predicted[:100] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_statistics_match_expected_values():
    actual = {
        name: values[0]
        for name, values in text_statistics(
            pa.array(["Go go go.\n\n#1 go\n#1 go"])
        ).items()
    }
    expected = {
        "n_words": 7,
        "repeated_words": 3 / 7,
        "commonest_word": 3 / 7,
        "symbol_bytes": 2 / 22,
    }
    expected |= {
        "n_lines": 3,
        "repeated_lines": 1 / 3,
        "finished_lines": 1 / 3,
        "capitalised_words": 1 / 7,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    texts = pa.array([text for _, text in make_edge_case_rows()[:10]] + ["\n", "a\n"])
    unbatched_features = np.vstack(
        [feature_matrix(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert (
        np.array_equal(feature_matrix(texts), unbatched_features)
        and not unbatched_features[:2].any()
    )


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    docs = with_conflicting_columns(documents([*LABELLED_ROWS, *make_edge_case_rows()]))
    edge_case_labels = labels(
        (0, 1), (None, 1), (1001, 0), (1005, None), (1006, 7), (5000, 0)
    )
    classifier = train_quality_classifier(
        docs, with_conflicting_columns(edge_case_labels)
    )
    scores = rows(classifier.score(docs).select("doc_id", "score"))
    assert len(scores) == docs.count() and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[1001] == dict(scores)[1002]
    unseen_docs = with_conflicting_columns(
        documents(
            [
                (1, generate_text(500, 60)),
                (2, generate_text(501, 60).replace(" ", "$$$ ")),
            ]
        )
    )
    assert rows(classifier.keep_good(unseen_docs)) == rows(
        unseen_docs.where("doc_id = 1")
    )


def test_training_sample_is_capped_at_max_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_forest", lambda features, *_: features)
    samples = [
        train_quality_classifier(
            documents(LABELLED_ROWS, n), labels(), max_rows=25
        ).forest
        for n in (2, 9)
    ]
    assert len(samples[0]) == 25 and np.array_equal(*samples)


def test_empty_training_set_gives_neutral_score(spark):
    classifier = train_quality_classifier(documents([]), labels())
    assert rows(classifier.score(documents([(1, "a")]))) == [(1, "a", 0.5)]
    assert classifier.keep_good(documents([])).isEmpty()


def test_held_out_accuracy(spark, large_dir):
    ground_truth = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out = (
        queries.quality_scores(spark, large_dir)
        .where("held_out")
        .join(ground_truth, "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert held_out.predicted[held_out.quality == 1].mean() > 0.99
