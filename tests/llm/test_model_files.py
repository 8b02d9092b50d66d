import pytest
from pyspark.errors import AnalysisException

from paperloom.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    train_language_model,
)
from paperloom.llm.model_files import read_arrays, write_arrays
from paperloom.llm.quality import QualityClassifier, train_quality_classifier
from tests.llm.corpus import documents, generate_text
from tests.support import make_df, rows

# Rows with odd IDs contain synthetic low-quality text, with symbols between words.
TRAINING_ROWS = [
    (i, generate_text(i, 50).replace(" ", "$$$ " if i % 2 else " a "))
    for i in range(40)
]
UNSEEN_ROWS = [
    (1, generate_text(1, 70).replace(" ", " a ")),
    (2, "x$$$ " * 50),
    (3, None),
    (None, ""),
]


def test_classifier_round_trips_and_rejects_mismatched_features(spark, tmp_path):
    labels = make_df(
        "doc_id bigint, quality int", ((i, 1 - i % 2) for i, _ in TRAINING_ROWS)
    )
    classifier = train_quality_classifier(documents(TRAINING_ROWS), labels)
    unseen_docs = documents(UNSEEN_ROWS)
    classifier.save(spark, f"{tmp_path}/model")
    assert rows(
        QualityClassifier.load(spark, f"{tmp_path}/model").score(unseen_docs)
    ) == rows(classifier.score(unseen_docs))

    write_arrays(
        spark,
        f"{tmp_path}/other",
        read_arrays(spark, f"{tmp_path}/model") | {"statistics": ["n_words"]},
    )
    with pytest.raises(ValueError):
        QualityClassifier.load(spark, f"{tmp_path}/other")


def test_language_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    model = train_language_model(
        documents(TRAINING_ROWS),
        TrainingConfig(max_common_words=30, phases=1, steps_per_shard=5),
    )
    model_dir = f"{tmp_path}/model"
    unseen_docs = documents(UNSEEN_ROWS)
    model.save(spark, model_dir)
    assert rows(LanguageModel.load(spark, model_dir).score(unseen_docs)) == rows(
        model.score(unseen_docs)
    )
    with pytest.raises(AnalysisException):
        model.save(spark, model_dir)
