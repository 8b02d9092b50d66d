"""Classify document quality using gradient-boosted trees trained on text statistics."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from paperloom.llm.batches import make_text_udf
from paperloom.llm.kernels.arrays import flatten_lists, list_array
from paperloom.llm.kernels.boosting import BoostingConfig, TreeEnsemble, fit_forest
from paperloom.llm.kernels.text_statistics import feature_matrix, text_statistics
from paperloom.llm.model_files import read_arrays, write_arrays
from paperloom.operators.groups import broadcast_if_small
from paperloom.sources.inputs import repartition_small_scan
from paperloom.storage import MaterializationScope

MAX_TRAINING_ROWS = 100_000
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Score documents by their text alone. Null text is scored as empty text, and empty input yields empty output."""

    forest: TreeEnsemble

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model. Raises ``ValueError`` if it was trained on other features, as scores would be wrong."""
        saved = read_arrays(spark, folder)
        if saved["statistics"].tolist() != _statistic_names():
            raise ValueError(
                f"the classifier in {folder} was fitted on other text statistics"
            )
        return cls(
            TreeEnsemble(
                saved["features"],
                saved["thresholds"],
                saved["leaves"],
                float(saved["prior"]),
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so that later batches of a corpus are scored consistently."""
        write_arrays(
            spark, folder, {**vars(self.forest), "statistics": _statistic_names()}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that each document is high quality."""
        return repartition_small_scan(docs).withColumn(
            "score", self._probability(docs.sparkSession)
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to documents scoring at least ``threshold``, leaving their columns unchanged."""
        return repartition_small_scan(docs).filter(
            self._probability(docs.sparkSession) >= threshold
        )

    def _probability(self, spark: SparkSession) -> Column:
        return make_text_udf(
            spark, lambda texts: self.forest.predict(feature_matrix(texts)), "double"
        )("text")


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityClassifier:
    """Train a classifier to predict ``labels.quality`` (0 or 1), joining labels to documents on ``doc_id``.

    Training uses at most ``max_rows`` labelled documents, those with the lowest ID hashes. Only their features are
    collected to the driver, about 100 bytes each. Null, invalid and unmatched labels are dropped, and rows with the
    same ID and label are deduplicated. With no training data, every text scores 0.5.
    """
    spark = docs.sparkSession
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    with MaterializationScope(spark) as scope:
        valid_labels = scope.materialize(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        # Downsample first so that each task contributes few rows to the top-k, regardless of the number of tasks.
        fraction = min(1.0, 2 * (max_rows + 100) / (valid_labels.count() + 1))
        candidates = valid_labels.withColumn(
            "draw", xxhash64("doc_id") / 2.0**64 + 0.5
        ).filter(col("draw") <= fraction)
        sample = scope.materialize(
            candidates.orderBy("draw", "quality").limit(max_rows)
        )
        labelled = repartition_small_scan(docs.select("doc_id", "text")).join(
            broadcast_if_small(sample), "doc_id"
        )
        features = make_text_udf(spark, _feature_lists, "array<float>")("text").alias(
            "features"
        )
        featurized = labelled.select("doc_id", "quality", features)
        table = (
            featurized.groupBy("doc_id", "quality")
            .agg(F.min("features").alias("features"))
            .toArrow()
        )
    n_features = len(_statistic_names())
    feature_rows = (
        flatten_lists(table["features"])[0].to_numpy().reshape(-1, n_features)
    )
    targets = table["quality"].to_numpy()
    order = np.lexsort([targets, table["doc_id"].to_numpy()])
    return QualityClassifier(fit_forest(feature_rows[order], targets[order], boosting))


def _statistic_names() -> list[str]:
    return list(text_statistics(pa.array([""])))


def _feature_lists(texts: pa.Array) -> pa.Array:
    features = feature_matrix(texts)
    return list_array(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )
