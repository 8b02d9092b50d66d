"""Polarity and subjectivity models trained on rated texts, using ridge regression on hashed word features."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    var_pop,
    when,
)

from paperloom.functions.text import terms_sql
from paperloom.learning.training import training_set
from paperloom.operators.sentiment import Scorer

SCORE_RANGES = {"polarity": (-1.0, 1.0), "subjectivity": (0.0, 1.0)}
# A word up to two tokens after a negator is hashed as a separate, negated feature.
NEGATORS = ("not", "no", "never", "hardly")
_N_FEATURES = 2**17
# Regularization strength: shrinks a word's weight as if it also appeared in this many texts with the mean rating.
_PRIOR_TEXTS = 15
# Hashes of the words, negated words and suffixes in ``text``. The single-element array avoids recomputing the terms.
_HASHES_SQL = f"""transform(array({terms_sql("text")}), terms -> concat(
    transform(terms, (term, i) -> xxhash64(
        if(get(terms, i - 1) IN {NEGATORS} OR get(terms, i - 2) IN {NEGATORS}, '!' || term, term))),
    transform(terms, term -> xxhash64('-' || right(term, 2)))))[0]"""


def train_scorer(samples: DataFrame, path: str) -> None:
    """Train one model per measure on samples with a non-null text and rating, and save them to a new directory."""
    featurized = _with_features(samples.filter(isnotnull("text"))).select(
        "sample_id", "_features", *SCORE_RANGES
    )
    with training_set(featurized, "sample_id") as train_df:
        for measure in SCORE_RANGES:
            rated = train_df.filter(isnotnull(measure))
            n_rated, stddev = rated.agg(count("*"), F.stddev(measure)).first()
            # Spark divides the penalty by the label standard deviation, and averages the loss over the rows.
            penalty = _PRIOR_TEXTS * (stddev or 0.0) / max(n_rated, 1)
            ridge = LinearRegression(
                featuresCol="_features",
                labelCol=measure,
                predictionCol="_prediction",
                regParam=penalty,
                standardization=False,
                maxIter=15,
            )
            ridge.fit(rated).save(f"{path}/{measure}")


class LearnedScorer(Scorer):
    """Scores sentiment with the models saved by :func:`train_scorer`."""

    def __init__(self, path: str):
        self._models = {
            measure: LinearRegressionModel.load(f"{path}/{measure}")
            for measure in SCORE_RANGES
        }

    def score(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        scored = _with_features(df)
        for measure, (low, high) in SCORE_RANGES.items():
            clipped = when(
                isnotnull("text"), greatest(lit(low), least(lit(high), "_prediction"))
            )
            scored = (
                self._models[measure]
                .transform(scored)
                .withColumn(measure, clipped)
                .drop("_prediction")
            )
        return scored.drop("_features")

    def register(self, spark: SparkSession, name: str = "sentiment") -> None:
        def build_score_sql(measure: str, low: float, high: float) -> str:
            # A model has a fixed number of weights, so they can always be inlined in the expression.
            model = self._models[measure]
            weights_csv = ",".join(
                f"{weight:.12g}" for weight in model.coefficients.toArray()
            )
            weights = f"from_json('[{weights_csv}]', 'array<double>')"
            total = f"aggregate(features, {model.intercept}d, (total, feature) -> total + {weights}[feature])"
            return f"if(features IS NULL, NULL, greatest({low}d, least({high}d, {total}))) AS {measure}"

        # Compute the same feature indices as ``HashingTF``.
        features = f"array_distinct(transform({_HASHES_SQL}, hashed -> pmod(hash(hashed), {_N_FEATURES})))"
        scores = ", ".join(
            build_score_sql(measure, *bounds)
            for measure, bounds in SCORE_RANGES.items()
        )
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(text STRING)
            RETURN transform(array({features}), features -> struct({scores}))[0]
        """)


def held_out_errors(
    predictions: DataFrame, test_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Return each measure's test ``rms_error``, alongside that of a baseline that always predicts the training mean."""

    def unpivot_measures(df: DataFrame, value_column: str) -> DataFrame:
        return df.unpivot(
            "sample_id", list(SCORE_RANGES), "measure", value_column
        ).dropna()

    means = (
        unpivot_measures(train_df.filter(isnotnull("text")), "rating")
        .groupBy("measure")
        .agg(avg("rating").alias("mean"))
    )
    errors = (
        unpivot_measures(predictions, "predicted")
        .join(unpivot_measures(test_df, "rating"), ["sample_id", "measure"])
        .groupBy("measure")
        .agg(
            sqrt(avg((col("predicted") - col("rating")) ** 2)).alias("rms_error"),
            avg("rating").alias("test_mean"),
            var_pop("rating").alias("test_variance"),
        )
    )
    baseline = sqrt(col("test_variance") + (col("test_mean") - col("mean")) ** 2)
    return errors.join(means, "measure").select(
        "measure", "rms_error", baseline.alias("baseline_rms_error")
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add a binary ``_features`` vector of the text's hashed words, negated words and suffixes."""
    hashing_tf = HashingTF(
        inputCol="_hashes", outputCol="_features", numFeatures=_N_FEATURES, binary=True
    )
    return hashing_tf.transform(
        df.withColumn("_hashes", coalesce(expr(_HASHES_SQL), array()))
    ).drop("_hashes")
