"""Evaluation of taggers and scorers against hand-labelled samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    some,
    sqrt,
    struct,
    try_divide,
)

from paperloom.operators.entities import Tagger
from paperloom.operators.sentiment import Scorer

_SPAN = ["sample_id", "start_pos", "end_pos", "category"]
_MEASURES = ["polarity", "subjectivity"]


def evaluate_tagger(samples: DataFrame, tagger: Tagger) -> DataFrame:
    """Compute precision, recall and F1 per category, requiring an exact match on start, end and category."""
    labelled = samples.filter("text IS NOT NULL AND spans IS NOT NULL")
    labels = (
        labelled.select("sample_id", inline("spans"))
        .dropna()
        .select(*_SPAN, lit(True).alias("is_label"))
    )
    predictions = tagger.spans(
        labelled.select("sample_id", "text"), ["sample_id"]
    ).select(*_SPAN, lit(False))
    return (
        labels.union(predictions)
        .groupBy(*_SPAN)
        .agg(
            some("is_label").alias("labelled"),
            some(~col("is_label")).alias("predicted"),
        )
        .groupBy("category")
        .agg(
            count_if("labelled").alias("n_labelled"),
            count_if("predicted").alias("n_predicted"),
            count_if(col("labelled") & col("predicted")).alias("n_right"),
        )
        .select(
            "*",
            try_divide("n_right", "n_predicted").alias("precision_share"),
            try_divide("n_right", "n_labelled").alias("recall_share"),
            (2 * col("n_right") / (col("n_labelled") + col("n_predicted"))).alias("f1"),
        )
    )


def evaluate_scorer(
    samples: DataFrame, lexicon_scorer: Scorer, max_hits: int = 5
) -> DataFrame:
    """Compute polarity and subjectivity error metrics, grouped by lexicon hit count capped at ``max_hits``."""
    rated = samples.filter(isnotnull("text")).select(
        "sample_id", "text", struct(*_MEASURES).alias("rating")
    )
    errors = lexicon_scorer.score(rated, ["sample_id"]).select(
        least("n_hits", lit(max_hits)).alias("hit_band"),
        *(
            (col(measure) - col("rating")[measure]).alias(measure)
            for measure in _MEASURES
        ),
    )
    return (
        errors.unpivot("hit_band", _MEASURES, "measure", "error")
        .dropna()
        .groupBy("measure", "hit_band")
        .agg(
            count("*").alias("n_samples"),
            avg("error").alias("mean_error"),
            avg(F.abs("error")).alias("mean_abs_error"),
            sqrt(avg(col("error") ** 2)).alias("rms_error"),
        )
    )
