"""Random forest classifier that predicts a block's type from its text, bounding box and detection score."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    nanvl,
    regexp_count,
    transform,
    try_divide,
)

from paperloom.functions.boxes import Box
from paperloom.learning.training import training_set

# Patterns for text count features: words, numbers, lines, bullets, column separators, sentence endings and commas.
_FEATURE_PATTERNS = (
    r"\p{L}+",
    r"\p{N}+",
    r"(?m)^\S",
    r"(?m)^(?:[•*-]|\d+[.)]) ",
    r"\|",
    r"[.!?](?:\s|$)",
    r",\s",
)
_MISSING = -1.0


def train_classifier(blocks: DataFrame, path: str, seed: int = 7) -> None:
    """Train on the blocks with a non-null ``block_type`` and save the model to a new directory."""
    labeled = blocks.filter(isnotnull("block_type")).select(
        "block_id", "block_type", _features()
    )
    label_indexer = StringIndexer(
        inputCol="block_type", outputCol="label", stringOrderType="alphabetAsc"
    )
    classifier = RandomForestClassifier(
        numTrees=12, maxDepth=8, featureSubsetStrategy="0.5", seed=seed
    )
    with training_set(labeled, "block_id") as training_data:
        Pipeline(stages=[label_indexer, classifier]).fit(training_data).save(path)


def classify_blocks(blocks: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` columns using the model saved at ``path``."""
    label_indexer, classifier = PipelineModel.load(path).stages
    return classifier.transform(blocks.select("*", _features())).select(
        *blocks.columns,
        get(
            lit(list(label_indexer.labelsArray[0])), col("prediction").cast("int")
        ).alias("predicted_type"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _features() -> Column:
    box = Box.of(col("box"))
    width = box.x2 - box.x1
    height = box.y2 - box.y1
    length = F.length("text")
    pattern_counts = [
        regexp_count("text", lit(pattern)) for pattern in _FEATURE_PATTERNS
    ]
    n_lines = pattern_counts[2]
    base_features = [
        col("score"),
        box.x1,
        box.y1,
        width,
        height,
        length,
        *pattern_counts,
    ]
    ratios = [
        try_divide(length, box.area()),
        try_divide(height, n_lines),
        try_divide(height, width),
    ]
    densities = [try_divide(count, length) for count in pattern_counts]
    values = array(
        *(value.cast("double") for value in (*base_features, *ratios, *densities))
    )
    imputed = transform(
        values, lambda value: nanvl(coalesce(value, lit(_MISSING)), lit(_MISSING))
    )
    return array_to_vector(imputed).alias("features")
