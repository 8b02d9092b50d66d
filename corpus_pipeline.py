"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from paperloom.llm.decontamination import decontaminate
from paperloom.llm.exact_dedup import drop_exact_duplicates
from paperloom.llm.mixing import mix_sources
from paperloom.llm.quality import train_quality_classifier
from paperloom.llm.simhash import drop_near_duplicates
from paperloom.session import build_session
from paperloom.sources.inputs import read_table
from paperloom.storage import MaterializationScope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``. No-op without labels."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return train_quality_classifier(training_docs, labels).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate cluster. Blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle rows, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", balance_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet and then deleting the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    scope = MaterializationScope(spark)
    for _, stage in PIPELINE_STAGES:
        docs = scope.materialize(stage(spark, docs, sf_dir))
        scope.release(keep_newest=1)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
