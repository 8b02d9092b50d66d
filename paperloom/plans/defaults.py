"""Default inputs shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paperloom.operators.entities import Tagger, gazetteer_tagger
from paperloom.operators.sentiment import Scorer, lexicon_scorer
from paperloom.schemas import PAGE_KEY
from paperloom.sources.inputs import read_table, repartition_small_scan


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning small scans so that parsing, tagging or scoring uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, table_name))


def read_boxes_and_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "detections"), repartition_small_scan(
        read_table(spark, data_dir, "ocr_words"), *PAGE_KEY
    )


def default_tagger(spark: SparkSession, data_dir: str) -> Tagger:
    return gazetteer_tagger(read_table(spark, data_dir, "gazetteer"))


def default_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return lexicon_scorer(read_table(spark, data_dir, "lexicon"))


def read_saved_searches(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "lookups")
        .filter(col("kind") == kind)
        .select("lookup_id", "wanted")
    )
