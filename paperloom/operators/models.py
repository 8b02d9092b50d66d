"""Batch inference with user-supplied text models, such as statistical taggers, using Arrow UDFs.

A loader takes a model name and returns a function that maps a list of texts to one result per text. Loaders run
on the workers, at most once per model name in each worker process.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from paperloom.functions.loading import WorkerCachedLoader
from paperloom.functions.text import TOKEN_CHAR, normalize_entity
from paperloom.operators.entities import Tagger, register_finder
from paperloom.operators.sentiment import Scorer
from paperloom.session import ship_package

DEFAULT_MODEL = "default"
SPANS_TYPE = (
    "array<struct<start_pos: int, end_pos: int, entity: string, category: string>>"
)
SCORES_TYPE = "struct<polarity: double, subjectivity: double>"

type TextModel = Callable[[list[str]], Iterable]
type ModelLoader = Callable[[str], TextModel]


def apply_model(
    df: DataFrame, loader: ModelLoader, result_type: str, model_name: Column
) -> DataFrame:
    """Apply the model given by ``model_name`` to each row's ``text`` and add a ``result``. Null text yields null."""
    ship_package(df.sparkSession)
    result = arrow_udf(_make_batch_predictor(loader, result_type), result_type)(
        model_name, "text"
    )
    # The explode blocks predicate pushdown, which would otherwise rerun the model for each filter.
    return df.withColumn("result", explode(array(result)))


def _make_batch_predictor(
    loader: ModelLoader, result_type: str
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    get_model = WorkerCachedLoader(loader)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def predict(model_names: pa.Array, texts: pa.Array) -> pa.Array:
        texts_by_model: dict[str, dict[int, str]] = {}
        for row_idx, (name, text) in enumerate(
            zip(model_names.to_pylist(), texts.to_pylist())
        ):
            if text is not None:
                texts_by_model.setdefault(name, {})[row_idx] = text
        results = {}
        for name, batch in texts_by_model.items():
            results.update(
                zip(batch, get_model(name)(list(batch.values())), strict=True)
            )
        return pa.array(
            [results.get(row_idx) for row_idx in range(len(texts))], arrow_type
        )

    return predict


@dataclass(frozen=True)
class ModelTagger(Tagger):
    """Entity tagger backed by a model that returns a list of (start, end, entity, category) for each text."""

    load: ModelLoader
    model_name: str = DEFAULT_MODEL

    def spans(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return self._found(df).drop("mention_no")

    def mentions(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return self._found(df).drop("start_pos", "end_pos")

    def register(self, spark: SparkSession, name: str = "extract_entities") -> None:
        predict = _make_batch_predictor(self.load, SPANS_TYPE)

        def find_entities(texts: list[str]) -> list[list[tuple]]:
            predictions = predict(
                pa.repeat(self.model_name, len(texts)), pa.array(texts)
            ).to_pylist()
            return [
                [(span["entity"], span["category"]) for span in spans or ()]
                for spans in predictions
            ]

        register_finder(spark, name, find_entities)

    def _found(self, df: DataFrame) -> DataFrame:
        passthrough_cols = [column for column in df.columns if column != "text"]
        return (
            apply_model(df, self.load, SPANS_TYPE, lit(self.model_name))
            .select(*passthrough_cols, posexplode("result").alias("mention_no", "span"))
            .select(*passthrough_cols, "mention_no", "span.*")
            .withColumn("entity", normalize_entity("entity"))
        )


@dataclass(frozen=True)
class ModelScorer(Scorer):
    """Sentiment scorer backed by a model that returns (polarity, subjectivity) for each text."""

    load: ModelLoader
    model_name: str = DEFAULT_MODEL

    def score(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return apply_model(df, self.load, SCORES_TYPE, lit(self.model_name)).select(
            *df.columns, "result.*"
        )

    def register(self, spark: SparkSession, name: str = "sentiment") -> None:
        predict = _make_batch_predictor(self.load, SCORES_TYPE)

        @arrow_udf(SCORES_TYPE)
        def score_texts(texts: pa.Array) -> pa.Array:
            results = predict(pa.repeat(self.model_name, len(texts)), texts)
            return pa.StructArray.from_arrays(results.flatten(), fields=results.type)

        ship_package(spark)
        spark.udf.register(name, score_texts)


def load_capitalised_words(name: str) -> TextModel:
    """Return a language-agnostic baseline model that treats capitalised tokens as entities and needs no weights."""
    pattern = regex.compile(rf"\p{{Lu}}(?<!{TOKEN_CHAR}.){TOKEN_CHAR}*")
    return lambda texts: map(pattern.findall, texts)
