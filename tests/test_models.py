import os
import uuid
from collections import Counter

from pyspark.sql.functions import col, concat

from paperloom.operators.mentions import enrich
from paperloom.operators.models import ModelScorer, ModelTagger, apply_model
from tests.support import make_df, rows


def test_each_model_is_loaded_once_per_worker_and_skips_nulls(spark, tmp_path):
    def load_model(name):
        (tmp_path / f"{name}-{os.getpid()}.{uuid.uuid4().hex}").touch()
        return lambda texts: [name + text for text in texts]

    df = spark.range(0, 300, numPartitions=30).selectExpr(
        "if(id % 2 = 0, 'en', 'de') AS lang", "string(nullif(id, 7)) AS text"
    )
    assert rows(apply_model(df, load_model, "string", col("lang"))) == rows(
        df.select("*", concat("lang", "text"))
    )
    assert set(Counter(path.stem for path in tmp_path.iterdir()).values()) == {1}


def test_custom_models_work_as_tagger_and_scorer(spark):
    tagger = ModelTagger(
        lambda name: lambda texts: [
            [(0, len(text), text, name)] if text else [] for text in texts
        ],
        "GPE",
    )
    scorer = ModelScorer(
        lambda name: lambda texts: [(len(text) / 10, 1.0) for text in texts]
    )
    df = make_df("id int, text string", [(1, "New\nYork"), (2, ""), (3, None)])
    assert rows(tagger.spans(df, ["id"])) == [(1, 0, 8, "New,York", "GPE")]
    assert rows(enrich(df, ["id"], tagger, scorer)) == [
        (1, 1, '[{"entity":"New,York","category":"GPE"}]', 0.8, 1.0),
        (2, 0, "[]", 0.0, 1.0),
        (3, 0, "[]", None, None),
    ]
    tagger.register(spark, "my_entities")
    scorer.register(spark, "my_tone")
    assert rows(
        df.selectExpr("id", "to_json(my_entities(text))", "my_tone(text).polarity")
    ) == [
        (1, '[{"entity":"New,York","category":"GPE"}]', 0.8),
        (2, "[]", 0.0),
        (3, "[]", None),
    ]
