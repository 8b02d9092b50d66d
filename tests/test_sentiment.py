import pytest

from paperloom.operators.sentiment import (
    InlineScorer,
    JoinScorer,
    clean_segments,
    lexicon_scorer,
)
from paperloom.schemas import LEXICON_SCHEMA
from tests.support import make_df, rows

LEXICON_ROWS = [
    ("good", "opinion", 0.6, 0.6, 1.0),
    ("bad", "opinion", -0.6, 0.6, 1.0),
    ("superb", "opinion", 0.9, 0.8, 1.0),
    ("very", "intensifier", 0.0, 0.0, 1.5),
    ("not", "negator", 0.0, 0.0, 1.0),
]
EXPECTED_SCORES = {
    "good": (0.6, 0.6),
    "Not... GOOD": (-0.3, 0.6),
    "very good": (0.9, 0.9),
    "not very good": (-0.45, 0.9),
    "very not good": (-0.3, 0.6),
    "not so good": (0.6, 0.6),
    "very superb": (1.0, 1.0),
    "not very superb": (-0.675, 1.0),
    "good bad": (0.0, 0.6),
    "table " * 100_000 + "bad": (-0.6, 0.6),
    "table": (0.0, 0.0),
    "": (0.0, 0.0),
    None: (None, None),
}


@pytest.fixture
def texts(spark):
    return make_df("id int, text string", enumerate(EXPECTED_SCORES))


@pytest.mark.parametrize(("limit", "kind"), [(100, InlineScorer), (3, JoinScorer)])
def test_lexicon_scorer_applies_modifiers_then_clamps_and_averages(texts, limit, kind):
    scorer = lexicon_scorer(
        make_df(LEXICON_SCHEMA, LEXICON_ROWS), max_inline_words=limit
    )
    assert isinstance(scorer, kind)
    scored = rows(scorer.score(texts, ["id"]).select("id", "polarity", "subjectivity"))
    assert [row[1:] for row in scored] == [
        pytest.approx(scores) for scores in EXPECTED_SCORES.values()
    ]


@pytest.mark.parametrize("n_more", [0, 60_000])
def test_registered_sql_function_returns_same_scores(spark, texts, n_more):
    extra_rows = [(f"word{i}", "opinion", 0.1, 0.1, 1.0) for i in range(n_more)]
    lexicon_scorer(make_df(LEXICON_SCHEMA, LEXICON_ROWS + extra_rows)).register(
        spark, "tone_of"
    )
    scored = spark.sql(
        "SELECT tone_of(text), tone_of(upper(text)).polarity FROM {t} ORDER BY id",
        t=texts,
    ).collect()
    assert [tuple(row[0]) for row in scored] == [
        pytest.approx(scores) for scores in EXPECTED_SCORES.values()
    ]


def test_clean_segments_removes_noise_in_order_and_keeps_empty_segments(spark):
    # Synthetic post.
    post = "RT @bob: #SMART http://x.example/at_endt_end#t_endR#T R:T http"
    cleaned = clean_segments(make_df("post string", [(post,), (None,)]), "post")
    assert rows(cleaned) == [(0, "  SMA "), (1, ""), (2, " RT http")]
