import pytest

from paperloom.operators.entities import InlineTagger, JoinTagger, gazetteer_tagger
from paperloom.sources.inputs import read_table
from tests.support import make_df, get_physical_plan, rows

PHRASES = [
    ("GNU", "ORG"),
    ("GNU General Public License", "LAW"),
    (" New  York", "GPE"),
    ("New York", "ORG"),
    ("York Times Square", "FAC"),
    ("Times", "ORG"),
    ("2024", "DATE"),
    ("--", "ORG"),
]
EXPECTED_MENTIONS = {
    "the GNU General Public License, version 3": [
        ("GNU General Public License", "LAW"),
        ("3", "CARDINAL"),
    ],
    "GNU General Public GNU": [("GNU", "ORG"), ("GNU", "ORG")],
    "😀 New\nYork Times Square": [("New,York", "GPE"), ("Times", "ORG")],
    'New {"York': [('New {"York', "GPE")],
    "2024 20245 4th ٣": [("2024", "DATE"), ("20245", "CARDINAL")],
    "gnu GNUs éGNU 𠀀GNU GNU𠀀 New Yorker": [],
    "": [],
    None: [],
}


@pytest.fixture
def gazetteer(spark):
    return make_df("phrase string, category string", PHRASES)


@pytest.fixture
def texts(spark):
    return make_df("id int, text string", enumerate(EXPECTED_MENTIONS))


@pytest.mark.parametrize(("limit", "kind"), [(100, InlineTagger), (3, JoinTagger)])
def test_selects_leftmost_longest_match(gazetteer, texts, limit, kind):
    tagger = gazetteer_tagger(gazetteer, max_inline_phrases=limit)
    assert isinstance(tagger, kind)
    expected = [
        (n, i, *mention)
        for n, mentions in enumerate(EXPECTED_MENTIONS.values())
        for i, mention in enumerate(mentions)
    ]
    assert (
        rows(
            tagger.mentions(texts, ["id"]).select(
                "id", "mention_no", "entity", "category"
            )
        )
        == expected
    )
    assert rows(
        tagger.spans(texts.filter("id = 2"), ["id"]).select("start_pos", "end_pos")
    ) == [(2, 10), (11, 16)]


def test_inline_and_join_taggers_return_same_spans(spark, awkward_dir):
    gazetteer_df = read_table(spark, awkward_dir, "gazetteer")
    blocks_df = read_table(spark, awkward_dir, "text_blocks").select(
        "block_id", "doc_id", "text"
    )
    inline_df, join_df = (
        gazetteer_tagger(gazetteer_df, limit).spans(blocks_df, ["block_id"])
        for limit in (1000, 0)
    )
    assert rows(inline_df) == rows(join_df) != []


@pytest.mark.parametrize(
    ("more", "kind"),
    [
        ([], InlineTagger),
        (["Times"] * 60_000, InlineTagger),
        ([f"Name{i}" for i in range(60_000)], JoinTagger),
        (["New " * 500], JoinTagger),
    ],
    ids=["small", "many repeats", "many phrases", "long phrase"],
)
def test_registered_sql_function_returns_same_mentions(spark, texts, more, kind):
    tagger = gazetteer_tagger(
        make_df(
            "phrase string, category string",
            PHRASES + [(phrase, "ORG") for phrase in more],
        )
    )
    assert isinstance(tagger, kind)
    tagger.register(spark, "names_in")
    result = spark.sql(
        "SELECT names_in(text) FROM {texts} ORDER BY id", texts=texts
    ).collect()
    assert [[tuple(mention) for mention in row[0]] for row in result] == list(
        EXPECTED_MENTIONS.values()
    )


def test_matches_very_long_phrase(spark):
    phrase = " ".join("ab" * 250)
    tagger = gazetteer_tagger(
        make_df("phrase string, category string", [(phrase, "LAW")])
    )
    assert rows(
        tagger.mentions(make_df("id int, text string", [(1, f"b {phrase} a")]), ["id"])
    ) == [(1, 0, phrase, "LAW")]


def test_empty_gazetteer_matches_only_numbers(gazetteer, texts):
    mentions_df = gazetteer_tagger(gazetteer.limit(0)).mentions(texts, ["id"])
    assert rows(mentions_df.select("entity")) == [("2024",), ("20245",), ("3",)]


def test_long_text_is_fully_tagged_without_shuffle(gazetteer):
    text = (
        "plain " * 200_000 + "GNU " * 50_000 + "-" * 200_000 + "Times" + "." * 200_000
    )
    mentions_df = gazetteer_tagger(gazetteer).mentions(
        make_df("id int, text string", [(1, text)]), ["id"]
    )
    assert "Exchange" not in get_physical_plan(mentions_df)
    assert rows(mentions_df.filter("entity != 'GNU'")) == [(1, 50_000, "Times", "ORG")]
