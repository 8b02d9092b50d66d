"""Test that salting joins on hub nodes and frequent words does not change the results."""

import pytest

from paperloom.operators.sentiment import lexicon_scorer
from paperloom.plans import graph, graph_sql
from paperloom.sources.inputs import read_table
from tests.support import assert_matches_sql, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("small_hubs")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (graph.entity_hops, graph_sql.ENTITY_HOPS),
        (graph.entity_aliases, graph_sql.ENTITY_ALIASES),
    ],
    ids=["hops", "aliases"],
)
def test_graph_queries_match_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_joined_and_inlined_lexicons_produce_same_scores(spark, sample_dir):
    lexicon, articles = (
        read_table(spark, sample_dir, name) for name in ("lexicon", "articles")
    )
    joined = lexicon_scorer(lexicon, max_inline_words=0).score(articles, ["article_id"])
    assert "_salt" in get_physical_plan(joined)
    assert rows(joined) == rows(lexicon_scorer(lexicon).score(articles, ["article_id"]))
