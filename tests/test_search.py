from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, input_file_name, lit, repeat

from paperloom.jobs.term_index import TermIndex
from paperloom.operators.search import find_by_value, match_fuzzily, match_phrases
from paperloom.plans import search
from tests.support import make_df, get_physical_plan, rows

SEARCHES_SCHEMA = "lookup_id int, wanted string"
BLOCKS_SCHEMA = "block_id string, text string"

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_phrase_search_finds_overlapping_matches_at_end_of_long_text():
    text = "filler " * 200_000 + "one two, Very\nvery very! end"
    matches = match_phrases(
        make_df(SEARCHES_SCHEMA, [(1, "very very"), (2, "?"), (3, None)]),
        make_df(BLOCKS_SCHEMA, [("a", text)]),
    )
    assert rows(matches) == [(1, "a", 2, 200_002, "filler one two very very very end")]


def test_fuzzy_search_allows_one_edit_in_long_terms_and_none_in_short_terms():
    word = "ab𠀀dé"
    inserted = {word[:i] + "x" + word[i:] for i in range(6)}
    replaced_or_deleted = {
        word[:i] + replacement + word[i + 1 :]
        for i in range(5)
        for replacement in ("x", "")
    }
    one_edit_variants = inserted | replaced_or_deleted
    non_matches = {"ba𠀀dé", "xb𠀀dx", "cart"}
    blocks = make_df(
        BLOCKS_SCHEMA,
        [(text, text) for text in {word, "card"} | one_edit_variants | non_matches],
    )
    matches = match_fuzzily(
        make_df(SEARCHES_SCHEMA, [(1, word.upper()), (2, "card")]), blocks
    )
    assert rows(matches) == sorted(
        [(1, word, 0), (2, "card", 0), *((1, text, 1) for text in one_edit_variants)]
    )


def test_unmatched_search_still_returns_a_row():
    searches = make_df(SEARCHES_SCHEMA, [(1, "x"), (2, "x"), (3, "X"), (4, None)])
    result = find_by_value(
        searches, make_df(BLOCKS_SCHEMA, [("a", "x"), ("b", None)]), "text"
    )
    assert rows(result) == [(1, "a"), (2, "a"), (3, None), (4, None)]


def test_large_input_split_writes_multiple_postings_files_of_bounded_size(
    spark, warehouse
):
    text = concat(lit("common word"), col("id"), repeat(lit(" "), 10_000)).alias("text")
    blocks = spark.range(2000, numPartitions=1).select(
        col("id").cast("string").alias("block_id"), text
    )
    index = TermIndex(warehouse)
    index.add(blocks.withColumn("doc_id", lit("d")))
    rows_per_file = Counter(
        rows(index.postings.read().select(input_file_name()))
    ).values()
    assert sum(rows_per_file) == 4000 and max(rows_per_file) < 1000
    matches = index.search(make_df(SEARCHES_SCHEMA, [(1, "common word7")]))
    assert rows(matches) == sorted(
        (1, str(n), "d", 1 + (n == 7), n == 7) for n in range(2000)
    )


def test_short_key_lists_are_pushed_down_and_fallback_returns_same_rows(
    spark, sample_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "paperloom.operators.search.materialize",
        lambda df: plans.append(get_physical_plan(df)) or df,
    )
    queries = search.blocks_by_document, search.entity_lookup, search.search_term_index
    results = [query(spark, sample_dir) for query in queries]
    for plan, column in zip(
        [*plans, get_physical_plan(results[2])],
        ["doc_id", "entity", "term"],
        strict=True,
    ):
        assert f"PushedFilters: [In({column}, [" in plan
    monkeypatch.setattr("paperloom.operators.groups.MAX_PUSHED_KEYS", 1)
    assert [rows(query(spark, sample_dir)) for query in queries] == list(
        map(rows, results)
    )
