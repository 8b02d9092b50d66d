import random
from itertools import combinations

import pytest

from paperloom.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    decontaminate,
    unsearched_items,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def benchmark(*texts: str | None):
    return make_df("item_id bigint, text string", enumerate(texts))


def replace_words(text: str, positions: tuple[int, ...]) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def test_matches_any_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = documents(
        (i, f"before {replace_words(item, positions)} after")
        for i, positions in enumerate(substitutions)
    )
    overlaps = find_benchmark_overlaps(docs, benchmark(item)).drop("text_hash")
    assert rows(overlaps) == [
        (i, 0, 1, 13, 2, 1.0)
        for i, positions in enumerate(substitutions)
        if len(positions) == 2
    ]


def test_overlaps_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(1)
    texts, items = (
        [rng.choices("abc", k=rng.randint(13, 45)) for _ in range(n)] for n in (60, 12)
    )

    def has_overlap(text: list[str], item: list[str]) -> bool:
        starts = ((a, b) for a in range(len(text) - 12) for b in range(len(item) - 12))
        return any(
            sum(x != y for x, y in zip(text[a : a + 13], item[b : b + 13])) <= 2
            for a, b in starts
        )

    expected = [
        (i, j)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if has_overlap(text, item)
    ]
    overlaps = find_benchmark_overlaps(
        documents(enumerate(map(" ".join, texts))), benchmark(*map(" ".join, items))
    )
    assert (
        rows(overlaps.select("doc_id", "item_id")) == expected
        and 10 < len(expected) < 300
    )


def test_ignores_case_and_punctuation_and_matches_truncated_items(spark):
    item = generate_text(2, 30).split()
    texts = [
        ", ".join(item).upper(),
        " ".join(item[17:]) + " end",
        "go on " + " ".join(item[:13]),
        " ".join(item[:12]),
    ]
    overlaps = find_benchmark_overlaps(
        documents(enumerate(texts)), benchmark(" ".join(item))
    )
    assert rows(overlaps.select("doc_id", "first_word", "n_words")) == [
        (0, 0, 30),
        (1, 0, 13),
        (2, 2, 13),
    ]


def test_short_items_require_full_length_match_and_items_below_min_words_are_skipped(
    spark,
):
    item = generate_text(3, 9)
    texts = [
        f"a {item} b",
        replace_words(item, (8,)),
        "yes or no",
        replace_words(item, (7, 8)),
        item.rsplit(" ", 1)[0],
    ]
    with pytest.warns(UserWarning, match="1 benchmark items are too short"):
        overlaps = find_benchmark_overlaps(
            documents(enumerate(texts)), benchmark(item, "yes or no")
        )
    assert rows(overlaps.select("doc_id", "item_id", "n_substituted")) == [
        (0, 0, 0),
        (1, 0, 1),
    ]


def test_short_items_allow_one_substitution_only_with_at_least_seven_words(spark):
    items = {n: generate_text(n, n) for n in range(4, 13)}
    cases = list(
        enumerate(
            (n, positions)
            for n in items
            for k in range(3)
            for positions in combinations(range(n), k)
        )
    )
    docs = documents(
        (i, f"before {replace_words(items[n], positions)} after")
        for i, (n, positions) in cases
    )
    overlaps = find_benchmark_overlaps(
        docs, make_df("item_id bigint, text string", items.items())
    ).drop("text_hash")
    assert rows(overlaps) == [
        (i, n, 1, n, len(positions), 1.0)
        for i, (n, positions) in cases
        if len(positions) <= (n >= 7)
    ]


def test_skipped_items_are_reported_and_min_words_is_configurable(spark):
    items = benchmark("yes or no", None, generate_text(1, 4))
    seeds = SpacedSeeds(min_words=1)
    assert rows(unsearched_items(items)) == [(0, "yes or no", 3), (1, None, 0)]
    assert rows(unsearched_items(items, seeds)) == [(1, None, 0)]
    docs = documents([(1, "Say yes or no!"), (2, "yes and no")])
    assert rows(decontaminate(docs, benchmark("yes or no"), seeds)) == [
        (2, "yes and no")
    ]


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    item = generate_text(4, 20)
    docs = with_conflicting_columns(
        documents(
            [*make_edge_case_rows(), (1, item), (1, item), (None, item), (1006, item)]
        )
    )
    items = make_df(
        "item_id bigint, text string", [(None, item), (None, item), (1, None), (2, "")]
    )
    clean_docs = decontaminate(docs, with_conflicting_columns(items))
    assert rows(clean_docs) == rows(
        with_conflicting_columns(documents(make_edge_case_rows()))
    )


def test_empty_tables(spark):
    assert decontaminate(documents([(1, "a")]), benchmark()).count() == 1
    assert decontaminate(documents([]), benchmark(generate_text(5, 20))).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=["111111"])
