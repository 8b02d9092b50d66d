import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paperloom.llm import queries, queries_sql, repeat_filter
from paperloom.llm.kernels.count_min import CountMinSketch, SparseSketch
from paperloom.llm.kernels.packing import pack_rising, delta_decode
from paperloom.llm.repeat_filter import find_candidate_windows
from paperloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, rows


def reference_substring_dedup(values: list[tuple], window: int) -> list[tuple]:
    def sliding_windows(words: list[str]) -> list[str]:
        return [
            " ".join(words[pos : pos + window])
            for pos in range(len(words) - window + 1)
        ]

    counts = Counter(
        passage for _, text in values for passage in sliding_windows(split_words(text))
    )
    results = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in values):
        removed = {
            pos + i
            for pos, passage in enumerate(sliding_windows(words))
            if counts[passage] > 1
            for i in range(window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return sort_rows(results)


def test_matches_reference_on_edge_cases_and_window_boundaries(spark, as_on_a_cluster):
    exact = generate_text(1, 35)
    short = generate_text(2, 34)
    intra_doc = generate_text(3, 40)
    texts = [
        f"a {exact} b",
        f"c {exact}".replace(" ", "\t\n"),
        exact.title(),
        f"d {short} e",
        f"f {short} g",
    ]
    texts += [f"{intra_doc} h {intra_doc}", "la " * 35, "lo " * 36, "ha " * 150_000]
    values = [*enumerate(texts), (1006, exact), *make_edge_case_rows()]
    result = remove_repeated_passages(with_conflicting_columns(documents(values)))
    assert rows(result.drop("removed")) == reference_substring_dedup(values, 35)


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (9, {"cells_per_window": 0.01}),
        (8, {"shard_bytes": 300, "max_anchor_bytes": 400}),
        (1, {}),
    ],
    ids=["saturated sketch", "many shards and crowded anchors", "single words"],
)
def test_result_is_independent_of_prefilter_options(spark, window, options):
    rng = random.Random(window)
    values = [
        (i, " ".join([*rng.choices("abc", k=rng.randrange(80)), f"end{i}"]))
        for i in range(120)
    ]
    result = remove_repeated_passages(documents(values), window, **options)
    assert rows(result.drop("removed")) == reference_substring_dedup(values, window)


def test_removed_ranges_use_per_document_word_offsets(spark):
    result = remove_repeated_passages(
        documents([(1, "a b c x a b c"), (2, "a b c y"), (3, "z")], partitions=1), 3
    )
    assert [
        (row.text, list(map(tuple, row.removed)))
        for row in result.orderBy("doc_id").collect()
    ] == [
        ("x", [(0, 3), (4, 7)]),
        ("y", [(0, 3)]),
        ("z", []),
    ]


def test_prefilter_has_low_false_positive_rate(spark):
    texts_df = documents(
        [(i, generate_text(i, 1000)) for i in range(50)]
    ).withColumnRenamed("doc_id", "address")
    candidates_df = find_candidate_windows(texts_df, 35, shard_bytes=50_000).selectExpr(
        "inline(suspects)"
    )
    assert sum(row.n for row in candidates_df.collect()) < 0.01 * 50 * 966


@given(st.lists(st.lists(st.integers(0, 40))), st.integers(1, 8))
def test_merged_sketch_has_no_false_negatives(partitions, width_bits):
    sketch = CountMinSketch(width_bits)
    for keys, counts in (
        np.unique(np.array(keys, np.uint32), return_counts=True) for keys in partitions
    ):
        sketch.merge(SparseSketch(keys[counts == 1], keys[counts > 1]))
    duplicate_keys = [
        key for key, count in Counter(sum(partitions, [])).items() if count > 1
    ]
    assert sketch.may_repeat(np.array(duplicate_keys, np.uint32)).all()


@given(st.lists(st.lists(st.integers(0, 2**40)).map(sorted)))
def test_delta_encoding_round_trips(sorted_lists):
    values = np.array(sum(sorted_lists, []), np.int64)
    offsets = np.cumsum([0, *map(len, sorted_lists)])
    encoded = pa.array(pack_rising(values, offsets).to_pylist(), pa.binary())
    assert [part.tolist() for part in delta_decode(encoded)] == [
        values.tolist(),
        offsets.tolist(),
    ]


def test_message_packing_is_batched_across_shards():
    batch = pa.record_batch({"address": [1], "text": [generate_text(1, 5000)]})
    with mock.patch.object(repeat_filter, "pack_rising", wraps=pack_rising) as pack_spy:
        n_messages = sum(
            len(shards)
            for shards, *_ in repeat_filter._build_sketch_messages(
                batch, 35, n_shards=10**7
            )
        )
    assert n_messages > 4900 and pack_spy.call_count == 2


def test_handles_duplicate_doc_ids_with_tiny_shards(spark):
    rng = random.Random(1)
    values = [
        (7, " ".join(rng.choices("abcd", k=rng.randrange(20)))) for _ in range(40)
    ]
    result = remove_repeated_passages(documents(values), 5, shard_bytes=1)
    assert rows(result.drop("removed")) == reference_substring_dedup(values, 5)


def test_windows_in_duplicate_rows_are_removed_from_all_documents(spark):
    values = (
        [(1, "a b c d")] * 500
        + [(2, "too short")] * 3
        + [(3, "x b c d y"), (1, "e f g")]
    )
    result = remove_repeated_passages(documents(values), 3)
    assert rows(result.drop("removed")) == reference_substring_dedup(values, 3)


@pytest.mark.parametrize("values", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, values):
    assert rows(
        remove_repeated_passages(documents(values)).drop("removed")
    ) == reference_substring_dedup(values, 35)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        sample_dir,
        queries_sql.REPEATED_PASSAGES,
    )
