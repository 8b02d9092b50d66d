import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from paperloom.llm import queries
from paperloom.llm.hamming_join import find_hamming_edges, plan_search
from paperloom.llm.kernels import pigeonhole
from paperloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, rows


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def brute_force_clusters(fingerprints, max_distance: int) -> dict[int, frozenset]:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in product(fingerprints, fingerprints)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def reference_simhash_dedup(records: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in records]
    clusters = brute_force_clusters({value for _, value in doc_fingerprints}, 4)
    return sort_rows(
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in clusters[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    )


def make_fingerprint_df(fingerprints):
    return make_df(
        "fingerprint bigint",
        zip(np.array(list(fingerprints), np.uint64).view(np.int64).tolist()),
    )


def test_edge_case_rows_and_near_duplicates_match_reference(spark, as_on_a_cluster):
    long_text = generate_text(1, 3000)
    records = [
        *enumerate(
            [
                long_text,
                f"{long_text} more",
                long_text.replace("a", "A"),
                "a b",
                "A\tb",
                "a b c d",
            ]
        ),
        *make_edge_case_rows(),
    ]
    actual = rows(
        find_near_duplicates(with_conflicting_columns(documents(records))).select(
            "doc_id", "fingerprint", "component_id"
        )
    )
    assert sort_rows(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == reference_simhash_dedup(records)


def test_query_matches_brute_force(spark, sample_dir):
    records = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_simhash_dedup(records)
    ]
    assert rows(queries.near_duplicate_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("max_distance", "n_parts", "tile_size"),
    [(4, None, 16), (4, 3, 1024), (3, 2, 8), (0, None, 8)],
)
def test_hamming_edge_components_match_brute_force(
    spark, max_distance, n_parts, tile_size
):
    rng = random.Random(1)

    def flip_random_bits(centre: int, n_flips: int, bits: range) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(bits, n_flips))

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, rng.randint(3, 5), range(64)) for centre in centres),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(4, 12), range(26)) for _ in range(400)
    }
    edges = rows(
        find_hamming_edges(
            make_fingerprint_df(fingerprints), max_distance, n_parts, tile_size
        )
    )
    assert find_connected_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == brute_force_clusters(fingerprints, max_distance)


def test_correlated_bits_form_one_part_that_is_skipped_for_hot_buckets(spark):
    rng = np.random.default_rng(1)
    correlated_bits = tuple(range(0, 64, 4))
    mask = pigeonhole.bit_mask(correlated_bits)
    fingerprints = (
        rng.integers(0, 2**64, 5000, np.uint64) & ~mask
        | rng.integers(0, 2, 5000, np.uint64) * mask
    )
    plan = plan_search(make_fingerprint_df(fingerprints), max_distance=4, n_parts=4)
    thresholds = plan.thresholds(fingerprints)
    assert tuple(sorted(plan.parts[0])) == correlated_bits
    assert (thresholds[0] == -1).all() and ((thresholds + 1).sum(0) == 5).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(2).random((3, 6, 50)).cumsum(axis=1)
    allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            allocations, key=lambda allocation: costs[range(3), allocation, query].sum()
        )


def test_num_parts_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_num_parts(n, 4) for n in (10**4, 10**7, 10**11)
    ] == [5, 3, 2]


def test_dedup_keeps_one_row_per_component(spark):
    docs = with_conflicting_columns(
        documents([(2, "a b"), (1, "A b"), (1, "A b"), (1, "c"), (None, ""), (5, None)])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id", "text")) == [
        (1, "A b"),
        (1, "c"),
        (5, None),
    ]
    assert drop_near_duplicates(documents([])).isEmpty()


def test_heavily_duplicated_row_is_spread_across_partitions(spark, as_on_a_cluster):
    actual = rows(
        find_near_duplicates(documents([(7, "same")] * 400)).selectExpr(
            "spark_partition_id()", "component_id"
        )
    )
    assert [component_id for _, component_id in actual] == [7] * 400 and len(
        set(actual)
    ) >= 4
