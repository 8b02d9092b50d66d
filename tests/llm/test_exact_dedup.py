import hashlib
from collections import defaultdict
from functools import partial

import pyarrow as pa

from paperloom.llm import exact_dedup, queries, queries_sql
from paperloom.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, rows


def reference_exact_dedup(records: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[ascii_lower(text)].append(doc_id)
    canonical_ids = {
        text: max((i for i in ids if i is not None), default=None)
        for text, ids in groups.items()
    }
    return sort_rows(
        (
            doc_id,
            canonical_ids[text],
            len(ids),
            doc_id == canonical_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_duplicate_groups_match_full_text_comparison(spark, as_on_a_cluster):
    long_text = generate_text(1, 5000)
    texts = [
        long_text,
        long_text.replace("a", "A"),
        long_text + " ",
        "É" + long_text,
        "é" + long_text,
        long_text[:9000] + long_text[9001:],
        "ab" * 9000,
    ]
    records = [*enumerate([*texts, "ab" * 9000 + "ab" * 4096]), *make_edge_case_rows()]
    assert rows(
        find_exact_duplicates(with_conflicting_columns(documents(records))).drop(
            "text_hash"
        )
    ) == reference_exact_dedup(records)


def test_detects_hash_collisions_and_rehashes(spark):
    records = [(i, f"text {i}") for i in range(28)]
    hash_with_initial_seed = partial(exact_dedup._hash_chunk, seed=0, size=1)
    assert len({hash_with_initial_seed(text.encode()) for _, text in records}) < len(
        records
    )
    assert rows(
        find_exact_duplicates(documents(records), id_bytes=1).drop("text_hash")
    ) == reference_exact_dedup(records)


def test_chunks_round_trip_and_are_stable_after_insertion():
    text = generate_text(2, 20_000)
    texts = [text, "", "a" * 30_000, "new words " + text]
    chunks = content_defined_chunks(pa.array(texts))
    assert [b"".join(parts).decode() for parts in chunks] == texts
    assert max(len(chunk) for parts in chunks for chunk in parts) <= MAX_CHUNK_BYTES
    assert len(chunks[0]) > 50 and len(set(chunks[3]) - set(chunks[0])) <= 2


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(
            [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (None, "c"), (3, None), (4, "")]
        )
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id", "text")) == [
        (None, "c"),
        (2, "A"),
        (2, "b"),
        (4, ""),
    ]


def test_heavily_duplicated_row_is_spread_across_partitions(spark, as_on_a_cluster):
    result = find_exact_duplicates(documents([(7, "same")] * 400)).selectExpr(
        "spark_partition_id()", "group_size"
    )
    actual = rows(result)
    assert [size for _, size in actual] == [400] * 400 and len(set(actual)) >= 4


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents([])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    groups = queries.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups, sample_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
