import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from paperloom.llm import queries
from paperloom.llm.kernels.transducers import (
    CharClass,
    BpeTokenCounter,
    entry_states,
    pretoken_starts,
)
from paperloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import rows

FRAGMENTS = [
    *"'''   \n\t \x85stmdrvellaé1²!-漢😀",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "====",
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(path) -> TokenCounter:
    return TokenCounter.from_json(path.read_bytes())


@pytest.fixture(scope="module")
def library_counts(path):
    encode = Tokenizer.from_file(str(path)).encode_batch
    return lambda texts: list(
        map(len, encode([text or "" for text in texts], add_special_tokens=False))
    )


def test_counts_match_library_on_contractions_whitespace_and_special_tokens(
    counter, library_counts
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(30_000)
    ]
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_counts_match_library_on_arbitrary_text(counter, library_counts, texts):
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_counts_match_library_on_every_token_with_random_successor(
    counter, library_counts, path
):
    rng = random.Random(2)
    texts = Tokenizer.from_file(str(path)).decode_batch(
        [[token_id, rng.randrange(50_256)] for token_id in range(50_256)]
    )
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_match_library_when_transition_table_overflows(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    model = models.BPE(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    words = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(200)]
    bpe_counter = BpeTokenCounter(
        [(left.encode(), right.encode()) for left, right in merges], max_transitions=50
    )
    assert bpe_counter.counts(map(str.encode, words)) == [
        len(model.tokenize(word)) for word in words
    ]


def test_prefix_scan_matches_sequential_transitions():
    rng, expected = np.random.default_rng(3), [0]
    state_maps = np.array([rng.permutation(9) for _ in range(77)])
    for state_map in state_maps[:-1]:
        expected.append(state_map[expected[-1]])
    assert entry_states(state_maps).tolist() == expected


def test_pretoken_boundaries_are_independent_of_chunk_size():
    char_classes = np.random.default_rng(4).integers(0, len(CharClass), 3000, np.uint8)
    assert all(
        np.array_equal(
            pretoken_starts(char_classes, size), pretoken_starts(char_classes, 5000)
        )
        for size in (1, 7, 3000)
    )


def test_count_tokens_handles_edge_cases(spark, path, library_counts):
    ids, texts = zip(*make_edge_case_rows())
    counts_df = count_tokens(
        with_conflicting_columns(documents(make_edge_case_rows())), str(path)
    )
    assert rows(counts_df.select("doc_id", "n_tokens")) == sort_rows(
        zip(ids, library_counts(texts))
    )
    assert count_tokens(documents([]), str(path)).collect() == []
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert rows(count_tokens(invalid_utf8_df, str(path)).select("n_tokens")) == list(
        zip(library_counts(["a�b"]))
    )


def test_rejects_unsupported_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level BPE"):
        TokenCounter.from_json(
            json.dumps(
                json.loads(path.read_bytes()) | {"normalizer": {"type": "NFC"}}
            ).encode()
        )


def test_query_matches_library_counts(spark, sample_dir, library_counts):
    ids, texts = zip(
        *rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet").select(
                "doc_id", "text"
            )
        )
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for doc_id, text, n in zip(ids, texts, library_counts(texts))
    ]
    assert rows(queries.document_token_counts(spark, sample_dir)) == expected
