import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paperloom.llm import queries
from paperloom.llm.kernels.patience import align, longest_increasing_subsequence
from paperloom.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from paperloom.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

SCANNER = LicenseScanner(COMMON_LICENSES, min_coverage=0.7)


def notices(text: str) -> list[tuple[str, float, str]]:
    return [
        (name, coverage, text[start:end])
        for name, _, coverage, start, end in SCANNER.scan(pa.array([text]))[0]
    ]


def render_license_text(template: LicenseTemplate) -> str:
    return template.text.replace("[", "").replace("]", "").strip().rstrip(".")


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert actual == sorted(actual) and tuple(actual) in combinations(
        values, len(actual)
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(actual) + 1)
    )


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(pairs)
    )
    assert len(align(text, text)) == len(text)


def test_common_words_become_anchors_within_gaps():
    assert align("x the y A z the w".split(), "the A the".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
    ]


def test_each_license_text_matches_only_its_own_template():
    for template in COMMON_LICENSES:
        text = f"İ {generate_text(1, 80)} “{render_license_text(template)}” {generate_text(2, 80)}"
        assert notices(text) == [(template.license, 1.0, render_license_text(template))]


def test_edited_license_in_comment_has_partial_coverage():
    edited = (
        render_license_text(COMMON_LICENSES[0])
        .upper()
        .replace("\n", "\n * ")
        .replace("ANY PERSON", "EVERY SINGLE CUSTOMER")
    )
    ((name, coverage, _),) = notices(edited)
    assert name == "MIT" and 0.95 < coverage < 1


@pytest.mark.parametrize(
    "text",
    [
        "Released under the BSD License",
        "Licensed under the Apache License, Version 1.1",
        "reserved rights all",
    ],
)
def test_ignores_near_misses(text):
    assert notices(text) == []


def test_detects_repeated_and_adjacent_notices():
    text = "All rights reserved. All rights reserved. Licensed under the MIT license. Licensed under CC BY-NC 4.0"
    reserved = "LicenseRef-All-Rights-Reserved"
    assert [name for name, _, _ in notices(text)] == [
        reserved,
        reserved,
        "MIT",
        "CC-BY-NC-4.0",
    ]


@pytest.mark.parametrize("n_notices", [1, 3])
def test_short_notice_allows_insertions_exceeding_half_its_length(n_notices):
    text = "Released under the terms and conditions of the MIT License"
    assert notices(f"{text}. " * n_notices) == [("MIT", 1.0, text)] * n_notices


@pytest.mark.parametrize("n_inserted", [3, 30])
def test_match_extends_across_inserted_words(n_inserted):
    for template in COMMON_LICENSES:
        # Insert filler between all words of the notice, except within key phrases.
        text = f" {'filler ' * n_inserted}".join(
            re.findall(r"\[.*?]|\w+", template.text)
        )
        assert [name for name, _, _ in notices(text)] == [template.license]


def test_match_excludes_distant_words_and_does_not_suppress_other_notices():
    assert notices(f"Released under {generate_text(1, 200)} MIT License") == []
    assert notices(f"Released {generate_text(1, 20)} under the MIT License") == [
        ("MIT", 0.8, "under the MIT License")
    ]
    text = "Released under these terms: all rights reserved, but for parts that have the MIT License"
    assert [name for name, _, _ in notices(text)] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_edge_case_rows_with_custom_template(spark):
    custom_templates = [
        LicenseTemplate("Hausrecht", "restricted", "Nur für den [internen Gebrauch]")
    ]
    trailing_notice_row = (
        1,
        f"{generate_text(3, 100_000)} NUR FÜR DEN INTERNEN GEBRAUCH",
    )
    docs = with_conflicting_columns(
        documents(
            [
                *make_edge_case_rows(),
                trailing_notice_row,
                trailing_notice_row,
                (2, "nur für den internen"),
                (3, "Gebrauch"),
            ]
        )
    )
    scanned = scan_licenses(docs, custom_templates)
    assert (
        scanned.columns == [*docs.columns, "notices"]
        and scanned.filter("size(notices) = 0").count() == 14
    )
    assert (
        rows(
            scanned.selectExpr("doc_id", "inline(notices)").select("doc_id", "license")
        )
        == [(1, "Hausrecht")] * 2
    )
    assert scan_licenses(documents([])).collect() == []


def test_query_finds_only_expected_licenses_in_sample(spark, sample_dir):
    license_by_phrase = {
        "GNU General Public License": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
    }
    records = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = sorted(
        (i, name)
        for i, text in records
        for phrase, name in license_by_phrase.items()
        for _ in range(text.count(phrase))
    )
    result = queries.document_licenses(spark, sample_dir)
    assert (
        rows(result.filter("has_license").select("doc_id", "license")) == expected != []
    )
    assert result.select("doc_id").distinct().count() == len(records)
