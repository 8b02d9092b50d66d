import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_replace

from paperloom.llm import queries
from paperloom.llm.kernels.suffix_array import shared_substrings, suffix_array
from paperloom.llm.main_text import extract_main_text
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns
from tests.support import make_df, rows, measure_action

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Expected main text for each HTML page. Each page is tested on a separate host.
EXPECTED_TEXT_BY_MARKUP = {
    "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>f<b>ou</b>r&#33;</article>": "A & B one two three four!",
    "<title>t</title><style>p{}</style><script>'</p>'</script><!-- c --><p>text</p><noscript>on</noscript>": "text",
    "<header><h1>Site</h1></header><nav>menu</nav><p>text</p><aside>more</aside><footer>legal</footer>": "text",
    "<article><header><h1>Title</h1></header><p>text<div class=ad>buy</div><form>mail</form></article>": "Title text",
    "<article><p>text</article><section id=userComments><article>me too</article></section>": "text",
    "<main><h1>Title</h1><p>a <a href=/>link</a> here<ul><li><a href=/>next</a></ul></main>off": "Title a link here",
    "<form><div class='page has-sidebar'><h1>Title</h1>text<div class=sidebar>x</div></div></form>": "Title text",
    "<div><div><h1>Title</h1><p>a long text of words</div><div><p>a remark</div></div>": "Title a long text of words",
    "<p hidden>no<p style='display: none'>no<p>yes<table><tr><td>a<td>b<tr><td>c</table><p cut=": "yes a b c",
    "<title>Story - Site</title><h1>Site</h1><div><h2>Story</h2><p>text</div><div><p>me</div><div><p>too": "Story text",
    "<article><h1>Title</h1><p>text<article>me too</article></article>": "Title text",
    "<a name=top><div class=c3ad9f><pre>x <span class=comment># y</span></pre></div>": "x # y",
    "<nav>only a menu</nav>": "",
    "no markup, 1 < 2": "no markup, 1 < 2",
}


def make_pages_df(bodies, host: str = "example.org"):
    return make_df(
        PAGES_SCHEMA,
        ((i, f"https://{host}/{i}", body) for i, body in enumerate(bodies)),
    )


def extract_texts(pages, **options) -> list[str]:
    return [
        text
        for _, text in rows(
            extract_main_text(pages, **options).select("page_id", "text")
        )
    ]


def extract_article_text(page: str) -> str:
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


@given(st.lists(st.integers(0, 3)), st.integers(1, 9))
def test_suffix_array_is_sorted(symbols, depth):
    suffixes, _ = suffix_array(np.array(symbols, np.uint64), depth)
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + depth]
    )


@given(st.lists(st.lists(st.integers(0, 2))), st.integers(1, 4), st.integers(1, 3))
def test_shared_substrings_meet_min_document_frequency(texts, length, min_texts):
    substring_sets = (
        {tuple(text[start : start + length]) for start in range(len(text) - length + 1)}
        for text in texts
    )
    counts = Counter(
        substring for substrings in substring_sets for substring in substrings
    )
    symbols = sum(texts, [])
    actual = shared_substrings(
        np.array(symbols, np.uint64),
        np.cumsum([0, *map(len, texts)]),
        length,
        min_texts,
    )
    expected = sorted(
        (substring, count) for substring, count in counts.items() if count >= min_texts
    )
    assert (
        sorted(
            (tuple(symbols[start : start + length]), count)
            for start, count in zip(*actual)
        )
        == expected
    )


def test_single_page_hosts_use_markup_heuristics(spark):
    pages = make_df(
        PAGES_SCHEMA,
        (
            (i, f"http://host{i}.example.org", page)
            for i, page in enumerate(EXPECTED_TEXT_BY_MARKUP)
        ),
    )
    assert extract_texts(pages) == list(EXPECTED_TEXT_BY_MARKUP.values())


@pytest.mark.parametrize("shard_bytes", [10**9, 50_000])
def test_removes_repeated_boilerplate_and_preserves_quotations(
    spark, as_on_a_cluster, shard_bytes
):
    header = generate_text(-1, 12)
    footer = generate_text(-2, 9)
    quotation = generate_text(-3, 15)
    ads = [generate_text(-4 - i, 8) for i in range(5)]
    articles = [
        [
            generate_text(100 + i, 40),
            *[quotation] * (i % 3 == 0),
            generate_text(500 + i, 3),
        ]
        for i in range(300)
    ]
    pages = (
        f"<div>{header}</div><div>{ads[i % 5]}</div><p>{'<p>'.join(paragraphs)}<p>{footer}"
        for i, paragraphs in enumerate(articles)
    )
    assert extract_texts(make_pages_df(pages), shard_bytes=shard_bytes) == list(
        map(" ".join, articles)
    )


@pytest.mark.parametrize("shard_bytes", [10**9, 1000, 10])
def test_detects_notice_shared_by_two_pages_across_shards(spark, shard_bytes):
    articles = [generate_text(i, 40) for i in range(20)]
    pages = [
        f"<div>{generate_text(100 + i // 2, 10)}</div><p>{text}"
        for i, text in enumerate(articles)
    ]
    assert extract_texts(make_pages_df(pages), shard_bytes=shard_bytes) == articles


@pytest.mark.parametrize("n_pages, n_notices", [(202, 2), (20_000, 50)])
def test_detects_rare_notice_regardless_of_host_size(spark, n_pages, n_notices):
    notice = f"<div>{generate_text(n_pages, 10)}</div>"
    articles = [generate_text(i, 20) for i in range(n_pages)]
    actual = extract_texts(
        make_pages_df(
            f"{notice * (i < n_notices)}<p>{text}" for i, text in enumerate(articles)
        )
    )
    assert (
        sum(text != expected for text, expected in zip(actual, articles, strict=True))
        == 0
    )


def test_sharding_adds_few_shuffle_bytes_per_unique_substring(spark):
    articles = [generate_text(i, 1000) for i in range(200)]
    results = []
    pages = make_pages_df(
        f"<div>{generate_text(1000 + i // 2, 10)}</div><p>{text}"
        for i, text in enumerate(articles)
    )
    unsharded, sharded = (
        measure_action(
            spark,
            lambda size=size: results.append(extract_texts(pages, shard_bytes=size)),
        )
        for size in (10**9, 200_000)
    )
    assert results == [articles, articles]
    assert sharded.n_bytes_shuffled - unsharded.n_bytes_shuffled < 4 * 200 * 1000


def test_fingerprint_collisions_do_not_remove_content(spark, monkeypatch):
    monkeypatch.setattr("paperloom.llm.main_text._FINGERPRINTS_PER_BYTE", 1e-6)
    articles = [(generate_text(100 + i, 10), generate_text(i, 40)) for i in range(20)]
    pages = (
        f"<div>{generate_text(200 + i // 2, 10)}</div><div>{title}</div><p>{text}"
        for i, (title, text) in enumerate(articles)
    )
    assert extract_texts(make_pages_df(pages), shard_bytes=1000) == list(
        map(" ".join, articles)
    )


def test_repeated_inline_ad_is_removed_and_boilerplate_only_page_is_empty(spark):
    header = generate_text(20, 30)
    ad = generate_text(21, 10)
    articles = [generate_text(i, 40) for i in range(9)]
    pages = [
        f"<p>{header}<article><p>{text}</p><div>{ad * (i < 2)}</div></article>"
        for i, text in enumerate(articles)
    ]
    assert extract_texts(make_pages_df([*pages, f"<p>{header}"])) == [*articles, ""]


def test_repeats_count_only_within_a_host_and_across_distinct_pages(spark):
    notice = generate_text(1, 10)
    articles = [generate_text(2 + i, 30) for i in range(4)]
    urls = [
        "https://www.A.example:8080/1",
        "//a.example?2",
        "https://b.example/3",
        None,
    ]
    pages = [
        (i, url, f"<div>{notice}</div><p>{articles[i]}</p><div>{notice}</div>")
        for i, url in enumerate(urls)
    ]
    texts_with_notices = [f"{notice} {articles[i]} {notice}" for i in (2, 2, 3)]
    assert extract_texts(make_df(PAGES_SCHEMA, [*pages, pages[2]])) == [
        *articles[:2],
        *texts_with_notices,
    ]


@pytest.mark.parametrize("n_copies", [2, 8])
def test_duplicate_articles_are_not_treated_as_boilerplate(spark, n_copies):
    title = generate_text(1, 8)
    text = generate_text(2, 60)
    assert (
        extract_texts(
            make_pages_df([f"<nav>menu</nav><h1>{title}</h1><p>{text}"] * n_copies)
        )
        == [f"{title} {text}"] * n_copies
    )


def test_duplicate_articles_keep_title_and_drop_shared_ad(spark):
    ad = generate_text(100, 10)
    articles = [
        (generate_text(50 + i, 8), generate_text(i, 60)) for i in [0, *range(19)]
    ]
    pages = (
        f"<div>{ad * (i < 6)}</div><div>{title}</div><p>{text}"
        for i, (title, text) in enumerate(articles)
    )
    assert extract_texts(make_pages_df(pages), shard_bytes=2000) == list(
        map(" ".join, articles)
    )


def test_boilerplate_only_page_stays_empty_with_duplicate_rows(spark):
    header = generate_text(20, 30)
    articles = [generate_text(i, 40) for i in range(9)]
    pages = [
        (i, f"http://example.org/{i}", f"<p>{header}<article><p>{text}</article>")
        for i, text in enumerate(articles)
    ]
    boilerplate_pages = [(9, "http://example.org/9", f"<p>{header}")] * 500
    assert (
        extract_texts(make_df(PAGES_SCHEMA, pages + boilerplate_pages))
        == articles + [""] * 500
    )


@pytest.mark.parametrize("n_bare", [20, 21])
def test_pages_without_unique_text_are_classified_as_duplicates_at_host_level(
    spark, as_on_a_cluster, n_bare
):
    header = generate_text(100, 30)
    articles = [generate_text(i, 40) for i in range(20)]
    pages = [
        *(f"<p>{header}<article><p>{text}</article>" for text in articles),
        *[f"<p>{header}"] * n_bare,
    ]
    actual = extract_texts(make_pages_df(pages), shard_bytes=2000)
    expected = articles + [header if n_bare > len(articles) else ""] * n_bare
    assert sum(a != b for a, b in zip(actual, expected, strict=True)) == 0


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    url = "http://example.org"
    cases = [
        (1, url, None, ""),
        (2, None, "", ""),
        (None, "", "a", "a"),
        (3, url, f"<p>{long_text}", long_text),
    ]
    cases += [
        (4, url, "<div>" * 50_000 + "deep", "deep"),
        (4, "::", f"&#{'9' * 5000};", "�"),
    ]
    result = extract_main_text(
        with_conflicting_columns(make_df(PAGES_SCHEMA, (row[:3] for row in cases)))
    )
    assert rows(result.select("page_id", "url", "text")) == sort_rows(
        (*row[:2], row[3]) for row in cases
    )
    assert extract_texts(make_pages_df([])) == []


def test_query_extracts_sample_articles(spark, sample_dir):
    pages = rows(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert rows(queries.page_main_texts(spark, sample_dir)) == expected


def test_precision_and_recall_without_semantic_markup(spark, large_dir):
    pages = spark.read.parquet(f"{large_dir}/pages.parquet").withColumn(
        "url", lit("http://example.org")
    )
    semantic_tag_pattern = r'<(/?)(nav|article|footer|h1|div class="ad")>'
    plain_pages = pages.withColumn(
        "html", regexp_replace("html", semantic_tag_pattern, "<$1div>")
    )
    actual = [Counter(text.split()) for text in extract_texts(plain_pages)]
    expected = [
        Counter(extract_article_text(page).split()) for _, _, page in rows(pages)
    ]
    n_correct = sum((a & b).total() for a, b in zip(actual, expected))
    assert n_correct > 0.99 * max(
        sum(map(Counter.total, actual)), sum(map(Counter.total, expected))
    )
