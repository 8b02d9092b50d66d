import io
from email.message import Message
from unittest import mock
from urllib.error import HTTPError

import pytest

from paperloom.jobs.news import crawl, crawl_sites, scrape
from paperloom.operators.fetch import RetryPolicy
from paperloom.operators import fetch
from tests.support import make_df, rows


def test_crawl_logs_every_attempt_and_skips_previously_fetched_urls(warehouse):
    # Stubbed HTTP status for each attempt. None simulates a timeout.
    statuses = {
        "ok": [200],
        "gone": [404],
        "flaky": [None, 503, 200],
        "down": [None, None, None],
    }

    def fake_fetch(request):
        status = statuses[request["url"]][request["attempt_no"] - 1]
        if status is None:
            raise TimeoutError("slow")
        return status, f"<p>{status}"

    requests_df = make_df(
        "crawl_id bigint, page_kind string, url string",
        [(1, "story", url) for url in [*statuses, "ok"]],
    )
    crawl(
        warehouse, requests_df.filter("url != 'gone'"), fake_fetch, RetryPolicy(pause=0)
    )
    fetch_log_df = crawl(warehouse, requests_df, fake_fetch, RetryPolicy(pause=0))
    assert rows(
        fetch_log_df.select("url", "attempt_no", "http_status", "html", "error")
    ) == [
        (
            url,
            attempt_no,
            status,
            status and f"<p>{status}",
            None if status else "TimeoutError: slow",
        )
        for url in sorted(statuses)
        for attempt_no, status in enumerate(statuses[url], start=1)
    ]
    assert fetch_log_df.select("fetch_id").distinct().count() == 8


def test_crawl_follows_front_page_links_to_articles(warehouse):
    # Stub site with a duplicate link and a broken link.
    make_list_item = (
        '<li data-entityid="most-popular-read-1"><a href="{}"></a></li>'.format
    )
    html_by_url = {
        "https://a.example/news": make_list_item("/1")
        + make_list_item("/1")
        + make_list_item("/gone"),
        "https://a.example/1": '<h1 id="main-heading">One</h1><div class="RichTextContainer"><p>Body',
    }

    def fake_fetch(request):
        return (
            (200, html_by_url[request["url"]])
            if request["url"] in html_by_url
            else (404, "")
        )

    fetch_log_df = crawl_sites(
        warehouse,
        make_df("crawl_id bigint, url string", [(1, "https://a.example/news")]),
        fake_fetch,
    )
    assert fetch_log_df.count() == 3
    articles_df = scrape(warehouse, fetch_log_df).select("link", "title", "text")
    assert rows(articles_df) == [
        ("https://a.example/1", "One", "Body"),
        ("https://a.example/gone", None, ""),
    ]


def test_http_get_returns_error_response_decoded_with_declared_charset():
    headers = Message()
    headers["Content-Type"] = "text/html; charset=latin-1"
    http_error = HTTPError(
        "https://a.example", 404, "Not Found", headers, io.BytesIO(b"caf\xe9")
    )
    with mock.patch.object(fetch, "urlopen", side_effect=http_error):
        assert fetch.http_get({"url": "https://a.example"}) == (404, "café")


def test_http_get_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not a web address"):
        fetch.http_get({"url": "file:///some/file"})
