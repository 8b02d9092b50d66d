"""Fetch a table of URLs on the executors and log every attempt."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, try_parse_url, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.session import ship_package

_ATTEMPTS_SCHEMA = (
    "crawl_id bigint, page_kind string, url string, attempt_no int, "
    "fetched_at timestamp_ntz, http_status int, html string, error string"
)
FETCH_LOG_SCHEMA = f"fetch_id bigint, {_ATTEMPTS_SCHEMA}"
REQUEST_KEY = ["crawl_id", "page_kind", "url"]
_PAGES_PER_BATCH = 256

type Fetcher = Callable[[Mapping], tuple[int | None, str | None]]


def http_get(request: Mapping, timeout: float = 30.0) -> tuple[int, str]:
    """Fetch the request's ``url`` and return the status and body. HTTP error responses are returned, not raised."""
    if not request["url"].startswith(("http://", "https://")):
        raise ValueError(f"not a web address: {request['url']}")
    try:
        response = urlopen(request["url"], timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


def may_succeed_later(attempt: Mapping) -> bool:
    """Return whether an attempt is retryable: no response, HTTP 429 or a server error."""
    status = attempt["http_status"]
    return status is None or status == 429 or status >= 500


@dataclass(frozen=True)
class RetryPolicy:
    """Retry attempts that match ``rule`` with exponential backoff, starting at ``pause`` seconds and doubling."""

    max_attempts: int = 3
    pause: float = 1.0
    rule: Callable[[Mapping], bool] = may_succeed_later


def fetch_pages(
    requests: DataFrame,
    fetcher: Fetcher = http_get,
    retry_policy: RetryPolicy = RetryPolicy(),
    connections_per_host: int = 16,
) -> DataFrame:
    """Fetch each request (``crawl_id``, ``page_kind``, ``url``) and return one row per attempt.

    ``fetcher`` receives the request's columns and a one-based ``attempt_no``, and returns the status and HTML.
    Each host's URLs are spread over at most ``connections_per_host`` tasks, so a large site neither causes a
    straggler task nor gets overloaded.

    Every evaluation of the result repeats the requests, so write it once and read it back.
    """
    schema = StructType.fromDDL(_ATTEMPTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_with_retries(request: dict) -> Iterator[dict]:
        backoff_seconds = retry_policy.pause
        for attempt_no in range(1, retry_policy.max_attempts + 1):
            attempt = _attempt_fetch(fetcher, {**request, "attempt_no": attempt_no})
            yield attempt
            if attempt_no == retry_policy.max_attempts or not retry_policy.rule(
                attempt
            ):
                return
            time.sleep(backoff_seconds)
            backoff_seconds *= 2

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempts = (
            attempt
            for batch in batches
            for request in batch.to_pylist()
            for attempt in fetch_with_retries(request)
        )
        for chunk in batched(attempts, _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    spark = requests.sparkSession
    ship_package(spark)
    host = try_parse_url("url", lit("HOST"))
    salt = pmod(xxhash64(*REQUEST_KEY), lit(connections_per_host))
    # Set the partition count explicitly, or AQE would coalesce these partitions, which are small but slow to process.
    partitioned = requests.repartition(
        spark.sparkContext.defaultParallelism, host, salt
    )
    return partitioned.mapInArrow(fetch_partition, schema).select(
        xxhash64(*REQUEST_KEY, "attempt_no").alias("fetch_id"), "*"
    )


def _attempt_fetch(fetcher: Fetcher, request: dict) -> dict:
    attempt = {
        **request,
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        "http_status": None,
        "html": None,
    }
    try:
        attempt["http_status"], attempt["html"] = fetcher(request)
    except (OSError, HTTPException, ValueError, LookupError) as error:
        attempt["error"] = f"{type(error).__name__}: {error}"
    return attempt
