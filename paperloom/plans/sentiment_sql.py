"""DuckDB statements of the results of :mod:`paperloom.plans.sentiment`."""

from paperloom.plans.shared_sql import (
    SENTIMENT_REQUEST_RECORDS,
    SENTIMENT_RESULT_RECORDS,
    scores,
)

_SEGMENTS = rf"""(
    SELECT record_id, id, (generate_subscripts(pieces, 1) - 1)::INT AS segment_no,
        unnest(pieces)
            .regexp_replace('http[^ \t-\r]+', '', 'g').regexp_replace('@[A-Za-z0-9_]+', '', 'g')
            .replace('#', '').replace('RT', '').replace(':', '') AS text
    FROM (SELECT *, [piece FOR piece IN split(text, 't_end') IF piece <> ''] AS pieces FROM {SENTIMENT_REQUEST_RECORDS})
)"""

SENTIMENT_STREAM = f"SELECT record_id, id, polarity, subjectivity FROM {scores(SENTIMENT_REQUEST_RECORDS)}"

CLEAN_TEXT = f"SELECT record_id, segment_no, text AS cleaned FROM {_SEGMENTS}"

SEGMENT_SENTIMENT_STREAM = f"SELECT record_id, segment_no, id, n_hits, polarity, subjectivity FROM {scores(_SEGMENTS)}"

SQL_SENTIMENT = f"""
SELECT article_id, h.polarity AS title_polarity, h.subjectivity AS title_subjectivity,
    s.polarity AS text_polarity, s.subjectivity AS text_subjectivity,
    CASE WHEN h.polarity + s.polarity IS NOT NULL
        THEN greatest(h.polarity, s.polarity) > 1e-12 AND least(h.polarity, s.polarity) < -1e-12 END AS opposed
FROM {scores("(SELECT article_id, title AS text FROM articles)")} h
JOIN {scores("(SELECT article_id, text FROM articles)")} s USING (article_id)
"""

DOCUMENT_SENTIMENT = f"""
SELECT doc_id, sum(b.n_hits)::BIGINT AS n_hits,
    coalesce(sum(b.polarity * b.n_hits) / nullif(sum(b.n_hits), 0), 0) AS polarity,
    coalesce(sum(b.subjectivity * b.n_hits) / nullif(sum(b.n_hits), 0), 0) AS subjectivity,
    first(block_id ORDER BY round(b.polarity, 9), block_id) FILTER (b.n_hits > 0) AS harshest_block_id
FROM {scores("(SELECT block_id, doc_id, text FROM text_blocks WHERE doc_id IS NOT NULL)")} b
GROUP BY doc_id
"""

SENTIMENT_WRITEBACK = f"""
SELECT article_id, link, if(id IS NULL, processed, true) AS processed, polarity, subjectivity, sent_at AS scored_at
FROM articles LEFT JOIN {SENTIMENT_RESULT_RECORDS} ON id = article_id
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY sent_at DESC, record_id DESC) = 1
"""

SENTIMENT_WINDOWS_STREAM = f"""
SELECT time_bucket(INTERVAL 2 HOUR, first_sent) - to_hours(2 * range) AS window_start, count(*) AS n_results,
    count(*) FILTER (polarity < 0) AS n_negative, avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity
FROM (
    SELECT *, unnest(range(3)) AS range
    FROM (SELECT id, polarity, subjectivity, min(sent_at) AS first_sent FROM {SENTIMENT_RESULT_RECORDS} GROUP BY ALL)
)
GROUP BY window_start
"""

SENTIMENT_DELIVERY_AUDIT = f"""
SELECT id, coalesce(requests.n, 0) AS n_requests, coalesce(results.n, 0) AS n_results,
    CASE WHEN indexed IS NULL THEN 'not_indexed' WHEN n_results > 0 THEN 'scored'
        WHEN n_requests > 0 THEN 'waiting' ELSE 'lost' END AS status
FROM (SELECT article_id AS id, true AS indexed FROM articles)
FULL JOIN (SELECT id, count(*) AS n FROM {SENTIMENT_REQUEST_RECORDS} WHERE id IS NOT NULL GROUP BY id) requests USING (id)
FULL JOIN (SELECT id, count(*) AS n FROM {SENTIMENT_RESULT_RECORDS} GROUP BY id) results USING (id)
"""

_RATED_TEXTS = "(SELECT text, [polarity, subjectivity] AS ratings FROM annotations WHERE text IS NOT NULL)"

EVALUATE_SENTIMENT = f"""
SELECT measure, hit_band, count(*) AS n_samples, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
    sqrt(avg(miss * miss)) AS rms_error
FROM (
    SELECT unnest(['polarity', 'subjectivity']) AS measure, least(n_hits, 5) AS hit_band,
        unnest([polarity, subjectivity]) - unnest(ratings) AS miss
    FROM {scores(_RATED_TEXTS)}
)
WHERE miss IS NOT NULL GROUP BY ALL
"""
