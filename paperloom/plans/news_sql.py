"""DuckDB statements of the results of :mod:`paperloom.plans.news`."""

from functools import reduce
from html import unescape

from paperloom.plans.shared_sql import scores, stable_id

_HTML_ENTITIES = (
    "&#8217;",
    "&#x27;",
    "&nbsp;",
    "&quot;",
    "&lt;",
    "&gt;",
    "&copy;",
    "&middot;",
)


def _unescape_html_sql(text_expr: str) -> str:
    replaced = reduce(
        lambda sql, entity: f"replace({sql}, '{entity}', chr({ord(unescape(entity))}))",
        _HTML_ENTITIES,
        text_expr,
    )
    return f"regexp_replace({replaced}, '&amp;?', '&', 'g')"


def _extract_attribute_sql(name: str) -> str:
    """Build SQL that extracts an attribute value from a start tag, or null if the attribute is missing."""
    quoted = rf"""regexp_extract(piece, '\s(?i:{name})\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1)"""
    return f"""trim(nullif({quoted}, ''), '"''')"""


def _extract_content_sql(table: str, is_item: str, is_title: str, is_body: str) -> str:
    """Build a subquery that extracts ``hrefs``, ``title`` and ``text`` from each distinct ``html`` value.

    A selected element ends at its matching end tag, or at the end of the page if unclosed.
    Only ``&amp;`` and the entities in ``_HTML_ENTITIES`` are decoded.
    """
    return rf"""(
    WITH
    distinct_pages AS MATERIALIZED (
        SELECT html, row_number() OVER () AS page FROM (SELECT DISTINCT html FROM {table} WHERE html IS NOT NULL)
    ),
    pieces AS MATERIALIZED (
        SELECT *, lower(regexp_extract(piece, '^</?([A-Za-z][^\s/>]*)', 1)) AS tag, piece LIKE '</%' AS closes,
            sum(if(closes, -1, 1)) OVER (PARTITION BY page, tag ORDER BY i) + closes::INT AS depth
        FROM (
            SELECT page, unnest(found) AS piece, generate_subscripts(found, 1) AS i
            FROM (
                SELECT page, regexp_extract_all(
                    regexp_replace(html, '(?is)<!--.*?(-->|$)|<script.*?(</script>|$)|<style.*?(</style>|$)',
                        '<!>', 'g'),
                    '<(?:[^>"'']|"[^"]*"|''[^'']*'')*>|<[^>]*$|[^<]+') AS found
                FROM distinct_pages
            )
        )
    ),
    selected AS (
        SELECT opening.*, coalesce(closing.i, 1e9) AS last
        FROM (
            SELECT *, {is_item} AS is_item, {is_title} AS is_title, {is_body} AS is_body
            FROM pieces WHERE tag <> '' AND NOT closes AND (is_item OR is_title OR is_body)
        ) opening
        ASOF LEFT JOIN (FROM pieces WHERE closes) closing
            ON opening.page = closing.page AND opening.tag = closing.tag AND opening.depth = closing.depth
            AND opening.i < closing.i
    ),
    elements AS (
        SELECT s.page, s.i, is_item, is_title, is_body,
            coalesce(string_agg(p.text, '' ORDER BY p.i), '') AS text, bool_or(p.tag = 'p' AND NOT p.closes) AS has_p,
            first(p.href ORDER BY p.i) FILTER (p.tag = 'a' AND NOT p.closes) AS href
        FROM selected s LEFT JOIN (
            SELECT *, if(piece LIKE '<%', NULL, {_unescape_html_sql("piece")}) AS text, {_unescape_html_sql(_extract_attribute_sql("href"))} AS href
            FROM pieces
        ) p ON s.page = p.page AND p.i > s.i AND p.i < s.last
        GROUP BY ALL
    )
    SELECT html, coalesce(list(trim(href, E' \t\n\r\f') ORDER BY i) FILTER (is_item AND href IS NOT NULL), []) AS hrefs,
        first(text ORDER BY i) FILTER (is_title) AS title,
        coalesce(string_agg(text, '' ORDER BY i) FILTER (is_body AND has_p), '') AS text
    FROM distinct_pages LEFT JOIN elements USING (page) GROUP BY html
)"""


_NEWS_CONTENTS = _extract_content_sql(
    "page_fetches",
    is_item=f"tag = 'li' AND contains({_extract_attribute_sql('data-entityid')}, 'most-popular-read')",
    is_title=f"contains({_extract_attribute_sql('id')}, 'main-heading')",
    is_body=f"contains({_extract_attribute_sql('class')}, 'RichTextContainer')",
)

_WITH_FETCHES = f"""
WITH
answered AS MATERIALIZED (
    SELECT * EXCLUDE (html), [
        if(regexp_matches(href, '^https?://'), href, regexp_extract(url, '^[a-z]+://[^/?#]*') || href) FOR href IN hrefs
    ] AS links
    FROM (SELECT DISTINCT * FROM page_fetches) JOIN {_NEWS_CONTENTS} USING (html)
),
latest AS (
    FROM answered
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page_kind, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
listed AS (SELECT DISTINCT crawl_id, url AS front_url, unnest(links) AS link FROM latest WHERE page_kind = 'front'),
stories AS (SELECT crawl_id, url AS link, http_status, title, text FROM latest WHERE page_kind = 'story'),
scraped AS (FROM stories SEMI JOIN listed USING (crawl_id, link)),
top_ten AS (
    SELECT fetch_id, generate_subscripts(links[:10], 1)::INT AS rank_no, url AS front_url, unnest(links[:10]) AS link,
        fetched_at, snapshot_no
    FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS snapshot_no
        FROM answered WHERE page_kind = 'front'
    )
)"""

SCRAPE_ARTICLES = f"""{_WITH_FETCHES}
SELECT crawl_id, link, {stable_id("link", "text")} AS article_id, title, text FROM scraped
"""

ARTICLE_STREAM = f"""{_WITH_FETCHES}
SELECT url AS link, text, {stable_id("url", "text")} AS article_id, first(title ORDER BY fetched_at, fetch_id) AS title,
    count(*) AS n_fetches, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM answered
SEMI JOIN (SELECT crawl_id, unnest(links) AS url FROM answered WHERE page_kind = 'front') USING (crawl_id, url)
WHERE page_kind = 'story' GROUP BY url, text
"""

NEWS_TO_SENTIMENT = f"""{_WITH_FETCHES}
SELECT crawl_id, link, title, polarity, subjectivity FROM {scores("scraped")}
"""

ARTICLE_UPSERT = f"""{_WITH_FETCHES},
old AS (
    FROM articles WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC NULLS LAST, article_id DESC) = 1
),
fresh AS (
    SELECT url AS link, * FROM answered WHERE page_kind = 'story' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT link,
    CASE WHEN article_id IS NULL THEN 'inserted'
        WHEN fetched_at > coalesce(scraped_at, '-infinity')
            AND (old.title IS DISTINCT FROM fresh.title OR old.text IS DISTINCT FROM fresh.text) THEN 'updated'
        ELSE 'kept' END AS outcome,
    if(outcome = 'kept', old.title, fresh.title) AS title, if(outcome = 'kept', old.text, fresh.text) AS text,
    if(outcome = 'kept', scraped_at, fetched_at) AS version_at
FROM old FULL JOIN fresh USING (link)
"""

TOP_LINKS = f"""{_WITH_FETCHES}
SELECT fetch_id, rank_no, front_url, link FROM top_ten
"""

EXTRACT_PAGE_CONTENT = f"""
SELECT page_id, title, text AS body, coalesce(len(hrefs), 0)::INT AS n_links, hrefs[1] AS first_href
FROM pages LEFT JOIN {_extract_content_sql("pages", "tag = 'li'", "tag = 'h1'", "tag = 'article'")} USING (html)
"""

MOST_READ_SPELLS = f"""{_WITH_FETCHES},
listings AS (
    SELECT front_url, link, snapshot_no, fetched_at, min(rank_no) AS best,
        lag(snapshot_no) OVER (PARTITION BY front_url, link ORDER BY snapshot_no)
            IS DISTINCT FROM snapshot_no - 1 AS enters
    FROM top_ten GROUP BY front_url, link, snapshot_no, fetched_at
)
SELECT front_url, link, spell_no::INT AS spell_no, min(fetched_at) AS entered_at, max(fetched_at) AS last_listed_at,
    count(*) AS n_snapshots, min(best) AS best_rank
FROM (
    SELECT *, count(*) FILTER (enters) OVER (PARTITION BY front_url, link ORDER BY snapshot_no) AS spell_no
    FROM listings
)
GROUP BY front_url, link, spell_no
"""

SCRAPE_HEALTH = f"""{_WITH_FETCHES}
SELECT front_url, count(DISTINCT crawl_id) AS n_crawls, count(*) FILTER (link IS NULL) AS n_blank,
    count(link) AS n_links,
    count(*) FILTER (class = 1) AS n_dead, count(*) FILTER (class = 2) AS n_error,
    count(*) FILTER (class = 3) AS n_no_title, count(*) FILTER (class = 4) AS n_no_body,
    count(*) FILTER (class = 5) AS n_good
FROM (
    SELECT *, CASE WHEN link IS NULL THEN 0 WHEN text IS NULL THEN 1 WHEN http_status IS DISTINCT FROM 200 THEN 2
        WHEN title IS NULL THEN 3 WHEN text = '' THEN 4 ELSE 5 END AS class
    FROM (SELECT DISTINCT crawl_id, url AS front_url FROM page_fetches WHERE page_kind = 'front')
    LEFT JOIN listed USING (crawl_id, front_url) LEFT JOIN stories USING (crawl_id, link)
)
GROUP BY front_url
"""

ARTICLE_VERSIONS = """
WITH
compared AS (
    SELECT *, row_number() OVER in_time AS place, count(*) OVER (PARTITION BY link) AS size,
        title IS DISTINCT FROM lag(title) OVER in_time AS new_title,
        text IS DISTINCT FROM lag(text) OVER in_time AS new_text
    FROM articles WHERE link IS NOT NULL AND scraped_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY link ORDER BY scraped_at, article_id)
)
SELECT link, (row_number() OVER versions)::INT AS version_no, article_id, title, scraped_at AS valid_from,
    lead(scraped_at) OVER versions AS valid_to, coalesce(lead(place) OVER versions, size + 1) - place AS n_copies,
    CASE WHEN place = 1 THEN 'first' WHEN new_title AND new_text THEN 'both'
        WHEN new_title THEN 'title' ELSE 'text' END AS changed
FROM compared WHERE place = 1 OR new_title OR new_text
WINDOW versions AS (PARTITION BY link ORDER BY place)
"""

ASSIGN_STABLE_IDS = f"""
SELECT article_id, {stable_id("link", "text")} AS stable_id,
    first(article_id) OVER (PARTITION BY link, text ORDER BY scraped_at NULLS LAST, article_id) AS kept_id,
    count(*) OVER (PARTITION BY link, text) AS n_copies
FROM articles
"""
