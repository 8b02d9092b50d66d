"""DuckDB statements of the results of :mod:`paperloom.plans.search`."""

from paperloom.plans.shared_sql import DISTINCT_EDGES, terms

_QUERY_TERMS = f"""(
    SELECT *, count(*) OVER (PARTITION BY lookup_id) AS n_wanted
    FROM (SELECT DISTINCT lookup_id, unnest({terms("wanted")}) AS term FROM lookups WHERE kind = 'terms')
)"""
BLOCK_TERMS = f"""(
    SELECT block_id, doc_id, len(found) AS n_terms, unnest(found) AS term,
        (generate_subscripts(found, 1) - 1)::INT AS pos
    FROM (SELECT *, {terms("text")} AS found FROM text_blocks)
)"""

BLOCKS_BY_DOCUMENT = """
SELECT lookup_id, block_id, page_no, block_no, block_type, text, processed
FROM lookups LEFT JOIN text_blocks ON doc_id = wanted WHERE kind = 'document'
"""

ENTITY_LOOKUP = """
SELECT lookup_id, category, doc_id, min(created_at) AS linked_at
FROM lookups LEFT JOIN graph_edges ON entity = wanted WHERE kind = 'entity' GROUP BY ALL
"""

MATCH_ALL = """
SELECT index_name, (row_number() OVER (PARTITION BY index_name ORDER BY id))::INT AS rank_no, id, text AS content,
    count(*) OVER (PARTITION BY index_name) AS total_hits
FROM (
    SELECT 'text_blocks' AS index_name, block_id AS id, text FROM text_blocks
    UNION ALL SELECT 'articles', article_id, text FROM articles
)
QUALIFY rank_no <= 10
"""

TEXT_MATCH = f"""
SELECT lookup_id, field_name, id, count(DISTINCT term)::INT AS n_matched, n_matched = max(n_wanted) AS has_all
FROM (
    SELECT 'block_text' AS field_name, block_id AS id, term FROM {BLOCK_TERMS}
    UNION ALL SELECT 'article_title', article_id, unnest({terms("title")}) FROM articles
    UNION ALL SELECT 'article_text', article_id, unnest({terms("text")}) FROM articles
)
JOIN {_QUERY_TERMS} USING (term) GROUP BY lookup_id, field_name, id
"""

SEARCH_TERM_INDEX = f"""
SELECT lookup_id, block_id, doc_id, count(DISTINCT term)::INT AS n_matched, n_matched = max(n_wanted) AS has_all
FROM {BLOCK_TERMS} JOIN {_QUERY_TERMS} USING (term) GROUP BY lookup_id, block_id, doc_id
"""

RANKED_SEARCH = f"""
WITH
counted AS (
    SELECT block_id, n_terms, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS holders
    FROM {BLOCK_TERMS} GROUP BY block_id, n_terms, term
),
weighed AS (
    SELECT *, (SELECT count(DISTINCT block_id) FROM counted) AS size,
        (SELECT sum(f) / count(DISTINCT block_id) FROM counted) AS mean_length
    FROM counted
),
hits AS (
    SELECT lookup_id, block_id, sum(
        ln(1 + (size - holders + 0.5) / (holders + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * n_terms / mean_length))
    ) AS score
    FROM weighed JOIN {_QUERY_TERMS} USING (term) GROUP BY ALL
)
SELECT lookup_id, (row_number() OVER (PARTITION BY lookup_id ORDER BY round(score, 9) DESC, block_id))::INT AS rank_no,
    block_id, score
FROM hits QUALIFY rank_no <= 10
"""

PHRASE_SEARCH = f"""
WITH
parts AS (
    SELECT lookup_id, len(phrase) AS n, unnest(phrase) AS term, generate_subscripts(phrase, 1) - 1 AS shift
    FROM (SELECT lookup_id, {terms("wanted")} AS phrase FROM lookups WHERE kind = 'phrase')
),
hits AS (
    SELECT lookup_id, block_id, n, pos - shift AS start
    FROM {BLOCK_TERMS} JOIN parts USING (term) GROUP BY ALL HAVING count(*) = n
)
SELECT lookup_id, block_id, count(*)::INT AS n_hits, min(start)::INT AS first_pos,
    array_to_string(list_slice({terms("text")}, greatest(first_pos - 2, 1), first_pos + n + 3), ' ') AS snippet
FROM hits JOIN text_blocks USING (block_id) GROUP BY lookup_id, block_id, n, text
"""

# DuckDB's edit distance counts bytes rather than characters, so enumerate each possible edit as a LIKE pattern.
FUZZY_SEARCH = f"""
WITH
patterns AS (
    SELECT term AS sought, unnest(if(length(term) < 5, [term], flatten([
        [term[:i] || '_' || term[i + 1:], term[:i] || '_' || term[i + 2:], term[:i] || term[i + 2:]]
        FOR i IN range(length(term) + 1)
    ]))) AS pattern
    FROM {_QUERY_TERMS}
),
near AS (
    SELECT DISTINCT sought, term FROM patterns JOIN (SELECT DISTINCT term FROM {BLOCK_TERMS}) ON term LIKE pattern
),
costs AS (
    SELECT block_id, sought, min((sought <> term)::INT) AS cost FROM {BLOCK_TERMS} JOIN near USING (term) GROUP BY ALL
)
SELECT lookup_id, block_id, sum(cost)::INT AS n_edits
FROM costs JOIN {_QUERY_TERMS} ON sought = term GROUP BY lookup_id, block_id HAVING count(*) = max(n_wanted)
"""

SEARCH_ENTITY_FACETS = f"""
WITH matching AS (
    SELECT lookup_id, doc_id, count(*) OVER (PARTITION BY lookup_id) AS n_matching
    FROM {BLOCK_TERMS} JOIN {_QUERY_TERMS} USING (term) WHERE doc_id IS NOT NULL
    GROUP BY lookup_id, doc_id HAVING count(DISTINCT term) = max(n_wanted)
)
SELECT lookup_id, (row_number() OVER (PARTITION BY lookup_id ORDER BY count(*) DESC, entity, category))::INT AS rank_no,
    entity, category, count(*) AS n_documents, n_matching
FROM matching JOIN {DISTINCT_EDGES} USING (doc_id)
GROUP BY lookup_id, entity, category, n_matching QUALIFY rank_no <= 10
"""
