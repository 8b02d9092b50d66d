"""DuckDB statements of the results of :mod:`paperloom.plans.entities`."""

from paperloom.plans.shared_sql import TOKEN, mentions, scores

TOP_ENTITIES = f"""
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY n_documents DESC, n_mentions DESC, entity))::INT AS rank_no,
    entity, n_documents, n_mentions
FROM (
    SELECT entity, category, count(DISTINCT doc_id) AS n_documents, count(*) AS n_mentions
    FROM {mentions("(SELECT doc_id, text FROM text_blocks WHERE doc_id IS NOT NULL)")} GROUP BY ALL
)
QUALIFY rank_no <= 20
"""

INCREMENTAL_NER = f"""
SELECT block_id, mention_no, doc_id, entity, category
FROM {mentions("(SELECT block_id, doc_id, text FROM text_blocks WHERE NOT processed)")}
"""

_ARTICLE_FIELDS = """(
    SELECT article_id, unnest(['title', 'text']) AS field_name, unnest([title, text]) AS text FROM articles
)"""

EXTRACT_ENTITIES = f"""
SELECT article_id, field_name, start_pos, end_pos, entity, category FROM {mentions(_ARTICLE_FIELDS)}
"""

SQL_ENTITIES = f"""
SELECT block_id, coalesce(len(found), 0)::INT AS n_entities, coalesce(to_json(found)::VARCHAR, '[]') AS entities
FROM text_blocks LEFT JOIN (
    SELECT block_id, list(struct_pack(entity, category) ORDER BY mention_no) AS found
    FROM {mentions("(SELECT block_id, text FROM text_blocks)")} GROUP BY block_id
) USING (block_id)
"""

APPLY_MODEL = rf"""
SELECT doc_id, coalesce(lang, 'default') AS model_name, coalesce(len(found), 0)::INT AS n_entities,
    found[1] AS first_entity, found[-1] AS last_entity
FROM (
    SELECT *, [token FOR token IN regexp_extract_all(text, '{TOKEN}') IF regexp_matches(token, '^\p{{Lu}}')] AS found
    FROM documents
)
"""

_PROCESSED_TEXTS = (
    "(SELECT doc_id, text FROM text_blocks WHERE processed AND doc_id IS NOT NULL)"
)

GAZETTEER_REFRESH = f"""
WITH
old AS (
    SELECT entity, category, doc_id, count(*) AS n
    FROM {mentions(_PROCESSED_TEXTS, "(FROM gazetteer WHERE edition = 1)")} GROUP BY ALL
),
new AS (SELECT entity, category, doc_id, count(*) AS n FROM {mentions(_PROCESSED_TEXTS)} GROUP BY ALL)
SELECT entity, category, doc_id, if(old.n IS NULL, 'added', 'removed') AS change_kind,
    coalesce(old.n, new.n) AS n_mentions
FROM old FULL JOIN new USING (entity, category, doc_id) WHERE old.n IS NULL OR new.n IS NULL
"""

_LATEST_TEXTS = """(
    SELECT article_id, text FROM articles WHERE link IS NOT NULL AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC NULLS LAST, article_id DESC) = 1
)"""

ENTITY_SENTIMENT = f"""
SELECT entity, category, count(*) AS n_articles, avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity,
    count(*) FILTER (polarity > 1e-12) AS n_positive, count(*) FILTER (polarity < -1e-12) AS n_negative
FROM (SELECT DISTINCT article_id, entity, category FROM {mentions(_LATEST_TEXTS)} WHERE category <> 'CARDINAL')
JOIN {scores(_LATEST_TEXTS)} USING (article_id)
GROUP BY ALL
"""

LINK_NEWS_ENTITIES = f"""
WITH
named AS (
    SELECT article_id, scraped_at, entity, category, count(*) AS n_mentions
    FROM {mentions("(SELECT article_id, scraped_at, text FROM articles)")} WHERE category <> 'CARDINAL' GROUP BY ALL
),
known AS (SELECT entity, category, doc_id, min(created_at) AS since FROM graph_edges GROUP BY ALL)
SELECT article_id, n.entity, n.category, n_mentions, count(doc_id) AS n_known,
    first(doc_id ORDER BY since DESC, doc_id DESC) AS latest_doc_id
FROM named n LEFT JOIN known k ON n.entity = k.entity AND n.category = k.category AND since <= scraped_at
GROUP BY ALL
"""

EVALUATE_ENTITIES = f"""
WITH
samples AS (FROM annotations WHERE text IS NOT NULL AND spans IS NOT NULL),
labelled AS (
    SELECT DISTINCT *, 1 AS label FROM (SELECT sample_id, unnest(spans, recursive := true) FROM samples)
    WHERE start_pos IS NOT NULL AND end_pos IS NOT NULL AND category IS NOT NULL
)
SELECT category, count(label) AS n_labelled, count(mention_no) AS n_predicted, count(label + mention_no) AS n_right,
    n_right / nullif(n_predicted, 0) AS precision_share, n_right / nullif(n_labelled, 0) AS recall_share,
    2 * n_right / (n_labelled + n_predicted) AS f1
FROM labelled
FULL JOIN {mentions("(SELECT sample_id, text FROM samples)")} USING (sample_id, start_pos, end_pos, category)
GROUP BY category
"""

_PAGE_TEXTS = "(SELECT doc_id, page_no, string_agg(piece, '' ORDER BY word_no) AS text FROM placed GROUP BY ALL)"
LOCATE_MENTIONS = f"""
WITH placed AS (
    SELECT *, if(lead(line_no) OVER page = line_no, word || ' ', word || chr(10)) AS piece,
        sum(length(word) + 1) OVER page - 1 AS word_end
    FROM (SELECT DISTINCT * FROM ocr_words WHERE word <> '')
    WINDOW page AS (PARTITION BY doc_id, page_no ORDER BY word_no)
)
SELECT doc_id, page_no, mention_no, line_no, entity, category, count(*)::INT AS n_words,
    min(x1) AS x1, min(y1) AS y1, max(x2) AS x2, max(y2) AS y2
FROM {mentions(_PAGE_TEXTS)} JOIN placed USING (doc_id, page_no)
WHERE word_end - length(word) < end_pos AND start_pos < word_end GROUP BY ALL
"""
