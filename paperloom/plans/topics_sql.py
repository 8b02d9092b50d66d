"""DuckDB statements of the results of :mod:`paperloom.plans.topics`."""

from paperloom.plans.shared_sql import DISTINCT_EDGES, MENTION_RECORDS, RECORDS

TOPIC_BATCH_SCAN = f"""
SELECT record_id, topic, key_text, body IS NOT NULL AS is_object,
    if(topic = 'new-document', body ->> 'filename', NULL) AS filename,
    CASE WHEN topic IN ('new-document', 'processed-document') THEN body ->> 'docId'
        WHEN topic = 'ner-finished' THEN body ->> 'docID' END AS doc_id,
    if(topic = 'ner-finished', body ->> 'entity', NULL) AS entity,
    if(topic = 'ner-finished', body ->> 'category', NULL) AS category,
    if(topic = 'sentiment-ready', body ->> 'id', NULL) AS id,
    if(topic = 'sentiment-ready', body ->> 'content', NULL) AS content,
    if(topic = 'sentiment-finished', body ->> 'polarity', NULL)::DOUBLE AS polarity,
    if(topic = 'sentiment-finished', body ->> 'subjectivity', NULL)::DOUBLE AS subjectivity
FROM {RECORDS}
"""

DEAD_LETTERS = f"""
SELECT record_id, topic, partition_no, offset_no,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN body IS NULL THEN 'malformed'
        WHEN len(missing) > 0 THEN 'missing_field' END AS reason,
    if(reason = 'missing_field', missing[1], NULL) AS field_name, octet_length(msg_value) AS size_bytes
FROM (
    SELECT *,
        CASE topic WHEN 'new-document' THEN ['filename', 'docId'] WHEN 'processed-document' THEN ['docId']
            WHEN 'ner-finished' THEN ['docID', 'entity', 'category'] WHEN 'sentiment-ready' THEN ['id', 'content']
            WHEN 'sentiment-finished' THEN ['polarity', 'subjectivity'] ELSE [] END AS required,
        [field FOR field IN required IF json_extract_string(body, field) IS NULL] AS missing
    FROM {RECORDS}
)
WHERE reason IS NOT NULL
"""

GRAPH_STREAM = f"""
SELECT *, false AS is_new FROM {DISTINCT_EDGES}
UNION ALL
SELECT *, true FROM (SELECT entity, category, doc_id FROM {MENTION_RECORDS} EXCEPT FROM {DISTINCT_EDGES})
"""

GRAPH_RECONCILE = f"""
SELECT doc_id, count(*) FILTER (is_stored AND overdue IS NOT NULL) AS n_both,
    count(*) FILTER (overdue IS NULL) AS n_only_stored, count(*) FILTER (is_stored IS NULL AND overdue) AS n_lost,
    count(*) FILTER (is_stored IS NULL AND NOT overdue) AS n_pending
FROM (
    SELECT entity, category, doc_id,
        coalesce(min(sent_at) <= (SELECT max(created_at) FROM graph_edges), false) AS overdue
    FROM {MENTION_RECORDS} GROUP BY entity, category, doc_id
)
FULL JOIN (SELECT *, true AS is_stored FROM {DISTINCT_EDGES}) USING (entity, category, doc_id)
GROUP BY doc_id
"""

TRENDING_ENTITIES_STREAM = f"""
WITH days AS (
    SELECT sent_at::DATE AS event_day, entity, category, count(DISTINCT doc_id) AS n FROM {MENTION_RECORDS} GROUP BY ALL
)
SELECT event_day,
    (row_number() OVER (PARTITION BY event_day ORDER BY n - coalesce(earlier, 0) DESC, entity, category))::INT
        AS rank_no,
    entity, category, n AS n_documents, coalesce(earlier, 0) AS n_before
FROM days
LEFT JOIN (SELECT event_day + 1 AS event_day, entity, category, n AS earlier FROM days)
    USING (event_day, entity, category)
WHERE n_documents > n_before QUALIFY rank_no <= 10
"""

NEW_ENTITIES_STREAM = f"""
SELECT entity, category, min(sent_at) AS first_seen, first(doc_id ORDER BY sent_at, record_id) AS first_doc_id,
    count(DISTINCT doc_id) AS n_documents
FROM {MENTION_RECORDS} ANTI JOIN graph_edges USING (entity, category) GROUP BY ALL
"""

ENTITY_BURSTS_STREAM = f"""
WITH gaps AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY entity, category ORDER BY sent_at) AS gap FROM {MENTION_RECORDS}
)
SELECT entity, category, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_mentions,
    count(DISTINCT doc_id) AS n_documents
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTE)
        OVER (PARTITION BY entity, category ORDER BY sent_at) AS stretch
    FROM gaps
)
GROUP BY entity, category, stretch HAVING n_documents >= 2
"""
