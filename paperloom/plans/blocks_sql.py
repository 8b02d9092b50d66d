"""DuckDB statements of the results of :mod:`paperloom.plans.blocks`."""

from paperloom.plans.shared_sql import DISTINCT_EDGES, MENTION_RECORDS

# A block's column number is the count of left edges, up to and including its own, that no block on the page spans.
_BLOCKS_WITH_COLUMNS = """(
    WITH
    placed AS (
        SELECT block_id, doc_id, page_no, text, block_type, box.* FROM text_blocks
        WHERE doc_id IS NOT NULL AND page_no IS NOT NULL AND box.x1 < box.x2 AND box.y1 + box.y2 IS NOT NULL
        QUALIFY block_id = min(block_id) OVER (PARTITION BY doc_id, page_no, block_no)
    ),
    left_edges AS (
        SELECT DISTINCT a.doc_id, a.page_no, a.x1 AS edge
        FROM placed a
        ANTI JOIN placed b ON a.doc_id = b.doc_id AND a.page_no = b.page_no AND b.x1 < a.x1 AND a.x1 < b.x2
    )
    SELECT p.*, count(*) AS column_no
    FROM placed p JOIN left_edges e ON p.doc_id = e.doc_id AND p.page_no = e.page_no AND edge <= x1
    GROUP BY ALL
)"""

INDEX_REBUILD = "SELECT block_id, doc_id, box.*, text, block_type, score, processed FROM text_blocks"

BLOCK_IDS_PER_DOCUMENT = """
SELECT doc_id, string_agg(block_id, ',' ORDER BY page_no NULLS LAST, block_no NULLS LAST, block_id) AS block_ids,
    count(*) AS n_blocks, count(DISTINCT page_no) AS n_pages, (SELECT count(*) FROM text_blocks) AS index_count
FROM text_blocks WHERE doc_id IS NOT NULL GROUP BY doc_id
"""

PAGE_RECEIPTS = """
SELECT doc_id, page_no, string_agg(block_id, ',' ORDER BY block_no NULLS LAST, block_id) AS block_ids,
    count(*) AS n_blocks
FROM text_blocks WHERE doc_id IS NOT NULL GROUP BY ALL
"""

ERASE_DOCUMENTS = f"""
WITH
erased AS (SELECT wanted AS doc_id FROM lookups WHERE kind = 'document'),
edges AS (
    FROM (FROM {DISTINCT_EDGES} UNION SELECT entity, category, doc_id FROM {MENTION_RECORDS})
    ANTI JOIN erased USING (doc_id)
)
SELECT 'block' AS element, block_id, doc_id FROM text_blocks ANTI JOIN erased USING (doc_id)
UNION ALL BY NAME SELECT 'edge' AS element, * FROM edges
UNION ALL BY NAME SELECT DISTINCT 'document' AS element, doc_id FROM edges
UNION ALL BY NAME SELECT DISTINCT 'entity' AS element, entity, category FROM edges
"""

PAGE_TEXT = rf"""
SELECT doc_id, page_no, max(column_no)::INT AS n_columns, count(*) AS n_blocks,
    coalesce(string_agg(nullif(trim(text, E' \t\n\r\f'), ''), E'\n\n' ORDER BY column_no, y1, x1, block_id), '') AS text
FROM {_BLOCKS_WITH_COLUMNS} GROUP BY doc_id, page_no
"""

DOCUMENT_SECTIONS = f"""
SELECT doc_id, section_no::INT AS section_no, any_value(text) FILTER (block_type = 'Title') AS title,
    min(page_no) AS first_page, max(page_no) AS last_page, count(*) AS n_blocks,
    coalesce(sum(length(text)), 0)::BIGINT AS n_chars
FROM (
    SELECT *, count(*) FILTER (block_type = 'Title')
        OVER (PARTITION BY doc_id ORDER BY page_no, column_no, y1, x1, block_id) AS section_no
    FROM {_BLOCKS_WITH_COLUMNS}
)
GROUP BY doc_id, section_no
"""

INDEX_COUNTS = """
SELECT indexed_at::DATE AS load_day, count(*) AS n_blocks, count(DISTINCT doc_id) AS n_documents,
    count(*) FILTER (processed) AS n_processed, count(*) FILTER (NOT processed) AS n_pending,
    count(*) FILTER (processed IS NULL) AS n_unflagged,
    coalesce(sum(length(text)) FILTER (NOT processed), 0)::BIGINT AS pending_chars,
    (sum(count(*)) OVER (ORDER BY load_day NULLS LAST))::BIGINT AS index_count
FROM text_blocks GROUP BY load_day
"""

UNIQUE_KEY_VIOLATIONS = """
SELECT 'graph_edges' AS table_name, doc_id, entity AS key_2, category AS key_3,
    count(*) AS n_rows, min(edge_id)::VARCHAR AS first_id
FROM graph_edges GROUP BY ALL HAVING n_rows > 1
UNION ALL
SELECT 'text_blocks', doc_id, page_no::VARCHAR, block_no::VARCHAR, count(*), min(block_id)
FROM text_blocks WHERE doc_id IS NOT NULL AND page_no IS NOT NULL AND block_no IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""
