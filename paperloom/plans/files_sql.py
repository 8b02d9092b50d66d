"""DuckDB statements of the results of :mod:`paperloom.plans.files`."""

import unicodedata

from paperloom.plans.shared_sql import (
    ACCEPTED_UPLOADS,
    BOX_TEXTS,
    DISTINCT_EDGES,
    RECORDS,
    mentions,
)


def _ascii_decomposition_map_sql() -> str:
    """Build a SQL map from code points to the hex-encoded ASCII part of their NFKD form, since DuckDB lacks NFKD."""
    decompositions = {
        code_point: unicodedata.normalize("NFKD", chr(code_point)).encode(
            "ascii", "ignore"
        )
        for code_point in range(0x20000)
    }
    return (
        "MAP {"
        + ", ".join(
            f"{code_point}: '{ascii_bytes.hex()}'"
            for code_point, ascii_bytes in decompositions.items()
            if ascii_bytes
        )
        + "}"
    )


_STORED_FILES = rf"""(
    SELECT *, trim(regexp_replace(joined, '[^A-Za-z0-9_.-]', '', 'g'), '._') AS stored_name
    FROM (
        SELECT *,
            decode(unhex(array_to_string([({_ascii_decomposition_map_sql()})[unicode(c)] FOR c IN split(filename, '')], ''))) AS folded,
            array_to_string(regexp_extract_all(replace(folded, '/', ' '), '[^ \t-\r\x1c-\x1f]+'), '_') AS joined
        FROM {ACCEPTED_UPLOADS}
    )
)"""

UPLOAD_INTAKE = f"""
SELECT doc_id, if(f.content IS NULL, 400, 201) AS status,
    CASE WHEN u.filename IS NULL OR u.content IS NULL THEN 'No file present'
        WHEN f.content IS NULL THEN 'Incorrect file type' END AS error,
    stored_name, octet_length(f.content) AS size_bytes, sha256(f.content) AS sha256
FROM uploads u LEFT JOIN {_STORED_FILES} f USING (doc_id)
"""

FILENAME_COLLISIONS = f"""
SELECT stored_name, count(*) AS n_uploads, count(DISTINCT filename) AS n_raw_names,
    count(DISTINCT content) AS n_contents, last_doc_id, count(*) FILTER (content <> last_content) AS n_lost
FROM (
    SELECT *, first(doc_id) OVER newest AS last_doc_id, first(content) OVER newest AS last_content
    FROM {_STORED_FILES}
    WINDOW newest AS (PARTITION BY stored_name ORDER BY received_at DESC, doc_id DESC)
)
GROUP BY ALL HAVING n_uploads >= 2
"""

# Uses pages in file order and a JPEG's first baseline frame header, which is sufficient for simple files.
EXPLODE_PAGES = rf"""
WITH files AS (
    SELECT doc_id, if(filename ILIKE '%.pdf', 'pdf', 'image') AS file_format,
        content::VARCHAR AS escaped, hex(content) AS digits
    FROM {ACCEPTED_UPLOADS}
),
sized AS (
    SELECT doc_id, file_format, CASE
        WHEN file_format = 'pdf' AND regexp_full_match(escaped, '%PDF-.*%%EOF( |\\x0[9A-D])*') THEN [
            split(size, ' ')::DOUBLE[] FOR size IN regexp_extract_all(escaped, '/MediaBox \[0 0 ([0-9. ]+)\]', 1)]
        WHEN file_format = 'image' AND digits LIKE '89504E470D0A1A0A%0000000049454E44AE426082' THEN [
            [('0x' || digits[33:40])::BIGINT, ('0x' || digits[41:48])::BIGINT]]
        WHEN file_format = 'image' AND digits LIKE 'FFD8FF%FFD9' THEN [
            [('0x' || regexp_extract(digits, '^(?:..)*?FFC0.{{10}}(.{{4}})', 1))::BIGINT,
             ('0x' || regexp_extract(digits, '^(?:..)*?FFC0.{{6}}(.{{4}})', 1))::BIGINT]]
        END AS sizes
    FROM files
)
SELECT doc_id, (generate_subscripts(sizes, 1) - 1)::INT AS page_no, file_format,
    unnest(sizes)[1] AS width, unnest(sizes)[2] AS height, NULL::VARCHAR AS error
FROM sized
UNION ALL
SELECT doc_id, NULL, file_format, NULL, NULL, 'unreadable' FROM sized WHERE sizes IS NULL
"""

UPLOADS_TO_GRAPH = f"""
SELECT entity, category, doc_id, count(*) AS n_mentions, min(page_no) AS first_page
FROM {mentions(f"(SELECT doc_id, page_no, text FROM {BOX_TEXTS} SEMI JOIN {ACCEPTED_UPLOADS} USING (doc_id))")}
GROUP BY ALL
"""

UPLOAD_PROGRESS = f"""
WITH messages AS (SELECT topic, body ->> 'docId' AS subject FROM {RECORDS})
SELECT doc_id, CASE
        WHEN doc_id NOT IN (SELECT doc_id FROM {ACCEPTED_UPLOADS}) THEN 'refused'
        WHEN n_entities > 0 THEN 'in_graph'
        WHEN n_blocks > 0 AND n_processed = n_blocks THEN 'tagged'
        WHEN n_blocks > 0 OR doc_id IN (SELECT subject FROM messages WHERE topic = 'processed-document') THEN 'laid_out'
        WHEN doc_id IN (SELECT subject FROM messages WHERE topic = 'new-document') THEN 'announced'
        ELSE 'stored' END AS stage,
    n_blocks, n_pending, n_entities
FROM (
    SELECT doc_id,
        (SELECT count(*) FROM text_blocks WHERE doc_id = u.doc_id) AS n_blocks,
        (SELECT count(*) FROM text_blocks WHERE doc_id = u.doc_id AND NOT processed) AS n_pending,
        (SELECT count(*) FROM text_blocks WHERE doc_id = u.doc_id AND processed) AS n_processed,
        (SELECT count(*) FROM {DISTINCT_EDGES} WHERE doc_id = u.doc_id) AS n_entities
    FROM uploads u
)
"""

DOCUMENT_LATENCY_STREAM = f"""
SELECT body ->> 'docId' AS doc_id,
    min(sent_at) FILTER (topic = 'new-document') AS announced_at,
    min(sent_at) FILTER (topic = 'processed-document') AS finished_at,
    epoch_us(finished_at) - epoch_us(announced_at) AS delay_us,
    CASE WHEN finished_at IS NULL THEN 'pending' WHEN announced_at IS NULL THEN 'unannounced'
        WHEN delay_us < 0 THEN 'clock_skew' WHEN delay_us > 600000000 THEN 'slow' ELSE 'on_time' END AS status
FROM {RECORDS}
WHERE topic IN ('new-document', 'processed-document') AND doc_id IS NOT NULL
GROUP BY doc_id
"""
