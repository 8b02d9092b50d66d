"""DuckDB statements of the results of :mod:`paperloom.plans.layout`."""

from paperloom.plans.shared_sql import (
    ACCEPTED_UPLOADS,
    BLOCK_TYPE,
    BOX_CONTAINS_WORD,
    BOX_TEXTS,
    CONFIDENT_BOXES,
    RECORDS,
    SCORED_BOXES,
    WORDS,
    stable_id,
)

LAYOUT_INGEST = f"""
SELECT {stable_id("doc_id", "page_no", "block_no")} AS block_id, doc_id, page_no, block_no, x1, y1, x2, y2, text,
    {BLOCK_TYPE} AS block_type, score, false AS processed
FROM {BOX_TEXTS} SEMI JOIN {ACCEPTED_UPLOADS} USING (doc_id)
"""

LAYOUT_STREAM = f"""
WITH requests AS (
    SELECT DISTINCT body ->> 'docId' AS doc_id, body ->> 'filename' AS filename
    FROM {RECORDS} WHERE topic = 'new-document' AND doc_id IS NOT NULL AND filename IS NOT NULL
),
sizes AS (SELECT doc_id, count(*) AS blocks, sum(length(text))::BIGINT AS chars FROM {BOX_TEXTS} GROUP BY doc_id),
files AS (SELECT doc_id, true AS found FROM uploads WHERE content IS NOT NULL)
SELECT doc_id, filename,
    CASE WHEN filename ILIKE '%pdf' THEN 'pdf'
        WHEN filename ILIKE '%png' OR filename ILIKE '%jpeg' THEN 'image' END AS file_format,
    CASE WHEN found IS NULL THEN 'missing_file' WHEN file_format IS NULL THEN 'wrong_type' ELSE 'done' END AS status,
    if(status = 'done', coalesce(blocks, 0), NULL) AS n_blocks,
    if(status = 'done', coalesce(chars, 0), NULL) AS n_chars
FROM requests LEFT JOIN files USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""

CROP_REGIONS = f"""
SELECT doc_id, page_no, block_no, {BLOCK_TYPE} AS block_type,
    least(greatest(x1 - 20, 0), page_width) AS crop_x1, least(greatest(y1, 0), page_height) AS crop_y1,
    least(greatest(x2 + 20, 0), page_width) AS crop_x2, least(greatest(y2 + 15, 0), page_height) AS crop_y2,
    if(crop_x2 > crop_x1 AND crop_y2 > crop_y1, (crop_x2 - crop_x1) * (crop_y2 - crop_y1), 0) AS area
FROM {CONFIDENT_BOXES}
"""

SUPPRESS_OVERLAPS = f"""
WITH RECURSIVE
ranked AS (
    SELECT *, (x2 - x1) * (y2 - y1) AS area,
        row_number() OVER (PARTITION BY doc_id, page_no ORDER BY score DESC, block_no) AS place
    FROM {CONFIDENT_BOXES} WHERE x1 < x2 AND y1 < y2
),
clashes AS (
    SELECT doc_id, page_no, block_no, place, list(other) FILTER (shared > 0.5 * (areas - shared)) AS others
    FROM (
        SELECT a.*, b.block_no AS other, a.area + b.area AS areas,
            greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0)
                * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0) AS shared
        FROM ranked a JOIN ranked b USING (doc_id, page_no)
    )
    GROUP BY ALL
),
decided AS (
    SELECT doc_id, page_no, block_no, place, NULL::INT AS dropped_by, [block_no] AS survivors
    FROM clashes WHERE place = 1
    UNION ALL
    SELECT c.doc_id, c.page_no, c.block_no, c.place, [s FOR s IN survivors IF s IN others][1] AS winner,
        if(winner IS NULL, survivors || [c.block_no], survivors)
    FROM decided d JOIN clashes c ON c.doc_id = d.doc_id AND c.page_no = d.page_no AND c.place = d.place + 1
)
SELECT doc_id, page_no, block_no, dropped_by IS NULL AS kept, dropped_by FROM decided
"""

OCR_COVERAGE = f"""
SELECT doc_id, count(*) AS n_words, count(*) FILTER (n = 0) AS n_lost, count(*) FILTER (n >= 2) AS n_repeated,
    count(*) FILTER (n > 0 AND n_unpadded = 0) AS n_by_padding, avg(confidence) FILTER (n > 0) AS mean_confidence
FROM (
    SELECT w.doc_id, w.page_no, word_no, confidence, count(block_no) AS n,
        count(*) FILTER (x >= x1 AND x < x2 AND y >= y1 AND y < y2) AS n_unpadded
    FROM {WORDS} w LEFT JOIN {CONFIDENT_BOXES} b ON {BOX_CONTAINS_WORD}
    GROUP BY ALL
)
GROUP BY doc_id
"""

THRESHOLD_SWEEP = f"""
WITH
steps AS (SELECT range::INT AS step_no, range / 16 AS threshold FROM range(16)),
kept AS (
    SELECT step_no, b.doc_id, b.page_no, block_no, word_no
    FROM {SCORED_BOXES} b LEFT JOIN {WORDS} w ON {BOX_CONTAINS_WORD} JOIN steps ON score > threshold
),
blocks AS (SELECT step_no, doc_id, page_no, block_no, count(word_no) AS n FROM kept GROUP BY ALL),
captured AS (SELECT step_no, doc_id, page_no, word_no, count(*) AS n FROM kept WHERE word_no IS NOT NULL GROUP BY ALL)
SELECT step_no, threshold,
    (SELECT count(*) FROM blocks WHERE step_no = s.step_no) AS n_blocks,
    (SELECT count(*) FROM blocks WHERE step_no = s.step_no AND n = 0) AS n_empty,
    (SELECT count(*) FROM captured WHERE step_no = s.step_no) AS n_captured,
    (SELECT count(*) FROM captured WHERE step_no = s.step_no AND n >= 2) AS n_repeated,
    (SELECT count(*) FROM captured WHERE step_no = s.step_no) / (SELECT nullif(count(*), 0) FROM {WORDS}) AS recall
FROM steps s
"""
