"""DuckDB equivalents of the queries in :mod:`paperloom.llm.queries` that can be expressed in SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
        AS passage
    FROM words
),
starts AS (SELECT *, pos + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY pos ROWS 34 PRECEDING) AS removed FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
