"""DuckDB SQL fragments shared by several queries, written for readability rather than performance."""

TOKEN = r"[\p{L}\p{N}]+"
TOKEN_WITH_SEPARATOR = r"[^\p{L}\p{N}]*[\p{L}\p{N}]+"
BLOCK_TYPE = "CASE WHEN class_id >= 0 THEN ['Text', 'Title', 'List', 'Table', 'Figure'][class_id + 1] END"

ACCEPTED_UPLOADS = r"(FROM uploads WHERE content IS NOT NULL AND regexp_matches(filename, '(?i)\.(pdf|jpeg|png)$'))"
DISTINCT_EDGES = "(SELECT DISTINCT entity, category, doc_id FROM graph_edges)"
SCORED_BOXES = "(SELECT DISTINCT * FROM detections WHERE NOT isnan(score))"
CONFIDENT_BOXES = f"(FROM {SCORED_BOXES} WHERE score > 0.5)"
WORDS = """(
    SELECT DISTINCT doc_id, page_no, word_no, line_no, word, confidence, (x1 + x2) / 2 AS x, (y1 + y2) / 2 AS y
    FROM ocr_words WHERE word <> ''
)"""
BOX_CONTAINS_WORD = """b.doc_id = w.doc_id AND b.page_no = w.page_no
    AND w.x >= b.x1 - 20 AND w.x < b.x2 + 20 AND w.y >= b.y1 AND w.y < b.y2 + 15"""
BOX_TEXTS = f"""(
    SELECT doc_id, page_no, block_no, x1, y1, x2, y2, class_id, score,
        coalesce(string_agg(separator || word, '' ORDER BY word_no), '') AS text
    FROM (
        SELECT b.*, word_no, word,
            CASE lag(line_no) OVER (PARTITION BY b.doc_id, b.page_no, block_no ORDER BY word_no) = line_no
                WHEN true THEN ' ' WHEN false THEN chr(10) ELSE '' END AS separator
        FROM {CONFIDENT_BOXES} b LEFT JOIN {WORDS} w ON {BOX_CONTAINS_WORD}
    )
    GROUP BY ALL
)"""

RECORDS = """(
    SELECT *, decode(msg_key) AS key_text,
        CASE WHEN json_type(try_cast(try(decode(msg_value)) AS JSON)) = 'OBJECT' THEN try(decode(msg_value)) END AS body
    FROM topic_records
)"""
MENTION_RECORDS = f"""(
    SELECT record_id, sent_at, body ->> 'entity' AS entity, body ->> 'category' AS category, body ->> 'docID' AS doc_id
    FROM {RECORDS} WHERE topic = 'ner-finished' AND (entity || category || doc_id) IS NOT NULL
)"""
SENTIMENT_REQUEST_RECORDS = f"""(
    SELECT record_id, body ->> 'id' AS id, body ->> 'content' AS text
    FROM {RECORDS} WHERE topic = 'sentiment-ready' AND body IS NOT NULL
)"""
SENTIMENT_RESULT_RECORDS = f"""(
    SELECT record_id, sent_at, key_text AS id,
        (body ->> 'polarity')::DOUBLE AS polarity, (body ->> 'subjectivity')::DOUBLE AS subjectivity
    FROM {RECORDS} WHERE topic = 'sentiment-finished' AND id IS NOT NULL AND polarity + subjectivity IS NOT NULL
)"""


def terms(text_expr: str) -> str:
    return f"[lower(token) FOR token IN regexp_extract_all({text_expr}, '{TOKEN}')]"


def stable_id(*columns: str) -> str:
    length_prefixed = (
        f"coalesce(strlen({column}::VARCHAR) || ':' || {column}, '-')"
        for column in columns
    )
    return f"left(sha256({' || '.join(length_prefixed)}), 32)"


def mentions(relation: str, gazetteer: str = "gazetteer") -> str:
    """Build a subquery that replaces ``text`` in ``relation`` with its entity mentions, one per row.

    A recursive CTE selects the leftmost-longest, non-overlapping matches.
    """
    return rf"""(
    WITH RECURSIVE
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS text_no FROM {relation}),
    phrases AS (
        SELECT regexp_extract_all(phrase, '{TOKEN}') AS phrase_tokens, min(category) AS category
        FROM {gazetteer} GROUP BY ALL
    ),
    stretches AS (
        SELECT text_no, unnest(found) AS stretch, generate_subscripts(found, 1) AS i
        FROM (SELECT text_no, regexp_extract_all(text, '{TOKEN_WITH_SEPARATOR}') AS found FROM numbered)
    ),
    starts AS MATERIALIZED (
        SELECT text_no, i, regexp_extract(stretch, '{TOKEN}') AS token,
            sum(length(stretch)) OVER (PARTITION BY text_no ORDER BY i) - length(token) AS start_pos,
            list(token) OVER ahead AS tokens_ahead, list(stretch) OVER ahead AS stretches_ahead
        FROM stretches
        WINDOW ahead AS (
            PARTITION BY text_no ORDER BY i
            ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(len(phrase_tokens)), 0) FROM phrases) FOLLOWING
        )
    ),
    longest AS MATERIALIZED (
        SELECT text_no, i, start_pos, coalesce(len(phrase_tokens), 1) AS n, coalesce(category, 'CARDINAL') AS category,
            concat(token, array_to_string(stretches_ahead[2:n], '')) AS stretch
        FROM starts LEFT JOIN phrases ON token = phrase_tokens[1] AND tokens_ahead[:len(phrase_tokens)] = phrase_tokens
        WHERE phrase_tokens IS NOT NULL OR regexp_full_match(token, '[0-9]+')
        QUALIFY row_number() OVER (PARTITION BY text_no, i ORDER BY n DESC) = 1
    ),
    jumps AS MATERIALIZED (
        SELECT a.text_no, a.i, b.i AS next_i
        FROM (SELECT *, i + n AS free FROM longest) a ASOF JOIN longest b ON a.text_no = b.text_no AND a.free <= b.i
    ),
    taken AS (
        (
            SELECT text_no, i FROM longest
            QUALIFY i >= coalesce(
                max(i + n) OVER (PARTITION BY text_no ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        )
        UNION
        SELECT text_no, next_i FROM taken JOIN jumps USING (text_no, i)
    )
    SELECT numbered.* EXCLUDE (text, text_no),
        (row_number() OVER (PARTITION BY text_no ORDER BY i) - 1)::INT AS mention_no,
        start_pos::INT AS start_pos, (start_pos + length(stretch))::INT AS end_pos,
        replace(stretch, chr(10), ',') AS entity, category
    FROM taken JOIN longest USING (text_no, i) JOIN numbered USING (text_no)
)"""


def scores(relation: str) -> str:
    """Build a subquery that scores ``text`` in ``relation``, adding ``n_hits``, ``polarity`` and ``subjectivity``."""
    return f"""(
    WITH
    to_score AS MATERIALIZED (SELECT *, row_number() OVER () AS score_no FROM {relation}),
    words AS (
        SELECT score_no, unnest(found) AS word, generate_subscripts(found, 1) AS i
        FROM (SELECT score_no, {terms("text")} AS found FROM to_score)
    ),
    hits AS (
        SELECT score_no, polarity, subjectivity,
            lag(kind) OVER in_text AS one_back, lag(kind, 2) OVER in_text AS two_back,
            if(one_back = 'intensifier', lag(factor) OVER in_text, 1) AS boost,
            if(one_back = 'negator' OR (one_back = 'intensifier' AND two_back = 'negator'), -0.5, 1) AS turn
        FROM words LEFT JOIN lexicon USING (word)
        WINDOW in_text AS (PARTITION BY score_no ORDER BY i)
        QUALIFY kind = 'opinion'
    ),
    means AS (
        SELECT score_no, count(*) AS n,
            avg(greatest(-1, least(1, polarity * boost * turn))) AS p,
            avg(greatest(0, least(1, subjectivity * boost))) AS s
        FROM hits GROUP BY score_no
    )
    SELECT to_score.* EXCLUDE (score_no), coalesce(n, 0)::INT AS n_hits,
        if(text IS NULL, NULL, coalesce(p, 0)) AS polarity, if(text IS NULL, NULL, coalesce(s, 0)) AS subjectivity
    FROM to_score LEFT JOIN means USING (score_no)
)"""
