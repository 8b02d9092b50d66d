"""Record schemas shared across modules."""

BOX_TYPE = "struct<x1: double, y1: double, x2: double, y2: double>"

UPLOADS_SCHEMA = (
    "doc_id string, received_at timestamp_ntz, filename string, content binary"
)

DETECTIONS_SCHEMA = (
    "doc_id string, page_no int, block_no int, page_width int, page_height int, "
    "x1 double, y1 double, x2 double, y2 double, class_id int, score float"
)

OCR_WORDS_SCHEMA = (
    "doc_id string, page_no int, word_no int, line_no int, "
    "x1 int, y1 int, x2 int, y2 int, word string, confidence int"
)

TEXT_BLOCKS_SCHEMA = (
    f"block_id string, doc_id string, page_no int, block_no int, box {BOX_TYPE}, "
    "text string, block_type string, score float, processed boolean, indexed_at timestamp_ntz"
)

PAGE_FETCHES_SCHEMA = (
    "fetch_id bigint, crawl_id bigint, page_kind string, url string, "
    "fetched_at timestamp_ntz, http_status int, html string"
)

ARTICLES_SCHEMA = "article_id string, link string, title string, text string, processed boolean, scraped_at timestamp_ntz"

TOPIC_RECORDS_SCHEMA = (
    "record_id bigint, topic string, partition_no int, offset_no bigint, "
    "sent_at timestamp_ntz, msg_key binary, msg_value binary"
)

GRAPH_EDGES_SCHEMA = "edge_id bigint, entity string, category string, doc_id string, created_at timestamp_ntz"

ANNOTATIONS_SCHEMA = (
    "sample_id bigint, fold string, text string, polarity double, subjectivity double, "
    "spans array<struct<start_pos: int, end_pos: int, category: string>>"
)

GAZETTEER_SCHEMA = "entry_id bigint, phrase string, category string, edition int"

LEXICON_SCHEMA = (
    "word string, kind string, polarity double, subjectivity double, factor double"
)

LOOKUPS_SCHEMA = "lookup_id bigint, kind string, wanted string"

INPUT_SCHEMAS = {
    "uploads": UPLOADS_SCHEMA,
    "detections": DETECTIONS_SCHEMA,
    "ocr_words": OCR_WORDS_SCHEMA,
    "text_blocks": TEXT_BLOCKS_SCHEMA,
    "page_fetches": PAGE_FETCHES_SCHEMA,
    "articles": ARTICLES_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "graph_edges": GRAPH_EDGES_SCHEMA,
    "annotations": ANNOTATIONS_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "lookups": LOOKUPS_SCHEMA,
}

BOX_COLUMNS = ["x1", "y1", "x2", "y2"]
PAGE_KEY = ["doc_id", "page_no"]
BLOCK_KEY = ["doc_id", "page_no", "block_no"]
ENTITY_KEY = ["entity", "category"]
EDGE_KEY = ["entity", "category", "doc_id"]
