"""Test query boundary conditions on small inputs against hand-computed results."""

import json
import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.operators.layout import flatten_boxes
from paperloom.plans import (
    blocks,
    entities,
    files,
    graph,
    layout,
    news,
    search,
    sentiment,
    topics,
)
from paperloom.schemas import BOX_TYPE, INPUT_SCHEMAS
from tests.support import make_df, rows

DAYS = [datetime(2024, 3, day + 1) for day in range(9)]
GAZETTEER = [(0, "York", "GPE", 1), (1, "New York", "GPE", 2), (2, "Ada", "PERSON", 1)]
LEXICON = [
    ("good", "opinion", 0.5, 0.5, 1),
    ("bad", "opinion", -0.5, 1, 1),
    ("not", "negator", 0, 0, 1),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables given as lists of rows. Omitted trailing columns default to null."""

    def run_query(query, **tables: list[tuple]) -> list[tuple]:
        for name, values in (
            {"gazetteer": GAZETTEER, "lexicon": LEXICON} | tables
        ).items():
            schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in values], schema
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return rows(query(spark, str(tmp_path)))

    return run_query


def boxes(*scored_boxes: tuple) -> list[tuple]:
    """Build detection rows for a single 200x200 page from (x1, y1, x2, y2, score) tuples."""
    return [
        ("d", 0, n, 200, 200, *corners, n, score)
        for n, (*corners, score) in enumerate(scored_boxes)
    ]


def make_ocr_words(*centres: tuple[int, int]) -> list[tuple]:
    return [
        ("d", 0, n, 0, x - 1, y - 1, x + 1, y + 1, "word", 10 * n)
        for n, (x, y) in enumerate(centres)
    ]


def block(
    block_id: str,
    text: str | None,
    doc_id="d",
    page_no=0,
    box=(0, 0, 9, 9),
    kind="Text",
    processed=True,
) -> tuple:
    return block_id, doc_id, page_no, ord(block_id), box, text, kind, 1.0, processed


def edges(*triples: str) -> list[tuple]:
    """Build edge rows from 'entity/category/document' strings, timestamped on consecutive days."""
    return [(n + 9, *triple.split("/"), DAYS[n]) for n, triple in enumerate(triples)]


def make_topic_record(offset: int, topic: str, sent_at: datetime, **fields) -> tuple:
    return offset, topic, 0, offset, sent_at, None, json.dumps(fields).encode()


def front(crawl_id: int, *links: str) -> tuple:
    html = "".join(
        f'<li data-entityid="most-popular-read"><a href="{link}"></a></li>'
        for link in links
    )
    return crawl_id, crawl_id, "front", "http://h/", DAYS[crawl_id], 200, html


def test_crop_regions_pads_clips_and_excludes_score_at_threshold(run):
    scores = [0.5, math.nan, None, 0.4]
    detections = boxes(
        (10, 50, 190, 190, 0.51),
        *((0, 0, 9, 9, score) for score in scores),
        (90, 60, 30, 70, 1),
    )
    assert [row[2:] for row in run(layout.crop_regions, detections=detections * 2)] == [
        (0, "Text", 0, 50, 200, 200, 30_000),
        (5, None, 70, 60, 50, 85, 0),
    ]


def test_suppression_ignores_overlap_at_threshold_or_with_suppressed_box(run):
    detections = boxes(
        (0, 0, 20, 10, 0.9), (0, 0, 15, 10, 0.9), (0, 0, 10, 10, 0.7), (5, 0, 5, 10, 1)
    )
    assert [
        row[2:] for row in run(layout.suppress_overlaps, detections=detections)
    ] == [
        (0, True, None),
        (1, False, 0),
        (2, True, None),
    ]


def test_ocr_coverage_padded_bounds_are_inclusive_only_at_left_and_top(run):
    detections = boxes((50, 50, 100, 100, 0.9), (60, 50, 70, 55, 0.9))
    words = make_ocr_words(
        (30, 80), (120, 80), (60, 50), (60, 115), (60, 114), (60, 49)
    )
    assert run(layout.ocr_coverage, detections=detections * 2, ocr_words=words * 2) == [
        ("d", 6, 3, 1, 2, 20)
    ]


def test_threshold_sweep_excludes_score_at_threshold(run):
    detections = boxes((0, 0, 9, 9, 0.5), (0, 0, 9, 9, 0.25), (100, 100, 109, 109, 1))
    steps = run(
        layout.threshold_sweep,
        detections=detections,
        ocr_words=make_ocr_words((5, 5), (5, 90)),
    )
    assert [step[2:] for step in steps] == [(3, 1, 1, 1, 0.5)] * 4 + [
        (2, 1, 1, 0, 0.5)
    ] * 4 + [(1, 1, 0, 0, 0)] * 8


def test_flatten_boxes_drops_incomplete_boxes_without_renumbering(spark):
    pages = [[], [("a", None), ("b", (1, 2, None, 4)), ("c", (1, 2, 3, 4))]]
    nested_df = make_df(
        f"doc_id string, pages array<array<struct<block_id: string, box: {BOX_TYPE}>>>",
        [("d", pages)],
    )
    assert rows(flatten_boxes(nested_df)) == [("c", "d", 1, 2, 1, 2, 3, 4)]


def test_multiline_mention_has_one_box_per_line(run):
    texts = [(0, "(New"), (0, "-"), (0, ""), (1, "York,Ada"), (1, "left")]
    words = [
        ("d", 0, n, line, 10 * n, line, 10 * n + 9, line + 1, word)
        for n, (line, word) in enumerate(texts)
    ]
    assert [row[2:] for row in run(entities.locate_mentions, ocr_words=words * 2)] == [
        (0, 0, "New -,York", "GPE", 2, 0, 0, 19, 1),
        (0, 1, "New -,York", "GPE", 1, 30, 1, 39, 2),
        (1, 1, "Ada", "PERSON", 1, 30, 1, 39, 2),
    ]


def test_adjacent_non_overlapping_blocks_are_in_separate_columns(run):
    text_blocks = [
        block("a", "right\f", box=(10, 0, 20, 9)),
        block("b", " lower", box=(0, 50, 4, 59)),
        block("c", None, box=(3, 20, 7, 29)),
        block("e", "upper", box=(6, 0, 10, 9)),
        block("f", "flat", box=(5, 0, 5, 9)),
    ]
    assert run(blocks.page_text, text_blocks=text_blocks) == [
        ("d", 0, 2, 4, "upper\n\nlower\n\nright")
    ]


def test_sections_span_pages_and_null_title_starts_new_section(run):
    specs = [("ab", None, 0), ("T", "Title", 0), ("😀", "Text", 2), (None, "Title", 2)]
    text_blocks = [
        block(block_id, text, page_no=page, kind=kind)
        for block_id, (text, kind, page) in zip("abce", specs)
    ]
    assert [
        row[1:] for row in run(blocks.document_sections, text_blocks=text_blocks)
    ] == [
        (0, None, 0, 0, 1, 2),
        (1, "T", 0, 2, 2, 2),
        (2, None, 2, 2, 1, 0),
    ]


def test_receipts_sort_null_pages_last_and_count_blocks_with_null_doc_id(run):
    text_blocks = [
        *(
            block(block_id, "", page_no=page)
            for block_id, page in zip("abce", [None, 10, 2, 2])
        ),
        block("f", "", None),
    ]
    assert run(blocks.block_ids_per_document, text_blocks=text_blocks) == [
        ("d", "c,e,b,a", 4, 2, 5)
    ]
    assert run(blocks.page_receipts) == [
        ("d", None, "a", 1),
        ("d", 2, "c,e", 2),
        ("d", 10, "b", 1),
    ]


def test_document_sentiment_averages_hits_and_scopes_negation_to_block(run):
    text_blocks = [
        block("a", "good good not"),
        block("c", "bad"),
        block("b", "bad"),
        block("e", None, "quiet"),
    ]
    assert run(sentiment.document_sentiment, text_blocks=text_blocks) == [
        ("d", 4, 0, 0.75, "b"),
        ("quiet", 0, 0, 0, None),
    ]


def test_reverted_text_creates_new_version_and_null_differs_from_empty(run):
    snapshots = [
        ("t", "x", 0),
        ("t", "x", 1),
        ("t", "", 1),
        ("t", None, 2),
        (None, "x", 3),
    ]
    articles = [
        (str(n), "link", title, text, False, DAYS[day])
        for n, (title, text, day) in enumerate(snapshots)
    ]
    assert [row[1:] for row in run(news.article_versions, articles=articles)] == [
        (1, "0", "t", DAYS[0], DAYS[1], 2, "first"),
        (2, "2", "t", DAYS[1], DAYS[2], 1, "text"),
        (3, "3", "t", DAYS[2], DAYS[3], 1, "text"),
        (4, "4", None, DAYS[3], None, 1, "both"),
    ]


def test_most_read_streak_ends_on_empty_list_but_not_on_timeout(run):
    fetches = [
        front(0, "/b", "/a", "/a"),
        front(1)[:5],
        front(2, "/a"),
        front(3),
        front(4, "/a"),
    ]
    assert [
        row[1:] for row in run(news.most_read_spells, page_fetches=fetches * 2)
    ] == [
        ("http://h/a", 1, DAYS[0], DAYS[2], 2, 1),
        ("http://h/a", 2, DAYS[4], DAYS[4], 1, 1),
        ("http://h/b", 1, DAYS[0], DAYS[0], 1, 1),
    ]


def test_scrape_health_assigns_each_link_to_first_matching_category(run):
    title = '<h1 id="main-heading"></h1>'
    body = '<div class="RichTextContainer"><p>x'
    responses = [
        (None, None),
        (None, title + body),
        (200, ""),
        (200, title),
        (200, title + body),
    ]
    stories = [
        (10 + n, 0, "story", f"http://h/{n}", DAYS[0], *response)
        for n, response in enumerate(responses)
    ]
    fetches = [
        front(0, "/0", "/1", "/2", "/3", "/4", "/4"),
        front(1)[:5],
        front(2, "/4"),
        *stories,
    ]
    assert run(news.scrape_health, page_fetches=fetches) == [
        ("http://h/", 3, 1, 6, 2, 1, 1, 1, 1)
    ]


def test_ranking_ignores_blocks_without_terms_and_duplicate_query_terms(run):
    text_blocks = [
        block("a", "Oak oak elm"),
        block("b", "oak"),
        block("c", "elm ash"),
        block("e", "?"),
        block("f", None),
    ]
    idf = math.log(1 + 1.5 / 2.5)
    assert run(
        search.ranked_search,
        text_blocks=text_blocks,
        lookups=[(1, "terms", "oak OAK"), (2, "terms", None)],
    ) == [
        (1, 1, "b", pytest.approx(idf * 2.2 / 1.75)),
        (1, 2, "a", pytest.approx(idf * 4.4 / 3.65)),
    ]


def test_facets_count_documents_matching_terms_across_blocks(run):
    text_blocks = [
        block("a", "oak", "1"),
        block("b", "elm", "1"),
        block("c", "elm oak", "2"),
        block("e", "oak", "3"),
    ]
    tables = {
        "graph_edges": edges("B/X/1", "B/X/1", "A/X/1", "C/X/3"),
        "lookups": [(7, "terms", "oak elm")],
    }
    facets = run(search.search_entity_facets, text_blocks=text_blocks, **tables)
    assert facets == [(7, 1, "A", "X", 1, 2), (7, 2, "B", "X", 1, 2)]


def test_aliases_at_edit_distance_one_require_eight_chars_and_same_category(run):
    triples = [
        "New York/X/1",
        "new,york/X/1",
        "new,york/X/2",
        "New Yorks/X/3",
        "New Yor/X/4",
        "New York/Y/5",
    ]
    assert run(graph.entity_aliases, graph_edges=edges(*triples, "!/X/6", "?/X/6")) == [
        ("!", "X", "!", 1, 1),
        ("?", "X", "?", 1, 1),
        ("New Yor", "X", "New Yor", 1, 1),
        ("New York", "X", "new,york", 3, 3),
        ("New York", "Y", "New York", 1, 1),
        ("New Yorks", "X", "new,york", 3, 3),
        ("new,york", "X", "new,york", 3, 3),
    ]


def test_aliases_compare_long_names_without_truncation(run):
    long_name = "ab" * 100_000
    aliases = run(
        graph.entity_aliases,
        graph_edges=edges(
            f"{long_name}/X/1", f"{long_name[:-3]}cab/X/2", f"ba{long_name[2:]}/X/3"
        ),
    )
    assert [row[3] for row in aliases] == [2, 2, 1]


def test_node_profiles_deduplicate_edges_and_break_ties_by_name(run):
    assert run(
        graph.entity_nodes, graph_edges=edges("A/Y/1", "A/Y/1", "A/X/2", "/X/1", "/X/3")
    ) == [
        ("", "X", 2, DAYS[3], DAYS[4], 1, "X", 1),
        ("A", "X", 1, DAYS[2], DAYS[2], 2, "X", 0.5),
        ("A", "Y", 1, DAYS[0], DAYS[1], 2, "X", 0.5),
    ]
    assert run(graph.document_nodes) == [
        ("1", 2, 2, 1, "", "X", 2),
        ("2", 1, 1, 1, None, None, None),
        ("3", 1, 1, 0, "", "X", 2),
    ]


def test_missing_edge_published_at_latest_graph_timestamp_counts_as_lost(run):
    mentions = enumerate(
        [("A", DAYS[5]), ("C", DAYS[1]), ("C", DAYS[5]), ("D", DAYS[2])]
    )
    records = [
        make_topic_record(n, "ner-finished", ts, docID="1", entity=name, category="X")
        for n, (name, ts) in mentions
    ]
    assert run(
        topics.graph_reconcile,
        graph_edges=edges("A/X/1", "B/X/1"),
        topic_records=records,
    ) == [("1", 1, 1, 1, 1)]


def test_entity_linking_includes_edges_at_article_timestamp(run):
    articles = [
        ("a", None, None, "Ada 7 Ada", False, DAYS[1]),
        ("b", None, None, "Ada"),
    ]
    graph_edges = edges("Ada/PERSON/2", "Ada/PERSON/1", "Ada/PERSON/3", "Ada/PERSON/2")
    assert run(
        entities.link_news_entities, articles=articles, graph_edges=graph_edges
    ) == [
        ("a", "Ada", "PERSON", 2, 2, "1"),
        ("b", "Ada", "PERSON", 1, 0, None),
    ]


def test_entity_sentiment_counts_latest_non_null_text_once_per_link(run):
    snapshots = [
        ("x", "Ada bad", None),
        ("x", "Ada Ada good", DAYS[0]),
        ("x", None, DAYS[1]),
        ("y", "Ada 7", None),
    ]
    articles = [
        (str(n), link, None, text, False, ts)
        for n, (link, text, ts) in enumerate(snapshots)
    ]
    assert run(entities.entity_sentiment, articles=articles) == [
        ("Ada", "PERSON", 2, 0.25, 0.25, 1, 0)
    ]


def test_longer_phrase_removes_edge_only_if_no_mentions_remain(run):
    text_blocks = [
        block("a", "New York New York", "1"),
        block("b", "New York, York", "2"),
        block("c", "New York", None),
    ]
    assert run(entities.gazetteer_refresh, text_blocks=text_blocks) == [
        ("New York", "GPE", "1", "added", 2),
        ("New York", "GPE", "2", "added", 1),
        ("York", "GPE", "1", "removed", 2),
    ]


def test_filename_collision_keeps_latest_upload_and_does_not_count_its_duplicates_as_lost(
    run,
):
    specs = [
        (1, "a b.pdf", b""),
        (1, "a_b.pdf", b"x"),
        (0, "a b.pdf", b"x"),
        (0, "A b.pdf", b"x"),
        (2, "a b.pdf", None),
    ]
    uploads = [
        (str(n), DAYS[day], name, content)
        for n, (day, name, content) in enumerate(specs)
    ]
    assert run(files.filename_collisions, uploads=uploads) == [
        ("a_b.pdf", 3, 2, 2, "1", 1)
    ]


def test_unique_key_violations_ignore_null_keys_and_compare_ids_by_native_type(run):
    text_blocks = [
        ("b", "d", 0, 1),
        ("a", "d", 0, 1),
        ("c", "d", None, 1),
        ("e", "d", None, 1),
    ]
    assert run(
        blocks.unique_key_violations,
        text_blocks=text_blocks,
        graph_edges=edges("A/X/1", "A/X/1", "a/X/1"),
    ) == [
        ("graph_edges", "1", "A", "X", 2, "9"),
        ("text_blocks", "d", "0", "1", 2, "a"),
    ]


def test_upload_progress_treats_null_processed_flag_as_untagged(run):
    uploads = [(str(n), DAYS[0], "a.pdf", b"" if n else None) for n in range(6)]
    text_blocks = [
        block("a", "", "3", processed=None),
        block("b", "", "3"),
        block("c", "", "4"),
    ]
    tables = {
        "graph_edges": edges("A/X/5"),
        "topic_records": [make_topic_record(0, "new-document", DAYS[0], docId="2")],
    }
    stages = [
        row[1]
        for row in run(
            files.upload_progress, uploads=uploads, text_blocks=text_blocks, **tables
        )
    ]
    assert stages == [
        "refused",
        "stored",
        "announced",
        "laid_out",
        "tagged",
        "in_graph",
    ]


def test_entity_evaluation_requires_exact_span_match(run):
    spans = [(0, 3, "PERSON"), (0, 3, "PERSON"), (8, 12, "GPE"), (0, None, "X"), None]
    samples = [(0, "test", "Ada New York 7", None, None, spans), (1, "test", "Ada")]
    assert run(entities.evaluate_entities, annotations=samples) == [
        ("CARDINAL", 0, 1, 0, 0, None, 0),
        ("GPE", 1, 1, 0, 0, 0, 0),
        ("PERSON", 1, 1, 1, 1, 1, 1),
    ]


def test_sentiment_evaluation_caps_buckets_at_five_hits_and_skips_null_ratings(run):
    samples = [
        (0, "test", "good " * 5, 0.25),
        (1, "train", "good " * 6, 0.75),
        (2, "test", "", None, 0.5),
    ]
    assert run(sentiment.evaluate_sentiment, annotations=samples) == [
        ("polarity", 5, 2, 0, 0.25, 0.25),
        ("subjectivity", 0, 1, -0.5, 0.5, 0.5),
    ]
