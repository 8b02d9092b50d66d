"""Shared CLI options: the help text and value parser for each."""

import json
from collections.abc import Callable
from functools import partial
from pkgutil import resolve_name
from typing import Any, NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from paperloom import schemas
from paperloom.functions.adapters import load_spacy, load_textblob
from paperloom.functions.html import Selector, Selectors
from paperloom.learning.entity_tagger import LearnedTagger
from paperloom.learning.sentiment_model import LearnedScorer
from paperloom.operators.entities import Tagger, gazetteer_tagger
from paperloom.operators.models import ModelScorer, ModelTagger
from paperloom.operators.sentiment import Scorer, lexicon_scorer
from paperloom.sources.endpoints import Endpoint
from paperloom.sources.inputs import stream_parquet
from paperloom.sources.topics import read_kafka_stream
from paperloom.sources.warehouse import Warehouse


class Option(NamedTuple):
    help: str
    read: Callable[[SparkSession, str], Any] = lambda spark, text: text


def _parquet_option(description: str, schema: str) -> Option:
    """Build an option whose value is a table reader function, so a stream can re-read the table for each batch."""
    return Option(
        f"Parquet table of {description}",
        lambda spark, path: partial(spark.read.schema(schema).parquet, path),
    )


def _function_option(description: str) -> Option:
    return Option(
        f"MODULE:FUNCTION that {description}", lambda spark, name: resolve_name(name)
    )


def _endpoint_option(description: str) -> Option:
    syntax = '{"format": NAME, "path": LOCATION, "options": {...}}'
    return Option(
        f"{description}: any Spark data source, as {syntax}",
        lambda spark, text: Endpoint(**json.loads(text)),
    )


def _stream_topic_records(spark: SparkSession, location: str) -> DataFrame:
    url = urlsplit(location)
    if url.scheme == "kafka":
        return read_kafka_stream(spark, url.netloc, url.path.strip("/").split(","))
    return stream_parquet(spark, location, schemas.TOPIC_RECORDS_SCHEMA)


def _load_tagger(spark: SparkSession, choice: str) -> Tagger:
    match choice.split(":", 1):
        case ["learned", path]:
            return LearnedTagger(spark, path)
        case ["spacy", pipeline]:
            return ModelTagger(load_spacy, pipeline)
    return gazetteer_tagger(spark.read.parquet(choice))


def _load_scorer(spark: SparkSession, choice: str) -> Scorer:
    match choice.split(":", 1):
        case ["learned", path]:
            return LearnedScorer(path)
        case ["textblob"]:
            return ModelScorer(load_textblob)
    return lexicon_scorer(spark.read.parquet(choice))


def _parse_selectors(spark: SparkSession, text: str) -> Selectors:
    return Selectors(
        **{name: Selector(**fields) for name, fields in json.loads(text).items()}
    )


OPTIONS = {
    "warehouse": Option("folder that holds the tables and topics", Warehouse),
    "successor": Option("new folder for the warehouse", Warehouse),
    "requests": _parquet_option(
        "a lookup_id and, as wanted, a doc_id for each request",
        "lookup_id bigint, wanted string",
    ),
    "uploads": _parquet_option("uploaded files", schemas.UPLOADS_SCHEMA),
    "detections": _parquet_option("a layout model's boxes", schemas.DETECTIONS_SCHEMA),
    "words": _parquet_option("an OCR engine's words", schemas.OCR_WORDS_SCHEMA),
    "blocks": _parquet_option("text blocks", schemas.TEXT_BLOCKS_SCHEMA),
    "updates": _parquet_option("the block_id of each block to flag", "block_id string"),
    "fronts": _parquet_option(
        "the crawl_id and url of each front page to visit",
        "crawl_id bigint, url string",
    ),
    "fetches": _parquet_option("fetched pages", schemas.PAGE_FETCHES_SCHEMA),
    "articles": _parquet_option("articles", schemas.ARTICLES_SCHEMA),
    "records": _parquet_option("topic records", schemas.TOPIC_RECORDS_SCHEMA),
    "edges": _parquet_option("graph edges", schemas.GRAPH_EDGES_SCHEMA),
    "samples": _parquet_option("labelled samples", schemas.ANNOTATIONS_SCHEMA),
    "source": Option(
        "topic records to stream: a Parquet folder, or kafka://HOST:PORT/TOPIC,TOPIC",
        _stream_topic_records,
    ),
    "pages": Option(
        "Parquet folder of fetched pages to stream",
        partial(stream_parquet, schema=schemas.PAGE_FETCHES_SCHEMA),
    ),
    "checkpoint": Option(
        "where the stream keeps its position (default: in the warehouse)"
    ),
    "every": Option(
        "keep running at this interval, such as '1 minute' (default: end once caught up)"
    ),
    "time_limit": Option(
        "end after so many seconds, once the current batch is done",
        lambda spark, text: float(text),
    ),
    "topics": Option(
        "the topics to deliver, as TOPIC,TOPIC (default: all)",
        lambda spark, text: text.split(","),
    ),
    "tagger": Option(
        "a gazetteer's Parquet path, learned:FOLDER or spacy:PIPELINE", _load_tagger
    ),
    "scorer": Option(
        "a lexicon's Parquet path, learned:FOLDER or textblob", _load_scorer
    ),
    "render": _function_option(
        "gives a file's pages as pixels (default: only 1-bit PNGs, and PDFs of filled rectangles)"
    ),
    "detector": _function_option(
        "loads a layout detector (default: finds bands of ink)"
    ),
    "ocr": _function_option(
        "loads an OCR engine, such as paperloom.functions.adapters:load_tesseract"
    ),
    "selectors": Option(
        'link_items, title and body as JSON, such as {"title": {"tag": "h1"}}',
        _parse_selectors,
    ),
    "threshold": Option(
        "keep detections scored above this (default: 0.5)",
        lambda spark, text: float(text),
    ),
    "clean": Option(
        "clean each text as a social post, and score it segment by segment"
    ),
    "reset": Option("empty the table first"),
    "folder": Option("folder of the files"),
    "output": Option("folder to write, which must not exist yet"),
    "since": Option("the cursor before the first poll, such as '2024-01-31 00:00:00'"),
    "table": Option(
        "a table's path within the warehouse, such as blocks or graph/FOUND_IN"
    ),
    "sink": _endpoint_option("where the rows go"),
    "index": _endpoint_option("your index of _id, Doc_id, Text and Processed"),
    "message_sink": _endpoint_option("where the mention messages go"),
    "update_sink": _endpoint_option("where the updates of id and Processed go"),
    "index_name": Option("what each line gives as its _index"),
    "name": Option("a function in paperloom.plans, such as graph.entity_pagerank"),
    "data": Option("folder of the input tables, each as NAME.parquet"),
}
