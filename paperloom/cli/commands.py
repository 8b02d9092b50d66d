"""CLI commands, one function each. A function's docstring is used as the command's help text."""

import importlib
import inspect
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from paperloom.functions.html import Selectors
from paperloom.functions.pages import render_plain
from paperloom.jobs import flows, news, transfers
from paperloom.jobs.blocks import ingest_scans, ingest_uploads
from paperloom.jobs.change_feed import ChangeFeed
from paperloom.jobs.entities import EntityJob, tag_external_index
from paperloom.jobs.intake import UploadIntake
from paperloom.jobs.term_index import TermIndex
from paperloom.learning import (
    block_classifier,
    entity_tagger,
    sentiment_model,
    topic_model,
)
from paperloom.operators.entities import Tagger
from paperloom.operators.layout import SCORE_THRESHOLD
from paperloom.operators.pixels import load_ink_detector, read_blocks
from paperloom.operators.sentiment import Scorer
from paperloom.operators.uploads import accepted_uploads
from paperloom.schemas import GRAPH_EDGES_SCHEMA
from paperloom.sources.bulk_json import BLOCK_RECORD_FORMAT
from paperloom.sources.endpoints import Endpoint
from paperloom.sources.stores import (
    BlockIndex,
    GraphStore,
    NewsIndex,
    open_warehouse_table,
)
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.articles import ArticleStream
from paperloom.streaming.base import StreamJob
from paperloom.streaming.files import (
    LandingStream,
    LatencyStream,
    LayoutStream,
    PixelStream,
    stream_landing_files,
)
from paperloom.streaming.mentions import (
    BurstStream,
    GraphStream,
    NewEntityStream,
    TrendingStream,
)
from paperloom.streaming.relay import (
    DEFAULT_TIME_LIMIT_SECONDS,
    DeadLetterStream,
    relay_topic,
)
from paperloom.streaming.sentiment import (
    SegmentSentimentStream,
    SentimentStream,
    SentimentWindows,
    SentimentWriteback,
)

type Rows = Callable[[], DataFrame]
type Stream = tuple[StreamJob, DataFrame]

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command under its own name, replacing '_' with '-'."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def stream_command(build: Callable[..., Stream]) -> Callable[..., None]:
    """Register a function that returns ``(job, source)`` as a CLI command, adding the common streaming options."""

    def run(
        checkpoint: str | None = None,
        every: str | None = None,
        time_limit: float | None = None,
        **kwargs,
    ) -> None:
        job, source = build(**kwargs)
        job.run(source, checkpoint, every, time_limit)

    *common_params, _ = inspect.signature(run).parameters.values()
    run.__signature__ = inspect.Signature(
        [*inspect.signature(build).parameters.values(), *common_params]
    )
    return command(wraps(build)(run))


@command
def file_flow(
    warehouse: Warehouse,
    uploads: Rows,
    detections: Rows,
    words: Rows,
    tagger: Tagger,
    threshold: float = SCORE_THRESHOLD,
) -> None:
    """Run uploads through intake, layout and entity extraction into the graph."""
    flows.run_file_flow(warehouse, uploads(), detections(), words(), tagger, threshold)


@command
def news_flow(
    warehouse: Warehouse,
    fetches: Rows,
    scorer: Scorer,
    selectors: Selectors = Selectors(),
) -> None:
    """Scrape articles from fetched pages, score their sentiment and publish the results."""
    flows.run_news_flow(warehouse, fetches(), scorer, selectors)


@command
def intake(warehouse: Warehouse, uploads: Rows) -> None:
    """Store the accepted uploads and publish an event for each."""
    UploadIntake(warehouse).run(uploads())


@command
def layout(
    warehouse: Warehouse,
    uploads: Rows,
    detections: Rows,
    words: Rows,
    threshold: float = SCORE_THRESHOLD,
) -> None:
    """Add the text blocks of the accepted uploads to the block index."""
    ingest_uploads(warehouse, uploads(), detections(), words(), threshold)


@command
def read_scans(
    warehouse: Warehouse,
    ocr: Callable,
    detector: Callable = load_ink_detector,
    render: Callable = render_plain,
) -> None:
    """Run layout detection and OCR on the stored files and add their text blocks to the block index."""
    extract_blocks = partial(
        read_blocks, load_ocr=ocr, load_detector=detector, render=render
    )
    ingest_scans(
        warehouse,
        accepted_uploads(UploadIntake(warehouse).files.read()),
        extract_blocks,
    )


@command
def entities(warehouse: Warehouse, tagger: Tagger) -> None:
    """Publish entity mentions from unprocessed blocks, then mark those blocks as processed."""
    EntityJob(warehouse, tagger).run()


@command
def tag_index(
    index: Endpoint, message_sink: Endpoint, update_sink: Endpoint, tagger: Tagger
) -> None:
    """Publish entity mentions from an external index's unprocessed records, then send processed-flag updates."""
    tag_external_index(SparkSession.active(), index, message_sink, update_sink, tagger)


@command
def mark_processed(warehouse: Warehouse, updates: Rows) -> None:
    """Mark blocks as processed by id."""
    BlockIndex(warehouse).mark_processed(updates())


@command
def index_terms(warehouse: Warehouse) -> None:
    """Add unindexed blocks to the term index."""
    TermIndex(warehouse).follow(BlockIndex(warehouse).blocks)


@command
def crawl(
    warehouse: Warehouse, fronts: Rows, selectors: Selectors = Selectors()
) -> None:
    """Fetch front pages and the articles they list, logging every attempt in the page_fetches table."""
    news.crawl_sites(warehouse, fronts(), selectors=selectors)


@command
def scrape(
    warehouse: Warehouse, fetches: Rows, selectors: Selectors = Selectors()
) -> None:
    """Store the articles listed on front pages and publish sentiment requests for them."""
    news.scrape(warehouse, fetches(), selectors)


@command
def merge_stories(
    warehouse: Warehouse, fetches: Rows, selectors: Selectors = Selectors()
) -> None:
    """Seed the current articles from the news index, then upsert newly fetched articles by link."""
    current_articles = news.CurrentArticles(warehouse)
    current_articles.seed(NewsIndex(warehouse).articles.read())
    current_articles.merge(fetches(), selectors)


@command
def migrate_ids(warehouse: Warehouse, articles: Rows) -> None:
    """Migrate articles to content-based ids and deduplicate them."""
    news.migrate_ids(warehouse, articles())


@command
def audit_deliveries(warehouse: Warehouse, articles: Rows, records: Rows) -> None:
    """Resend sentiment requests for articles whose message was lost."""
    news.audit_deliveries(warehouse, articles(), records())


@command
def poll_edges(
    warehouse: Warehouse, edges: Rows, since: str = "0001-01-01 00:00:00"
) -> None:
    """Publish the edges created since the last poll."""
    ChangeFeed(
        warehouse, "graph-changes", GRAPH_EDGES_SCHEMA, "created_at", since
    ).poll(edges())


@stream_command
def landing_stream(warehouse: Warehouse, folder: str) -> Stream:
    """Ingest files as they arrive in a landing folder."""
    return LandingStream(warehouse), stream_landing_files(warehouse.spark, folder)


@stream_command
def layout_stream(
    warehouse: Warehouse,
    source: DataFrame,
    detections: Rows,
    words: Rows,
    uploads: Rows | None = None,
    threshold: float = SCORE_THRESHOLD,
) -> Stream:
    """Store the text blocks for each file event. Files are looked up in the warehouse unless --uploads is given."""
    return (
        LayoutStream(
            warehouse,
            uploads or UploadIntake(warehouse).files.read,
            detections,
            words,
            threshold,
        ),
        source,
    )


@stream_command
def pixel_stream(
    warehouse: Warehouse,
    source: DataFrame,
    ocr: Callable,
    detector: Callable = load_ink_detector,
    render: Callable = render_plain,
    uploads: Rows | None = None,
    threshold: float = SCORE_THRESHOLD,
) -> Stream:
    """Run layout detection and OCR for each file event and store the text blocks."""
    extract_blocks = partial(
        read_blocks,
        load_ocr=ocr,
        load_detector=detector,
        render=render,
        threshold=threshold,
    )
    return (
        PixelStream(
            warehouse, uploads or UploadIntake(warehouse).files.read, extract_blocks
        ),
        source,
    )


@stream_command
def article_stream(
    warehouse: Warehouse, pages: DataFrame, selectors: Selectors = Selectors()
) -> Stream:
    """Store and publish each version of an article as its pages arrive."""
    return ArticleStream(warehouse, selectors), pages


@stream_command
def sentiment_stream(
    warehouse: Warehouse, source: DataFrame, scorer: Scorer, clean: bool = False
) -> Stream:
    """Score each sentiment request and publish the result."""
    return (SegmentSentimentStream if clean else SentimentStream)(
        warehouse, scorer
    ), source


@stream_command
def new_entities_stream(warehouse: Warehouse, source: DataFrame, edges: Rows) -> Stream:
    """Emit one alert for each mentioned entity that is not in the given edges."""
    return NewEntityStream(warehouse, edges), source


def _register_stream_command(
    name: str, job_class: type[StreamJob], help_text: str
) -> None:
    def build(warehouse: Warehouse, source: DataFrame) -> Stream:
        return job_class(warehouse), source

    build.__name__, build.__doc__ = name, help_text
    stream_command(build)


_register_stream_command(
    "graph_stream", GraphStream, "Merge mention messages into the graph."
)
_register_stream_command(
    "writeback_stream",
    SentimentWriteback,
    "Merge sentiment results into the news index.",
)
_register_stream_command(
    "dead_letter_stream", DeadLetterStream, "Sort records into usable and refused ones."
)
_register_stream_command(
    "latency_stream", LatencyStream, "Track how long each file waits for its layout."
)
_register_stream_command(
    "trending_stream",
    TrendingStream,
    "Count the documents that mention each entity each day.",
)
_register_stream_command(
    "burst_stream", BurstStream, "Detect bursts of attention to an entity."
)
_register_stream_command(
    "mood_stream", SentimentWindows, "Track sentiment results in sliding windows."
)


@command
def relay(
    source: DataFrame,
    sink: Endpoint,
    checkpoint: str,
    topics: list[str] | None = None,
    time_limit: float = DEFAULT_TIME_LIMIT_SECONDS,
) -> None:
    """Stream topic records to a sink for --time-limit seconds (default: 240; use inf for no limit)."""
    relay_topic(source, sink, checkpoint, topics, time_limit)


@command
def train_tagger(samples: Rows, output: str) -> None:
    """Train an entity tagger on the training fold."""
    entity_tagger.train_tagger(samples().filter("fold = 'train'"), output)


@command
def train_scorer(samples: Rows, output: str) -> None:
    """Train a sentiment scorer on the training fold."""
    sentiment_model.train_scorer(samples().filter("fold = 'train'"), output)


@command
def train_classifier(blocks: Rows, output: str) -> None:
    """Train a block type classifier."""
    block_classifier.train_classifier(blocks(), output)


@command
def train_topics(articles: Rows, output: str) -> None:
    """Train a topic model with 16 topics on news articles."""
    topic_model.train_topics(articles(), output)


@command
def load(
    warehouse: Warehouse,
    blocks: Rows | None = None,
    articles: Rows | None = None,
    edges: Rows | None = None,
) -> None:
    """Load existing blocks, articles or edges into the warehouse, skipping those already present."""
    if blocks:
        BlockIndex(warehouse).add(blocks())
    if articles:
        NewsIndex(warehouse).add(articles())
    if edges:
        GraphStore(warehouse).merge(edges())


@command
def export_blocks(warehouse: Warehouse, output: str) -> None:
    """Write the block index as JSON lines for a search engine."""
    BLOCK_RECORD_FORMAT.write(BlockIndex(warehouse).read(), output)


@command
def import_blocks(warehouse: Warehouse, folder: str, reset: bool = False) -> None:
    """Load exported JSON lines into the block index."""
    transfers.restore_blocks(warehouse, folder, reset)


@command
def export_articles(
    warehouse: Warehouse, folder: str, index_name: str | None = None
) -> None:
    """Incrementally export articles to a backup folder as JSON lines."""
    transfers.back_up_articles(warehouse, folder, index_name)


@command
def import_articles(warehouse: Warehouse, folder: str, reset: bool = False) -> None:
    """Load exported JSON lines into the news index."""
    transfers.restore_articles(warehouse, folder, reset)


@command
def erase(warehouse: Warehouse, successor: Warehouse, requests: Rows) -> None:
    """Copy the block index and the graph to a new warehouse, excluding documents listed in erasure requests."""
    transfers.erase_documents(warehouse, successor, requests())


@command
def show(warehouse: Warehouse, table: str) -> None:
    """Print the first rows of a table."""
    open_warehouse_table(warehouse, table).read().show()


@command
def export(warehouse: Warehouse, table: str, sink: Endpoint) -> None:
    """Append a table's new rows to a sink, such as a search engine or graph database connector."""
    transfers.export_table(warehouse, table, sink)


@command
def compact(warehouse: Warehouse, table: str) -> None:
    """Compact a table into a single commit. Must not run while another job is writing to it."""
    warehouse.open(table).compact()


@command
def reset_table(warehouse: Warehouse, table: str) -> None:
    """Truncate a table, keeping its schema. For an index, also clear its flags or scores."""
    open_warehouse_table(warehouse, table).reset()


@command
def query(name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query and write the result as Parquet or print its first rows."""
    module_name, _, function_name = name.rpartition(".")
    result = getattr(
        importlib.import_module(f"paperloom.plans.{module_name}"), function_name
    )(SparkSession.active(), data)
    if output:
        result.write.parquet(output)
    else:
        result.show()
