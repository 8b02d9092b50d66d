"""End-to-end file and news pipelines. Every stage skips completed work, so rerunning a pipeline resumes it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull

from paperloom.functions.html import Selectors
from paperloom.jobs.blocks import ingest_layout
from paperloom.jobs.entities import EntityJob
from paperloom.jobs.intake import UploadIntake
from paperloom.jobs.news import scrape
from paperloom.operators.entities import Tagger
from paperloom.operators.groups import first_per_group, join_lookup
from paperloom.operators.layout import SCORE_THRESHOLD
from paperloom.operators.messages import SENTIMENT_REQUEST, SENTIMENT_RESULT, decode
from paperloom.operators.sentiment import Scorer
from paperloom.schemas import EDGE_KEY
from paperloom.sources.stores import GraphStore
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.sentiment import SentimentStream


def run_file_flow(
    warehouse: Warehouse,
    uploads: DataFrame,
    detections: DataFrame,
    words: DataFrame,
    tagger: Tagger,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Ingest uploads, index their blocks, extract mentions and merge them into the graph.

    Returns each edge with its ``n_mentions`` and ``first_page``.
    """
    intake = UploadIntake(warehouse)
    entity_job = EntityJob(warehouse, tagger)
    graph = GraphStore(warehouse)
    intake.run(uploads)
    ingest_layout(warehouse, intake.files.read(), detections, words, threshold)
    entity_job.run()
    for backlog in entity_job.mentions.backlogs(graph.edges):
        graph.merge(backlog.new_rows().filter(isnotnull("doc_id")), backlog.label)
    graph.complete_nodes()

    aggregations = count("*").alias("n_mentions"), F.min("page_no").alias("first_page")
    return graph.edges.read().join(
        entity_job.mentions.read().groupBy(*EDGE_KEY).agg(*aggregations), EDGE_KEY
    )


def run_news_flow(
    warehouse: Warehouse,
    fetches: DataFrame,
    scorer: Scorer,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Scrape articles and score their sentiment. Returns each crawled link with its title and published scores."""
    stories = scrape(warehouse, fetches, selectors)
    sentiment_stream = SentimentStream(warehouse, scorer)
    sentiment_stream.run(warehouse.topic(SENTIMENT_REQUEST).stream())

    results = decode(sentiment_stream.topic.read(), SENTIMENT_RESULT).withColumnRenamed(
        "key_text", "article_id"
    )
    latest = first_per_group(
        results, ["article_id"], [desc("sent_at"), desc("record_id")]
    )
    return join_lookup(stories, latest, ["article_id"]).select(
        "crawl_id", "link", "title", "polarity", "subjectivity"
    )
