"""Incrementally update the news index from crawled pages that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnotnull, lit, struct

from paperloom.functions.html import Selectors
from paperloom.functions.ids import article_id
from paperloom.jobs.news import store_articles
from paperloom.operators.groups import filter_by_keys
from paperloom.operators.web import CRAWL_LINK, listed_links, parse_stories
from paperloom.session import run_concurrently
from paperloom.sources.inputs import repartition_small_scan
from paperloom.sources.tables import Table
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.base import StreamJob

_STORY_SCHEMA = "article_id string, link string, text string, title string"


class ArticleStream(StreamJob):
    """Adds each version of a listed story to the news index once, requests sentiment scoring, and counts its fetches.

    A story is eligible once a front page from the same crawl links to it. Either may arrive first, so both are
    persisted. Each batch matches new stories against all stored links, and earlier stories against new links.
    """

    name = "articles"

    def __init__(self, warehouse: Warehouse, selectors: Selectors = Selectors()):
        super().__init__(warehouse)
        self.selectors = selectors
        self.links = warehouse.table("listed_links", "crawl_id bigint, link string")
        self.stories = warehouse.table(
            "fetched_stories",
            f"fetch_id bigint, crawl_id bigint, fetched_at timestamp_ntz, {_STORY_SCHEMA}",
        )
        self.articles = warehouse.keyed_table(
            "story_versions",
            f"{_STORY_SCHEMA}, n_fetches bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
            "first_fetch_id bigint, is_new boolean",
            ["article_id"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.filter(isnotnull("html"))

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        # Crawl ids increase over time, so this filter prunes nearly all of the stored history.
        in_crawl_range = col("crawl_id").between(
            *batch_df.agg(F.min("crawl_id"), F.max("crawl_id")).first()
        )

        def read_pruned(table: Table) -> DataFrame:
            return table.read().filter(in_crawl_range)

        pages_df = repartition_small_scan(batch_df)
        links_df = listed_links(pages_df, self.selectors)
        stories_df = (
            parse_stories(pages_df, self.selectors)
            .distinct()
            .withColumn("article_id", article_id())
        )
        new_links_df, new_stories_df = run_concurrently(
            batch_df.sparkSession,
            lambda: self.links.append(
                links_df.join(read_pruned(self.links), CRAWL_LINK, "left_anti"), label
            ),
            lambda: self.stories.append(
                stories_df.join(read_pruned(self.stories), "fetch_id", "left_anti"),
                label,
            ),
        )

        pending_df = (
            read_pruned(self.stories)
            .join(new_links_df, CRAWL_LINK)
            .join(new_stories_df, "fetch_id", "left_anti")
        )
        matched_df = new_stories_df.join(
            read_pruned(self.links), CRAWL_LINK
        ).unionByName(pending_df)
        upserted_df = self.articles.upsert(self._add_to_stored(matched_df), label)
        store_articles(
            self.warehouse,
            upserted_df.filter("is_new").withColumnRenamed("first_seen", "scraped_at"),
            label,
        )

    def _add_to_stored(self, fetches_df: DataFrame) -> DataFrame:
        updates_df = fetches_df.withColumns(
            {
                "n_fetches": lit(1),
                "first_seen": "fetched_at",
                "last_seen": "fetched_at",
                "first_fetch_id": "fetch_id",
                "is_new": lit(True),
            }
        )
        existing_df = filter_by_keys(
            self.articles.lookup(fetches_df), fetches_df, ["article_id"]
        ).withColumn("is_new", lit(False))
        earliest_fetch = F.min(
            struct("first_seen", "first_fetch_id", "title", "link", "text")
        )
        return (
            existing_df.unionByName(updates_df.select(existing_df.columns))
            .groupBy("article_id")
            .agg(
                earliest_fetch.alias("earliest"),
                F.sum("n_fetches").alias("n_fetches"),
                F.max("last_seen").alias("last_seen"),
                every("is_new").alias("is_new"),
            )
            .select("article_id", "earliest.*", "n_fetches", "last_seen", "is_new")
        )
