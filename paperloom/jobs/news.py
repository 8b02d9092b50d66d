"""News index ingestion and maintenance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from paperloom.functions.html import Selectors
from paperloom.operators.audits import sentiment_deliveries
from paperloom.operators.fetch import (
    FETCH_LOG_SCHEMA,
    REQUEST_KEY,
    Fetcher,
    RetryPolicy,
    fetch_pages,
    http_get,
)
from paperloom.operators.groups import first_per_group
from paperloom.operators.messages import SENTIMENT_REQUEST
from paperloom.operators.news import (
    get_latest_per_link,
    stable_id_map,
    detect_story_changes,
)
from paperloom.operators.web import (
    CRAWL_LINK,
    join_links_to_stories,
    get_latest_fetches,
    listed_links,
    parse_stories,
)
from paperloom.schemas import ARTICLES_SCHEMA
from paperloom.session import run_concurrently
from paperloom.sources.stores import NewsIndex
from paperloom.sources.warehouse import Warehouse
from paperloom.storage import materialize


def sentiment_requests(articles: DataFrame) -> DataFrame:
    """Build a sentiment request for each article. Only the body is scored, never the title."""
    return articles.select(col("article_id").alias("id"), col("text").alias("content"))


def store_articles(
    warehouse: Warehouse, articles: DataFrame, label: str | None = None
) -> None:
    """Insert new articles into the news index as unprocessed, then publish their sentiment requests."""
    index = NewsIndex(warehouse)
    index.add(articles.withColumn("processed", lit(False)), label)
    warehouse.topic(SENTIMENT_REQUEST).announce(index.articles, sentiment_requests)


def crawl(
    warehouse: Warehouse,
    requests: DataFrame,
    fetch: Fetcher = http_get,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch the requests with no logged attempt and return the full fetch log."""
    fetch_log = warehouse.table("page_fetches", FETCH_LOG_SCHEMA)
    pending = requests.dropDuplicates(REQUEST_KEY).join(
        fetch_log.read(), REQUEST_KEY, "left_anti"
    )
    fetch_log.append(fetch_pages(pending, fetch, retry_policy))
    return fetch_log.read()


def crawl_sites(
    warehouse: Warehouse,
    front_pages: DataFrame,
    fetch: Fetcher = http_get,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Fetch front pages (``crawl_id``, ``url``), then the stories they link to. Returns the full fetch log."""
    front_requests = front_pages.withColumn("page_kind", lit("front"))
    front_fetches = crawl(warehouse, front_requests, fetch).join(
        front_requests, REQUEST_KEY, "left_semi"
    )
    stories = listed_links(front_fetches, selectors).selectExpr(
        "crawl_id", "'story' AS page_kind", "link AS url"
    )
    return crawl(warehouse, stories, fetch)


def scrape(
    warehouse: Warehouse, fetches: DataFrame, selectors: Selectors = Selectors()
) -> DataFrame:
    """Store each new article once and request its sentiment. Links without a page are recorded in ``dead_links``.

    Returns the matching story for each crawl and link.
    """
    links = materialize(join_links_to_stories(fetches, selectors))
    stories = links.filter(isnotnull("article_id"))
    articles = first_per_group(stories, ["article_id"], ["fetched_at", "fetch_id"])
    dead_links = warehouse.table("dead_links", "crawl_id bigint, link string")
    run_concurrently(
        warehouse.spark,
        lambda: store_articles(
            warehouse, articles.withColumnRenamed("fetched_at", "scraped_at")
        ),
        lambda: dead_links.insert_absent(
            links.filter(isnull("article_id")), CRAWL_LINK
        ),
    )
    return stories.select(*CRAWL_LINK, "article_id", "title", "text")


class CurrentArticles:
    """Stores the current article version for each link. A merge upserts only changed rows, in a single commit."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.keyed_table(
            "current_articles",
            "link string, title string, text string, version_at timestamp_ntz",
            ["link"],
        )

    def seed(self, articles: DataFrame) -> None:
        """Insert the latest article version for each link that isn't already in the table."""
        self.table.insert_absent(
            get_latest_per_link(articles).withColumnRenamed("scraped_at", "version_at"),
            ["link"],
        )

    def merge(
        self, fetches: DataFrame, selectors: Selectors = Selectors()
    ) -> DataFrame:
        """Upsert the latest successful fetch for each link. Returns the table with each row's ``outcome``."""
        stories = get_latest_fetches(
            parse_stories(fetches.filter("http_status = 200"), selectors), ["link"]
        )
        incoming = stories.withColumnRenamed("fetched_at", "version_at").select(
            self.table.schema.names
        )
        existing = self.table.read()
        changed = self.table.upsert(detect_story_changes(existing, incoming))

        update_outcomes = existing.select("link", lit("updated").alias("outcome"))
        upserted = changed.join(update_outcomes, "link", "left").fillna(
            {"outcome": "inserted"}
        )
        unchanged = existing.join(changed, "link", "left_anti").withColumn(
            "outcome", lit("kept")
        )
        return upserted.unionByName(unchanged).select(
            "link", "outcome", "title", "text", "version_at"
        )


def migrate_ids(warehouse: Warehouse, articles: DataFrame) -> DataFrame:
    """Write deduplicated articles under their stable ids, and store and return the old-to-new id mapping."""
    id_map = warehouse.table(
        "article_id_map",
        "article_id string, stable_id string, kept_id string, n_copies bigint",
    )
    mapping = id_map.replace(stable_id_map(articles))
    deduped = articles.join(mapping.filter("article_id = kept_id"), "article_id")
    warehouse.table("stable_articles", ARTICLES_SCHEMA).replace(
        deduped.withColumn("article_id", col("stable_id"))
    )
    return mapping


def audit_deliveries(
    warehouse: Warehouse, articles: DataFrame, records: DataFrame
) -> DataFrame:
    """Retry the sentiment request once for each article with no messages. Returns the pre-retry audit report."""
    audit = warehouse.table(
        "sentiment_deliveries",
        "id string, n_requests bigint, n_results bigint, status string",
    )
    report = audit.replace(sentiment_deliveries(articles, records))
    lost_requests = sentiment_requests(articles).join(
        report.filter("status = 'lost'"), "id", "left_semi"
    )
    retry_table = warehouse.table(
        "repeated_requests", "id string, content string", sorted_by=["id"]
    )
    retry_table.insert_absent(lost_requests, ["id"])
    warehouse.topic(SENTIMENT_REQUEST).announce(retry_table)
    return report
