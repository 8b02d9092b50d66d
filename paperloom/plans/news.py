"""Queries over crawled pages and the news index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size

from paperloom.functions.html import Selector, Selectors
from paperloom.jobs.flows import run_news_flow
from paperloom.jobs.news import CurrentArticles, migrate_ids, scrape
from paperloom.operators import news, web
from paperloom.plans.defaults import default_scorer, read_repartitioned
from paperloom.sources.inputs import read_table, stream_table
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming.articles import ArticleStream

PLAIN_HTML = Selectors(
    link_items=Selector("li"), title=Selector("h1"), body=Selector("article")
)


def scrape_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the article for each most-read link, request sentiment scoring and return each crawl's articles."""
    return scrape(
        Warehouse.scratch(spark), read_repartitioned(spark, data_dir, "page_fetches")
    )


def article_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page fetches and return every version of each most-read article."""
    stream = ArticleStream(Warehouse.scratch(spark))
    stream.run(stream_table(spark, data_dir, "page_fetches"))
    return stream.articles.read().select(
        "link", "text", "article_id", "title", "n_fetches", "first_seen", "last_seen"
    )


def news_to_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the news pipeline from page fetches to published sentiment and return each crawled article's scores."""
    fetches = read_repartitioned(spark, data_dir, "page_fetches")
    return run_news_flow(
        Warehouse.scratch(spark), fetches, default_scorer(spark, data_dir)
    )


def article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched articles into the stored articles, keeping one current row per link."""
    current_articles = CurrentArticles(Warehouse.scratch(spark))
    current_articles.seed(read_table(spark, data_dir, "articles"))
    return current_articles.merge(read_repartitioned(spark, data_dir, "page_fetches"))


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top 10 most-read links from each fetched front page."""
    return web.top_links(read_repartitioned(spark, data_dir, "page_fetches"))


def extract_page_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, body and links from arbitrary web pages using plain HTML tag selectors."""
    return web.extract_content(
        read_repartitioned(spark, data_dir, "pages"), PLAIN_HTML
    ).select(
        "page_id",
        "title",
        col("text").alias("body"),
        size("hrefs").alias("n_links"),
        get("hrefs", 0).alias("first_href"),
    )


def most_read_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and best rank of each article's streaks in a front page's most-read list."""
    return web.most_read_streaks(read_repartitioned(spark, data_dir, "page_fetches"))


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of dead links, error pages and selector mismatches for each front page."""
    return web.scrape_health(read_repartitioned(spark, data_dir, "page_fetches"))


def article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each link's version history, with a validity interval for each version."""
    return news.article_versions(read_table(spark, data_dir, "articles"))


def assign_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace random article IDs with content-derived IDs and return the old-to-new mapping."""
    return migrate_ids(
        Warehouse.scratch(spark), read_table(spark, data_dir, "articles")
    )
