"""Extract articles from a crawl log by joining front pages' most-read links to the fetched stories.

Pages are parsed before any shuffle, so only the extracted text crosses the network.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    posexplode,
    posexplode_outer,
    regexp_extract,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from paperloom.functions.html import PAGE_CONTENT, Selectors, parse_page
from paperloom.functions.ids import article_id
from paperloom.operators.groups import count_by_value, first_per_group, with_position
from paperloom.session import ship_package
from paperloom.storage import materialize

LIST_LENGTH = 10
CRAWL_LINK = ["crawl_id", "link"]


def extract_content(pages: DataFrame, selectors: Selectors = Selectors()) -> DataFrame:
    """Replace ``html`` with the parsed ``hrefs``, ``title`` and ``text`` (body fragments joined with no separator)."""
    content_type = DataType.fromDDL(PAGE_CONTENT)

    @arrow_udf(content_type)
    def parse(html: pa.Array) -> pa.Array:
        return pa.array(
            [parse_page(page.as_py(), selectors) for page in html],
            to_arrow_type(content_type),
        )

    ship_package(pages.sparkSession)
    # The generator blocks predicate pushdown, which would otherwise parse the page again for each filter.
    parsed = pages.select("*", inline(array(parse("html"))))
    return parsed.withColumn("text", array_join("fragments", "")).drop(
        "html", "fragments"
    )


def absolute_link(page_url: Column | str, href: Column) -> Column:
    """Prefix ``href`` with the scheme and host of ``page_url``, unless it is already an absolute HTTP(S) URL."""
    origin = regexp_extract(page_url, r"^[^:/?#]+://[^/?#]*", 0)
    return when(href.rlike("^https?://"), href).otherwise(concat(origin, href))


def parse_front_pages(
    fetches: DataFrame, selectors: Selectors = Selectors()
) -> DataFrame:
    """Parse each front page fetch into its absolute ``links``. ``answered`` is true if the fetch returned HTML."""
    front_pages = fetches.where("page_kind = 'front'").withColumn(
        "answered", isnotnull("html")
    )
    return extract_content(front_pages, selectors).select(
        "fetch_id",
        "crawl_id",
        col("url").alias("front_url"),
        "fetched_at",
        "answered",
        transform("hrefs", lambda href: absolute_link("url", href)).alias("links"),
    )


def parse_stories(fetches: DataFrame, selectors: Selectors = Selectors()) -> DataFrame:
    """Parse the ``title`` and ``text`` of each story fetch that returned HTML."""
    stories = extract_content(
        fetches.where("page_kind = 'story' AND html IS NOT NULL"), selectors
    )
    return stories.select(
        "fetch_id",
        "crawl_id",
        col("url").alias("link"),
        "fetched_at",
        "http_status",
        "title",
        "text",
    )


def listed_links(fetches: DataFrame, selectors: Selectors = Selectors()) -> DataFrame:
    """Return the distinct (``crawl_id``, ``link``) pairs across all front page fetches."""
    return (
        parse_front_pages(fetches, selectors)
        .select("crawl_id", explode("links").alias("link"))
        .distinct()
    )


def get_latest_fetches(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest fetch per key, breaking ties by the highest ``fetch_id``."""
    return first_per_group(pages, keys, [desc("fetched_at"), desc("fetch_id")])


def join_links_to_stories(
    fetches: DataFrame, selectors: Selectors = Selectors()
) -> DataFrame:
    """Join each link listed in a crawl to its latest story fetch in that crawl, and add the ``article_id``.

    The story columns are null for links with no fetched page.
    """
    front_pages = get_latest_fetches(
        parse_front_pages(fetches, selectors).where("answered"),
        ["crawl_id", "front_url"],
    )
    links = front_pages.select("crawl_id", explode("links").alias("link")).distinct()
    stories = get_latest_fetches(
        parse_stories(fetches, selectors), CRAWL_LINK
    ).withColumn("article_id", article_id())
    return links.join(stories, CRAWL_LINK, "left")


def top_links(
    fetches: DataFrame, k: int = LIST_LENGTH, selectors: Selectors = Selectors()
) -> DataFrame:
    """Return the first ``k`` links of each front page fetch, with a 1-based ``rank_no``."""
    return _explode_ranked_links(_front_page_snapshots(fetches, k, selectors)).select(
        "fetch_id", "rank_no", "front_url", "link"
    )


def most_read_streaks(
    fetches: DataFrame, k: int = LIST_LENGTH, selectors: Selectors = Selectors()
) -> DataFrame:
    """Find streaks of consecutive snapshots in which a link stays in a front page's top ``k``.

    Uses gaps and islands: within a streak, ``snapshot_no`` and ``listing_no`` increase together, so their
    difference identifies the streak.
    """
    story_key = ["front_url", "link"]
    snapshots = materialize(_front_page_snapshots(fetches, k, selectors))
    listings = (
        _explode_ranked_links(
            with_position(
                snapshots, ["front_url"], ["fetched_at", "fetch_id"], "snapshot_no"
            )
        )
        .groupBy(*story_key, "snapshot_no", "fetched_at")
        .agg(F.min("rank_no").alias("rank_no"))
    )
    streaks = (
        with_position(listings, story_key, ["snapshot_no"], "listing_no")
        .groupBy(*story_key, (col("snapshot_no") - col("listing_no")).alias("n_missed"))
        .agg(
            F.min("fetched_at").alias("entered_at"),
            F.max("fetched_at").alias("last_listed_at"),
            count("*").alias("n_snapshots"),
            F.min("rank_no").alias("best_rank"),
        )
    )
    streak_no = (col("n_earlier") + 1).cast("int").alias("spell_no")
    return with_position(streaks, story_key, ["n_missed"], "n_earlier").select(
        *story_key,
        streak_no,
        "entered_at",
        "last_listed_at",
        "n_snapshots",
        "best_rank",
    )


def scrape_health(fetches: DataFrame, selectors: Selectors = Selectors()) -> DataFrame:
    """For each front page, count its crawls, the crawls with no links, and its links by scrape outcome."""
    fetch_priority = [desc("answered"), desc("fetched_at"), desc("fetch_id")]
    visits = first_per_group(
        parse_front_pages(fetches, selectors), ["crawl_id", "front_url"], fetch_priority
    )
    links = visits.select(
        "crawl_id",
        "front_url",
        posexplode_outer(array_distinct("links")).alias("pos", "link"),
    )
    outcome = (
        when(~col("http_status").eqNullSafe(200), "error")
        .when(isnull("title"), "no_title")
        .when(col("text") == "", "no_body")
        .otherwise("good")
    )
    stories = get_latest_fetches(
        parse_stories(fetches, selectors).withColumn("outcome", outcome), CRAWL_LINK
    )
    return (
        links.join(stories, CRAWL_LINK, "left")
        .groupBy("front_url")
        .agg(
            count_if(zeroifnull("pos") == 0).alias("n_crawls"),
            count_if(isnull("link")).alias("n_blank"),
            count("link").alias("n_links"),
            (count("link") - count("outcome")).alias("n_dead"),
            *count_by_value("outcome", "error", "no_title", "no_body", "good"),
        )
    )


def _front_page_snapshots(
    fetches: DataFrame, k: int, selectors: Selectors
) -> DataFrame:
    front_pages = parse_front_pages(fetches, selectors).where("answered")
    return front_pages.select(
        "fetch_id", "front_url", "fetched_at", F.slice("links", 1, k).alias("links")
    ).distinct()


def _explode_ranked_links(snapshots: DataFrame) -> DataFrame:
    exploded = snapshots.select("*", posexplode("links").alias("pos", "link"))
    return exploded.withColumn("rank_no", col("pos") + 1).drop("pos", "links")
