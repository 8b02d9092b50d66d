"""Deduplication, version history and entity analysis for repeatedly scraped news articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from paperloom.functions.ids import article_id, stable_id
from paperloom.operators.entities import CARDINAL, Tagger
from paperloom.operators.groups import (
    first_per_group,
    with_preceding_aggregates,
    slice_groups,
    with_group_stats,
)
from paperloom.operators.sentiment import Scorer, is_negative, is_positive
from paperloom.schemas import EDGE_KEY, ENTITY_KEY
from paperloom.storage import materialize


def get_latest_per_link(articles: DataFrame) -> DataFrame:
    """Return the latest record for each link. A null ``scraped_at`` is treated as the oldest."""
    order_by = [desc_nulls_last("scraped_at"), desc("article_id")]
    return first_per_group(articles.filter(isnotnull("link")), ["link"], order_by)


def stable_id_map(articles: DataFrame) -> DataFrame:
    """Map each article to a ``stable_id`` derived from its link and text, and to the earliest record with that ID."""
    id_map = materialize(
        articles.select("article_id", article_id().alias("stable_id"), "scraped_at")
    )
    earliest_id = F.min(
        struct(isnull("scraped_at"), "scraped_at", "article_id")
    ).article_id
    stats = {"kept_id": earliest_id, "n_copies": count("*")}
    return with_group_stats(id_map, ["stable_id"], stats, ["article_id"]).select(
        "article_id", "stable_id", *stats
    )


def article_versions(articles: DataFrame) -> DataFrame:
    """Build each link's SCD Type 2 history. A version is a run of consecutive snapshots with the same title and text.

    Texts are compared by hash to avoid shuffling them.
    """
    keys = ["link"]
    order_by = ["scraped_at", "article_id"]
    snapshots = articles.filter("link IS NOT NULL AND scraped_at IS NOT NULL").select(
        *keys, *order_by, "title", stable_id("text").alias("digest")
    )
    same_title = col("title").eqNullSafe(col("previous.title"))
    same_text = col("digest") == col("previous.digest")
    change_type = (
        when(isnull("previous"), "first")
        .when(~same_title & ~same_text, "both")
        .when(~same_title, "title")
        .when(~same_text, "text")
    )
    previous = {"previous": struct(*order_by, "title", "digest")}
    with_previous = with_preceding_aggregates(
        slice_groups(snapshots, keys, order_by), keys, order_by, maxima=previous
    )
    with_changes = materialize(
        with_previous.withColumn("changed", change_type).drop("previous", "digest")
    )

    is_new_version = isnotnull("changed")
    numbered = with_preceding_aggregates(
        with_changes, keys, order_by, sums={"n_opened": is_new_version.cast("int")}
    )
    # Each snapshot emits a row for its own version. One that starts a version also emits a row to close the prior one.
    version_rows = array(
        struct(
            (col("n_opened") + is_new_version.cast("int")).alias("version_no"),
            lit(True).alias("belongs"),
        ),
        when(
            is_new_version,
            struct(col("n_opened").alias("version_no"), lit(False).alias("belongs")),
        ),
    )
    first_snapshot = F.max(
        when(col("belongs") & is_new_version, struct(*order_by, "title", "changed"))
    )
    return (
        numbered.select("*", inline(version_rows))
        .filter("version_no > 0")
        .groupBy("link", col("version_no").cast("int").alias("version_no"))
        .agg(
            first_snapshot.article_id.alias("article_id"),
            first_snapshot.title.alias("title"),
            first_snapshot.scraped_at.alias("valid_from"),
            F.max(when(~col("belongs"), col("scraped_at"))).alias("valid_to"),
            count_if("belongs").alias("n_copies"),
            first_snapshot.changed.alias("changed"),
        )
    )


def detect_story_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``incoming`` rows (``link``, ``title``, ``text``, ``version_at``) that are new, or newer and changed."""
    content_hash = stable_id("title", "text")
    stored = current.select(
        "link",
        content_hash.alias("stored_content"),
        col("version_at").alias("stored_at"),
    )
    is_newer = isnull("stored_at") | (col("version_at") > col("stored_at"))
    has_changed = ~content_hash.eqNullSafe(col("stored_content"))
    return (
        incoming.join(stored, "link", "left")
        .filter(is_newer & has_changed)
        .select(incoming.columns)
    )


def entity_sentiment(articles: DataFrame, tagger: Tagger, scorer: Scorer) -> DataFrame:
    """Aggregate sentiment per entity over the latest articles, counting each article once and excluding cardinals."""
    key = ["article_id"]
    latest = get_latest_per_link(articles.filter(isnotnull("text"))).select(
        *key, "text"
    )
    scored = scorer.score(latest, key).select(*key, "text", "polarity", "subjectivity")
    return (
        _extract_named_mentions(tagger, scored)
        .groupBy(*key, *ENTITY_KEY)
        .agg(
            first("polarity").alias("polarity"),
            first("subjectivity").alias("subjectivity"),
        )
        .groupBy(*ENTITY_KEY)
        .agg(
            count("*").alias("n_articles"),
            avg("polarity").alias("mean_polarity"),
            avg("subjectivity").alias("mean_subjectivity"),
            count_if(is_positive("polarity")).alias("n_positive"),
            count_if(is_negative("polarity")).alias("n_negative"),
        )
    )


def link_news_entities(
    articles: DataFrame, tagger: Tagger, edges: DataFrame
) -> DataFrame:
    """Return each mentioned entity's document count and latest document in the graph as of the article's scrape time.

    This as-of join unions edges and articles into one timeline per entity and computes running aggregates over
    it, which avoids a many-to-many join between an entity's articles and its edges.
    """
    mention_counts = (
        _extract_named_mentions(
            tagger, articles.select("article_id", col("scraped_at").alias("at"), "text")
        )
        .groupBy("article_id", "at", *ENTITY_KEY)
        .agg(count("*").alias("n_mentions"))
    )
    unique_edges = edges.groupBy(*EDGE_KEY).agg(F.min("created_at").alias("at"))
    # Nulls sort first, so edges precede articles with the same timestamp, and undated articles precede all edges.
    order_by = ["at", "article_id", "doc_id"]
    timeline = slice_groups(
        mention_counts.unionByName(unique_edges, allowMissingColumns=True),
        ENTITY_KEY,
        order_by,
    )
    is_edge = isnotnull("doc_id")
    return (
        with_preceding_aggregates(
            timeline,
            ENTITY_KEY,
            order_by,
            sums={"n_known": is_edge.cast("int")},
            maxima={"latest": when(is_edge, struct("at", "doc_id"))},
        )
        .filter(~is_edge)
        .select(
            "article_id",
            *ENTITY_KEY,
            "n_mentions",
            "n_known",
            col("latest.doc_id").alias("latest_doc_id")
        )
    )


def _extract_named_mentions(tagger: Tagger, articles: DataFrame) -> DataFrame:
    return tagger.mentions(articles, ["article_id"]).filter(col("category") != CARDINAL)
