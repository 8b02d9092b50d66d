"""Operators built on entity tagging: record enrichment, top entities, and graph edge diffs."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    every,
    explode,
    expr,
    isnotnull,
    lag,
    length,
    lit,
    row_number,
    sequence,
    size,
    some,
    sort_array,
    struct,
    to_json,
    when,
)

from paperloom.operators.entities import Tagger
from paperloom.operators.groups import top_per_group
from paperloom.operators.sentiment import Scorer
from paperloom.schemas import EDGE_KEY, ENTITY_KEY, PAGE_KEY
from paperloom.settings import allow_co_partitioned_joins
from paperloom.storage import materialize

_BUCKET_CHARS = 64


def enrich(
    df: DataFrame, key: Sequence[str], tagger: Tagger, scorer: Scorer
) -> DataFrame:
    """Return each record's sentiment scores and its ``entities`` as a JSON array in order of appearance."""
    mention = struct("mention_no", struct(*ENTITY_KEY).alias("node"))
    mentions = (
        tagger.mentions(df, key)
        .groupBy(*key)
        .agg(sort_array(collect_list(mention)).node.alias("found"))
    )
    entities = coalesce("found", array())
    return (
        scorer.score(df, key)
        .join(mentions, list(key), "left")
        .select(
            *key,
            size(entities).alias("n_entities"),
            to_json(entities).alias("entities"),
            "polarity",
            "subjectivity",
        )
    )


def document_mentions(blocks: DataFrame, tagger: Tagger) -> DataFrame:
    """Extract mentions from blocks with a non-null ``doc_id``."""
    return tagger.mentions(
        blocks.filter(isnotnull("doc_id")).select("block_id", "doc_id", "text"),
        ["block_id"],
    )


def locate_mentions(words: DataFrame, tagger: Tagger) -> DataFrame:
    """Return one bounding box per mention and line, enclosing the words that the mention overlaps.

    Words are shuffled once by page, then tagged and joined per partition. The result is written to scratch space.
    """
    # Both sides of the join read this. Persisting preserves the partitioning by page, which writing a table would lose.
    word_offsets = _with_word_offsets(words).persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache first. Otherwise both sides start concurrently and each computes the uncached partitions.
        word_offsets.count()
        with allow_co_partitioned_joins(words.sparkSession):
            return materialize(_mention_boxes(word_offsets, tagger))
    finally:
        word_offsets.unpersist()


def _with_word_offsets(words: DataFrame) -> DataFrame:
    """Deduplicate words and add ``piece`` (separator plus word) and ``word_end`` (end offset in the page text)."""
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("word_no")
    separator = when(lag("line_no").over(page_window) == col("line_no"), " ").otherwise(
        "\n"
    )
    return (
        words.filter("word != ''")
        # Keep columns that vary little within a line adjacent to improve shuffle compression.
        .select(*PAGE_KEY, "line_no", "y1", "y2", "word_no", "x1", "x2", "word")
        .repartition(*PAGE_KEY)
        .distinct()
        .withColumns(
            {
                "piece": concat(separator, "word"),
                "word_end": F.sum(length("word") + 1).over(page_window),
            }
        )
        .drop("word")
    )


def _mention_boxes(word_offsets: DataFrame, tagger: Tagger) -> DataFrame:
    """Compute mention bounding boxes. An equi-join on character offset buckets keeps the cost linear in text length."""

    def explode_buckets(start: str, end: str) -> Column:
        return explode(
            sequence(
                expr(f"{start} DIV {_BUCKET_CHARS}"), expr(f"{end} DIV {_BUCKET_CHARS}")
            )
        )

    text = array_join(
        sort_array(collect_list(struct("word_no", "piece"))).piece, ""
    ).alias("text")
    mention_no = (
        row_number().over(Window.partitionBy(*PAGE_KEY).orderBy("start_pos")) - 1
    )
    spans = tagger.spans(
        word_offsets.groupBy(*PAGE_KEY).agg(text), PAGE_KEY
    ).withColumn("mention_no", mention_no)
    words = word_offsets.withColumn("word_start", col("word_end") - length("piece") + 1)
    # A word and a mention can share several buckets. Match only in the first to avoid duplicates.
    is_first_shared_bucket = expr(
        f"stretch = greatest(word_start, start_pos) DIV {_BUCKET_CHARS}"
    )
    return (
        spans.withColumn("stretch", explode_buckets("start_pos", "end_pos"))
        .join(
            words.withColumn("stretch", explode_buckets("word_start", "word_end")),
            [*PAGE_KEY, "stretch"],
        )
        .filter(
            expr("word_start < end_pos AND start_pos < word_end")
            & is_first_shared_bucket
        )
        .groupBy(*PAGE_KEY, "mention_no", "line_no", *ENTITY_KEY)
        .agg(
            count("*").cast("int").alias("n_words"),
            *(F.min(coord).alias(coord) for coord in ("x1", "y1")),
            *(F.max(coord).alias(coord) for coord in ("x2", "y2")),
        )
    )


def top_entities(mentions: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` entities in each category by document count."""
    entity_counts = mentions.groupBy(*ENTITY_KEY).agg(
        count_distinct("doc_id").alias("n_documents"), count("*").alias("n_mentions")
    )
    ranked = top_per_group(
        entity_counts,
        ["category"],
        [desc("n_documents"), desc("n_mentions"), "entity"],
        k,
    )
    return ranked.select("category", "rank_no", "entity", "n_documents", "n_mentions")


def edge_changes(
    blocks: DataFrame, old_tagger: Tagger, new_tagger: Tagger
) -> DataFrame:
    """Return the edges added or removed by tagging the blocks with ``new_tagger`` instead of ``old_tagger``."""
    before = document_mentions(blocks, old_tagger).withColumn("is_new", lit(False))
    after = document_mentions(blocks, new_tagger).withColumn("is_new", lit(True))
    change_kind = when(every("is_new"), "added").when(~some("is_new"), "removed")
    return (
        before.unionByName(after)
        .groupBy(*EDGE_KEY)
        .agg(change_kind.alias("change_kind"), count("*").alias("n_mentions"))
        .filter(isnotnull("change_kind"))
    )
