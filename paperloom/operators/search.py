"""Run a table of saved searches (``lookup_id``, ``wanted``) against text in a single pass.

Matching is on terms: lowercased tokens, with no stemming or stop word removal. Searches are equi-joined to the
terms. Spark broadcasts the searches when they are small enough, in which case only matching terms are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    ln,
    lower,
    min_by,
    posexplode,
    posexplode_outer,
    right,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from paperloom.functions.text import terms, tokens
from paperloom.operators.groups import (
    build_pushdown_filter,
    filter_by_keys,
    top_per_group,
    with_group_stats,
)
from paperloom.schemas import EDGE_KEY, ENTITY_KEY
from paperloom.storage import materialize

PAGE_SIZE = 10
# BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def find_by_value(searches: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Join each search to the rows whose ``column`` equals ``wanted``. Unmatched searches get one row with nulls."""
    lookups = searches.select("lookup_id", col("wanted").alias(column))
    hits = materialize(
        lookups.join(df.filter(build_pushdown_filter(lookups, column)), column).drop(
            column
        )
    )
    # Avoid an outer join, which would send all rows for a hot key to a single task.
    unmatched = lookups.select("lookup_id").join(
        hits.select("lookup_id").distinct(), "lookup_id", "left_anti"
    )
    return hits.unionByName(unmatched, allowMissingColumns=True)


def first_page(index: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return the first ``size`` records by ``id``, with a 1-based ``rank_no`` and the index's ``total_hits``."""
    page = (
        index.orderBy("id")
        .limit(size)
        .agg(sort_array(collect_list(struct("id", "content"))).alias("hits"))
    )
    return page.select(posexplode("hits")).select(
        (col("pos") + 1).alias("rank_no"),
        "col.*",
        index.agg(count("*")).scalar().alias("total_hits"),
    )


def match_terms(searches: DataFrame, texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count matched terms (``n_matched``) per search and ``key``, and flag whether all matched (``has_all``).

    Keys with no matching term are omitted. Several rows may share a key, such as the blocks of a document.
    """
    return match_postings(searches, _explode_terms(texts, key), key)


def match_postings(
    searches: DataFrame, postings: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like :func:`match_terms`, but for input that already has one ``term`` per row."""
    return (
        postings.join(explode_query_terms(searches), "term")
        .groupBy("lookup_id", *key, "n_wanted")
        .agg(count_distinct("term").cast("int").alias("n_matched"))
        .select(
            "lookup_id",
            *key,
            "n_matched",
            (col("n_matched") == col("n_wanted")).alias("has_all")
        )
    )


def rank_blocks(
    searches: DataFrame, blocks: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``k`` blocks per search by BM25 score. Blocks with no terms are excluded from the corpus."""
    query_terms = explode_query_terms(searches)
    corpus = blocks.select("block_id", tokens("text").alias("tokens")).withColumn(
        "length", F.size("tokens")
    )
    # Also keep a row for each block's first token, so the same pass over the text yields the corpus size.
    term_counts = materialize(
        corpus.select(
            "block_id", "length", posexplode_outer("tokens").alias("pos", "token")
        )
        .join(
            query_terms.select("term").distinct(), lower("token") == col("term"), "left"
        )
        .filter("term IS NOT NULL OR pos = 0")
        .groupBy("block_id", "length", "term")
        .agg(count("*").alias("frequency"), F.min("pos").alias("first_pos"))
    )
    term_freqs = term_counts.filter(isnotnull("term"))
    n_blocks, n_terms = (
        term_counts.filter("first_pos = 0").agg(count("*"), F.sum("length")).first()
    )
    mean_length = n_terms / n_blocks if n_blocks else 1.0
    doc_freq = col("n_holders")
    term_freq = col("frequency")
    idf = ln(1 + (n_blocks - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length)
    scores = (
        with_group_stats(term_freqs, ["term"], {"n_holders": count("*")}, ["block_id"])
        .join(query_terms, "term")
        .groupBy("lookup_id", "block_id")
        .agg(
            F.sum(idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)).alias(
                "score"
            )
        )
    )
    # Round so that tie-breaking does not depend on floating-point summation order.
    ranked = top_per_group(
        scores, ["lookup_id"], [F.round("score", 9).desc(), "block_id"], k
    )
    return ranked.select("lookup_id", "rank_no", "block_id", "score")


def match_phrases(
    searches: DataFrame, blocks: DataFrame, context: int = 3
) -> DataFrame:
    """Return the blocks that contain a search's terms as an exact phrase, with a snippet around the first match."""
    phrases = searches.select("lookup_id", terms("wanted").alias("phrase")).withColumn(
        "term", get("phrase", 0)
    )
    max_phrase_length = phrases.agg(F.max(array_size("phrase"))).first()[0] or 0
    n_before = least("pos", lit(context))
    length = F.size("phrase")
    term_windows = (
        blocks.select("block_id", terms("text").alias("terms"))
        .select("*", posexplode_outer("terms").alias("pos", "term"))
        .withColumn(
            "around",
            F.slice(
                "terms", col("pos") - n_before + 1, max_phrase_length + 2 * context
            ),
        )
        .drop("terms")
    )
    snippet = array_join(F.slice("around", 1, n_before + length + context), " ")
    return (
        term_windows.join(phrases, "term")
        .filter(F.slice("around", n_before + 1, length) == col("phrase"))
        .groupBy("lookup_id", "block_id")
        .agg(
            count("*").cast("int").alias("n_hits"),
            F.min("pos").alias("first_pos"),
            min_by(snippet, "pos").alias("snippet"),
        )
    )


def match_fuzzily(
    searches: DataFrame, blocks: DataFrame, min_length: int = 5
) -> DataFrame:
    """Return the blocks that match every search term, allowing one edit in terms of ``min_length`` or longer.

    A single edit leaves either the first or the second half of a word intact, so the halves serve as blocking
    keys and edit distance is computed only for the joined candidates.
    """
    query_term = col("sought")
    block_term = col("term")
    max_edits = (F.length(query_term) >= min_length).cast("int")
    query_halves = (
        explode_query_terms(searches)
        .withColumnRenamed("term", "sought")
        .withColumn(
            "length",
            explode(
                sequence(
                    F.length(query_term) - max_edits, F.length(query_term) + max_edits
                )
            ),
        )
        .select(
            "*",
            posexplode(_split_halves(query_term, col("length"))).alias("side", "half"),
        )
    )
    return (
        _explode_terms(blocks, ["block_id"])
        .withColumn("length", F.length(block_term))
        .select(
            "*",
            posexplode(_split_halves(block_term, col("length"))).alias("side", "half"),
        )
        .join(query_halves, ["length", "side", "half"])
        .withColumn("edits", levenshtein(query_term, block_term, 1))
        .filter(col("edits").between(0, max_edits))
        .groupBy("lookup_id", "block_id", "n_wanted", query_term)
        .agg(F.min("edits").alias("edits"))
        .groupBy("lookup_id", "block_id", "n_wanted")
        .agg(count("*").alias("n_matched"), F.sum("edits").cast("int").alias("n_edits"))
        .filter("n_matched = n_wanted")
        .select("lookup_id", "block_id", "n_edits")
    )


def entity_facets(
    searches: DataFrame, blocks: DataFrame, edges: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``k`` entities per search by document count, among documents that contain all its terms."""
    documents = match_terms(
        searches, blocks.filter(isnotnull("doc_id")), ["doc_id"]
    ).filter("has_all")
    matched_docs = materialize(documents.select("lookup_id", "doc_id"))
    facets = (
        filter_by_keys(edges.select(*EDGE_KEY), matched_docs, ["doc_id"])
        .distinct()
        .join(matched_docs, "doc_id")
        .groupBy("lookup_id", *ENTITY_KEY)
        .agg(count("*").alias("n_documents"))
    )
    return (
        top_per_group(facets, ["lookup_id"], [desc("n_documents"), *ENTITY_KEY], k)
        .join(
            matched_docs.groupBy("lookup_id").agg(count("*").alias("n_matching")),
            "lookup_id",
        )
        .select("lookup_id", "rank_no", *ENTITY_KEY, "n_documents", "n_matching")
    )


def postings(blocks: DataFrame) -> DataFrame:
    """Build positional postings: one row per term and block, with the term's ``positions`` in ascending order.

    Each block's occurrences are sorted and split into runs of the same term within the row, avoiding a shuffle.
    """
    occurrences = transform(
        tokens("text"),
        lambda token, i: struct(lower(token).alias("term"), i.alias("pos")),
    )
    run_starts = transform(
        "sorted", lambda x, i: when(~x.term.eqNullSafe(get("sorted", i - 1).term), i)
    )

    def build_posting(start: Column, run_no: Column) -> Column:
        end = coalesce(get("starts", run_no + 1), F.size("sorted"))
        positions = F.slice("sorted", start + 1, end - start).pos
        return struct(
            get("sorted", start).term.alias("term"), positions.alias("positions")
        )

    return (
        blocks.select("block_id", "doc_id", sort_array(occurrences).alias("sorted"))
        .withColumn("starts", array_compact(run_starts))
        .select("block_id", "doc_id", inline(transform("starts", build_posting)))
    )


def term_dictionary(postings: DataFrame) -> DataFrame:
    """Return each term's block, document and occurrence counts, and the location of its first occurrence."""
    occurrence = struct("block_id", col("positions")[0].alias("pos"))
    return (
        postings.groupBy("term", "doc_id")
        .agg(
            count("*").alias("n_blocks"),
            F.sum(F.size("positions")).alias("n"),
            F.min(occurrence).alias("first"),
        )
        .groupBy("term")
        .agg(
            F.sum("n_blocks").alias("n_blocks"),
            count("doc_id").alias("n_documents"),
            F.sum("n").alias("n_occurrences"),
            F.min("first").block_id.alias("first_block_id"),
            F.min("first").pos.alias("first_pos"),
        )
    )


def explode_query_terms(searches: DataFrame) -> DataFrame:
    distinct_terms = searches.select(
        "lookup_id", array_distinct(terms("wanted")).alias("terms")
    )
    return distinct_terms.select(
        "lookup_id", F.size("terms").alias("n_wanted"), explode("terms").alias("term")
    )


def _explode_terms(texts: DataFrame, key: Sequence[str]) -> DataFrame:
    return texts.select(*key, explode(tokens("text")).alias("token")).select(
        *key, lower("token").alias("term")
    )


def _split_halves(word: Column, length: Column) -> Column:
    """Return a word's prefix and suffix. They total ``length - 1`` characters, so they never overlap in a match."""
    prefix_length = shiftright(length - 1, 1)
    return array(left(word, prefix_length), right(word, length - 1 - prefix_length))
