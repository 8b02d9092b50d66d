"""Queries that run each corpus operator with its production settings on the tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from paperloom.llm.decontamination import find_benchmark_overlaps
from paperloom.llm.exact_dedup import find_exact_duplicates
from paperloom.llm.language_model import train_and_score
from paperloom.llm.licenses import scan_licenses
from paperloom.llm.main_text import extract_main_text
from paperloom.llm.mixing import mix_sources
from paperloom.llm.quality import QUALITY_THRESHOLD, train_quality_classifier
from paperloom.llm.simhash import find_near_duplicates
from paperloom.llm.substring_dedup import remove_repeated_passages
from paperloom.llm.token_counts import count_tokens
from paperloom.sources.inputs import read_table

CONTEXT_TOKENS = 512


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an RNN and a unigram baseline, holding out one of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model, scores = train_and_score(docs, learn_from=~held_out)
    train_tokens = lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return each document's word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item that share a 13-gram, allowing two mismatched words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlaps(docs, benchmark).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its connected component at Hamming distance <= 4."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice with its span. A document with no notices gets one row of null fields."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    notices = scanned.select(
        "doc_id", (size("notices") > 0).alias("has_license"), inline_outer("notices")
    )
    return notices.withColumnsRenamed({"start": "start_pos", "end": "end_pos"})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same size, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the representative kept for that group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out the labels of one of five folds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = train_quality_classifier(docs, labels.filter(~held_out)).score(
        docs.select("doc_id", "text")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and BPE tokens, and whether it exceeds the context length."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return count_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        tokenizer_path,
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
