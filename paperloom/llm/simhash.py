"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode, isnull, struct
from xxhash import xxh64_intdigest

from paperloom.llm.batches import map_text_slices
from paperloom.llm.hamming_join import find_hamming_edges
from paperloom.llm.kernels import arrays
from paperloom.llm.kernels.words import Words
from paperloom.llm.rows import ROW_KEY, with_row_ids, keep_representatives, text_hash
from paperloom.operators.graph.components import connected_components
from paperloom.operators.groups import salt, with_group_stats
from paperloom.sources.inputs import repartition_small_scan
from paperloom.storage import materialize

HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, **join_options
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` (a bigint), ``component_id`` (the group's smallest id), ``kept`` (true for
    that document) and ``text_hash`` for every row. A fingerprint bit is set if it is set in more than half of the XXH64
    hashes of the text's ASCII-lowercased shingles. A text shorter than ``shingle_words`` is a single shingle. Null or
    blank texts have fingerprint 0 and are linked like any other text. Duplicate rows get identical results, and a null
    id represents a group only if the group has no non-null id. Other columns are ignored, and empty input produces
    empty output.

    ``join_options`` are passed to :func:`find_hamming_edges`.
    """
    texts = repartition_small_scan(docs.select("doc_id", text_hash(), "text"))
    hash_batch = partial(_fingerprint_batch, shingle_words=shingle_words)
    hashed = with_row_ids(
        map_text_slices(
            texts, hash_batch, "doc_id bigint, text_hash bigint, fingerprint bigint"
        )
    )
    rank = struct(isnull("doc_id").alias("is_unnamed"), *ROW_KEY)
    hashed = hashed.withColumns({"salt": salt(hashed, "row_no"), "rank": rank})

    # Search each distinct fingerprint once, then use a salted join to spread its rows across tasks.
    distinct = hashed.groupBy("fingerprint").agg(
        F.min("rank").alias("first"), collect_set("salt").alias("salts")
    )
    distinct = materialize(distinct)
    components = connected_components(
        find_hamming_edges(distinct, max_distance, **join_options)
    )
    members = materialize(
        distinct.drop("salts").join(
            components.toDF("fingerprint", "component"), "fingerprint"
        )
    )
    representatives = with_group_stats(
        members, ["component"], {"leader": F.min("first")}, ["fingerprint"]
    )
    lookup = distinct.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    lookup = lookup.select(
        "fingerprint",
        explode("salts").alias("salt"),
        coalesce("leader", "first").alias("leader"),
    )
    return hashed.join(lookup, ["fingerprint", "salt"]).selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "rank <=> leader AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per group found by :func:`find_near_duplicates`, preserving all columns."""
    return keep_representatives(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.minimum(words.per_text, shingle_words)
    n_shingles = np.where(lengths > 0, words.per_text - lengths + 1, 0)
    starts = arrays.concat_ranges(words.first[:-1], n_shingles)
    text_idx = arrays.row_indices(n_shingles)
    shingles = words.phrases(starts, starts + lengths[text_idx])
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )

    # Count set bits one hash byte at a time: a text's histogram of byte values gives the counts for eight bits.
    bin_offsets = text_idx * 256
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256)
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> list:
    return [
        batch["doc_id"],
        batch["text_hash"],
        fingerprints(batch["text"], shingle_words),
    ]
