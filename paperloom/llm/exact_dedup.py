"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by its manifest (the ``recipe`` column): the ordered
IDs of its chunks. Only distinct chunks are shuffled, once, to check for ID collisions. Equal manifests therefore
imply equal texts, so documents are grouped without shuffling their full text.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh3_128_digest

from paperloom.llm.batches import map_text_slices
from paperloom.llm.kernels.words import to_utf8_bytes
from paperloom.llm.rows import with_row_ids, keep_representatives, text_hash
from paperloom.operators.groups import with_group_stats
from paperloom.sources.inputs import repartition_small_scan
from paperloom.storage import materialize

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 8192
# About 1 in 1,024 positions is a candidate boundary, based on a multiplicative hash of the preceding eight bytes.
_BOUNDARY_THRESHOLD = 2**64 // 1024
_BOUNDARY_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_exact_duplicates(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Group documents with identical text after ASCII lowercasing, marking each group's largest ``doc_id`` as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for every row. Null
    text is treated as empty. Duplicate rows are counted separately, and are all ``kept`` if they have the largest ID.
    Null IDs sort first. Other columns are ignored, and empty input produces empty output.

    Chunk IDs are seeded hashes truncated to ``id_bytes`` bytes. On a collision, hashing is retried with the next seed.
    """
    texts = repartition_small_scan(docs.select("doc_id", text_hash(), "text"))
    hash_fns = (partial(_hash_chunk, seed=seed, size=id_bytes) for seed in count())
    hash_fn = next(
        hash_fn for hash_fn in hash_fns if _is_collision_free(texts, hash_fn)
    )
    schema = "doc_id bigint, text_hash bigint, text_sha256 string, recipe binary"
    manifests = with_row_ids(
        map_text_slices(
            texts, partial(_build_chunk_manifests, identify=hash_fn), schema
        )
    )
    stats = {"keep_id": F.max("doc_id"), "group_size": F.count("*")}
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    groups = with_group_stats(manifests, ["recipe"], stats, ["row_no"])
    return groups.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_hash"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group found by :func:`find_exact_duplicates`, preserving all columns."""
    return keep_representatives(docs, find_exact_duplicates(docs))


def content_defined_chunks(texts: pa.Array) -> list[list[bytes]]:
    """Split each text into chunks. Boundaries depend on content, not position, so edits only affect nearby chunks."""
    data, offsets = to_utf8_bytes(texts)
    content = data.tobytes()
    windows = np.ndarray(max(len(content) - 7, 0), "<u8", content, strides=1)
    cut_points = [
        *(
            np.flatnonzero(windows * _BOUNDARY_HASH_MULTIPLIER < _BOUNDARY_THRESHOLD)
            + 8
        ).tolist(),
        len(content) + MAX_CHUNK_BYTES,
    ]

    def split_text(start: int, end: int) -> list[bytes]:
        bounds = [start]
        while bounds[-1] < end:
            bounds.append(
                min(
                    cut_points[bisect_left(cut_points, bounds[-1] + MIN_CHUNK_BYTES)],
                    bounds[-1] + MAX_CHUNK_BYTES,
                    end,
                )
            )
        return [content[a:b] for a, b in pairwise(bounds)]

    return [split_text(start, end) for start, end in pairwise(offsets.tolist())]


def _hash_chunk(chunk: bytes, seed: int, size: int) -> bytes:
    return xxh3_128_digest(chunk, seed)[:size]


def _is_collision_free(texts: DataFrame, identify: Callable[[bytes], bytes]) -> bool:
    """Return whether all chunks that share an ID are byte-for-byte identical."""

    def chunk_and_hash(batch: pa.RecordBatch) -> list:
        chunks = [
            chunk
            for text in content_defined_chunks(pc.ascii_lower(batch["text"]))
            for chunk in text
        ]
        return [list(map(identify, chunks)), chunks]

    distinct_chunks = map_text_slices(
        texts.select("text"), chunk_and_hash, "chunk_id binary, chunk binary"
    ).distinct()
    return materialize(
        distinct_chunks.groupBy("chunk_id").count().filter("count > 1")
    ).isEmpty()


def _build_chunk_manifests(
    batch: pa.RecordBatch, identify: Callable[[bytes], bytes]
) -> list:
    texts = content_defined_chunks(pc.ascii_lower(batch["text"]))
    digests = [hashlib.sha256(b"".join(chunks)).hexdigest() for chunks in texts]
    return [
        batch["doc_id"],
        batch["text_hash"],
        digests,
        [b"".join(map(identify, chunks)) for chunks in texts],
    ]
