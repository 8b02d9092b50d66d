"""A count-min sketch prefilter that finds every word window that may occur more than once in a corpus.

The sketch width must be on the order of the corpus's window count, so it is sharded by hash and never held on a single
machine. Each corpus partition indexes its windows and sends its contribution to each shard in sparse form, at five to
seven bytes per window. Each shard's task merges these partial sketches and replies to each partition with the indices
of its windows whose estimated count exceeds one. The partition's directory maps those indices back to text positions.

As the corpus grows, there are more shards and fewer windows per message. Messages are therefore encoded and decoded
with vectorized array operations, avoiding per-message Python overhead.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, flatten, octet_length
from xxhash import xxh3_64_digest

from paperloom.llm.batches import map_batches, map_groups, slice_by_bytes
from paperloom.llm.kernels.arrays import (
    SpanHasher,
    list_array,
    lengths_to_offsets,
    row_indices,
    run_offsets,
)
from paperloom.llm.kernels.count_min import CountMinSketch, SparseSketch
from paperloom.llm.kernels.packing import pack_rising, delta_decode
from paperloom.llm.kernels.words import Words, binary_array, to_utf8_bytes

TEXT_BYTES_PER_SHARD = 12 << 20
_PARTITION_BYTES = 4 << 20
_REPLY_SCHEMA = "origin bigint, windows binary, directory binary"
_MESSAGE_SCHEMA = f"shard bigint, once binary, often binary, {_REPLY_SCHEMA}"
_DIRECTORY_ENTRY = np.dtype([("address", "<i8"), ("n_windows", "<i4")])


def find_candidate_windows(
    texts: DataFrame,
    window: int,
    cells_per_window: float = 6,
    shard_bytes: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Return ``suspects`` for each ``address``: ranges of candidate window starts that cover all duplicate windows.

    Texts with the same address share their candidates. Lowering ``cells_per_window`` gives more false positives.
    """
    (n_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    build_sketches = partial(_partition_sketches, window=window, n_shards=n_shards)
    # Sort so that a retried task produces the same partitions. Otherwise shards could receive inconsistent messages.
    sorted_texts = texts.select("address", "text").sortWithinPartitions(
        "address", "text"
    )
    messages = map_batches(sorted_texts, build_sketches, _MESSAGE_SCHEMA)
    replies = map_groups(
        messages,
        ["shard"],
        partial(_merge_and_estimate, cells_per_window=cells_per_window),
        _REPLY_SCHEMA,
    )
    ranges = map_groups(
        replies,
        ["origin"],
        _replies_to_ranges,
        "address bigint, suspects array<struct<start: int, n: int>>",
    )
    return ranges.groupBy("address").agg(
        flatten(collect_set("suspects")).alias("suspects")
    )


def _partition_sketches(
    batch: pa.RecordBatch, window: int, n_shards: int
) -> Iterator[list]:
    for partition in slice_by_bytes(batch["text"], _PARTITION_BYTES):
        yield from _build_sketch_messages(batch[partition], window, n_shards)


def _build_sketch_messages(
    batch: pa.RecordBatch, window: int, n_shards: int
) -> Iterator[list]:
    """Yield a partition's directory, then its per-shard sketches with the indices of its singleton windows.

    Windows duplicated within the partition are already candidates, so their indices are sent with the directory,
    without keys. A shard therefore receives one key per partition for a window, regardless of its frequency.
    """
    chunks = [
        _hash_windows(batch["text"][chunk], window)
        for chunk in slice_by_bytes(batch["text"])
    ]
    hashes, n_windows = map(np.concatenate, zip(*chunks))
    sharded_keys = ((hashes >> 32) % n_shards) << 32 | hashes & 0xFFFFFFFF
    distinct, inverse, counts = np.unique(
        sharded_keys.view(np.int64), return_inverse=True, return_counts=True
    )
    is_singleton = (counts == 1)[inverse]

    directory = np.rec.fromarrays(
        [batch["address"].to_numpy(), n_windows], _DIRECTORY_ENTRY
    ).tobytes()
    origin = int.from_bytes(xxh3_64_digest(directory), signed=True)
    duplicates = np.flatnonzero(~is_singleton)
    packed_duplicates = pack_rising(duplicates, np.array([0, len(duplicates)]))
    yield [
        [origin % n_shards],
        [None],
        [None],
        [origin],
        packed_duplicates,
        [directory],
    ]

    singletons = np.flatnonzero(is_singleton)
    singletons = (
        np.sort(sharded_keys[singletons].view(np.int64) >> 32 << 32 | singletons)
        & 0xFFFFFFFF
    )
    once = sharded_keys[singletons].view(np.int64)
    often = distinct[counts > 1]
    shards = distinct[run_offsets(distinct >> 32)[:-1]] >> 32
    once_offsets, often_offsets = (
        np.searchsorted(part >> 32, np.append(shards, n_shards))
        for part in (once, often)
    )
    keys = binary_array(once.astype(np.uint32), 4 * once_offsets), binary_array(
        often.astype(np.uint32), 4 * often_offsets
    )
    yield [
        shards,
        *keys,
        np.full(len(shards), origin),
        pack_rising(singletons, once_offsets),
        pa.nulls(len(shards)),
    ]


def _hash_windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each window and the number of windows per text."""
    words = Words.of(texts)
    starts, counts = words.windows(window)
    return SpanHasher(words.hashes())(starts, starts + window), counts


def _merge_and_estimate(messages: pa.Table, cells_per_window: float) -> list:
    """Merge a shard's sketches and reply to each partition with candidates. Directories pass through unchanged."""
    requests = messages.filter(messages["directory"].is_null())
    sketch = SparseSketch(
        *(
            to_utf8_bytes(requests[name].combine_chunks())[0].view(np.uint32)
            for name in ("once", "often")
        )
    )
    n_cells = cells_per_window * (len(sketch.once) + len(sketch.often))
    merged = CountMinSketch(min(32, math.ceil(math.log2(n_cells + 2))))
    merged.merge(sketch)

    is_candidate, (windows, offsets) = merged.may_repeat(sketch.once), delta_decode(
        requests["windows"].combine_chunks()
    )
    offsets = lengths_to_offsets(is_candidate)[offsets]
    directories = messages.select(["origin", "windows", "directory"]).filter(
        messages["directory"].is_valid()
    )
    reply_columns = [
        requests["origin"],
        pack_rising(windows[is_candidate], offsets),
        pa.nulls(len(requests)),
    ]
    replies = pa.table(reply_columns, schema=directories.schema).filter(
        np.diff(offsets) > 0
    )
    return pa.concat_tables([directories, replies]).columns


def _replies_to_ranges(replies: pa.Table) -> list:
    """Convert replies to ranges. Partitions with colliding origins share candidates, so no duplicates are missed."""
    windows = np.flatnonzero(
        np.bincount(delta_decode(replies["windows"].combine_chunks())[0])
    )
    directories = replies["directory"].drop_null().unique().to_pylist()
    return pa.concat_tables(
        _resolve_window_ranges(windows, np.frombuffer(buffer, _DIRECTORY_ENTRY))
        for buffer in directories
    ).columns


def _resolve_window_ranges(windows: np.ndarray, directory: np.ndarray) -> pa.Table:
    """Map a partition's sorted window indices to ranges of window starts for each address."""
    offsets = lengths_to_offsets(directory["n_windows"])
    windows = windows[windows < offsets[-1]]
    text_idx = row_indices(directory["n_windows"])[windows]
    runs = run_offsets(text_idx, windows - np.arange(len(windows)))
    text_idx = text_idx[runs[:-1]]
    starts = windows[runs[:-1]] - offsets[text_idx]
    list_offsets = run_offsets(text_idx)
    ranges = pa.StructArray.from_arrays(
        [starts.astype(np.int32), np.diff(runs).astype(np.int32)], ["start", "n"]
    )
    return pa.table(
        {
            "address": directory["address"][text_idx[list_offsets[:-1]]],
            "suspects": list_array(ranges, list_offsets),
        }
    )
