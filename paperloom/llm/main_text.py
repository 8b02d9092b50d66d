"""Extract the main text of web pages by removing boilerplate repeated across a host.

Each page is converted to a token stream: for each block, a hash of its DOM path followed by its words. A host's streams
are concatenated, and a suffix array finds long substrings shared by distinct pages. Blocks covered by these substrings
form the host's template and are removed; unique text is kept. Boilerplate that does not repeat, such as reader comments
or the menu of a single-page host, is detected from its markup.

Large hosts are split into shards, each with its own suffix array. A repeated substring may occur on only one page per
shard, so shards first compare short fingerprints (two or three bytes each) of all their substrings. Equal substrings
have equal fingerprints, so a substring with an unmatched fingerprint cannot occur in another shard. Matched substrings,
and those common within their shard, are counted across the host by full hash. Results are sent only to the shards that
contain a substring, identified by its shard-local ID. Blocks are shuffled once, and every step reuses that shuffle.
"""

import math
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    xxhash64,
)

from paperloom.llm.batches import (
    map_cogroups,
    map_groups,
    map_text_slices,
    slice_by_bytes,
)
from paperloom.llm.kernels import arrays
from paperloom.llm.kernels.packing import pack_rising, delta_decode
from paperloom.llm.kernels.suffix_array import shared_substrings
from paperloom.llm.kernels.words import Words
from paperloom.llm.page_blocks import HEADLINE_PROXIMITY, BlockRole, page_blocks
from paperloom.llm.repeated_rows import compute_with_collapsed_duplicates
from paperloom.operators.groups import broadcast_if_small
from paperloom.sources.inputs import repartition_small_scan
from paperloom.storage import materialize

HTML_BYTES_PER_SHARD = 6 << 20
PAGES_PER_SHARD = 500
_DUPLICATE_FRACTION = 0.8
_SHARD_KEYS = ["host", "shard"]
# Trades fingerprint size against collision rate. Does not affect results.
_FINGERPRINTS_PER_BYTE = 2
_SHARDS_PER_BUCKET = 4
_FINGERPRINTS_SCHEMA = (
    "host string, shard bigint, bucket bigint, first_number bigint, fingerprints binary"
)
_MATCHES_SCHEMA = "host string, shard bigint, numbers binary"
_COUNTS_SCHEMA = "host string, shard bigint, bucket bigint, numbers binary, substrings array<bigint>, counts binary"
_TEMPLATE_SCHEMA = "host string, shard bigint, numbers binary, counts binary"
_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)"
_PARSED_SCHEMA = (
    "page_id bigint, url string, n_copies bigint, page_hash bigint, host string, n_shards bigint, n_pages bigint, "
    "shard bigint, packed_texts binary, packed_markup binary"
)


@dataclass(frozen=True)
class RepetitionConfig:
    """A ``length``-token substring is common if it occurs on at least ``common_pages`` pages, regardless of host size.

    It is site-wide if it also occurs on at least ``site_wide_share`` of the host's pages and on at least
    ``site_wide_pages`` pages. A block is covered if at least ``coverage`` of its tokens fall within such substrings.
    """

    length: int = 6
    common_pages: int = 2
    site_wide_share: float = 0.75
    site_wide_pages: int = 5
    coverage: float = 0.7


def extract_main_text(
    pages: DataFrame,
    repetition: RepetitionConfig = RepetitionConfig(),
    shard_bytes: int = HTML_BYTES_PER_SHARD,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``n_blocks`` and ``n_repeated_blocks``.

    Blocks are joined by single spaces. Common substrings only remove blocks outside the article body; inside it they
    are treated as quotations. Duplicates of an article keep their text. A null ``html`` yields empty text. Pages with
    no host in their ``url`` are filtered by markup alone. Duplicate rows count as one page and get identical results.
    Null IDs are allowed, other columns are ignored, and empty input yields empty output.

    All counts are aggregated over the whole host, so the result does not depend on ``shard_bytes``.
    """
    extract = partial(
        _extract_main_texts, repetition=repetition, shard_bytes=shard_bytes
    )
    return compute_with_collapsed_duplicates(
        pages.select("page_id", "url", "html"), extract
    )


def _extract_main_texts(
    pages: DataFrame, repetition: RepetitionConfig, shard_bytes: int
) -> DataFrame:
    shards = _parse_and_shard_pages(pages, shard_bytes)
    fingerprint_shard = partial(
        _fingerprint_substrings,
        length=repetition.length,
        per_shard=_FINGERPRINTS_PER_BYTE * shard_bytes,
    )
    fingerprints = map_groups(
        shards, _SHARD_KEYS, fingerprint_shard, _FINGERPRINTS_SCHEMA
    )
    matches = map_groups(
        fingerprints, ["host", "bucket"], _matching_fingerprints, _MATCHES_SCHEMA
    )
    counts = map_cogroups(
        shards,
        matches,
        _SHARD_KEYS,
        partial(_count_substrings, repetition=repetition),
        _COUNTS_SCHEMA,
    )
    template = map_groups(
        counts,
        ["host", "bucket"],
        partial(_common_substrings, repetition=repetition),
        _TEMPLATE_SCHEMA,
    )
    # Both downstream consumers of the template reuse this shuffle.
    template = template.repartition(*_SHARD_KEYS)
    count_pages = partial(_count_template_only_pages, repetition=repetition)
    shard_stats = map_cogroups(
        shards,
        template,
        _SHARD_KEYS,
        count_pages,
        "host string, n_shards bigint, n_bare bigint, n bigint",
    )
    hosts = shard_stats.groupBy("host", "n_shards").agg(
        expr("2 * sum(n_bare) > sum(n) AS is_mostly_bare")
    )
    template = template.join(_explode_shards(hosts), _SHARD_KEYS, "left")
    output_schema = "page_id bigint, url string, text string, n_blocks bigint, n_repeated_blocks bigint, n_copies bigint"
    return map_cogroups(
        shards,
        template,
        _SHARD_KEYS,
        partial(_remove_boilerplate, repetition=repetition),
        output_schema,
    )


def _parse_and_shard_pages(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Parse pages into blocks and partition them by shard. ``n_pages`` is null for single-shard hosts."""

    def parse_batch(batch: pa.RecordBatch) -> list:
        parsed = list(map(page_blocks, batch["text"].to_pylist()))
        # Deflated prose is about two thirds the size of the fast shuffle codec's output. Blocks never contain newlines.
        texts = [
            _deflate("".join(f"{block.text}\n" for block in blocks).encode())
            for blocks in parsed
        ]
        markup = [
            _deflate(np.array([block[1:] for block in blocks], np.int32).tobytes())
            for blocks in parsed
        ]
        return [*batch.columns[:-1], texts, markup]

    page_hash = xxhash64("page_id", "url", "html")
    host = coalesce(
        nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")),
        page_hash.cast("string"),
    )
    with_host = pages.select(
        "page_id",
        "url",
        "n_copies",
        page_hash.alias("page_hash"),
        host.alias("host"),
        "html",
    )
    weight = greatest(octet_length("html"), lit(shard_bytes / PAGES_PER_SHARD))
    distinct_pages = with_host.select(
        "host", "page_hash", weight.alias("weight")
    ).distinct()
    n_shards = ceil(F.sum("weight") / shard_bytes)
    host_sizes = distinct_pages.groupBy("host").agg(
        n_shards.alias("n_shards"), count("*").alias("n_pages")
    )
    large_hosts = broadcast_if_small(materialize(host_sizes.filter("n_shards > 1")))
    sharded = (
        repartition_small_scan(with_host)
        .join(large_hosts, "host", "left")
        .fillna({"n_shards": 1})
    )
    shard = pmod("page_hash", "n_shards").alias("shard")
    text = make_valid_utf8("html").alias("text")
    sharded = sharded.select(
        "page_id",
        "url",
        "n_copies",
        "page_hash",
        "host",
        "n_shards",
        "n_pages",
        shard,
        text,
    )
    return map_text_slices(sharded, parse_batch, _PARSED_SCHEMA).repartition(
        *_SHARD_KEYS
    )


def _deflate(data: bytes) -> bytes:
    return zlib.compress(data, wbits=-zlib.MAX_WBITS)


def _inflate_column(column: pa.ChunkedArray) -> list[bytes]:
    return [zlib.decompress(data, -zlib.MAX_WBITS) for data in column.to_pylist()]


def _explode_shards(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", explode(sequence(lit(0), col("n_shards") - 1)))


class _TokenStreams:
    """Concatenated token streams for a set of pages, with block and page offsets."""

    def __init__(self, pages: pa.Table, length: int):
        texts = [page.splitlines() for page in _inflate_column(pages["packed_texts"])]
        self.blocks_per_page = np.array(list(map(len, texts)))
        self.texts = pa.array([text for page in texts for text in page], pa.string())
        markup = np.frombuffer(
            b"".join(_inflate_column(pages["packed_markup"])), np.int32
        )
        self.slots, self.containers, self.roles, self.kinships = markup.reshape(-1, 4).T
        word_chunks = [
            Words.of(self.texts[chunk])
            for chunk in [slice(0), *slice_by_bytes(self.texts)]
        ]
        self.sizes = np.concatenate([words.per_text for words in word_chunks]) + 1
        hashes = np.concatenate([words.hashes() for words in word_chunks])
        self.tokens = np.insert(
            hashes, arrays.lengths_to_offsets(self.sizes - 1)[:-1], self.slots
        )
        self.block_offsets = arrays.lengths_to_offsets(self.sizes)
        self.first_blocks = arrays.lengths_to_offsets(self.blocks_per_page)
        self.page_offsets = self.block_offsets[self.first_blocks]
        self.length = length
        self.host_pages = pages["n_pages"][0].as_py() or len(pages)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every substring that does not cross a page boundary."""
        starts = arrays.concat_ranges(
            self.page_offsets[:-1],
            np.maximum(np.diff(self.page_offsets) - self.length + 1, 0),
        )
        return starts, self.substrings(starts)

    def substrings(self, starts: np.ndarray) -> np.ndarray:
        """Hash the substrings at ``starts``. A substring's ID is the rank of its hash among the distinct hashes."""
        return arrays.SpanHasher(self.tokens)(starts, starts + self.length)

    def blocks_covered(self, starts: np.ndarray, coverage: float) -> np.ndarray:
        is_covered = arrays.coverage_mask(starts, self.length, len(self.tokens))
        return arrays.row_sums(is_covered, self.block_offsets) >= coverage * self.sizes

    def block_counts(
        self, starts: np.ndarray, counts: np.ndarray, coverage: float
    ) -> np.ndarray:
        """Return, per block, the largest n such that substrings with a count of at least n cover it, or 0 if none."""
        max_counts = np.zeros(len(self.tokens), np.int64)
        for offset in range(self.length):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], counts
            )
        return _row_upper_quantiles(coverage, max_counts, self.sizes)

    def on_page(self, mask: np.ndarray) -> np.ndarray:
        """Return, per block, the total token count of the blocks on its page selected by ``mask``."""
        return arrays.row_sums(self.sizes * mask, self.first_blocks).repeat(
            self.blocks_per_page
        )

    def heaviest(
        self, groups: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each page's maximum total group weight and a mask of the blocks in groups with that weight."""
        page_indices = arrays.row_indices(self.blocks_per_page)
        max_weights = np.zeros(len(self.blocks_per_page))
        group_ids = np.unique(page_indices << 32 | groups, return_inverse=True)[1]
        totals = np.bincount(group_ids, weights)[group_ids]
        np.maximum.at(max_weights, page_indices, totals)
        return max_weights, totals == max_weights[page_indices]


def _row_upper_quantiles(
    fraction: float, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return, per row, the largest threshold met by at least ``fraction`` of its values, or 0 for an empty row."""
    sorted_values = np.append(
        np.sort(arrays.row_indices(lengths) << 32 | values) & 0xFFFFFFFF, 0
    )
    return sorted_values[
        np.cumsum(lengths) - np.ceil(fraction * lengths).astype(np.int64).clip(1)
    ] * (lengths > 0)


def _deduplicate_pages(pages: pa.Table) -> pa.Table:
    return pages.take(np.unique(pages["page_hash"].to_numpy(), return_index=True)[1])


def _n_buckets(n_shards: int) -> int:
    return math.ceil(n_shards / _SHARDS_PER_BUCKET)


def _delta_decode_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return delta_decode(column.combine_chunks())


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode the cumulative sums of each row of counts, so that a small count takes one byte."""
    totals = arrays.lengths_to_offsets(counts)
    return pack_rising(
        totals[1:] - totals[offsets[:-1]].repeat(np.diff(offsets)), offsets
    )


def _decode_counts(column: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`_encode_counts`. Rows must be non-empty."""
    totals, offsets = _delta_decode_column(column)
    counts = np.diff(totals, prepend=0)
    counts[offsets[:-1]] = totals[offsets[:-1]]
    return counts


def _group_by_bucket(pages: pa.Table, buckets: np.ndarray) -> tuple[list, np.ndarray]:
    """Return host, shard and bucket key columns with one row per run in ``buckets``, and the run offsets."""
    offsets = arrays.run_offsets(buckets)
    return [
        *(pa.repeat(pages[name][0], len(offsets) - 1) for name in _SHARD_KEYS),
        buckets[offsets[:-1]],
    ], offsets


def _group_by_shard(
    bucket: pa.Table, offsets: np.ndarray, mask: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return the shard keys of rows with values selected by ``mask``, and their offsets into the filtered values."""
    sizes = arrays.row_sums(mask, offsets)
    return bucket.select(_SHARD_KEYS).filter(
        sizes > 0
    ).columns, arrays.lengths_to_offsets(sizes[sizes > 0])


def _fingerprint_substrings(pages: pa.Table, length: int, per_shard: float) -> list:
    """Fingerprint a shard's substrings, returning one row per bucket.

    Hashes are scaled down to a range of ``per_shard`` values per shard, keeping collisions rare for any host size.
    """
    n_shards = pages["n_shards"][0].as_py()
    hashes = (
        np.sort(_TokenStreams(_deduplicate_pages(pages), length).windows()[1])
        if n_shards > 1
        else np.empty(0, np.uint64)
    )
    substrings = hashes[arrays.run_offsets(hashes)[:-1]]
    per_bucket = max(2, math.ceil(per_shard * n_shards / _n_buckets(n_shards)))
    scaled = substrings // np.uint64(2**64 // (per_bucket * _n_buckets(n_shards)) + 1)
    buckets, fingerprints = np.divmod(scaled.astype(np.int64), per_bucket)
    keys, offsets = _group_by_bucket(pages, buckets)
    return [*keys, offsets[:-1], pack_rising(fingerprints, offsets)]


def _matching_fingerprints(bucket: pa.Table) -> list:
    """Return the IDs of substrings whose fingerprint occurs more than once, in one row per shard with matches."""
    fingerprints, offsets = _delta_decode_column(bucket["fingerprints"])
    order = np.argsort(fingerprints, kind="stable")
    pairs = np.flatnonzero(np.diff(fingerprints[order]) == 0)
    has_match = np.zeros(len(order), bool)
    has_match[order[pairs]] = has_match[order[pairs + 1]] = True
    substring_ids = arrays.concat_ranges(
        bucket["first_number"].to_numpy(), np.diff(offsets)
    )
    keys, offsets = _group_by_shard(bucket, offsets, has_match)
    return [*keys, pack_rising(substring_ids[has_match], offsets)]


def _count_substrings(
    pages: pa.Table, matches: pa.Table, repetition: RepetitionConfig
) -> list:
    """Count the pages in a shard that contain each candidate common substring, returning one row per bucket."""
    streams = _TokenStreams(_deduplicate_pages(pages), repetition.length)
    starts, counts = shared_substrings(
        streams.tokens, streams.page_offsets, repetition.length, 1
    )
    substrings, substring_ids = np.unique(
        streams.substrings(starts), return_inverse=True
    )
    counts = np.bincount(substring_ids, counts).astype(np.int64)
    is_candidate = counts >= repetition.common_pages
    is_candidate[_delta_decode_column(matches["numbers"])[0]] = True
    substring_ids = np.flatnonzero(is_candidate)
    substrings = substrings[substring_ids]
    n_buckets = _n_buckets(pages["n_shards"][0].as_py())
    keys, offsets = _group_by_bucket(
        pages, ((substrings >> 32) * n_buckets >> 32).astype(np.int64)
    )
    hashes = arrays.list_array(substrings.view(np.int64), offsets)
    return [
        *keys,
        pack_rising(substring_ids, offsets),
        hashes,
        _encode_counts(counts[substring_ids], offsets),
    ]


def _common_substrings(bucket: pa.Table, repetition: RepetitionConfig) -> list:
    """Return a bucket's substrings that are common across the host, in one row per shard that contains any."""
    ranks = np.unique(
        arrays.flatten_lists(bucket["substrings"])[0].to_numpy(), return_inverse=True
    )[1]
    totals = np.bincount(ranks, _decode_counts(bucket["counts"])).astype(np.int64)[
        ranks
    ]
    (substring_ids, offsets), is_common = (
        _delta_decode_column(bucket["numbers"]),
        totals >= repetition.common_pages,
    )
    keys, offsets = _group_by_shard(bucket, offsets, is_common)
    return [
        *keys,
        pack_rising(substring_ids[is_common], offsets),
        _encode_counts(totals[is_common], offsets),
    ]


def _covered_blocks(
    streams: _TokenStreams, template: pa.Table, repetition: RepetitionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of pages each block occurs on (0 if it is not common) and a mask of site-wide blocks."""
    starts, hashes = streams.windows()
    counts_by_id = np.zeros(len(starts), np.int64)
    counts_by_id[_delta_decode_column(template["numbers"])[0]] = _decode_counts(
        template["counts"]
    )
    counts = counts_by_id[np.unique(hashes, return_inverse=True)[1]]
    starts = starts[counts > 0]
    counts = counts[counts > 0]
    coverage = repetition.coverage
    is_site_wide = (counts / streams.host_pages >= repetition.site_wide_share) & (
        counts >= repetition.site_wide_pages
    )
    return streams.block_counts(starts, counts, coverage), streams.blocks_covered(
        starts[is_site_wide], coverage
    )


def _count_template_only_pages(
    pages: pa.Table, template: pa.Table, repetition: RepetitionConfig
) -> list:
    """Count a shard's template-only pages and its total number of distinct pages."""
    pages = _deduplicate_pages(pages)
    streams = _TokenStreams(pages, repetition.length)
    counts, is_site_wide = _covered_blocks(streams, template, repetition)
    is_template_only = _covers_body(
        streams, _body_blocks(streams, counts > 0, is_site_wide), is_site_wide
    )
    n_template_only = np.count_nonzero(
        arrays.row_sums(is_template_only, streams.first_blocks)
    )
    return [pages["host"][:1], pages["n_shards"][:1], [n_template_only], [len(pages)]]


def _remove_boilerplate(
    pages: pa.Table, template: pa.Table, repetition: RepetitionConfig
) -> list:
    streams = _TokenStreams(_deduplicate_pages(pages), repetition.length)
    # A shard with no common substrings gets no rows and thus no flag. This is safe: it has no template-only pages.
    is_mostly_template = any(template["is_mostly_bare"].to_pylist())
    is_repeated = _boilerplate_blocks(
        streams, *_covered_blocks(streams, template, repetition), is_mostly_template
    )
    keep_mask = _restrict_to_headline_container(
        streams, ~is_repeated & (streams.roles != BlockRole.FURNITURE)
    )
    main_texts = arrays.list_array(
        streams.texts.filter(keep_mask),
        arrays.lengths_to_offsets(keep_mask)[streams.first_blocks],
    )
    counts = streams.blocks_per_page, arrays.row_sums(is_repeated, streams.first_blocks)
    page_indices = np.unique(pages["page_hash"].to_numpy(), return_inverse=True)[1]
    results = (
        column.take(page_indices)
        for column in (pc.binary_join(main_texts, " "), *counts)
    )
    return [pages["page_id"], pages["url"], *results, pages["n_copies"]]


def _body_blocks(
    streams: _TokenStreams, is_common: np.ndarray, is_site_wide: np.ndarray
) -> np.ndarray:
    """Return a mask of body blocks: declared article blocks and those at the DOM path with most non-site-wide text."""
    is_article = streams.roles == BlockRole.ARTICLE
    is_candidate = streams.roles != BlockRole.FURNITURE
    weights = (
        streams.sizes
        * is_candidate
        * np.where(is_site_wide, 1e-6, np.where(is_common, 0.25, 1))
    )
    return is_article | is_candidate & streams.heaviest(streams.slots, weights)[1]


def _covers_body(
    streams: _TokenStreams, is_body: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return, per block, whether the blocks selected by ``mask`` make up nearly all of its page's body."""
    return streams.on_page(is_body & mask) > _DUPLICATE_FRACTION * streams.on_page(
        is_body
    )


def _cooccurs_with_body(
    streams: _TokenStreams, is_body: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return whether each block occurs mostly with duplicates of its page's body, as titles do but ads do not."""
    sizes = streams.sizes * is_body
    n_copies = _row_upper_quantiles(
        0.5, counts.repeat(sizes), arrays.row_sums(sizes, streams.first_blocks)
    )
    return counts < 2 * n_copies.repeat(streams.blocks_per_page)


def _boilerplate_blocks(
    streams: _TokenStreams,
    counts: np.ndarray,
    is_site_wide: np.ndarray,
    is_mostly_template: bool,
) -> np.ndarray:
    """Return a mask of covered blocks that are boilerplate rather than quotations or parts of a duplicated article."""
    is_common = counts > 0
    is_candidate = streams.roles != BlockRole.FURNITURE
    is_body = _body_blocks(streams, is_common, is_site_wide)
    is_duplicate = _covers_body(streams, is_body, is_common) & _cooccurs_with_body(
        streams, is_body, counts
    )
    is_template_only = _covers_body(streams, is_body, is_site_wide)
    # Template-only pages yield no text, unless they are the host's majority: then they are duplicates of one article.
    return is_site_wide & ~(
        is_template_only & is_mostly_template & is_candidate
    ) | is_common & ~is_body & ~(is_duplicate & is_candidate)


def _restrict_to_headline_container(
    streams: _TokenStreams, keep_mask: np.ndarray
) -> np.ndarray:
    """If no article is declared, restrict ``keep_mask`` to the headline's nearest ancestor with enough retained text.

    The threshold is half the text of the largest container. Each reader comment has its own container, so the number
    of comments does not affect it.
    """
    is_text = keep_mask & (streams.kinships != HEADLINE_PROXIMITY)
    order = np.lexsort([-streams.kinships, arrays.row_indices(streams.blocks_per_page)])
    token_offsets = arrays.lengths_to_offsets((streams.sizes * is_text)[order])
    page_starts = streams.first_blocks[:-1]
    min_tokens = streams.heaviest(streams.containers, streams.sizes * is_text)[0] / 2
    cutoffs = np.maximum(
        np.searchsorted(token_offsets, token_offsets[page_starts] + min_tokens) - 1,
        page_starts,
    )
    min_proximity = streams.kinships[order][cutoffs.repeat(streams.blocks_per_page)]
    has_headline = streams.on_page(keep_mask & ~is_text) > 0
    return keep_mask & (
        (streams.roles >= BlockRole.INSET)
        | ~has_headline
        | (streams.kinships >= min_proximity)
    )
