"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its current size. Each document's copy count is drawn from a
Poisson distribution with that mean, using inverse transform sampling on a hash of the document. Sampling needs no
coordination between tasks and is deterministic across runs and executor failures.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from paperloom.operators.groups import broadcast_if_small, with_position
from paperloom.storage import MaterializationScope, materialize

# Maximum number of copies of one document that a task generates at a time.
COPIES_PER_BLOCK = 256


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    Shares are ``weights`` normalized to sum to 1 over the sources present; a source without a weight gets a share of 0.
    Without weights, shares are proportional to ``size ** (1 / temperature)``, which upsamples small sources. The mix is
    ``epochs`` times the corpus size. Sizes are document counts, or sums of ``size`` (such as a token count) with nulls
    treated as 0. A null source is treated like any other, and a source of size 0 has rate 0.
    """
    if (
        not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
        or temperature <= 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    source_size = zeroifnull(F.sum(lit(1) if size is None else size)).cast("double")
    sources = docs.groupBy("source").agg(source_size.alias("size"))
    if weights is None:
        weighted = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        targets = docs.sparkSession.createDataFrame(
            weight_rows, "target string, weight double"
        )
        weighted = sources.join(
            targets, col("source").eqNullSafe(col("target")), "left"
        )
    weighted = materialize(
        weighted.withColumn("weight", zeroifnull(when(col("size") > 0, col("weight"))))
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = zeroifnull(try_divide(share * (epochs * (total_size or 0.0)), "size"))
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and globally shuffle the copies.

    ``rates`` is the output of :func:`source_rates`, computed with its defaults if omitted. Returns the input columns
    plus a zero-based ``copy_no`` and a ``shuffle_key`` sorted ascending within and across partitions, replacing any
    existing columns with those names. Every row is sampled independently, including duplicate and all-null rows.
    Empty input yields empty output.
    """
    rates = source_rates(docs) if rates is None else rates
    cdf_tables = materialize(_poisson_cdf_tables(rates.filter("rate > 0")))
    hashed_docs = _with_sampling_hash(docs.drop("copy_no", "shuffle_key"), seed)
    n_copies = col("fewest") + F.size(
        F.filter("cumulative", lambda p: p <= _hash_to_uniform(col("draw")))
    )
    docs_with_cdf = hashed_docs.join(
        broadcast_if_small(cdf_tables), col("doc.source").eqNullSafe(col("source"))
    )

    blocks = docs_with_cdf.select("doc", "draw", n_copies.alias("n")).filter("n > 0")
    blocks = blocks.withColumn(
        "start", explode(sequence(lit(0), col("n") - 1, lit(COPIES_PER_BLOCK)))
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not rates.filter(col("rate") > COPIES_PER_BLOCK).isEmpty():
        # A few documents dominate the mix, so repartition before exploding their copies to avoid skew.
        blocks = blocks.repartition(n_partitions, "draw", "start")
    copy_no = explode(
        sequence("start", least(col("start") + COPIES_PER_BLOCK, "n") - 1)
    )
    copies = blocks.withColumn("copy_no", copy_no)
    copies = copies.select(
        "doc.*", "copy_no", xxhash64("draw", "copy_no").alias("shuffle_key")
    )

    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = floor(_hash_to_uniform(col("shuffle_key")) * n_partitions).cast(
        "int"
    )
    return copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _with_sampling_hash(docs: DataFrame, seed: int) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add a seeded hash of its ID as ``draw``.

    Rows with duplicate or null IDs are numbered in content order and rehashed with that number. With a shared hash they
    would be kept or dropped together, distorting the source shares, and would all be processed by one task.
    """
    hashed_docs = docs.select(
        struct("*").alias("doc"), xxhash64(lit(seed), "doc_id").alias("draw")
    )
    duplicate_hashes = materialize(
        hashed_docs.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if duplicate_hashes.isEmpty():
        return hashed_docs
    duplicate_hashes = broadcast_if_small(duplicate_hashes)
    sort_keys = {
        "content": xxhash64("doc.source", "doc.text"),
        "row_no": monotonically_increasing_id(),
    }
    with MaterializationScope(docs.sparkSession) as scope:
        duplicates = scope.materialize(
            hashed_docs.join(duplicate_hashes, "draw", "left_semi").withColumns(
                sort_keys
            )
        )
        numbered = with_position(duplicates, ["draw"], list(sort_keys), "occurrence")
    rehashed_docs = numbered.select("doc", xxhash64("draw", "occurrence").alias("draw"))
    return hashed_docs.join(duplicate_hashes, "draw", "left_anti").unionByName(
        rehashed_docs
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a signed 64-bit hash to [0, 1), preserving order."""
    return shiftright(hash_col, 12) / 2.0**52 + 0.5


def _poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as a ``cumulative`` array, starting at the count ``fewest``.

    The truncated tails have a total probability below the resolution of the uniform sample. Probabilities are computed
    in log space because ``exp(-rate)`` underflows to 0 for rates above about 745.
    """
    rate, k = col("rate"), col("k")
    half_width = 9 * sqrt(rate) + 20
    counts = rates.withColumn("fewest", greatest(floor(rate - half_width), lit(0)))
    counts = counts.withColumn(
        "k", explode(sequence("fewest", ceil(rate + half_width)))
    )
    window = Window.partitionBy("source")
    log_ratio = F.sum(when(k > col("fewest"), ln(rate / k)).otherwise(0.0)).over(
        window.orderBy("k")
    )
    unnormalized = counts.withColumn("odds", exp(log_ratio)).withColumn(
        "below", F.sum("odds").over(window.orderBy("k"))
    )
    cdf = unnormalized.withColumn("p", col("below") / F.max("below").over(window))
    return cdf.groupBy("source", "fewest").agg(
        sort_array(collect_list("p")).alias("cumulative")
    )
