import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, length, lit, spark_partition_id, when, xxhash64

from paperloom.llm.mixing import mix_sources, source_rates
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import make_df, rows


def make_corpus_df(sizes: dict[str | None, int]):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_df(
        "doc_id bigint, text string, source string",
        ((i, "x" * 4, name) for i, name in enumerate(sources)),
    )


def poisson_quantile(u: float, rate: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > u)


def test_copy_counts_match_poisson_quantiles_at_small_and_large_rates(
    spark, as_on_a_cluster
):
    rates = {"rare": 0.05, "even": 1.0, None: 7.5, "tiny": 2000.0}
    docs = make_corpus_df({"rare": 300, "even": 300, None: 100, "tiny": 5})
    uniform_samples = rows(
        docs.select("doc_id", "source", xxhash64(lit(3), "doc_id") / 2.0**64 + 0.5)
    )
    expected = [
        (i, copy_no)
        for i, source, u in uniform_samples
        for copy_no in range(poisson_quantile(u, rates[source]))
    ]
    mixed = mix_sources(
        docs, make_df("source string, rate double", rates.items()), seed=3
    )
    assert rows(mixed.select("doc_id", "copy_no")) == expected


def test_source_proportions_match_weights(spark):
    docs = make_corpus_df({"web": 9000, "books": 900, None: 90, "spam": 10})
    rates = source_rates(docs, {"web": 5, "books": 3, None: 2, "absent": 7}, epochs=2)
    sizes = dict(mix_sources(docs, rates).groupBy("source").count().collect())
    assert sizes == pytest.approx({"web": 10_000, "books": 6000, None: 4000}, rel=0.05)


def test_rates_with_temperature_sampling_and_custom_size(spark):
    docs = make_corpus_df({"a": 90, "b": 10})
    assert rows(source_rates(docs)) == [
        ("a", 90, 0.75, pytest.approx(75 / 90)),
        ("b", 10, 0.25, pytest.approx(2.5)),
    ]
    rates_by_length = source_rates(
        docs, {"a": 1, "b": 1}, size=when(col("source") == "a", length("text"))
    )
    assert rows(rates_by_length) == [("a", 360, 1, 1), ("b", 0, 0, 0)]


def test_output_is_globally_shuffled_and_deterministic(spark):
    docs = make_corpus_df({"a": 1000, "b": 1000})
    mixed = mix_sources(docs).collect()
    assert (
        mixed
        == mix_sources(docs.repartition(5)).collect()
        != mix_sources(docs, seed=1).collect()
    )
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert 70 < Counter(row.source for row in mixed[:200])["a"] < 130


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_matches_weight_and_is_spread_across_partitions(
    spark, as_on_a_cluster, doc_id
):
    docs = make_corpus_df({"web": 4000})
    docs = docs.union(
        make_df(
            "doc_id bigint, text string, source string",
            [(doc_id, "same", "copied")] * 2000,
        )
    )
    rates = source_rates(docs, {"web": 1, "copied": 1})
    mixed = mix_sources(docs, rates).withColumn("task", spark_partition_id()).collect()
    counts_by_partition = Counter(row.task for row in mixed if row.source == "copied")
    assert (
        counts_by_partition.total() == pytest.approx(3000, rel=0.05)
        and max(counts_by_partition.values()) < 3000 / 6
    )
    assert [row[:-1] for row in mixed] == mix_sources(
        docs.repartition(5), rates
    ).collect()


def test_preserves_columns_for_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(make_edge_case_rows())).withColumn(
        "source", lit(None).cast("string")
    )
    mixed = mix_sources(
        docs.withColumn("copy_no", lit("old")), source_rates(docs, epochs=12)
    )
    assert mixed.columns == [*docs.columns, "copy_no", "shuffle_key"]
    assert rows(mixed.filter("copy_no = 0").select(docs.columns)) == rows(docs)


def test_empty_input_and_unmatched_or_negative_weights(spark):
    assert mix_sources(make_corpus_df({})).isEmpty()
    assert mix_sources(
        make_corpus_df({"a": 5}), source_rates(make_corpus_df({"a": 5}), {"b": 1})
    ).isEmpty()
    with pytest.raises(ValueError):
        source_rates(make_corpus_df({"a": 5}), {"a": -1})
