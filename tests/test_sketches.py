"""Check that sketch estimates stay within their error bounds of the exact results."""

import pytest

from paperloom.operators import sketches
from paperloom.plans.layout import score_quantiles
from paperloom.plans.shared_sql import BLOCK_TYPE, MENTION_RECORDS, SCORED_BOXES
from paperloom.plans.topics import approx_entity_reach, heavy_entities
from tests.support import rows, run_sql

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_approx_entity_reach_is_within_five_percent(spark, large_dir):
    exact_sql = f"""
        SELECT category, date_trunc('week', sent_at)::DATE AS week,
            count(*), count(DISTINCT entity), count(DISTINCT doc_id)
        FROM {MENTION_RECORDS} GROUP BY category, ROLLUP(week)
    """
    for approx_row, exact_row in zip(
        rows(approx_entity_reach(spark, large_dir)),
        rows(run_sql(large_dir, exact_sql)),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert all(
            abs(estimate - exact) <= 0.05 * exact
            for estimate, exact in zip(approx_row[3:], exact_row[3:])
        )


def test_heavy_entities_includes_all_heavy_hitters_and_excludes_infrequent_entities(
    spark, large_dir
):
    exact_sql = f"SELECT entity, category, count(*) FROM {MENTION_RECORDS} GROUP BY ALL"
    counts = {row[:2]: row[2] for row in rows(run_sql(large_dir, exact_sql))}
    total = sum(counts.values())
    heavy_hitters = {row[:2]: row[2:] for row in rows(heavy_entities(spark, large_dir))}
    assert (
        heavy_hitters.keys()
        >= {key for key, count in counts.items() if count >= 0.005 * total}
        != set()
    )
    for key, (estimate, n_total) in heavy_hitters.items():
        assert (
            n_total == total
            and counts[key] >= 0.004 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_heavy_entities_handles_cardinality_above_sketch_capacity(spark):
    entity_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 256 = 1 THEN 'just too light' ELSE string(id) END"
    mentions = spark.range(0, 400_000, numPartitions=3).selectExpr(
        f"{entity_expr} AS entity", "'ORG' AS category"
    )
    assert rows(sketches.heavy_entities(mentions)) == [
        ("", "ORG", pytest.approx(2000, abs=400), 400_000)
    ]
    assert rows(sketches.heavy_entities(mentions.filter("entity = 'none'"))) == []


def test_quantiles_are_observed_scores_within_rank_error_bounds(spark, large_dir):
    exact_sql = f"SELECT coalesce({BLOCK_TYPE}, 'Unknown'), list(score) FROM {SCORED_BOXES} GROUP BY ALL"
    scores = dict(rows(run_sql(large_dir, exact_sql)))
    quantiles = rows(score_quantiles(spark, large_dir))
    assert len(quantiles) == 5 * len(scores)
    for block_type, pct, n, estimate in quantiles:
        assert n == len(scores[block_type]) and estimate in scores[block_type]
        assert (
            sum(score < estimate for score in scores[block_type])
            <= (pct + 1) / 100 * n + 1
        )
        assert (
            sum(score <= estimate for score in scores[block_type])
            >= (pct - 1) / 100 * n - 1
        )
