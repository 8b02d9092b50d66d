from collections import Counter

import pytest

from paperloom.llm.repeated_rows import compute_with_collapsed_duplicates
from tests.llm.corpus import documents
from tests.support import rows


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_duplicates_are_computed_at_most_twice_and_restored_across_partitions(
    spark, as_on_a_cluster, max_broadcast_rows
):
    counts = Counter(
        {
            (1, "a"): 2000,
            (1, "b"): 1,
            (2, "a"): 2,
            (None, None): 3,
            (None, ""): 65,
            (3, None): 66,
        }
    )
    processed_counts = Counter()

    def record_input(docs):
        processed_counts.update(rows(docs.drop("n_copies")))
        return docs

    result = compute_with_collapsed_duplicates(
        documents(counts.elements()), record_input, max_broadcast_rows
    )
    actual = rows(result.selectExpr("*", "spark_partition_id()"))
    assert processed_counts == {row: min(count, 2) for row, count in counts.items()}
    assert Counter(row[:-1] for row in actual) == counts
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 2
