"""Row keys for joining decisions computed on narrow tables back to the full corpus.

A row is keyed by its ``doc_id`` and a hash of its text. The hash is redundant when ids are unique, but distinguishes
different texts when ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, monotonically_increasing_id, xxhash64

from paperloom.operators.groups import broadcast_if_small
from paperloom.storage import materialize

ROW_KEY = ["doc_id", "text_hash"]


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``row_no`` that is unique even across duplicate rows, and materialize the result."""
    return materialize(df.withColumn("row_no", monotonically_increasing_id()))


def exclude_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``keys``, preserving all columns."""
    return _join_on_row_key(
        docs, materialize(keys.select(*ROW_KEY).distinct()), "left_anti"
    )


def keep_representatives(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one copy of each document marked as ``kept``. ``decisions`` must have one row per row of ``docs``."""
    kept_counts = decisions.groupBy(*ROW_KEY).agg(count_if("kept").alias("n_kept"))
    excluded_keys = materialize(kept_counts.filter("n_kept != 1"))
    unique_docs = _join_on_row_key(docs, excluded_keys, "left_anti")
    duplicate_keys = excluded_keys.filter("n_kept > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        _join_on_row_key(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys)
    return docs.join(
        keys,
        docs.doc_id.eqNullSafe(keys.doc_id) & (xxhash64(docs.text) == keys.text_hash),
        how,
    )
