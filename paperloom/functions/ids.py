"""Deterministic content-based ids, so that records keep the same id across reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    substring,
)


def stable_id(*columns: str) -> Column:
    """Hash the columns into a 32-digit hex id. Values are length-prefixed to be unambiguous; null differs from ''."""
    values = [col(column).cast("string") for column in columns]
    encoded = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return substring(sha2(concat(*encoded), 256), 1, 32)


def block_id() -> Column:
    """Derive a block's id from its document id, page number and block number."""
    return stable_id("doc_id", "page_no", "block_no")


def article_id() -> Column:
    """Derive an article's id from its link and body, so a headline change alone doesn't change the id."""
    return stable_id("link", "text")
