"""Tokenization, search term extraction and social post cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
)

from paperloom.functions.literals import sql_string

TOKEN_CHAR = r"[\p{L}\p{N}]"
GAP_CHAR = r"[^\p{L}\p{N}]"

SEGMENT_DELIMITER = "t_end"
# Patterns removed from a post, in order: URLs, handles, hash signs, retweet markers and colons.
POST_NOISE_PATTERNS = (r"http\S+", r"@\w+", "#", "RT", ":")


def tokens(text: Column | str) -> Column:
    """Tokenize text into maximal runs of Unicode letters and numbers."""
    return regexp_extract_all(text, lit(f"{TOKEN_CHAR}++"), 0)


def tokens_with_separators(text: Column | str) -> Column:
    """Return each token with its leading separator, so that cumulative lengths give character offsets."""
    return regexp_extract_all(text, lit(rf"\G{GAP_CHAR}*+{TOKEN_CHAR}++"), 0)


def terms(text: Column | str) -> Column:
    """Return lowercased tokens. Tokenization runs first because lowercasing can turn a letter into a non-letter."""
    return transform(tokens(text), lambda token: lower(token))


def terms_sql(text: str) -> str:
    """Return the SQL expression equivalent to :func:`terms`."""
    return f"transform(regexp_extract_all({text}, {sql_string(f'{TOKEN_CHAR}++')}, 0), token -> lower(token))"


def normalize_entity(entity: Column | str) -> Column:
    """Collapse a multi-line entity name to one line by replacing each newline with a comma."""
    return replace(entity, lit("\n"), lit(","))


def split_segments(post: Column | str) -> Column:
    """Split a post on the segment delimiter and drop empty segments."""
    return array_remove(split(post, SEGMENT_DELIMITER), "")


def strip_noise(
    segment: Column | str, patterns: tuple[str, ...] = POST_NOISE_PATTERNS
) -> Column:
    """Remove matches of each pattern in order, without trimming whitespace."""
    for pattern in patterns:
        segment = regexp_replace(segment, pattern, "")
    return segment
