"""Inline small word lists into SQL expressions, so that matching needs no join or Python UDF."""

import json
import zlib
from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix


def sql_string(value: str) -> str:
    """Quote a value as a Spark SQL string literal. '$' is also escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_lookup(entries: Mapping[str, object], value_type: str, key_expr: str) -> str:
    """Build a SQL expression that looks up ``key_expr`` in ``entries``, returning null if absent.

    Spark map lookups are linear scans, so the entries are hash-bucketed by CRC32 into many small maps.
    """
    buckets: list[dict] = [{} for _ in range(len(entries) // 2 + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    json_literal = sql_string(
        json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
    )
    bucket_expr = f"int(crc32(binary({key_expr})) % {len(buckets)})"
    return f"from_json({json_literal}, 'array<map<string, {value_type}>>')[{bucket_expr}][{key_expr}]"


def longest_match_regex(words: Sequence[str]) -> str:
    """Build a regex that finds the longest match among ``words``.

    The words must be sorted, distinct and free of metacharacters. Common prefixes are factored out as in a trie, so
    matching cost depends on word length and is nearly independent of the number of words.
    """
    branches = []
    for _, group in groupby((word for word in words if word), key=lambda word: word[0]):
        group_words = list(group)
        prefix = commonprefix(group_words)
        branches.append(
            prefix + longest_match_regex([word[len(prefix) :] for word in group_words])
            if len(group_words) > 1
            else prefix
        )
    return f"(?:{'|'.join(branches) or '(?!)'}){'?' if '' in words else ''}"
