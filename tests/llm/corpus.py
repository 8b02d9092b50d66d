"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    address count draw fingerprint first host item kept n n_words position rank rate recipe row_no salt score seed shard
    size start text_hash weight words
""".split()


def documents(
    rows: Iterable[tuple[int | None, str | None]], partitions: int = 3
) -> DataFrame:
    return make_df("doc_id bigint, text string", rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long text, unusual whitespace, null IDs, and duplicate IDs and rows."""
    duplicate_text = generate_text(-1, 60)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\x0b\x0c\r "),
        (1004, "  One word  İ ẞ \x00 \x1c😀\r\nÉnd "),
        (1005, duplicate_text),
        (1005, duplicate_text),
        (1006, generate_text(1002, 50)),
        (1006, generate_text(1003, 70)),
        (None, generate_text(1004, 40)),
        (None, None),
        (-(2**63), generate_text(1005, 200_000)),
        (2**63 - 1, "x" * 1_500_000),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of :func:`tests.support.rows`."""
    return sorted(
        rows, key=lambda row: [() if value is None else (value,) for value in row]
    )
