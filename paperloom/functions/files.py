"""File type detection by extension or magic bytes, and filename sanitization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    pandas_udf,
    regexp_replace,
    rlike,
    startswith,
    when,
)

# Accepted file extensions for each processing route. Note that "jpg" is not accepted.
ROUTES = {"pdf": ("pdf",), "image": ("png", "jpeg")}
# Leading magic bytes of each file format.
SIGNATURES = {"pdf": b"%PDF-", "png": b"\x89PNG\r\n\x1a\n", "jpeg": b"\xff\xd8\xff"}


def get_file_route(filename: Column | str, require_dot: bool = True) -> Column:
    """Return 'pdf' or 'image' based on the file extension (case-insensitive), or null if it is unsupported."""
    dot = r"\." if require_dot else ""
    patterns = {
        route: rf"(?i){dot}({'|'.join(extensions)})\z"
        for route, extensions in ROUTES.items()
    }
    return coalesce(
        *(
            when(rlike(filename, lit(pattern)), route)
            for route, pattern in patterns.items()
        )
    )


def sniff_format(content: Column | str) -> Column:
    """Return 'pdf', 'png', 'jpeg' or 'other' based on the magic bytes."""
    matches = [
        when(startswith(content, lit(signature)), name)
        for name, signature in SIGNATURES.items()
    ]
    return coalesce(*matches, lit("other"))


def sanitize_filename(filename: Column | str) -> Column:
    """Return a filesystem-safe ASCII filename with no path separators, whitespace or leading dots."""

    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKD")

    ascii_name = regexp_replace(decompose(filename), r"\P{ASCII}", "")
    underscored_name = regexp_replace(ascii_name, r"[/\s\x1c-\x1f]+", "_")
    return btrim(regexp_replace(underscored_name, r"[^A-Za-z0-9_.-]", ""), lit("._"))
