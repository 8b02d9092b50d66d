"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, convert_timezone, expr, lit, localtimestamp

MICROS_PER_MINUTE = 60_000_000


def utc_now() -> Column:
    return convert_timezone(None, lit("UTC"), localtimestamp())


def micros_between(start: Column | str, end: Column | str) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def epoch_micros(timestamp: Column | str) -> Column:
    elapsed = (col(timestamp) if isinstance(timestamp, str) else timestamp) - expr(
        "TIMESTAMP_NTZ '1970-01-01'"
    )
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("bigint")
