"""Schemas, serialization and deserialization for the JSON messages that jobs exchange over topics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    sha1,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class MessageType:
    """A topic's message schema: an ordered mapping of required JSON fields to columns, and an optional key column."""

    topic: str
    fields: Mapping[str, str]
    value_type: str = "string"
    key: str | None = None


NEW_DOCUMENT = MessageType("new-document", {"filename": "filename", "docId": "doc_id"})
PROCESSED_DOCUMENT = MessageType("processed-document", {"docId": "doc_id"})
MENTION = MessageType(
    "ner-finished", {"docID": "doc_id", "entity": "entity", "category": "category"}
)
SENTIMENT_REQUEST = MessageType("sentiment-ready", {"id": "id", "content": "content"})
SENTIMENT_RESULT = MessageType(
    "sentiment-finished",
    {"polarity": "polarity", "subjectivity": "subjectivity"},
    value_type="double",
    key="id",
)
MESSAGE_TYPES = (
    NEW_DOCUMENT,
    PROCESSED_DOCUMENT,
    MENTION,
    SENTIMENT_REQUEST,
    SENTIMENT_RESULT,
)

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode(df: DataFrame, msg_type: MessageType, *passthrough_cols: str) -> DataFrame:
    """Serialize rows to ``msg_key`` and ``msg_value``, keeping ``passthrough_cols``. Null fields become JSON nulls."""
    fields = struct(
        *(col(column).alias(field) for field, column in msg_type.fields.items())
    )
    return df.select(
        (col(msg_type.key) if msg_type.key else lit(None))
        .cast("binary")
        .alias("msg_key"),
        to_json(fields, _JSON_WRITE_OPTIONS).cast("binary").alias("msg_value"),
        *passthrough_cols,
    )


def decode(records: DataFrame, *msg_types: MessageType) -> DataFrame:
    """Filter records to the topics of ``msg_types`` and decode them with :func:`decode_log`."""
    return decode_log(
        records.filter(col("topic").isin([msg_type.topic for msg_type in msg_types])),
        msg_types,
    )


def filter_complete_messages(records: DataFrame, msg_type: MessageType) -> DataFrame:
    """Decode a topic's records and keep those that have all required fields."""
    return decode(records, msg_type).filter(col("reason").isNull())


def decode_log(
    records: DataFrame, msg_types: Sequence[MessageType] = MESSAGE_TYPES
) -> DataFrame:
    """Parse each record's value once and add the decoded columns.

    Adds ``key_text``, ``is_object`` and one column per field, which is null for topics without that field.
    Invalid records get a ``reason``: 'empty', 'malformed', or 'missing_field' with the field in ``field_name``.
    """
    exprs_by_column: dict[str, list[Column]] = {}
    missing_fields = []
    for msg_type in msg_types:
        matches_topic = col("topic") == msg_type.topic
        for field, column in msg_type.fields.items():
            value = col("_body")[field].try_cast(msg_type.value_type)
            exprs_by_column.setdefault(column, []).append(when(matches_topic, value))
            missing_fields.append(when(matches_topic & value.isNull(), field))
    reason = (
        when(zeroifnull(length("msg_value")) == 0, "empty")
        .when(~col("is_object"), "malformed")
        .when(col("field_name").isNotNull(), "missing_field")
    )
    # The explode blocks predicate pushdown, which would otherwise reparse the value for each filter.
    parsed = records.select(
        "*", explode(array(_parse_json_envelope(col("msg_value")))).alias("bodies")
    )
    is_single_value = (size("bodies") == 2) & (
        get("bodies", 1)["seal"] == sha1("msg_value")
    )
    return (
        parsed.select(
            *records.columns, when(is_single_value, get("bodies", 0)).alias("_body")
        )
        .select(
            *records.columns,
            make_valid_utf8(col("msg_key").cast("string")).alias("key_text"),
            isnotnull("_body").alias("is_object"),
            *(
                coalesce(*exprs).alias(column)
                for column, exprs in exprs_by_column.items()
            ),
            when(isnotnull("_body"), coalesce(*missing_fields)).alias("field_name"),
        )
        .withColumn("reason", reason)
    )


def _parse_json_envelope(value: Column) -> Column:
    """Parse a value wrapped in a JSON array to detect trailing content, which ``from_json`` otherwise ignores.

    The last element is a checksum sentinel. A value can't contain its own hash, so closing the array early is detected.
    """
    text = try_validate_utf8(value.cast("string"))
    wrapped = concat(lit("["), text, lit(',{"seal":"'), sha1(value), lit('"}]'))
    return from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
