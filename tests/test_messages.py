import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from paperloom.operators.messages import (
    MENTION,
    MESSAGE_TYPES,
    filter_complete_messages,
    decode,
    encode,
)
from paperloom.sources.endpoints import Endpoint
from paperloom.sources.inputs import read_table
from paperloom.sources.topics import from_kafka_columns
from paperloom.streaming.relay import relay_topic
from tests.support import make_df, get_physical_plan, rows

EDGE_CASE_STRINGS = [
    "a{b",
    "[12]",
    'say "hi"',
    "back\\slash",
    "line\nbreak\x00\x1f",
    "😀 é",
    "",
]
# Synthetic payloads, most of them deliberately invalid.
EXPECTED_REJECTIONS = {
    None: ("empty", None),
    b"": ("empty", None),
    b"oops": ("malformed", None),
    b"null": ("malformed", None),
    b'[{"docID": "d"}]': ("malformed", None),
    b'{"docID": "d", "entity": "e", "category": "c': ("malformed", None),
    b'{"docID": "d", "entity": "e", "category": "c"} and more': ("malformed", None),
    b'{"docID": "d"}, {"docID": "e"}': ("malformed", None),
    b'{"docID": "d", "entity": "e", "category": "c"}],"x":[1': ("malformed", None),
    b'{"docID": "d", "entity": "e", "category": "c"},{"seal":""}]': ("malformed", None),
    b'{"docID": "\xff"}': ("malformed", None),
    b'{"docId": "d", "entity": "e", "category": "c"}': ("missing_field", "docID"),
    b'{"docID": "d", "entity": null}': ("missing_field", "entity"),
    b' {"category": "", "entity": "", "docID": "", "more": {"docID": [1]}}\n': (
        None,
        None,
    ),
}


@pytest.mark.parametrize("kind", MESSAGE_TYPES, ids=lambda kind: kind.topic)
def test_messages_round_trip_through_json(spark, kind):
    columns = list(kind.fields.values())
    values = (
        EDGE_CASE_STRINGS if kind.value_type == "string" else [0.0, -1.0, 1e-7, 1 / 3]
    )
    sent = make_df(f"value {kind.value_type}", zip([None, *values])).select(
        *map(col("value").alias, columns)
    )
    records = encode(
        sent if not kind.key else sent.withColumn(kind.key, lit("k")), kind
    )
    assert {tuple(json.loads(value)) for _, value in rows(records)} == {
        tuple(kind.fields)
    }
    received = decode(records.withColumn("topic", lit(kind.topic)), kind)
    assert rows(received.select(columns)) == rows(sent)
    assert rows(received.select("key_text").distinct()) == [
        ("k" if kind.key else None,)
    ]


def test_decode_reports_rejection_reason_for_invalid_records(spark):
    records = [
        (n, MENTION.topic, None, value) for n, value in enumerate(EXPECTED_REJECTIONS)
    ]
    decoded = decode(
        make_df("n int, topic string, msg_key binary, msg_value binary", records),
        MENTION,
    )
    assert [
        row[1:] for row in rows(decoded.select("n", "reason", "field_name"))
    ] == list(EXPECTED_REJECTIONS.values())
    assert decoded.filter("NOT is_object AND doc_id IS NOT NULL").isEmpty()


def test_topic_filter_is_pushed_down_and_json_is_parsed_once(spark, sample_dir):
    plan = get_physical_plan(
        filter_complete_messages(
            read_table(spark, sample_dir, "topic_records"), MENTION
        )
    )
    assert "EqualTo(topic,ner-finished)" in plan
    assert plan.count("from_json(") == 1


def test_kafka_columns_round_trip_unchanged(spark, warehouse, tmp_path):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    topic = warehouse.topic(MENTION)
    topic.append(
        from_kafka_columns(
            make_df(
                schema, [(b"k", b"{}", "t", 2, 7, datetime(2024, 3, 4, 5, tzinfo=UTC))]
            )
        )
    )
    assert rows(topic.read().drop("record_id")) == [
        ("t", 2, 7, datetime(2024, 3, 4, 5), b"k", b"{}")
    ]
    for _ in range(2):
        relay_topic(
            topic.stream(),
            Endpoint("parquet", f"{tmp_path}/out"),
            f"{tmp_path}/checkpoint",
            time_limit=0,
        )
    assert rows(
        spark.read.parquet(f"{tmp_path}/out").select("topic", "key", "value")
    ) == [("t", b"k", b"{}")]
