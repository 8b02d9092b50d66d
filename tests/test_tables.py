import pytest

from paperloom.operators.messages import PROCESSED_DOCUMENT, decode
from tests.support import Crash, fail_commits_to, make_df, rows

TABLE_SCHEMA = "doc_id string, n int"


def test_new_table_is_empty_with_declared_schema(warehouse):
    table = warehouse.table("things", TABLE_SCHEMA).create()
    assert table.read().dtypes == [("doc_id", "string"), ("n", "int")]
    assert rows(table.read()) == []


def test_create_preserves_rows_and_reset_truncates(warehouse):
    table = warehouse.table("things", TABLE_SCHEMA)
    table.append(make_df(TABLE_SCHEMA, [("a", 1)]))
    assert rows(table.create().read()) == [("a", 1)]
    table.reset()
    assert rows(table.read()) == [] and table.read().columns == ["doc_id", "n"]


def test_table_rejects_schema_mismatch_and_unsafe_label(warehouse):
    table = warehouse.table("things", TABLE_SCHEMA).create()
    with pytest.raises(ValueError, match="defined differently"):
        warehouse.table("things", "doc_id string").create()
    with pytest.raises(ValueError, match="label"):
        table.append(make_df(TABLE_SCHEMA, []), "../elsewhere")


def test_append_is_idempotent_per_label_and_returns_stored_rows(warehouse):
    table = warehouse.table("things", TABLE_SCHEMA)
    table.append(make_df(TABLE_SCHEMA, [("a", 1)]), "first")
    assert (
        rows(table.append(make_df(TABLE_SCHEMA, [("b", 2)]), "first"))
        == rows(table.read())
        == [("a", 1)]
    )


def test_read_returns_snapshot_and_insert_absent_skips_existing_keys(warehouse):
    table = warehouse.table("things", TABLE_SCHEMA)
    table.append(make_df(TABLE_SCHEMA, [("a", 1)]))
    snapshot = table.read()
    assert rows(
        table.insert_absent(make_df(TABLE_SCHEMA, [("a", 9), ("b", 2)]), ["doc_id"])
    ) == [("b", 2)]
    assert rows(snapshot) == [("a", 1)]


def test_failed_write_preserves_existing_rows(warehouse):
    table = warehouse.table("things", TABLE_SCHEMA)
    table.append(make_df(TABLE_SCHEMA, [("a", 1)]))
    with fail_commits_to("things"), pytest.raises(Crash):
        table.replace(make_df(TABLE_SCHEMA, [("b", 2)]))
    assert rows(table.read()) == [("a", 1)]


def test_latest_upsert_wins_before_and_after_compaction(warehouse):
    table = warehouse.keyed_table("things", TABLE_SCHEMA, ["doc_id"])
    for changes in ([("a", 1), ("b", 1)], [("a", 3), ("c", 3)], [("a", 2)]):
        table.upsert(make_df(TABLE_SCHEMA, changes))
    expected = [("a", 2), ("b", 1), ("c", 3)]
    assert rows(table.read()) == expected
    warehouse.open("things").compact()
    assert rows(table.read()) == expected and len(table.live_commits()) == 1


def test_topic_publishes_each_row_once_even_after_compaction(warehouse):
    table = warehouse.table("things", TABLE_SCHEMA)
    topic = warehouse.topic(PROCESSED_DOCUMENT)
    table.append(make_df(TABLE_SCHEMA, [("a", 1)]))
    topic.announce(table)
    table.append(make_df(TABLE_SCHEMA, [("b", 2), ("c", 3)]))
    table.compact()
    topic.announce(table)
    assert rows(decode(topic.read(), PROCESSED_DOCUMENT).select("doc_id")) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert topic.read().select("record_id").distinct().count() == 3
    with pytest.raises(TypeError, match="never rewritten"):
        warehouse.open("topics/processed-document").compact()
