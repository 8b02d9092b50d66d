"""Test helpers for building DataFrames, comparing results against DuckDB, and injecting commit failures."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom import storage
from paperloom.operators.messages import MessageType, decode
from paperloom.sources.warehouse import Warehouse

# Disable partition coalescing and automatic broadcast joins so small inputs are executed like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_df(schema_ddl: str, values: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in values],
        to_arrow_schema(schema),
    )
    return SparkSession.active().createDataFrame(table, schema)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result as a sorted list of tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                ()
                if value is None
                else (round(value, 6) if isinstance(value, float) else value,)
            )
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def read_published_messages(
    warehouse: Warehouse, message_type: MessageType
) -> list[tuple]:
    """Return the decoded fields of each message on the message type's topic."""
    return rows(
        decode(warehouse.topic(message_type).read(), message_type).select(
            *message_type.fields.values()
        )
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, may_be_empty: bool = False
) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(expected) > 0 or may_be_empty
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _values_match(a, b) -> bool:
    return a == b or (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, abs_tol=1e-12)
    )


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


class SparkMetrics(NamedTuple):
    n_jobs: int
    n_rows_read: int
    n_bytes_shuffled: int


def measure_action(spark: SparkSession, action: Callable[[], object]) -> SparkMetrics:
    """Run an action and return its metrics from Spark's in-memory status store."""
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    # Skipped stages may already be evicted from the status store. They read nothing, so can be ignored.
    stage_ids = filter(
        tracker.getStageInfo,
        {stage for job in map(tracker.getJobInfo, job_ids) for stage in job.stageIds},
    )
    attempts = list(map(sc.statusStore().lastStageAttempt, stage_ids))
    return SparkMetrics(
        len(job_ids),
        sum(attempt.inputRecords() for attempt in attempts),
        sum(attempt.shuffleWriteBytes() for attempt in attempts),
    )


class Crash(Exception):
    pass


def fail_commits_to(table: str):
    """Return a context manager that fails every commit to the given table."""
    return _inject_commit_failure(lambda target: f"/{table}/commit=" in target)


def run_with_commit_failures[Result](job: Callable[[], Result]) -> Result:
    """Fail the first commit to each table and retry the job until it succeeds, for up to 30 attempts."""
    failed_tables: set[str] = set()

    def is_first_commit(target: str) -> bool:
        table, is_commit, _ = target.partition("/commit=")
        if not is_commit or table in failed_tables:
            return False
        failed_tables.add(table)
        return True

    with _inject_commit_failure(is_first_commit):
        for attempt in range(30):
            try:
                result = job()
            except (Crash, StreamingQueryException) as error:
                assert "Crash" in repr(error) + str(error), error
            else:
                assert attempt > 0, "the job never committed anything"
                return result
    pytest.fail("the job never finished")


def _inject_commit_failure(should_fail: Callable[[str], bool]):
    original_rename = storage.rename

    def failing_rename(spark: SparkSession, source: str, target: str) -> None:
        if should_fail(target):
            raise Crash(target)
        original_rename(spark, source, target)

    return mock.patch.object(storage, "rename", failing_rename)
