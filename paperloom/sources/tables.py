"""Parquet tables with atomic, idempotent writes.

Spark writes each change to a hidden staging directory, which a single rename turns into the table's next commit::

    blocks/commit=00000001-append-<label>/part-*.parquet

A label is the idempotency key for a unit of work, such as a micro-batch. Writing with an already committed label
is a no-op, so a job can safely restart after a crash. Commits are immutable and never deleted, so a
DataFrame read from a table is a snapshot. A table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from paperloom import storage
from paperloom.operators.groups import first_per_group, build_pushdown_filter
from paperloom.settings import with_defaults

_METADATA_FILE = "_table.json"
_COMMIT_DIR_PATTERN = re.compile(r"commit=(\d+)-(append|replace)-([\w-]+)")
_COMPACTED_PREFIX = "compacted-"
_UP_TO_SEPARATOR = "-upto-"
# By default, Spark launches one listing task per directory once there are more than 32.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
}
_parse_schema = cache(StructType.fromDDL)


class Commit(NamedTuple):
    """One write to a table: an 'append', or a 'replace' that supersedes all earlier commits."""

    number: int
    action: str
    label: str

    @property
    def folder(self) -> str:
        return f"commit={self.number:08d}-{self.action}-{self.label}"

    @property
    def is_compaction(self) -> bool:
        return self.label.startswith(_COMPACTED_PREFIX)

    @property
    def follows_a_table(self) -> bool:
        return _UP_TO_SEPARATOR in self.label


class CommitBatch(NamedTuple):
    """Consecutive commits that are processed in one query plan and written downstream under one ``label``."""

    table: "Table"
    commits: list[Commit]
    label: str

    def new_rows(self) -> DataFrame:
        """Return the rows added by these commits, excluding compactions and commits superseded within the batch."""
        return self.table.read_commits(
            get_active_commits(
                [commit for commit in self.commits if not commit.is_compaction]
            )
        )


def get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the latest 'replace' commit, if any, and all subsequent appends."""
    last_replace_number = max(
        (commit.number for commit in commits if commit.action == "replace"), default=0
    )
    return [commit for commit in commits if commit.number >= last_replace_number]


def generate_commit_label() -> str:
    """Generate a globally unique commit label."""
    return uuid.uuid4().hex


class Table:
    """An appendable Parquet table.

    If ``sorted_by`` is set, files are sorted by those columns and have a Bloom filter on the first. Point lookups
    on that column then read one Parquet page per value, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = _parse_schema(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.sorted_by = list(sorted_by)

    def definition(self) -> dict:
        """Return the metadata stored with the table, so that :func:`open_table` needs only the path."""
        return {
            "schema": self.schema.toNullable().jsonValue(),
            "partition_by": self.partition_by,
        }

    def create(self) -> Self:
        """Create the table if it doesn't exist. An existing table keeps its rows and must have the same definition."""
        if not storage.exists(self.spark, f"{self.path}/{_METADATA_FILE}"):
            staging_path = self._staging_path()
            metadata = self.definition() | {"sorted_by": self.sorted_by}
            storage.write_bytes(self.spark, staging_path, json.dumps(metadata).encode())
            storage.rename(self.spark, staging_path, f"{self.path}/{_METADATA_FILE}")
        elif (
            existing := open_table(self.spark, self.path)
        ).definition() != self.definition():
            raise ValueError(
                f"{self.path} is defined differently, with the columns {existing.schema.simpleString()}"
            )
        return self

    def commits(self) -> list[Commit]:
        """List all commits, oldest first."""
        matches = map(
            _COMMIT_DIR_PATTERN.fullmatch, storage.list_names(self.spark, self.path)
        )
        return [Commit(int(match[1]), match[2], match[3]) for match in matches if match]

    def live_commits(self) -> list[Commit]:
        """List the commits in the current snapshot."""
        return get_active_commits(self.commits())

    def backlogs(
        self, downstream: "Table", begun_in: "Table | None" = None
    ) -> Iterator[CommitBatch]:
        """Yield batches of any commits that ``downstream`` hasn't processed, according to its commit labels.

        If an interrupted run wrote to ``begun_in`` but not to ``downstream``, its exact batch is replayed first.
        """
        prefix = self.path.rpartition("/")[2] + _UP_TO_SEPARATOR
        commits = self.commits()

        def get_high_water_mark(table: Table) -> int:
            labels = (
                commit.label
                for commit in table.commits()
                if commit.label.startswith(prefix)
            )
            return max((int(label.removeprefix(prefix)) for label in labels), default=0)

        start = get_high_water_mark(downstream)
        for end in (get_high_water_mark(begun_in) if begun_in else start, len(commits)):
            if end > start:
                yield CommitBatch(self, commits[start:end], f"{prefix}{end}")
                start = end

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally filtered by ``predicate``."""
        df = self.read_commits(self.live_commits())
        return df if predicate is None else df.filter(predicate)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on the first sort column. The result may also include other rows."""
        return self.read(
            build_pushdown_filter(keys_df, self.sorted_by[0])
            if self.sorted_by and self.commits()
            else None
        )

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._own_columns(self._scan(commits))

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df``, unless ``label`` is already committed. Return the rows stored under the label."""
        return self._commit("append", df, label)

    def insert_absent(
        self, df: DataFrame, key: Sequence[str], label: str | None = None
    ) -> DataFrame:
        """Append the rows whose key is not already in the table. Keys in ``df`` must be unique and non-null."""
        if self.commits():
            df = df.join(self.lookup(df).select(*key), list(key), "left_anti")
        return self.append(df, label)

    def add_to_set(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append the distinct rows that are not already in the table. All values must be non-null.

        The table is first reduced with a semi join to avoid shuffling it.
        """
        columns = self.schema.names
        new_df = df.select(columns).distinct()
        if self.commits():
            new_df = new_df.join(
                self.lookup(df).join(new_df, columns, "left_semi"), columns, "left_anti"
            )
        return self.append(new_df, label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._commit("replace", df, label)

    def reset(self) -> None:
        """Truncate the table, keeping its schema."""
        self.replace(self.read_commits([]))

    def compact(self) -> None:
        """Rewrite the table as a single commit of evenly sized files."""
        self.replace(
            self.read().hint("rebalance", *self.sorted_by[:1]),
            _COMPACTED_PREFIX + generate_commit_label(),
        )

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _staging_path(self) -> str:
        return f"{self.path}/_staged-{generate_commit_label()}"

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not commits:
            return reader.parquet().limit(0)
        commit_paths = (f"{self.path}/{commit.folder}" for commit in commits)
        with with_defaults(self.spark, _DRIVER_LISTING_CONF):
            return reader.option("basePath", self.path).parquet(*commit_paths)

    def _commit(self, action: str, df: DataFrame, label: str | None) -> DataFrame:
        commits = self.create().commits()
        commit = next((commit for commit in commits if commit.label == label), None)
        if commit is None:
            commit = Commit(
                commits[-1].number + 1 if commits else 1,
                action,
                label or generate_commit_label(),
            )
            if not _COMMIT_DIR_PATTERN.fullmatch(commit.folder):
                raise ValueError(
                    f"a label holds only letters, digits, '_' and '-': {label!r}"
                )
            staging_path = self._staging_path()
            self._write(self._own_columns(df).to(self.schema), staging_path)
            storage.rename(self.spark, staging_path, f"{self.path}/{commit.folder}")
        return self.read_commits([commit])

    def _write(self, df: DataFrame, path: str) -> None:
        options = dict(storage.WRITE_OPTIONS)
        if self.sorted_by:
            df = df.sortWithinPartitions(*self.sorted_by)
            lookup_col = self.sorted_by[0]
            options |= {
                "parquet.page.row.count.limit": 1_000,
                "parquet.bloom.filter.adaptive.enabled": True,
                f"parquet.bloom.filter.enabled#{lookup_col}": True,
                f"parquet.bloom.filter.candidates.number#{lookup_col}": 10,
            }
        df.write.options(**options).partitionBy(self.partition_by).parquet(path)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only changed rows; reads return the latest version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
    ):
        super().__init__(spark, path, schema, sorted_by=key)
        self.key = list(key)

    def definition(self) -> dict:
        return super().definition() | {"key": self.key}

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Insert or replace the rows in ``df``, whose keys must be unique and non-null. Return the committed rows."""
        return self.append(df, label)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the latest row for each key.

        ``predicate`` is applied before deduplication, so once a version of a key matches, all later versions must too.
        """
        commits = self.live_commits()
        predicate = lit(True) if predicate is None else predicate
        base_df = self.read_commits(commits[:1]).filter(predicate)
        if len(commits) < 2:
            return base_df
        changes_df = self._scan(commits[1:]).filter(predicate)
        latest_df = first_per_group(changes_df, self.key, [desc("commit")]).select(
            self.schema.names
        )
        return latest_df.unionByName(
            base_df.join(changes_df.select(self.key), self.key, "left_anti")
        )


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the existing table at ``path`` from its stored metadata."""
    metadata = json.loads(storage.read_bytes(spark, f"{path}/{_METADATA_FILE}"))
    schema = StructType.fromJson(metadata["schema"])
    if "key" in metadata:
        return KeyedTable(spark, path, schema, metadata["key"])
    return Table(
        spark, path, schema, metadata["partition_by"], metadata.get("sorted_by", ())
    )
