"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial writes and loses the old rows if the job
fails. Instead, every write goes to a new folder and becomes visible only when a small numbered
commit file references it::

    <root>/<table>/0000000007-<uuid>/part-*.parquet
    <root>/_commits/0000000007.json

A commit can span multiple tables, and a merge writes only the changed rows. Files are never
deleted, so active readers keep a consistent snapshot. A warehouse supports one writer at a time;
a second, concurrent writer fails on commit.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlake.errors import MissingInputError
from chartlake.operators.bloom import bloom_words
from chartlake.operators.frames import run_concurrent_jobs
from chartlake.operators.joins import fits_broadcast
from chartlake.session import (
    MAX_BROADCAST_BYTES,
    configure,
    get_setting,
    get_shuffle_partitions,
)
from chartlake.sources.buckets import write_buckets
from chartlake.sources.files import Folder
from chartlake.sources.scratch import new_scratch_path
from chartlake.sources.tables import ADDED_COLUMN, DELETED_COLUMN, KeyFilter, TableState

_COMPACT = "compact"
_SIZE_CHECK_INTERVAL = 8
_MAX_CHANGE_SETS = 1_000
_MAX_CHANGED_FRACTION = 0.2

# Skip the broadcast size check when change files are below the broadcast limit by this factor.
_MAX_COMPRESSION_RATIO = 20


@dataclass(frozen=True)
class StagedWrite:
    """Rows staged for the next commit and not yet visible to readers.

    Without a ``key``, the rows overwrite the table. With a ``key``, they are merged: each row is
    upserted, or deletes the matching row if its optional ``_deleted`` column is true. A bucketed
    write (nonzero ``buckets``) also overwrites the table.

    If a merged row's key is known to be absent from the table, the writer can flag it as an insert
    in an ``_added`` column. Readers then skip looking up that key in the base.
    """

    table: str
    schema: StructType
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    buckets: int = 0


class Warehouse:
    """The tables under ``root``, as of the latest commit this instance has read or written.

    If ``root`` is omitted, a new, empty warehouse is created in the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.folder = Folder(
            spark, new_scratch_path(spark, "warehouse") if root is None else root
        )
        self.root = self.folder.path
        self._number = 0
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit to pick up changes from other writers.

        Commit numbers are contiguous, so exponential search finds it without a directory listing.
        """
        step = 1
        while step:
            if self.folder.exists(_commit_file(self._number + step)):
                self._number, step = self._number + step, step * 2
            else:
                step //= 2
        latest = (
            self._read_commit(self._number)
            if self._number
            else {"tables": {}, "marks": {}}
        )
        self._tables = {
            name: TableState(**state) for name, state in latest["tables"].items()
        }
        self.marks: dict = latest["marks"]

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def exists(self, name: str) -> bool:
        return name in self._tables

    def state(self, name: str) -> TableState:
        if not self.exists(name):
            raise MissingInputError(f"there is no table {name} in {self.root}")
        return self._tables[name]

    def is_current(self, name: str, *inputs: str) -> bool:
        """Return whether a table exists and is up to date with its upstream ``inputs``."""
        if not all(map(self.exists, [name, *inputs])):
            return False
        return all(
            self.state(i).last_change <= self.state(name).last_change for i in inputs
        )

    def files(self, name: str) -> TableState:
        """Return a table's state with absolute folder paths."""
        return self._located(self.state(name))

    def read(self, name: str, key_filter: KeyFilter | None = None) -> DataFrame:
        return self.files(name).read(self.spark, key_filter)

    def preview(
        self, write: StagedWrite, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table as if ``write`` had been committed."""
        return self._located(_next_table_state(self._tables, write)).read(
            self.spark, key_filter
        )

    def history(self, limit: int = 100) -> list[dict]:
        """Return number, time, operation and tables of the last ``limit`` commits, oldest first."""
        commits = map(self._read_commit, range(1, self._number + 1)[-limit:])
        return [
            {k: c[k] for k in ("number", "time", "operation", "written")}
            for c in commits
        ]

    def unused_folders(self) -> list[str]:
        """List folders from superseded or abandoned writes, for a retention job to delete."""
        referenced = {
            "/".join(folder.split("/")[:2])
            for table in self._tables.values()
            for folder in table.base + table.changes
        }
        existing = [
            f"{name}/{entry}"
            for name in self._tables
            for entry in self.folder.names(name)
        ]
        return [
            self._absolute(folder) for folder in existing if folder not in referenced
        ]

    def write_files(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write ``df`` to a new table folder and return its path relative to the root."""
        folder = self._new_folder(name)
        df.write.partitionBy(*partition_by).parquet(self._absolute(folder))
        return folder

    def stage(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> StagedWrite:
        """Stage ``df`` for the next ``commit``. If given, ``key`` must be unique and non-null."""
        columns = [
            column
            for column in df.schema
            if column.name not in (ADDED_COLUMN, DELETED_COLUMN)
        ]
        return StagedWrite(name, StructType(columns), [self.write_files(name, df)], key)

    def stage_all(
        self, *writes: tuple[str, DataFrame, Sequence[str]]
    ) -> list[StagedWrite]:
        """Stage multiple tables concurrently. Each write is a tuple of ``stage`` arguments."""
        return list(
            run_concurrent_jobs(self.spark, lambda write: self.stage(*write), writes)
        )

    def commit(
        self, *writes: StagedWrite, operation: str = "write", marks: dict | None = None
    ) -> None:
        """Atomically commit ``writes`` in order, storing ``marks`` as JSON commit metadata."""
        version = self._number + 1
        tables = dict(self._tables)
        for write in writes:
            state = _next_table_state(tables, write)
            if operation != _COMPACT:
                written_by = sorted({*state.written_by, operation})
                state = replace(state, last_change=version, written_by=written_by)
            tables[write.table] = state
        written = {write.table: self._located(tables[write.table]) for write in writes}
        over_broadcast_limit = [
            name for name, table in written.items() if self._outgrows_broadcast(table)
        ]
        for name in over_broadcast_limit:
            tables[name] = replace(
                tables[name], bloom_words=self._bloom_words(written[name])
            )
        commit = {
            "number": version,
            "time": datetime.now(UTC).isoformat(),
            "operation": operation,
            "written": [write.table for write in writes],
            "marks": self.marks | (marks or {}),
            "tables": {name: asdict(state) for name, state in tables.items()},
        }
        temp_file = f"{_commit_file(version)}.{uuid.uuid4().hex}.draft"
        self.folder.write_text(temp_file, json.dumps(commit))
        self.folder.rename(temp_file, _commit_file(version))
        self._number, self._tables, self.marks = version, tables, commit["marks"]
        for name, table in written.items():
            needs_bucketing = (
                name in over_broadcast_limit and not tables[name].bloom_words
            )
            if needs_bucketing or self._has_many_changes(table):
                self.compact(name, table.key)

    def compact(self, name: str, key: Sequence[str]) -> None:
        """Merge a table's changes into a new bucketed base, so joins on ``key`` avoid a shuffle."""
        folder = self._new_folder(name)
        num_buckets = get_shuffle_partitions(self.spark)
        write_buckets(self.read(name), self._absolute(folder), key, num_buckets)
        compacted = StagedWrite(
            name, self.state(name).columns, [folder], key, num_buckets
        )
        self.commit(compacted, operation=_COMPACT)

    def create_if_absent(self, schemas: dict[str, StructType | str]) -> None:
        """Create any missing tables from a mapping of table name to schema."""
        missing_tables = [
            StagedWrite(
                name, StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            for name, schema in schemas.items()
            if not self.exists(name)
        ]
        if missing_tables:
            self.commit(*missing_tables, operation="create")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written table."""
        self.commit(self.stage(name, df), operation="replace")
        return self.read(name)

    def _outgrows_broadcast(self, table: TableState) -> bool:
        """Return whether the replaced keys of an unbucketed base exceed the broadcast limit."""
        if table.buckets or not table.base:
            return False
        change_bytes = sum(
            Folder(self.spark, folder).size() for folder in table.changes
        )
        may_exceed_limit = change_bytes * _MAX_COMPRESSION_RATIO > get_setting(
            self.spark, MAX_BROADCAST_BYTES
        )
        return may_exceed_limit and not fits_broadcast(table.replaced_keys(self.spark))

    def _bloom_words(self, table: TableState) -> int:
        """Return the Bloom filter size for the replaced keys, or 0 if too many base rows match."""
        replaced_count = table.replaced_keys(self.spark).count()
        base = table.base_rows(self.spark)
        exceeds_threshold = replaced_count > _MAX_CHANGED_FRACTION * base.count()
        return 0 if exceeds_threshold else bloom_words(self.spark, replaced_count)

    def _has_many_changes(self, table: TableState) -> bool:
        """Return whether enough changes have accumulated to amortize the cost of compaction."""
        if not table.changes or len(table.changes) % _SIZE_CHECK_INTERVAL:
            return False
        changed_keys = table.changed_keys(self.spark)
        base = table.base_rows(self.spark)
        exceeds_threshold = changed_keys.count() > _MAX_CHANGED_FRACTION * base.count()
        return exceeds_threshold or len(table.changes) >= _MAX_CHANGE_SETS

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self._number + 1:010d}-{uuid.uuid4().hex}"

    def _located(self, table: TableState) -> TableState:
        base, changes = (
            list(map(self._absolute, paths)) for paths in (table.base, table.changes)
        )
        return replace(table, base=base, changes=changes)

    def _absolute(self, folder: str) -> str:
        return (
            folder
            if ":/" in folder or folder.startswith("/")
            else f"{self.root}/{folder}"
        )

    def _read_commit(self, version: int) -> dict:
        return json.loads(self.folder.read_text(_commit_file(version)))


def _next_table_state(tables: dict[str, TableState], write: StagedWrite) -> TableState:
    state = replace(
        tables.get(write.table, TableState({})), schema=write.schema.jsonValue()
    )
    if write.key and not write.buckets:
        num_buckets = state.buckets if state.key == list(write.key) else 0
        state = replace(
            state, changes=[*state.changes, *write.folders], buckets=num_buckets
        )
    else:
        base = list(write.folders)
        state = replace(
            state, base=base, changes=[], buckets=write.buckets, bloom_words=0
        )
    return replace(state, key=list(write.key))


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"
