"""Parquet tables with atomic writes.

Spark's overwrite modes delete the old files before the new ones are in place, and its append
mode can't distinguish a retry from new data. Each write therefore goes to a staging folder and is
published with a single rename to the next commit number:

    silver_transactions/
        commit=0000000001/append/event_date=2026-03-29/part-00000.parquet
        commit=0000000002/append/event_date=2026-03-29/part-00000.parquet
        commit=0000000003/days/event_date=2026-03-28/part-00000.parquet

Spark reads and writes all data; this module only selects the folders that no later commit has
replaced. Like Structured Streaming checkpoints, it requires atomic folder renames.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections import Counter
from collections.abc import Collection, Iterable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillwatch.functions import utc
from tillwatch.operators.hours import HourSet
from tillwatch.operators.rows import rows_missing_from
from tillwatch.schemas import PartitionProfile, TableSpec
from tillwatch.sources.commits import (
    APPEND,
    COMPACT,
    DROP_DAYS,
    REPLACE_ALL,
    REPLACE_DAYS,
    Commit,
    Day,
    Log,
    State,
    split_token,
)
from tillwatch.sources.folders import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# With small partitions, file count dominates write cost, so even small writes are parallelized.
SMALL_WRITE_TASKS = 8

# One partition of one commit: (data folder, day).
Part = tuple[str, Day]


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is not published because it conflicts with another writer's commit."""


class TableChanges(NamedTuple):
    """The changed `days`. Those in `reread` need a full reload; the rest had `rows` appended."""

    days: set[Day]
    reread: set[Day]
    rows: DataFrame


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order. A null in a required column fails the write."""
    spec.check(df.schema)
    return df.selectExpr(
        *(
            (
                name
                if field.nullable
                else f"coalesce({name}, raise_error('{spec.name}.{name} is required')) AS {name}"
            )
            for name, field in zip(spec.columns, spec.fields)
        )
    )


class Snapshot:
    """A read-only view of a table at a specific `version`."""

    def __init__(self, table: Table, state: State):
        self.table = table
        self.state = state
        self.version = state.version

    def is_blank(self) -> bool:
        """Return whether the table is known to be empty from metadata alone."""
        return not self.state.live and not self.has_history()

    def has_history(self) -> bool:
        return self.table.history is not None and not self.state.replaced_all

    def days(self) -> set[Day]:
        """Return the days that have rows. Only external history requires a scan."""
        history_days = (
            self.table.days_of(self._history(None)) if self.has_history() else set()
        )
        return history_days.union(self.state.live)

    def writes_per_day(self) -> Counter[Day]:
        """Count the commits that have live data in each day partition."""
        return Counter({day: len(folders) for day, folders in self.state.live.items()})

    def read(
        self, days: Collection[Day] | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Read rows in `days` at or after `since`. Other partitions are pruned before listing."""
        selected_days = (
            self.state.live.keys() if days is None else self.state.live.keys() & days
        )
        if since is not None:
            selected_days = [
                day for day in selected_days if day and day >= utc.to_utc(since).date()
            ]
        df = self.table.scan(_parts(self.state, selected_days))
        if self.has_history():
            df = self._history(days).unionByName(df)
        if since is not None:
            df = df.filter(
                F.col(self.table.spec.time_column) >= utc.timestamp_literal(since)
            )
        return df

    def read_hours(self, hours: HourSet) -> DataFrame:
        return hours.inside(self.read(hours.days), self.table.spec.time_column)

    def last_write_of(self, writer_id: str) -> Commit | None:
        commit_number = self.state.writers.get(writer_id)
        return self.table.log.commit(commit_number) if commit_number else None

    def progress(self, writer_id: str) -> int | None:
        """Return the position recorded in the writer's latest token, if any."""
        commit = self.last_write_of(writer_id)
        return split_token(commit.token)[1] if commit else None

    def changes_since(self, version: int | None) -> TableChanges | None:
        """Return changes after `version`, or None if it is None or the table was overwritten."""
        commits = (
            [] if version is None else self.table.log.between(version, self.version)
        )
        if version is None or any(commit.action == REPLACE_ALL for commit in commits):
            return None
        appended_parts = [
            (c.rows_folder, day)
            for c in commits
            if c.action == APPEND
            for day in c.days
        ]
        stale_parts = set(appended_parts).difference(
            _parts(self.state, {day for _, day in appended_parts})
        )
        reread_days = {
            day for c in commits if c.action != COMPACT for day in c.replaces
        }
        reread_days |= {
            part[1] for part in stale_parts if not self.table.folder_of(part).exists()
        }
        appended_df = self.table.scan(
            part for part in appended_parts if part[1] not in reread_days
        )
        return TableChanges(
            reread_days | {day for _, day in appended_parts}, reread_days, appended_df
        )

    def _history(self, days: Collection[Day] | None) -> DataFrame:
        spec = self.table.spec
        replaced_days = self.state.replaced_days
        df = self.table.history.select(spec.columns)
        if days is not None:
            return HourSet.of_days(set(days) - replaced_days).inside(
                df, spec.time_column
            )
        return (
            HourSet.of_days(replaced_days).outside(df, spec.time_column)
            if replaced_days
            else df
        )


class Table:
    """A versioned table at `path`. A table that was never written reads as empty.

    `history` uses externally stored rows as the table's initial contents, without
    copying them.

    Writes with the same `token` are idempotent. For optimistic concurrency control, a write derived
    from the table passes the version it read as `read_at`, and raises `ConcurrentWriteError` rather
    than overwrite or duplicate rows committed since.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        history: DataFrame | None = None,
    ):
        if history is not None:
            spec.check(history.schema)
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self.history = history
        self.log = Log(self.folder)
        self._own_folders: set[str] = set()
        self._own_replaced: dict[Part, int] = {}

    def with_extra(self, *fields: StructField) -> Table:
        """Return a handle to this table that writes extra columns. Other readers don't see them."""
        spec = dataclasses.replace(self.spec, fields=(*self.spec.fields, *fields))
        return Table(self.spark, self.folder.path, spec)

    def snapshot(self) -> Snapshot:
        return Snapshot(self, self.log.latest())

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return self.log.latest().version

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. This reads the full log; use for maintenance only."""
        return self.log.between(0, self.version())

    def has_token(self, token: str) -> bool:
        return self._written_under(token, self.snapshot()) is not None

    def is_blank(self) -> bool:
        return self.snapshot().is_blank()

    def days(self) -> set[Day]:
        return self.snapshot().days()

    def read(
        self, days: Collection[Day] | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Read the latest snapshot. Later writes don't affect the returned DataFrame."""
        return self.snapshot().read(days, since)

    def written_by(self, commits: Iterable[Commit]) -> DataFrame:
        return self.scan(
            (commit.rows_folder, day) for commit in commits for day in commit.days
        )

    def days_written(self, token: str) -> frozenset[Day]:
        """Return the day partitions written with `token`, which must be its writer's latest."""
        return self._written_under(token, self.snapshot()).days

    def append(
        self, df: DataFrame, token: str | None = None, read_at: int | None = None
    ) -> DataFrame:
        """Append the rows and return them as read back from storage."""
        return self.written_by([self._commit(df, APPEND, token, read_at)])

    def append_once(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append the rows of `df` that are missing from the table, with EXCEPT ALL semantics.

        This shuffles entire rows, so use it only for small inputs or when there is no other way
        to detect a rerun.
        """
        snapshot = self.snapshot()
        if not snapshot.is_blank():
            existing_df = snapshot.read(
                days=self.days_of(df) if self.spec.time_column else None
            )
            df = rows_missing_from(df.select(self.spec.columns), existing_df)
        return self.append(df, token, snapshot.version)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[Day] = (),
        token: str | None = None,
        read_at: int | None = None,
    ) -> None:
        """Overwrite the partitions in `days` and those present in `df`. Others are unchanged."""
        self._commit(df, REPLACE_DAYS, token, read_at, days)

    def replace_hours(
        self, df: DataFrame, hours: HourSet, token: str | None = None
    ) -> None:
        """Overwrite the given hours with `df`, rewriting only the affected day partitions."""
        snapshot = self.snapshot()
        retained_df = hours.outside(snapshot.read(hours.days), self.spec.time_column)
        self.replace_days(
            df.unionByName(retained_df), hours.days, token, snapshot.version
        )

    def drop_days(self, days: Collection[Day]) -> None:
        """Drop the given expired day partitions."""
        self._commit(None, DROP_DAYS, None, None, days)

    def replace(
        self, df: DataFrame, token: str | None = None, read_at: int | None = None
    ) -> None:
        """Overwrite the entire table."""
        self._commit(df, REPLACE_ALL, token, read_at)

    def compact(self, days: Collection[Day]) -> None:
        """Compact the files in the given day partitions. Concurrent appends are left in place."""
        snapshot = self.snapshot()
        self._commit(snapshot.read(days), COMPACT, None, snapshot.version, days)

    def days_of(self, df: DataFrame) -> set[Day]:
        """Return the day partitions that the rows of `df` belong to."""
        days_df = df.select(utc.date_of(self.spec.time_column)).distinct()
        return {day for (day,) in days_df.collect()}

    def unused_folders(self) -> list[str]:
        """List folders replaced by later commits. They can be deleted once no query reads them."""
        state = self.log.latest()
        commits = self.log.between(0, state.version)
        written_parts = {
            (commit.rows_folder, day) for commit in commits for day in commit.days
        }
        folders = map(
            self.folder_of, written_parts.difference(_parts(state, state.live))
        )
        return sorted(folder.path for folder in folders if folder.exists())

    def remove_own_unused(self, as_of: int | None = None) -> None:
        """Delete only the folders that this instance both wrote and replaced.

        With `as_of`, delete only those already unused at that version, so readers that started
        since are unaffected.
        """
        for part, replaced_at in list(self._own_replaced.items()):
            if as_of is None or replaced_at <= as_of:
                self.folder_of(part).remove()
                del self._own_replaced[part]

    def folder_of(self, part: Part) -> Folder:
        folder = self.folder / part[0]
        day = part[1] or NULL_PARTITION
        return (
            folder / f"{self.spec.day_column}={day}"
            if self.spec.time_column
            else folder
        )

    def scan(self, parts: Iterable[Part]) -> DataFrame:
        if paths := sorted(self.folder_of(part).path for part in parts):
            reader = self.spark.read.schema(self.spec.schema).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(*paths)
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.spec.fields
        )
        return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")

    def _commit(
        self,
        df: DataFrame | None,
        action: str,
        token: str | None,
        read_at: int | None,
        days_to_replace: Collection[Day] = (),
    ) -> Commit:
        """Write `df` to a staging folder and publish it, unless the token is already committed."""
        snapshot = self.snapshot()
        if token and (existing_commit := self._written_under(token, snapshot)):
            return existing_commit
        staging = self.folder / f"_staging-{uuid.uuid4().hex}"
        try:
            days = (
                frozenset() if df is None else self._write(df, action, staging / action)
            )
            replaced_days = (
                frozenset() if action == APPEND else days.union(days_to_replace)
            )
            read_version = snapshot.version if read_at is None else read_at
            return self._publish(
                staging, Commit(0, action, token, read_version, days, replaced_days)
            )
        except Exception:
            staging.remove()
            raise

    def _publish(self, staging: Folder, pending_commit: Commit) -> Commit:
        """Publish under the next commit number, retrying if another writer claims it first.

        Only one writer can claim a number, so the conflict check never misses an earlier commit.
        """
        while True:
            prev_state = self.log.latest()
            concurrent_commits = self.log.between(
                pending_commit.read_at, prev_state.version
            )
            if any(
                self._clashes(pending_commit, other) for other in concurrent_commits
            ):
                raise ConcurrentWriteError(
                    f"another job wrote to {self.folder.path} meanwhile"
                )
            commit = pending_commit._replace(number=prev_state.version + 1)
            if self.log.publish(staging, commit, prev_state):
                break
        self._own_folders.add(commit.rows_folder)
        if commit.action != APPEND:
            live_parts = _parts(prev_state.after(commit), prev_state.live)
            stale_parts = set(_parts(prev_state, prev_state.live)).difference(
                live_parts
            )
            self._own_replaced |= {
                p: commit.number for p in stale_parts if p[0] in self._own_folders
            }
        return commit

    def _clashes(self, commit: Commit, other: Commit) -> bool:
        """Return whether `commit` could duplicate, overwrite or undo the changes in `other`."""
        actions = {commit.action, other.action}
        if commit.token and commit.token == other.token:
            return True
        if actions == {APPEND, COMPACT} or (
            other.action == COMPACT and commit.action != COMPACT
        ):
            return False
        if commit.action == APPEND:
            return not self.spec.keyless
        return REPLACE_ALL in actions or bool(
            commit.replaces & (other.days | other.replaces)
        )

    def _written_under(self, token: str, snapshot: Snapshot) -> Commit | None:
        writer_id, position = split_token(token)
        last_position = snapshot.progress(writer_id)
        if last_position is not None and last_position > position:
            raise ConcurrentWriteError(
                f"{self.folder.path} has a later write than {token} already"
            )
        return snapshot.last_write_of(writer_id) if last_position == position else None

    def _write(self, df: DataFrame, action: str, folder: Folder) -> frozenset[Day]:
        """Write `df` to the folder and return the day partitions written."""
        self._writer(conform_to_schema(df, self.spec), action).parquet(folder.path)
        if not self.spec.time_column:
            return frozenset([None])
        prefix = f"{self.spec.day_column}="
        partition_values = (name.removeprefix(prefix) for name in folder.names(prefix))
        return frozenset(
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        )

    def _writer(self, df: DataFrame, action: str) -> DataFrameWriter:
        time_column = self.spec.time_column
        day_column = self.spec.day_column
        if not time_column:
            return (df.hint("rebalance") if action == COMPACT else df).write
        df = df.withColumn(day_column, utc.date_of(time_column))
        if self.spec.day_rows is PartitionProfile.FEW:
            df = df.repartition(SMALL_WRITE_TASKS, day_column)
        elif self.spec.day_rows is PartitionProfile.MANY or action != APPEND:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", day_column)
        # The write sorts by day anyway. Sorting by time too lets time filters skip Parquet pages.
        return df.sortWithinPartitions(day_column, time_column).write.partitionBy(
            day_column
        )


def _parts(state: State, days: Iterable[Day]) -> list[Part]:
    return [(folder, day) for day in days for folder in state.live.get(day, ())]
