"""Table maintenance: compaction, incremental sync and row count monitoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.commits import COMPACT
from tillwatch.sources.table import Snapshot, Table

MAX_WRITES_PER_DAY = 8


def compact(
    table: Table, max_writes: int = MAX_WRITES_PER_DAY, before: date | None = None
) -> int:
    """Compact day partitions with files from more than `max_writes` writes, and return how many.

    Every load adds small files to each partition it has late rows for. Compaction merges them
    without changing any row, even during concurrent appends. `before` limits it to earlier days.
    """
    write_counts = table.snapshot().writes_per_day()
    fragmented_days = {day for day, count in write_counts.items() if count > max_writes}
    if before is not None:
        fragmented_days = {
            day for day in fragmented_days if day is not None and day < before
        }
    if fragmented_days:
        table.compact(fragmented_days)
    return len(fragmented_days)


def append_incremental(
    source: Snapshot, target: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply the row-wise `transform` to unprocessed source rows and append the result to `target`.

    Each write records the source version, so the next reads only later commits. Deduplication
    against the target is needed only on the first run and after a rewrite or another job's write.
    """
    target_snapshot = target.snapshot()
    source_name = source.table.spec.name
    token = f"{source_name}-{source.version}"
    changes = source.changes_since(target_snapshot.progress(source_name))
    if changes is None:
        target.append_once(transform(source.read()), token)
    elif days := changes.days.intersection(source.state.live):
        last_write = target_snapshot.last_write_of(source_name)
        commits = target.log.between(last_write.read_at, target_snapshot.version)
        if days & changes.reread or any(
            c != last_write and c.action != COMPACT for c in commits
        ):
            target.append_once(transform(source.read(days)), token)
        else:
            target.append(transform(changes.rows), token, target_snapshot.version)


def row_counts(tables: Iterable[Table]) -> DataFrame:
    """Return each table's `row_count` and, if it is partitioned by day, its `newest` timestamp."""

    def compute_stats(table: Table) -> DataFrame:
        time_column = table.spec.time_column or F.lit(None).cast("timestamp")
        return table.read().agg(
            F.lit(table.spec.name).alias("table"),
            F.count("*").alias("row_count"),
            F.max(time_column).alias("newest"),
        )

    return reduce(DataFrame.unionByName, map(compute_stats, tables))
