"""Helpers for writing streaming micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.rows import first_per_key
from tillwatch.schemas import LONG, TableSpec, required
from tillwatch.sources import scratch
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import following

TRIGGER_AVAILABLE_NOW = None
TRIGGER_NO_DELAY = timedelta(0)
# Retention period for files a stream has replaced, so that in-flight queries can still read them.
KEEP_REPLACED = timedelta(hours=1)


def start_foreach_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler(batch_df, token)` for each batch, at an interval or `TRIGGER_AVAILABLE_NOW`.

    A batch replayed after a failure has the same idempotency token, so tables that already
    committed it skip it. Tokens include the checkpoint's query id, so a stream restarted with a
    new checkpoint isn't mistaken for a replay.
    """
    cleaner = _StaleFileCleaner(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        following.check(warehouse, name)
        with scratch.scope():
            handler(batch_df, f"{query_id}-{batch_id}")
        cleaner.sweep_if_due()

    writer = (
        stream.writeStream.queryName(_build_query_name(warehouse, name))
        .option("checkpointLocation", warehouse.checkpoint(name))
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    if every is TRIGGER_AVAILABLE_NOW:
        return writer.trigger(availableNow=True).start()
    interval = f"{every // timedelta(milliseconds=1)} milliseconds"
    return writer.trigger(processingTime=interval).start()


def stop(warehouse: Warehouse, name: str) -> bool:
    """Stop the named stream if it is active in this session. Return whether it was active."""
    query_name = _build_query_name(warehouse, name)
    active_queries = [
        query for query in warehouse.spark.streams.active if query.name == query_name
    ]
    for query in active_queries:
        query.stop()
    return bool(active_queries)


def skip_replayed_batch(table: Table, batch_df: DataFrame, token: str) -> bool:
    """Return whether this batch of a stateful stream is already committed to the table.

    If so, write it to the noop sink, because Spark saves state only when the batch is computed.
    """
    if not table.has_token(token):
        return False
    batch_df.write.format("noop").mode("append").save()
    return True


def _build_query_name(warehouse: Warehouse, name: str) -> str:
    return f"{name} into {warehouse.root}"


class _StaleFileCleaner:
    """Deletes files that a running stream wrote and later replaced, so they don't accumulate."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._versions: dict[Table, int] = {}
        self._noted_at = time.monotonic()

    def sweep_if_due(self) -> None:
        if time.monotonic() - self._noted_at < KEEP_REPLACED.total_seconds():
            return
        for table, version in self._versions.items():
            table.remove_own_unused(as_of=version)
        self._versions = {table: table.version() for table in self._warehouse.tables()}
        self._noted_at = time.monotonic()


class KeyedSink:
    """A merge-on-read upsert sink for an update-mode streaming aggregation.

    Each batch appends its updates, so write cost scales with the updates rather than table size.
    Reads deduplicate to the latest row per key, and periodic rewrites keep only those rows.
    """

    BATCHES_PER_REWRITE = 50

    def __init__(self, warehouse: Warehouse, spec: TableSpec, keys: Sequence[str]):
        self._keys = list(keys)
        self._columns = spec.columns
        self._table = warehouse.table(
            TableSpec(spec.name, (*spec.fields, required("age", LONG)))
        )

    def write(self, updates_df: DataFrame, token: str) -> None:
        if skip_replayed_batch(self._table, updates_df, token):
            return
        age = F.lit(-self._table.version()).cast("long")
        self._table.append(updates_df.withColumn("age", age), token)
        snapshot = self._table.snapshot()
        if snapshot.writes_per_day().total() > self.BATCHES_PER_REWRITE:
            self._table.replace(self._latest(snapshot.read()), read_at=snapshot.version)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._table.read()).select(self._columns)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self._keys, ["age"])
