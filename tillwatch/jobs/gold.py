"""Jobs that maintain the two hourly gold tables.

`append_recent` is the cheap insert-only job: it never updates existing rows, so an hour written
early stays partial. `refresh`, `catch_up` and `repair` correct hours; `rebuild` is a full refresh.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import enrichment, utc
from tillwatch.operators import gold
from tillwatch.operators.hours import HourSet
from tillwatch.operators.schedule import GOLD_LOOKBACK
from tillwatch.parallel import run_concurrently
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.schemas import (
    FRAUD_METRICS,
    HOURLY_SUMMARIES,
    MERCHANT_ANALYTICS,
    SILVER,
    TableSpec,
)
from tillwatch.sources.scratch import cached, materialize
from tillwatch.sources.table import Snapshot, Table
from tillwatch.sources.warehouse import Warehouse

GOLD_SPECS = (FRAUD_METRICS, MERCHANT_ANALYTICS)
KEYS = {
    FRAUD_METRICS: [gold.HOUR_COLUMN],
    MERCHANT_ANALYTICS: ["merchant", gold.HOUR_COLUMN],
}
SILVER_SUMMARIES = dataclasses.replace(HOURLY_SUMMARIES, name="silver_summaries")
_ROLLUPS = {
    FRAUD_METRICS: gold.fraud_metrics,
    MERCHANT_ANALYTICS: gold.merchant_analytics,
}


def append_recent(
    warehouse: Warehouse,
    spec: TableSpec,
    run_time: datetime,
    lookback: timedelta = GOLD_LOOKBACK,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Aggregate recent silver rows and append the keys missing from the gold table.

    Reads rows loaded by `run_time` with an event time at or after `run_time - lookback`, including
    future-dated rows. Returns the appended rows.
    """
    table = warehouse.table(spec)
    start = utc.to_utc(run_time) - lookback
    snapshot = table.snapshot()
    existing = snapshot.read(since=start.replace(minute=0, second=0, microsecond=0))
    recent = _filter_loaded_by(warehouse.silver.read(since=start), run_time)
    if spec == FRAUD_METRICS:
        # Existing hours are never updated, so an on-time run reads only its last hour of silver.
        unprocessed = HourSet.of(existing, gold.HOUR_COLUMN).outside(
            recent, SILVER.time_column
        )
        new_rows = gold.fraud_metrics(unprocessed, rules)
    else:
        new_rows = gold.merchant_analytics(recent, rules).join(
            existing, KEYS[spec], "left_anti"
        )
    return table.append(new_rows, read_at=snapshot.version)


def rebuild(
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = GOLD_SPECS,
    loaded_by: datetime | None = None,
    rules: Rules = CURRENT_RULES,
) -> None:
    """Rebuild the gold tables from all of silver, or from silver as of `loaded_by`."""
    versions = {spec: warehouse.table(spec).version() for spec in specs}

    def overwrite(table: Table, df: DataFrame) -> None:
        table.replace(df, read_at=versions[table.spec])

    silver = warehouse.silver.read()
    if loaded_by is not None:
        silver = _filter_loaded_by(silver, loaded_by)
    _write_rollups(warehouse, specs, silver, rules, overwrite)


def refresh(
    warehouse: Warehouse,
    new_rows: DataFrame,
    specs: Sequence[TableSpec] = GOLD_SPECS,
    rules: Rules = CURRENT_RULES,
) -> None:
    """Recompute the hours affected by `new_rows` from silver, however old, and upsert them."""
    if hours := HourSet.of(new_rows, "transaction_timestamp"):
        replace_hours(
            warehouse,
            warehouse.silver.snapshot().read_hours(hours),
            hours,
            specs,
            rules,
        )


def replace_hours(
    warehouse: Warehouse,
    silver: DataFrame,
    hours: HourSet,
    specs: Sequence[TableSpec] = GOLD_SPECS,
    rules: Rules = CURRENT_RULES,
) -> None:
    """Overwrite `hours` in the gold tables with the rollup of `silver`, deleting empty hours."""
    _write_rollups(
        warehouse, specs, silver, rules, partial(Table.replace_hours, hours=hours)
    )


def refresh_loaded_after(
    warehouse: Warehouse,
    last_run: datetime,
    specs: Sequence[TableSpec] = GOLD_SPECS,
    rules: Rules = CURRENT_RULES,
) -> None:
    """Run `refresh` for the silver rows loaded strictly after `last_run`."""
    is_new = enrichment.load_time_filter(
        lambda load_time: load_time > utc.timestamp_literal(last_run)
    )
    refresh(warehouse, warehouse.silver.read().filter(is_new), specs, rules)


def catch_up(warehouse: Warehouse, rules: Rules = CURRENT_RULES) -> None:
    """Incrementally update both gold tables with all silver changes since the last call.

    Gold is derived from stored hourly summaries, into which appended rows are merged. Late rows
    therefore need no rescan of silver; only rewritten days are reread. Each write records its
    source version, so the next call recovers from a crash between table writes.
    """
    summaries = warehouse.table(SILVER_SUMMARIES)
    _update_summaries(warehouse.silver.snapshot(), summaries, rules)
    snapshot = summaries.snapshot()
    run_concurrently(
        warehouse.spark,
        *(
            partial(_update_gold_table, snapshot, warehouse.table(spec), rules)
            for spec in GOLD_SPECS
        ),
    )


def repair(warehouse: Warehouse, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Recompute the hours in which either gold table's count differs from silver's.

    Finding them scans one column of silver, which is far cheaper than a rebuild. Returns the
    mismatched hours with their counts before the repair.
    """
    tables = (warehouse.silver, warehouse.fraud_metrics, warehouse.merchant_analytics)
    stale_hours = materialize(
        gold.find_mismatched_hours(*(table.read() for table in tables))
    )
    refresh(
        warehouse,
        stale_hours.withColumnRenamed(gold.HOUR_COLUMN, "transaction_timestamp"),
        rules=rules,
    )
    return stale_hours


def _update_summaries(silver: Snapshot, summaries: Table, rules: Rules) -> None:
    snapshot = summaries.snapshot()
    token = f"{SILVER.name}-{silver.version}"
    changes = silver.changes_since(snapshot.progress(SILVER.name))
    if changes is None:
        summaries.replace(
            gold.hour_summaries(silver.read(), rules), token, snapshot.version
        )
    elif changes.days:
        updates = gold.hour_summaries(
            changes.rows.union(silver.read(changes.reread)), rules
        )
        combined = updates.unionByName(snapshot.read(changes.days - changes.reread))
        summaries.replace_days(
            gold.merge_hour_summaries(combined), changes.days, token, snapshot.version
        )


def _update_gold_table(summaries: Snapshot, table: Table, rules: Rules) -> None:
    snapshot = table.snapshot()
    token = f"{SILVER_SUMMARIES.name}-{summaries.version}"
    changes = summaries.changes_since(snapshot.progress(SILVER_SUMMARIES.name))
    if changes is None:
        table.replace(
            _rollup_from_summaries(table.spec, summaries.read(), rules),
            token,
            snapshot.version,
        )
    elif changes.days:
        rollup = _rollup_from_summaries(table.spec, summaries.read(changes.days), rules)
        table.replace_days(rollup, changes.days, token, snapshot.version)


def _rollup_from_summaries(
    spec: TableSpec, summaries: DataFrame, rules: Rules
) -> DataFrame:
    if spec == FRAUD_METRICS:
        return gold.fraud_metrics_from_summaries(summaries)
    return gold.merchant_analytics_from_totals(
        summaries.filter(F.isnotnull("merchant")), rules
    )


def _filter_loaded_by(silver: DataFrame, cutoff: datetime) -> DataFrame:
    return silver.filter(
        enrichment.load_time_filter(
            lambda load_time: load_time <= utc.timestamp_literal(cutoff)
        )
    )


def _write_rollups(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    silver: DataFrame,
    rules: Rules,
    write: Callable[[Table, DataFrame], object],
) -> None:
    """Call `write` with each table and its rollup, scanning `silver` only once."""
    if len(specs) == 1:
        write(warehouse.table(specs[0]), _ROLLUPS[specs[0]](silver, rules))
        return
    with cached(gold.hour_summaries(silver, rules)) as summaries:
        rollups = {
            warehouse.table(spec): _rollup_from_summaries(spec, summaries, rules)
            for spec in specs
        }
        run_concurrently(
            warehouse.spark, *(partial(write, *pair) for pair in rollups.items())
        )
