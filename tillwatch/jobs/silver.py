"""Jobs that load and repair the silver table of typed, enriched transactions.

Loads are idempotent: they skip ids already in silver and commit atomically, so a rerun or a retry
after a crash adds no duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions import enrichment, utc
from tillwatch.jobs import upkeep
from tillwatch.operators import gold, messages, schedule, silver
from tillwatch.operators.skew import join_lookup
from tillwatch.parallel import run_concurrently
from tillwatch.rules import CURRENT_RULES, EARLIER_RULES, Rules
from tillwatch.sources.known_ids import lookup_existing_ids
from tillwatch.sources.scratch import cached, materialize
from tillwatch.sources.table import Snapshot, Table
from tillwatch.sources.warehouse import Warehouse


class InvalidMessagesError(ValueError):
    """Raised when an all-or-nothing load finds messages that have an id but are invalid."""


class MissingRequiredValuesError(ValueError):
    """Raised before a write when required columns have nulls. `report` has per-column counts."""

    def __init__(self, null_counts: dict[str, int], report: DataFrame):
        super().__init__(
            f"nothing was written, because required columns have nulls: {null_counts}"
        )
        self.report = report


@dataclass(frozen=True)
class LoadPolicy:
    """How a load handles invalid messages and duplicate ids.

    By default, invalid messages go to the dead-letter table, and the first valid message is loaded
    for each id that has never been in silver.

    `all_or_nothing` drops messages without an id and raises `InvalidMessagesError` for any other
    invalid message. `keep_repeats` loads all messages for a new id without deduplicating them.
    """

    all_or_nothing: bool = False
    keep_repeats: bool = False


DEFAULT_POLICY = LoadPolicy()


def load(
    warehouse: Warehouse,
    run_time: datetime,
    lookback: timedelta = schedule.SILVER_LOOKBACK,
    rules: Rules = CURRENT_RULES,
    policy: LoadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Load the messages that arrived in bronze strictly after `run_time - lookback`.

    Returns the rows appended to silver.
    """
    start = utc.to_utc(run_time) - lookback
    bronze_df = warehouse.bronze.read(since=start + timedelta(microseconds=1))
    return load_messages(warehouse, bronze_df, run_time, rules, policy)


def load_messages(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    run_time: datetime,
    rules: Rules = CURRENT_RULES,
    policy: LoadPolicy = DEFAULT_POLICY,
    token: str | None = None,
) -> DataFrame:
    """Load the given bronze rows into silver. Streams pass their micro-batch's idempotency `token`.

    Each payload is parsed once, and the raw payload is retained only for invalid messages.
    """
    schemas.BRONZE.check(bronze_df.schema)
    is_rejected = F.isnotnull("reject_reason")
    raw_columns = {
        name: F.when(is_rejected, F.col(name)) for name in ("data", "attributes")
    }
    dead_letters = warehouse.dead_letters
    with cached(messages.parse(bronze_df).withColumns(raw_columns)) as parsed:

        def append_valid() -> DataFrame:
            return _append_new(
                warehouse.silver, bronze_df, parsed, run_time, rules, policy, token
            )

        def quarantine_rejected() -> None:
            # Lookback windows overlap, so without a token, deduplicate against stored dead letters.
            (dead_letters.append if token else dead_letters.append_once)(
                messages.select_rejected(parsed), token
            )

        if policy.all_or_nothing:
            _raise_on_invalid_messages(parsed)
            return append_valid()
        return run_concurrently(warehouse.spark, append_valid, quarantine_rejected)[0]


def backfill(
    warehouse: Warehouse, run_time: datetime, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Scan all of bronze and load transactions missing from silver after a pause or failed runs."""
    bronze = warehouse.bronze.snapshot()
    return _load_from_bronze(warehouse, bronze, bronze.read(), run_time, rules)


def catch_up(
    warehouse: Warehouse, run_time: datetime, rules: Rules = CURRENT_RULES
) -> None:
    """Backfill incrementally, reading only the bronze changes since the last processed version."""
    bronze = warehouse.bronze.snapshot()
    source_name = schemas.BRONZE.name
    changes = bronze.changes_since(warehouse.silver.snapshot().progress(source_name))
    if changes is None or changes.days:
        new_rows = (
            bronze.read()
            if changes is None
            else changes.rows.union(bronze.read(changes.reread))
        )
        _load_from_bronze(
            warehouse,
            bronze,
            new_rows,
            run_time,
            rules,
            f"{source_name}-{bronze.version}",
        )
    else:
        upkeep.append_incremental(bronze, warehouse.dead_letters, messages.invalid)


def _load_from_bronze(
    warehouse: Warehouse,
    bronze: Snapshot,
    bronze_df: DataFrame,
    run_time: datetime,
    rules: Rules,
    token: str | None = None,
) -> DataFrame:
    """Load input that may be too large to cache. Rejects come from a scan that parses few rows."""
    parsed = messages.parse(bronze_df)
    table = warehouse.silver
    appended, _ = run_concurrently(
        warehouse.spark,
        lambda: _append_new(
            table, bronze_df, parsed, run_time, rules, DEFAULT_POLICY, token
        ),
        lambda: upkeep.append_incremental(
            bronze, warehouse.dead_letters, messages.invalid
        ),
    )
    return appended


def _append_new(
    table: Table,
    bronze_df: DataFrame,
    parsed: DataFrame,
    run_time: datetime,
    rules: Rules,
    policy: LoadPolicy,
    token: str | None,
) -> DataFrame:
    """Append valid messages with new ids, without shuffling raw payloads or stored ids."""
    snapshot = table.snapshot()
    with cached(silver.first_arrivals(parsed)) as earliest:
        id_count, tie_count = earliest.agg(
            F.count("*"), F.count_if("contested")
        ).first()
        if policy.keep_repeats:
            existing_ids = lookup_existing_ids(snapshot, earliest, id_count)
            new_rows = join_lookup(
                messages.select_valid(parsed),
                existing_ids,
                silver.ID_COLUMNS,
                "left_anti",
            )
        else:
            new_rows = (
                silver.resolve_ties(earliest, bronze_df) if tie_count else earliest
            )
            if not snapshot.is_blank():
                new_rows = new_rows.join(
                    lookup_existing_ids(snapshot, earliest, id_count),
                    silver.ID_COLUMNS,
                    "left_anti",
                )
        return table.append(
            silver.to_silver(new_rows, run_time, rules), token, snapshot.version
        )


def load_typed(
    warehouse: Warehouse, run_time: datetime, rules: Rules = EARLIER_RULES
) -> DataFrame:
    """Load all of typed bronze, by default with the earlier category map. Returns the new rows.

    Rows with a missing field or a non-finite amount go to `typed_dead_letters`.
    """
    validated = messages.validate_typed(warehouse.typed_bronze.read())
    snapshot = warehouse.silver.snapshot()
    new_rows = silver.first_typed_rows(validated).join(
        _ids(snapshot.read()), silver.ID_COLUMNS, "left_anti"
    )
    enriched = silver.to_silver(new_rows, run_time, rules)
    appended, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.silver.append(enriched, read_at=snapshot.version),
        lambda: warehouse.typed_dead_letters.append_once(
            messages.select_rejected(validated)
        ),
    )
    return appended


def append_checked(table: Table, df: DataFrame) -> DataFrame:
    """Append `df` if its required columns have no nulls, and return the validation report.

    A plain write fails on the first null. This validates all rows before writing, so that
    `MissingRequiredValuesError` can list every failing column.
    """
    report = materialize(silver.required_column_report(df, table.spec))
    if null_counts := dict(
        report.filter("NOT passed").select("column_name", "null_rows").collect()
    ):
        raise MissingRequiredValuesError(null_counts, report)
    table.append(df)
    return report


def catch_up_strictly(
    warehouse: Warehouse,
    runs: DataFrame,
    lookback: timedelta = schedule.SILVER_LOOKBACK,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Replay every scheduled silver run under the all-or-nothing policy and report on each.

    Equivalent to executing the runs sequentially, each keeping the duplicates it reads. No loop is
    needed: whether a run fails depends only on its own messages, and each id is inserted by the
    first committed run that reads it.
    """
    run_times = schedule.run_times(runs, "silver", succeeded_only=False)
    bronze_df = warehouse.bronze.read().filter(F.isnotnull("publish_time"))
    columns = [*schemas.TRANSACTIONS.columns, "publish_time", "reject_reason"]
    parsed = materialize(messages.parse(bronze_df).select(columns))
    outcomes = materialize(schedule.strict_run_outcomes(parsed, run_times, lookback))
    committed = outcomes.filter(F.col("outcome") == "committed")
    ingestion_col = "ingestion_timestamp"
    in_window = schedule.with_next_run(
        messages.select_valid(parsed, ["publish_time"]),
        F.col("publish_time"),
        committed,
        ingestion_col,
    ).filter(schedule.within_lookback(F.col(ingestion_col), lookback))
    first_runs = in_window.groupBy(silver.ID_COLUMNS).agg(
        F.min(ingestion_col).alias(ingestion_col)
    )
    snapshot = warehouse.silver.snapshot()
    new_ids = first_runs.join(_ids(snapshot.read()), silver.ID_COLUMNS, "left_anti")
    new_rows = join_lookup(
        in_window, new_ids, [*silver.ID_COLUMNS, ingestion_col], "left_semi"
    )
    appended = warehouse.silver.append(
        silver.enrich(new_rows, rules), read_at=snapshot.version
    )

    counts_per_run = appended.groupBy(F.col(ingestion_col).alias("run_time")).agg(
        F.count("*").alias("rows_added")
    )
    report = outcomes.join(counts_per_run, "run_time", "left").fillna(0, ["rows_added"])
    return report.select(
        "run_time", "messages_seen", "bad_messages", "outcome", "rows_added"
    )


def rebuild_from_both_bronzes(
    warehouse: Warehouse, run_time: datetime, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Rebuild silver from the overlapping typed and JSON bronze tables, deduplicating across both.

    Returns the new rows with their `origin`.
    """
    version = warehouse.silver.version()
    typed = messages.validate_typed(warehouse.typed_bronze.read())
    raw = warehouse.bronze.read()
    deduplicated = silver.to_silver(
        silver.first_across_sources(messages.parse(raw), typed), run_time, rules
    )
    with_origin = warehouse.silver.with_extra(
        schemas.required("origin", schemas.STRING)
    )
    run_concurrently(
        warehouse.spark,
        lambda: with_origin.replace(deduplicated, read_at=version),
        lambda: warehouse.dead_letters.append_once(messages.invalid(raw)),
        lambda: warehouse.typed_dead_letters.append_once(
            messages.select_rejected(typed)
        ),
    )
    return with_origin.read()


def deduplicate(warehouse: Warehouse) -> DataFrame:
    """Rewrite silver with one row per id. Returns the rows with each id's prior count in `copies`.

    The existing rows stay in place until the rewrite is complete.
    """
    with_copies = warehouse.silver.with_extra(schemas.required("copies", schemas.LONG))
    snapshot = warehouse.silver.snapshot()
    with_copies.replace(silver.deduplicate(snapshot.read()), read_at=snapshot.version)
    return with_copies.read()


def recategorize(
    warehouse: Warehouse, old: Rules = EARLIER_RULES, new: Rules = CURRENT_RULES
) -> DataFrame:
    """Migrate silver and the gold merchant table from the `old` category map to the `new` one.

    Only rows that still have their old category are updated, and only the affected day partitions
    are rewritten. Returns transaction and merchant-hour counts per day and category pair.
    """
    merchant = F.col("merchant")
    stored_category = F.col("merchant_category")
    has_old_category = stored_category == enrichment.merchant_category(merchant, old)
    new_category = F.when(
        has_old_category, enrichment.merchant_category(merchant, new)
    ).otherwise(stored_category)

    original = warehouse.silver.read()
    run_concurrently(
        warehouse.spark,
        lambda: _update_category(warehouse.silver, new_category),
        lambda: _update_category(warehouse.merchant_analytics, new_category),
    )
    category_columns = [
        stored_category.alias("old_category"),
        new_category.alias("new_category"),
    ]
    hourly = (
        gold.with_hour(original)
        .groupBy("merchant", gold.HOUR_COLUMN, *category_columns)
        .count()
    )
    by_day = hourly.groupBy(
        utc.date_of(gold.HOUR_COLUMN).alias("event_date"),
        "old_category",
        "new_category",
    )
    return by_day.agg(
        F.sum("count").alias("transactions"), F.count("*").alias("merchant_hours")
    ).withColumn("changed", ~F.col("old_category").eqNullSafe(F.col("new_category")))


def _update_category(table: Table, category: Column) -> None:
    snapshot = table.snapshot()
    if days := table.days_of(
        snapshot.read().filter(category != F.col("merchant_category"))
    ):
        updated = snapshot.read(days).withColumn("merchant_category", category)
        table.replace_days(updated, read_at=snapshot.version)


def _ids(df: DataFrame) -> DataFrame:
    """Select distinct ids, so that duplicates are removed before a join shuffles them."""
    return df.select(silver.ID_COLUMNS).distinct()


def _raise_on_invalid_messages(parsed: DataFrame) -> None:
    invalid = messages.select_rejected(parsed).filter(F.isnotnull("transaction_id"))
    if reason_counts := dict(invalid.groupBy("reject_reason").count().collect()):
        raise InvalidMessagesError(
            f"nothing was loaded, because of invalid messages: {reason_counts}"
        )
