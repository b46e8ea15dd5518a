"""Streaming ingestion: bronze landing, silver loading, deduplication and health monitoring."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.functions import utc
from tillwatch.jobs import bronze, silver
from tillwatch.operators import ingest_health, messages
from tillwatch.parallel import run_concurrently
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TableSpec,
    optional,
    required,
)
from tillwatch.sources.scratch import cached
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import following
from tillwatch.streaming.batches import (
    TRIGGER_NO_DELAY,
    KeyedSink,
    skip_replayed_batch,
    start_foreach_batch,
)

SILVER_INTERVAL = timedelta(minutes=30)
DEDUP_SPREAD = 64

REJECTED_LINES = TableSpec(
    "rejected_lines",
    (
        optional("data", STRING),
        required("source_file", STRING),
        required("reject_reason", STRING),
    ),
)

FIRST_DELIVERIES = TableSpec(
    "first_deliveries",
    (
        required("transaction_id", STRING),
        required("message_id", STRING),
        required("publish_time", TIMESTAMP),
    ),
)

OVERDUE_DELIVERIES = TableSpec("overdue_deliveries", FIRST_DELIVERIES.fields[1:])

DEDUP_CLOCK = TableSpec("repeat_filter_clock", (optional("newest_micros", LONG),))

INGEST_HEALTH = TableSpec(
    "ingest_health",
    (
        optional("subscription_name", STRING),
        required("window_start", TIMESTAMP),
        required("messages", LONG),
        required("payload_bytes", LONG),
        required("malformed", LONG),
        required("invalid_fields", LONG),
        required("reject_rate", DOUBLE),
    ),
)


def start_landing(
    warehouse: Warehouse,
    deliveries: DataFrame,
    subscription: str = bronze.DEFAULT_SUBSCRIPTION,
    every: timedelta | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Stream deliveries into bronze, quarantining those that aren't valid UTF-8."""

    def write_batch(batch_df: DataFrame, token: str) -> None:
        bronze.land(warehouse, batch_df, subscription, token)

    return start_foreach_batch(
        warehouse, f"landing-{subscription}", deliveries, write_batch, every
    )


def start_typed_landing(
    warehouse: Warehouse,
    deliveries: DataFrame,
    subscription: str = bronze.TYPED_SUBSCRIPTION,
    every: timedelta | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Stream deliveries into typed bronze, with one column per payload field."""

    def write_batch(batch_df: DataFrame, token: str) -> None:
        bronze.land_typed(warehouse, batch_df, subscription, token)

    return start_foreach_batch(
        warehouse, f"typed-landing-{subscription}", deliveries, write_batch, every
    )


def start_silver_load(
    warehouse: Warehouse,
    arrivals: DataFrame | None = None,
    every: timedelta | None = SILVER_INTERVAL,
    rules: Rules = CURRENT_RULES,
    policy: silver.LoadPolicy = silver.DEFAULT_POLICY,
) -> StreamingQuery:
    """Load silver from a stream of bronze rows, defaulting to the warehouse's bronze table.

    Progress is tracked by the checkpoint instead of a lookback window, so pausing never loses
    messages. IDs are deduplicated against silver, so duplicates are dropped however late they arrive.
    """

    def load_batch(batch_df: DataFrame, token: str) -> None:
        silver.load_messages(
            warehouse, batch_df, datetime.now(UTC), rules, policy, token
        )

    if arrivals is None:
        arrivals = following.stream(warehouse, schemas.BRONZE, "silver-load")
    return start_foreach_batch(warehouse, "silver-load", arrivals, load_batch, every)


def start_line_load(
    warehouse: Warehouse, lines: DataFrame, every: timedelta | None = TRIGGER_NO_DELAY
) -> StreamingQuery:
    """Load `stream_payload_files` into `transactions`, routing invalid lines to `rejected_lines`."""
    transactions_table = warehouse.table(schemas.TRANSACTIONS)
    rejected_table = warehouse.table(REJECTED_LINES)

    def load_batch(batch_df: DataFrame, token: str) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: transactions_table.append(
                messages.select_valid(messages.parse(batch_df)), token
            ),
            lambda: rejected_table.append(
                messages.invalid(batch_df).hint("rebalance"), token
            ),
        )

    return start_foreach_batch(warehouse, "line-load", lines, load_batch, every)


def deduplicate_within_watermark(
    deliveries: DataFrame, within: timedelta = utc.HOUR
) -> DataFrame:
    """Return delivery IDs and metadata, deduplicated by transaction ID over the `within` interval.

    State expires by publish time rather than the payload's event time, so old transactions are kept.
    Spark does no map-side deduplication before shuffling rows to the state store, so a salted
    stage runs first to spread a hot key across many tasks.
    """
    bronze_df = messages.with_transaction_id(
        messages.to_bronze(deliveries, bronze.DEFAULT_SUBSCRIPTION)
    )
    return (
        bronze_df.filter(F.isnotnull("transaction_id"))
        .select(
            *FIRST_DELIVERIES.columns,
            (F.spark_partition_id() % DEDUP_SPREAD).alias("salt"),
        )
        .withWatermark("publish_time", f"{utc.micros(within)} microseconds")
        .dropDuplicatesWithinWatermark(["transaction_id", "salt"])
        .drop("salt")
        .dropDuplicatesWithinWatermark(["transaction_id"])
    )


def start_repeat_filter(
    warehouse: Warehouse,
    deliveries: DataFrame,
    within: timedelta = utc.HOUR,
    every: timedelta | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Append the output of `deduplicate_within_watermark` to `first_deliveries`.

    Spark drops rows that arrive behind the watermark, whether or not they are duplicates. These
    deliveries are recorded in `overdue_deliveries` to avoid silent data loss.
    """
    specs = FIRST_DELIVERIES, OVERDUE_DELIVERIES, DEDUP_CLOCK
    deduped_table, overdue_table, high_water_mark_table = map(warehouse.table, specs)
    publish_micros = F.unix_micros("publish_time")

    def write_batch(batch_df: DataFrame, token: str) -> None:
        if skip_replayed_batch(high_water_mark_table, batch_df, token):
            return
        prev_max = F.lit(
            None
            if high_water_mark_table.is_blank()
            else high_water_mark_table.read().first()[0]
        ).cast("long")
        with cached(batch_df) as cached_df:
            deduped_df = cached_df.filter(F.isnotnull("transaction_id"))
            late_df = cached_df.filter(publish_micros <= prev_max - utc.micros(within))
            run_concurrently(
                warehouse.spark,
                lambda: deduped_table.append(deduped_df, token),
                lambda: overdue_table.append(_get_dropped_deliveries(late_df), token),
            )
            new_max = F.greatest(F.max(publish_micros), prev_max).alias("newest_micros")
            high_water_mark_table.replace(cached_df.agg(new_max), token)

    # A copy of each delivery's metadata bypasses deduplication, identified by a null transaction ID.
    combined_df = deduplicate_within_watermark(deliveries, within).unionByName(
        deliveries.select(OVERDUE_DELIVERIES.columns), allowMissingColumns=True
    )
    return start_foreach_batch(
        warehouse, "repeat-filter", combined_df, write_batch, every
    )


def _get_dropped_deliveries(late_df: DataFrame) -> DataFrame:
    counts_df = late_df.groupBy(OVERDUE_DELIVERIES.columns).agg(
        F.count("transaction_id").alias("passed")
    )
    return counts_df.filter(F.col("passed") == 0)


def get_health_sink(warehouse: Warehouse) -> KeyedSink:
    """Return the `ingest_health` sink that `start_monitor` writes to."""
    return KeyedSink(warehouse, INGEST_HEALTH, ["subscription_name", "window_start"])


def start_monitor(
    warehouse: Warehouse,
    arrivals: DataFrame | None = None,
    every: timedelta | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Count messages, bytes and rejects per subscription and 30-minute window, including all late data."""
    if arrivals is None:
        arrivals = following.stream(warehouse, schemas.BRONZE, "monitor")
    health_df = ingest_health.rejects_by_window(arrivals)
    return start_foreach_batch(
        warehouse,
        "monitor",
        health_df,
        get_health_sink(warehouse).write,
        every,
        "update",
    )
