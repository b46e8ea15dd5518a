"""Ingestion and maintenance jobs for the bronze layer."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions import payload, utc
from tillwatch.jobs import upkeep
from tillwatch.operators import bloom, messages
from tillwatch.parallel import run_concurrently
from tillwatch.sources.scratch import materialize
from tillwatch.sources.warehouse import Warehouse

DEFAULT_SUBSCRIPTION = "landing-main"
TYPED_SUBSCRIPTION = "landing-typed"
RETENTION = timedelta(hours=24)


def land(
    warehouse: Warehouse,
    raw_df: DataFrame,
    subscription: str = DEFAULT_SUBSCRIPTION,
    token: str | None = None,
) -> DataFrame:
    """Append raw messages to bronze, quarantining those that aren't valid UTF-8.

    Returns the appended rows. Redeliveries are kept as duplicates, so only the idempotency `token`
    distinguishes a retry from new deliveries. `streaming.ingest.start_landing` assigns one to
    each batch of files.
    """
    schemas.MESSAGES.check(raw_df.schema)
    bronze_df = messages.to_bronze(raw_df, subscription)
    undecodable_df = messages.undecodable(raw_df, subscription)
    appended_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.bronze.append(bronze_df, token),
        lambda: warehouse.undecodable.append(undecodable_df, token),
    )
    return appended_df


def land_typed(
    warehouse: Warehouse,
    raw_df: DataFrame,
    subscription: str = TYPED_SUBSCRIPTION,
    token: str | None = None,
) -> DataFrame:
    """Append messages to typed bronze, one column per payload field, and return the new rows.

    Only the transaction id is required; messages without one are dead-lettered. See `land` for
    `token`.
    """
    schemas.MESSAGES.check(raw_df.schema)
    bronze_df = messages.to_bronze(raw_df, subscription)
    has_id = F.isnotnull("transaction_id")
    parsed_df = messages.parse(bronze_df).withColumnRenamed(
        "transaction_timestamp", "timestamp"
    )
    appended_df, _, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.typed_bronze.append(parsed_df.filter(has_id), token),
        lambda: warehouse.dead_letters.append(
            messages.invalid(bronze_df).filter(~has_id), token
        ),
        lambda: warehouse.undecodable.append(
            messages.undecodable(raw_df, subscription), token
        ),
    )
    return appended_df


def route(warehouse: Warehouse) -> None:
    """Incrementally split bronze into `valid_messages` and `dead_letters`."""

    def parse_valid(df: DataFrame) -> DataFrame:
        return messages.parse(df).filter(F.isnull("reject_reason"))

    snapshot = warehouse.bronze.snapshot()
    run_concurrently(
        warehouse.spark,
        lambda: upkeep.append_incremental(
            snapshot, warehouse.table(schemas.VALID_MESSAGES), parse_valid
        ),
        lambda: upkeep.append_incremental(
            snapshot, warehouse.dead_letters, messages.invalid
        ),
    )


def redrive(
    warehouse: Warehouse,
    dead_letter_df: DataFrame,
    subscription: str = DEFAULT_SUBSCRIPTION,
    bronze_df: DataFrame | None = None,
) -> DataFrame:
    """Re-ingest each dead-lettered message once, skipping those already in bronze.

    Returns one row per message with its number of `deliveries` and its `outcome`:
    'already_landed', 'undecodable' or 'landed'. `data` is null unless the outcome is 'landed'.
    `bronze_df` holds the rows to deduplicate against and defaults to the current bronze table.
    """
    schemas.MESSAGES.check(dead_letter_df.schema)
    bronze_ids = (warehouse.bronze.read() if bronze_df is None else bronze_df).select(
        "message_id"
    )
    seen_ids = bloom.prefilter(bronze_ids, dead_letter_df, ["message_id"]).distinct()
    # Redeliveries of a message are identical, so deduplication can keep any of them.
    deduped_df = dead_letter_df.groupBy("message_id").agg(
        *(F.first(name).alias(name) for name in ("data", "attributes", "publish_time")),
        F.count("*").alias("deliveries"),
    )
    outcome = (
        F.when(F.col("_landed"), "already_landed")
        .when(payload.is_decodable(F.col("data")), "landed")
        .otherwise(messages.UNDECODABLE)
    )
    joined_df = deduped_df.join(
        seen_ids.withColumn("_landed", F.lit(True)), "message_id", "left"
    )
    result_df = materialize(joined_df.withColumn("outcome", outcome).drop("_landed"))

    missing_df = result_df.filter(F.col("outcome") != "already_landed")
    undecodable_df = messages.undecodable(missing_df, subscription)
    quarantined_ids = warehouse.undecodable.read().select("message_id").distinct()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.bronze.append(messages.to_bronze(missing_df, subscription)),
        lambda: warehouse.undecodable.append(
            undecodable_df.join(quarantined_ids, "message_id", "left_anti")
        ),
    )
    text = F.when(F.col("outcome") == "landed", F.col("data").cast("string"))
    return result_df.select(
        "message_id", "publish_time", "deliveries", "outcome", text.alias("data")
    )


def expire(
    warehouse: Warehouse, run_time: datetime, retention: timedelta = RETENTION
) -> list[str]:
    """Drop bronze partitions whose day ended at least `retention` before `run_time`.

    Rows without a publish time never expire, and retained files are not rewritten. Expired files
    written by this run are deleted. Older files are only removed from the table; their directories
    are returned for the storage owner to delete.
    """
    bronze = warehouse.bronze
    cutoff_date = (utc.to_utc(run_time) - retention).date()
    expired_days = [
        day for day in bronze.days() if day is not None and day < cutoff_date
    ]
    if expired_days:
        bronze.drop_days(expired_days)
        bronze.remove_own_unused()
    return bronze.unused_folders()
