"""Plans that audit pipeline health and data completeness."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import audits, ingest_health, merchants, messages, schedule
from tillwatch.plans.inputs import Inputs

CHECK_TIME = datetime(2026, 3, 29, 18, 45, tzinfo=UTC)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reach each layer from bronze, accounting for every message."""
    return ingest_health.layer_counts(Inputs(spark, data_dir).bronze())


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and overall bronze throughput in messages per second."""
    return ingest_health.throughput(Inputs(spark, data_dir).bronze())


def arrival_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction arrival lag by hour, to check that the lookbacks are long enough."""
    return ingest_health.arrival_lag_by_hour(Inputs(spark, data_dir).bronze())


def ingestion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over five minutes in which no messages reached bronze."""
    return ingest_health.gaps(Inputs(spark, data_dir).bronze())


def dead_letter_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start, end and size of each burst of invalid messages, by error type."""
    return ingest_health.reject_spells(
        messages.invalid(Inputs(spark, data_dir).bronze())
    )


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each duplicated transaction was delivered to bronze more than once."""
    return audits.duplicate_deliveries(Inputs(spark, data_dir).bronze())


def attribute_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose id attribute is missing or does not match the payload."""
    return audits.attribute_id_mismatches(Inputs(spark, data_dir).bronze())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in payloads each day."""
    return audits.schema_drift(Inputs(spark, data_dir).bronze())


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver, reporting matches and discrepancies per day."""
    inputs = Inputs(spark, data_dir)
    return audits.reconciliation(inputs.bronze(), inputs.silver_core())


def messages_missed_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze messages that need a backfill because no successful silver run covered them."""
    inputs = Inputs(spark, data_dir)
    return schedule.missed_messages(inputs.bronze(), inputs.runs())


def silver_lookback_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missed messages and read amplification for lookbacks from 15 minutes to a day."""
    inputs = Inputs(spark, data_dir)
    return schedule.lookback_sweep(inputs.bronze(), inputs.runs())


def schedule_stalls(
    spark: SparkSession, data_dir: str, check_time: datetime = CHECK_TIME
) -> DataFrame:
    """Find periods when a scheduled job was overdue for a successful run, with their backlogs."""
    inputs = Inputs(spark, data_dir)
    return schedule.find_stalls(
        inputs.runs(), inputs.bronze(), inputs.silver_core(), check_time
    )


def gold_frozen_hour_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each hour for late-arriving transactions missing from the insert-only gold tables."""
    inputs = Inputs(spark, data_dir)
    return schedule.insert_only_hourly_counts(inputs.silver_core(), inputs.runs())


def merchant_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant names that differ only in case or separators but are aggregated separately."""
    return merchants.spelling_variants(Inputs(spark, data_dir).silver_core())
