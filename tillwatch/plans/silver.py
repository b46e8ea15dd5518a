"""Plans that load, repair and inspect the silver layer."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import silver as jobs
from tillwatch.operators import silver
from tillwatch.plans.inputs import LATEST_LOAD, Inputs
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.schemas import BRONZE, SILVER, SILVER_CORE, TRANSACTIONS, TYPED_BRONZE

log = logging.getLogger(__name__)


def silver_incremental_load(
    spark: SparkSession, data_dir: str, run_time: datetime = LATEST_LOAD
) -> DataFrame:
    """Run one half-hourly silver load on the last hour of bronze and return the inserted rows."""
    return jobs.load(Inputs(spark, data_dir).warehouse(BRONZE, SILVER), run_time)


def silver_load_keeping_repeats(
    spark: SparkSession, data_dir: str, run_time: datetime = LATEST_LOAD
) -> DataFrame:
    """Return a half-hourly load's inserts, skipping existing IDs but keeping in-batch duplicates."""
    warehouse = Inputs(spark, data_dir).warehouse(BRONZE, SILVER)
    return jobs.load(warehouse, run_time, policy=jobs.LoadPolicy(keep_repeats=True))


def silver_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = LATEST_LOAD
) -> DataFrame:
    """Backfill silver from all of bronze and return the inserted rows."""
    return jobs.backfill(Inputs(spark, data_dir).warehouse(BRONZE, SILVER), run_time)


def silver_from_typed_bronze(
    spark: SparkSession, data_dir: str, run_time: datetime = LATEST_LOAD
) -> DataFrame:
    """Load all of typed bronze into silver and return the inserted rows."""
    return jobs.load_typed(
        Inputs(spark, data_dir).warehouse(TYPED_BRONZE, SILVER), run_time
    )


def silver_strict_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each scheduled silver run, where any invalid message fails the run."""
    inputs = Inputs(spark, data_dir)
    return jobs.catch_up_strictly(inputs.warehouse(BRONZE, SILVER), inputs.runs())


def silver_rebuild_from_both_bronzes(
    spark: SparkSession, data_dir: str, run_time: datetime = LATEST_LOAD
) -> DataFrame:
    """Rebuild silver from typed and JSON bronze and return each row with its source."""
    warehouse = Inputs(spark, data_dir).warehouse(BRONZE, TYPED_BRONZE)
    return jobs.rebuild_from_both_bronzes(warehouse, run_time).drop(
        "ingestion_timestamp"
    )


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver by transaction ID and return it with the original row count per ID."""
    deduplicated_df = jobs.deduplicate(Inputs(spark, data_dir).warehouse(SILVER))
    return deduplicated_df.select(*SILVER_CORE.columns, "copies")


def enrich_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Enrich each transaction with its category, risk score, amount bucket, hour and weekday."""
    return silver.enrich(Inputs(spark, data_dir).silver_core(), rules).drop(
        "ingestion_timestamp"
    )


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk transactions for review."""
    return silver.high_risk(Inputs(spark, data_dir).silver())


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a validated append of typed bronze and report violations per required column."""
    inputs = Inputs(spark, data_dir)
    typed_df = inputs.typed_bronze().withColumnRenamed(
        "timestamp", "transaction_timestamp"
    )
    try:
        return jobs.append_checked(inputs.warehouse().table(TRANSACTIONS), typed_df)
    except jobs.MissingRequiredValuesError as error:
        log.info("%s", error)
        return error.report


def silver_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return a few silver rows to confirm that the table is being populated."""
    return Inputs(spark, data_dir).silver_core().limit(rows)
