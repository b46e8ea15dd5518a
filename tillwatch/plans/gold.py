"""Plans that build and refresh the gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import gold as jobs
from tillwatch.jobs import medallion
from tillwatch.operators import gold
from tillwatch.plans.inputs import LATEST_LOAD, Inputs
from tillwatch.schemas import FRAUD_METRICS, MERCHANT_ANALYTICS, SILVER, TableSpec

RUN_TIMES = (
    datetime(2026, 3, 29, 6, 45, tzinfo=UTC),
    datetime(2026, 3, 29, 18, 45, tzinfo=UTC),
)
FIRST_BUILD = datetime(2026, 3, 28, 12, tzinfo=UTC)


def gold_fraud_metrics(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Build gold fraud metrics with insert-only runs at the given times."""
    return _build_incrementally(Inputs(spark, data_dir), FRAUD_METRICS, run_times)


def gold_merchant_analytics(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Build gold merchant analytics with insert-only runs at the given times."""
    return _build_incrementally(Inputs(spark, data_dir), MERCHANT_ANALYTICS, run_times)


def gold_fraud_metrics_refresh(
    spark: SparkSession, data_dir: str, first_build: datetime = FIRST_BUILD
) -> DataFrame:
    """Build gold fraud metrics, then refresh with rows loaded after `first_build`."""
    return _build_and_refresh(
        Inputs(spark, data_dir), FRAUD_METRICS, first_build, "total_transactions"
    )


def gold_merchant_analytics_refresh(
    spark: SparkSession, data_dir: str, first_build: datetime = FIRST_BUILD
) -> DataFrame:
    """Build gold merchant analytics, then refresh with rows loaded after `first_build`."""
    return _build_and_refresh(
        Inputs(spark, data_dir), MERCHANT_ANALYTICS, first_build, "transaction_count"
    )


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both gold tables and return fraud metrics with hourly merchant row counts."""
    warehouse = Inputs(spark, data_dir).warehouse(SILVER)
    jobs.rebuild(warehouse)
    grouped_by_hour = warehouse.merchant_analytics.read().groupBy(gold.HOUR_COLUMN)
    merchant_counts_df = grouped_by_hour.agg(F.count("*").alias("merchant_rows"))
    return warehouse.fraud_metrics.read().join(merchant_counts_df, gold.HOUR_COLUMN)


def medallion_end_to_end(
    spark: SparkSession, data_dir: str, run_time: datetime = LATEST_LOAD
) -> DataFrame:
    """Run the medallion pipeline on the entire topic and return gold fraud metrics."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    medallion.run(warehouse, inputs.path("topic_messages"), run_time)
    return warehouse.fraud_metrics.read()


def _build_incrementally(
    inputs: Inputs, spec: TableSpec, run_times: Sequence[datetime]
) -> DataFrame:
    warehouse = inputs.warehouse(SILVER)
    for run_time in run_times:
        jobs.append_recent(warehouse, spec, run_time)
    return warehouse.table(spec).read()


def _build_and_refresh(
    inputs: Inputs, spec: TableSpec, first_build: datetime, count: str
) -> DataFrame:
    warehouse = inputs.warehouse(SILVER)
    jobs.rebuild(warehouse, [spec], loaded_by=first_build)
    before_df = warehouse.table(spec).read()
    jobs.refresh_loaded_after(warehouse, first_build, [spec])
    return gold.with_refresh_action(
        before_df, warehouse.table(spec).read(), jobs.KEYS[spec], count
    )
