"""Plans for dashboard charts and analyst crosstab reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.gold import rebuild
from tillwatch.operators import dashboards, gold, reports
from tillwatch.plans.inputs import Inputs
from tillwatch.schemas import FRAUD_METRICS, MERCHANT_ANALYTICS, SILVER, TableSpec


def _build_gold_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Build the gold table that a chart reads, since the data directory has no gold tables."""
    warehouse = Inputs(spark, data_dir).warehouse(SILVER)
    rebuild(warehouse, [spec])
    return warehouse.table(spec).read()


def fraud_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly fraud rate for the line chart."""
    return dashboards.fraud_rate_trend(
        _build_gold_table(spark, data_dir, FRAUD_METRICS)
    )


def volume_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total amount for the scorecard."""
    return dashboards.volume_scorecard(
        _build_gold_table(spark, data_dir, FRAUD_METRICS)
    )


def fraud_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakdown of fraudulent and legitimate transactions for the pie chart."""
    return dashboards.fraud_distribution(
        _build_gold_table(spark, data_dir, FRAUD_METRICS)
    )


def hourly_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics from the 24 most recent hours for the dashboard table."""
    return dashboards.newest_hours(_build_gold_table(spark, data_dir, FRAUD_METRICS))


def top_merchants_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by total amount for the bar chart."""
    return dashboards.top_merchants_by_volume(
        _build_gold_table(spark, data_dir, MERCHANT_ANALYTICS)
    )


def top_merchant_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top merchant by transaction count, with its share and tie count."""
    return gold.top_merchants_per_hour(Inputs(spark, data_dir).silver_core())


def category_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and fraud metrics by day and category, including totals."""
    return reports.category_daily_rollup(Inputs(spark, data_dir).silver())


def fraud_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate fraud by day of week and hour of day."""
    return reports.fraud_by_weekday_hour(Inputs(spark, data_dir).silver())


def risk_by_amount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk scores and the amount at risk by category and amount bucket."""
    return reports.risk_by_amount_bucket(Inputs(spark, data_dir).silver())
