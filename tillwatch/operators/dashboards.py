"""Queries for the dashboard charts. They read only gold tables, never silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators import gold


def _sum_or_zero(col_name: str) -> Column:
    return F.coalesce(F.sum(col_name), F.lit(0)).alias(col_name)


def _top_n(
    df: DataFrame, order_by: list[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the first `count` rows sorted ascending by `order_by`, ranked from 1."""
    sort_keys = [key.alias(f"_key{position}") for position, key in enumerate(order_by)]
    top_df = df.orderBy(order_by).limit(count)
    collected_df = top_df.agg(
        F.sort_array(F.collect_list(F.struct(*sort_keys, *df.columns))).alias("top")
    )
    return collected_df.select(F.posexplode("top")).select(
        (F.col("pos") + 1).cast("long").alias(rank_col),
        *(f"col.{name}" for name in df.columns),
    )


def fraud_rate_trend(fraud_metrics: DataFrame) -> DataFrame:
    """Return the hourly fraud rate, oldest first."""
    return fraud_metrics.select(gold.HOUR_COLUMN, "fraud_rate").orderBy(
        gold.HOUR_COLUMN
    )


def volume_scorecard(fraud_metrics: DataFrame) -> DataFrame:
    """Return a single row with the total transaction count and payment volume."""
    return fraud_metrics.agg(
        _sum_or_zero("total_transactions"), _sum_or_zero("total_volume")
    )


def fraud_distribution(fraud_metrics: DataFrame) -> DataFrame:
    """Return fraudulent and legitimate counts and shares, from summed counts, not hourly rates."""
    total = F.col("total_transactions")
    fraudulent = F.col("fraud_transactions")
    counts_df = fraud_metrics.agg(
        _sum_or_zero("total_transactions"), _sum_or_zero("fraud_transactions")
    )
    unpivoted_df = counts_df.unpivot(
        "total_transactions",
        [fraudulent.alias("fraudulent"), (total - fraudulent).alias("legitimate")],
        "label",
        "transactions",
    )
    return unpivoted_df.withColumn("share", F.try_divide("transactions", total)).drop(
        total
    )


def top_merchants_by_volume(
    merchant_analytics: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top merchants by payment volume. A NaN total ranks last."""
    merchants_df = merchant_analytics.groupBy("merchant").agg(
        F.min("merchant_category").alias("merchant_category"),
        *gold.sum_columns("total_volume", "transaction_count", "fraud_count"),
    )
    summary_df = merchants_df.withColumn("fraud_rate", gold.fraud_rate()).drop(
        "fraud_count"
    )
    return _top_n(
        summary_df, [-F.col("total_volume"), F.col("merchant")], count, "volume_rank"
    )


def newest_hours(fraud_metrics: DataFrame, count: int = 24) -> DataFrame:
    """Return all metrics for the latest `count` hours, newest first."""
    return _top_n(
        fraud_metrics, [-F.unix_micros(gold.HOUR_COLUMN)], count, "recency_rank"
    )
