"""Hourly gold-layer aggregations of the silver table.

Data may be heavily skewed by hour, merchant or user, so every metric is built from partial
aggregates. No step collects all of a group's rows, merchants or users in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions import enrichment, utc
from tillwatch.functions.amounts import flagged_amount
from tillwatch.operators.rows import most_frequent
from tillwatch.rules import CURRENT_RULES, Rules

HOUR_COLUMN = "metric_timestamp"
TOTAL_COLUMNS = ("transaction_count", "fraud_count", "total_volume", "fraud_volume")


def with_hour(silver: DataFrame) -> DataFrame:
    """Add `metric_timestamp`, the start of each transaction's hour."""
    return silver.withColumn(HOUR_COLUMN, utc.hour_start("transaction_timestamp"))


def additive_aggregates() -> list[Column]:
    """Return silver aggregates that can be rolled up by summing. Catalyst prunes unused ones."""
    return [
        F.count("*").alias("transaction_count"),
        F.count_if("is_fraud_candidate").alias("fraud_count"),
        F.sum("amount").alias("total_volume"),
        F.sum(flagged_amount()).alias("fraud_volume"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def fraud_rate() -> Column:
    """Return the fraud rate from the `additive_aggregates` counts, or null if there are no rows."""
    return F.try_divide("fraud_count", "transaction_count").alias("fraud_rate")


def hour_summaries(silver: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Compute the partial aggregates for the fraud metrics in a single scan of silver.

    Returns one row per hour and `merchant`, and one per hour and `high_risk_user`. Exactly one
    of those two columns is non-null in each row.
    """
    high_risk_user = F.when(enrichment.is_high_risk(rules), F.col("user_id"))
    df = with_hour(silver).withColumn("high_risk_user", high_risk_user)
    grouped = df.groupingSets(
        [[HOUR_COLUMN, "merchant"], [HOUR_COLUMN, "high_risk_user"]],
        HOUR_COLUMN,
        "merchant",
        "high_risk_user",
    )
    return grouped.agg(*additive_aggregates()).filter(
        "merchant IS NOT NULL OR high_risk_user IS NOT NULL"
    )


def merge_hour_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the `hour_summaries` of multiple batches by summing their partial aggregates."""
    return summaries.groupBy(HOUR_COLUMN, "merchant", "high_risk_user").agg(
        *sum_columns(*TOTAL_COLUMNS)
    )


def fraud_metrics_from_summaries(summaries: DataFrame) -> DataFrame:
    """Build the gold fraud table's rows from `hour_summaries` output."""
    is_merchant_row = F.isnotnull("merchant")
    hourly_totals = summaries.groupBy(HOUR_COLUMN).agg(
        *(
            F.sum(F.when(is_merchant_row, F.col(name))).alias(name)
            for name in TOTAL_COLUMNS
        ),
        most_frequent("merchant", "transaction_count").alias("top_merchant"),
        F.count("high_risk_user").alias("high_risk_users_count"),
    )
    return hourly_totals.select(
        HOUR_COLUMN,
        F.col("transaction_count").alias("total_transactions"),
        F.col("fraud_count").alias("fraud_transactions"),
        fraud_rate(),
        "total_volume",
        "fraud_volume",
        F.try_divide("total_volume", "transaction_count").alias(
            "avg_transaction_amount"
        ),
        F.try_divide("fraud_volume", "fraud_count").alias("avg_fraud_amount"),
        "top_merchant",
        "high_risk_users_count",
    )


def fraud_metrics(silver: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Compute hourly counts, fraud rate, volumes, means, top merchant and high-risk user count."""
    return fraud_metrics_from_summaries(hour_summaries(silver, rules))


def merchant_hours(silver: DataFrame) -> DataFrame:
    """Compute `additive_aggregates` per merchant and hour."""
    return (
        with_hour(silver).groupBy("merchant", HOUR_COLUMN).agg(*additive_aggregates())
    )


def merchant_analytics_from_totals(
    hours: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Build the gold merchant table's rows from `merchant_hours` output."""
    derived_columns = {
        "merchant_category": enrichment.merchant_category(F.col("merchant"), rules),
        "fraud_rate": fraud_rate(),
        "avg_transaction_amount": F.try_divide("total_volume", "transaction_count"),
    }
    return hours.withColumns(derived_columns).select(schemas.MERCHANT_ANALYTICS.columns)


def merchant_analytics(silver: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Compute counts, fraud rate, volume and mean amount per merchant and hour.

    The category comes from `rules` rather than silver, so rows loaded under different category
    mappings can't split a merchant-hour into multiple groups.
    """
    return merchant_analytics_from_totals(merchant_hours(silver), rules)


def top_merchants_per_hour(silver: DataFrame) -> DataFrame:
    """Return each hour's top merchant, its share of transactions and the number tied for first."""
    merchants_by_count = (
        merchant_hours(silver)
        .groupBy(HOUR_COLUMN, "transaction_count")
        .agg(
            F.min("merchant").alias("top_merchant"),
            F.count("*").alias("tied_merchants"),
        )
    )
    hourly_top = merchants_by_count.groupBy(HOUR_COLUMN).agg(
        F.max(F.struct("transaction_count", "top_merchant", "tied_merchants")).alias(
            "top"
        ),
        F.sum(F.col("transaction_count") * F.col("tied_merchants")).alias("hour_total"),
    )
    return hourly_top.select(
        HOUR_COLUMN,
        "top.top_merchant",
        "top.transaction_count",
        (F.col("top.transaction_count") / F.col("hour_total")).alias("share_of_hour"),
        "top.tied_merchants",
    )


def find_mismatched_hours(
    silver: DataFrame, fraud_table: DataFrame, merchant_table: DataFrame
) -> DataFrame:
    """Return the hours whose transaction counts don't reconcile across silver and both gold tables."""
    sources = {
        "actual_transactions": (with_hour(silver), F.lit(1)),
        "fraud_table_transactions": (fraud_table, F.col("total_transactions")),
        "merchant_table_transactions": (merchant_table, F.col("transaction_count")),
    }
    source_counts = (
        df.select(
            HOUR_COLUMN,
            *((count if name == source else F.lit(0)).alias(name) for name in sources),
        )
        for source, (df, count) in sources.items()
    )
    hourly_counts = (
        reduce(DataFrame.unionByName, source_counts)
        .groupBy(HOUR_COLUMN)
        .agg(*sum_columns(*sources))
    )
    return hourly_counts.filter(F.least(*sources) < F.greatest(*sources))


def with_refresh_action(
    before: DataFrame, after: DataFrame, keys: list[str], count_column: str
) -> DataFrame:
    """Label each row of a refreshed table 'inserted', 'updated' or 'kept' by comparing counts."""
    previous_counts = before.select(*keys, F.col(count_column).alias("_earlier"))
    action = (
        F.when(F.isnull("_earlier"), "inserted")
        .when(F.col("_earlier") == F.col(count_column), "kept")
        .otherwise("updated")
    )
    return after.join(previous_counts, keys, "left").select(
        *after.columns, action.alias("refresh_action")
    )
