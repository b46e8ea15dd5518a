"""Cross-tabulations of the silver table for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import enrichment, utc
from tillwatch.operators import gold
from tillwatch.rules import CURRENT_RULES, Rules


def category_daily_rollup(silver: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Aggregate volume and fraud by day and category. Null keys mark subtotals and the grand total.

    Rows are pre-aggregated by day, category and high-risk user, so the cube expands fewer rows.
    """
    partial_totals = silver.groupBy(
        utc.date_of("transaction_timestamp").alias("event_date"),
        "merchant_category",
        F.when(enrichment.is_high_risk(rules), F.col("user_id")).alias(
            "high_risk_user"
        ),
    ).agg(*gold.additive_aggregates())
    return partial_totals.cube("event_date", "merchant_category").agg(
        *gold.sum_columns("transaction_count", "fraud_count"),
        F.try_divide(F.sum("fraud_count"), F.sum("transaction_count")).alias(
            "fraud_rate"
        ),
        *gold.sum_columns("total_volume"),
        F.count_distinct("high_risk_user").alias("high_risk_users_count"),
    )


def fraud_by_weekday_hour(silver: DataFrame) -> DataFrame:
    """Compute fraud rate and lift over the overall rate for all 168 hours of the week, even if empty."""
    count_columns = ("transaction_count", "fraud_count")
    totals = silver.groupBy("day_of_week", "hour_of_day").agg(
        *gold.additive_aggregates()
    )
    grid = silver.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        utc.weekday_name(F.floor(F.col("id") / 24)).alias("day_of_week"),
        (F.col("id") % 24).alias("hour_of_day"),
    )
    filled = grid.join(totals, grid.columns, "left").fillna(0, count_columns)
    total_transactions, total_flagged = (
        F.sum(name).over(Window.partitionBy()) for name in count_columns
    )
    lift = F.try_divide(
        gold.fraud_rate(), F.try_divide(total_flagged, total_transactions)
    )
    return filled.select(
        *grid.columns, *count_columns, gold.fraud_rate(), lift.alias("lift")
    )


def risk_by_amount_bucket(silver: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Compute row counts by risk score and risk-weighted volume per category and amount bucket.

    Each count column is named after the score's digits: `risk_07` counts the rows that score 0.7.
    """
    score = F.col("risk_score")
    return silver.groupBy("merchant_category", "amount_bucket").agg(
        *(
            F.count_if(score == level).alias(f"risk_{str(level).replace('.', '')}")
            for level in rules.scores
        ),
        F.sum("amount").alias("total_volume"),
        F.sum(F.col("amount") * score).alias("risk_weighted_volume"),
    )
