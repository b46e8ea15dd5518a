"""Daily drift in transaction feature distributions relative to a baseline period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.operators.skew import join_lookup
from tillwatch.sources.scratch import materialize

FEATURES = (
    "merchant",
    "merchant_category",
    "amount_bucket",
    "hour_of_day",
    "risk_score",
)
# Additive smoothing keeps the logarithm finite when a value is missing from either distribution.
SMOOTHING = 0.5


def compute_feature_drift(
    silver: DataFrame, baseline_end: datetime, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return `transactions`, `unseen_rows` and `psi` per feature for each day after the baseline.

    The population stability index (PSI) compares a day's smoothed distribution with that of the
    rows before `baseline_end`, and is null if there are none. Below 0.1 is commonly read as stable,
    and above 0.25 as a reason to retrain.

    With smoothed counts d and b, which sum to D and B, PSI is the sum of (d/D - b/B) * ln(d/b).
    The day and baseline terms are precomputed once for an empty day, then corrected for the values
    present on each day. This avoids cross joining days with all baseline values.
    """
    event_time = F.col("transaction_timestamp")
    event_date = F.when(
        event_time >= utc.timestamp_literal(baseline_end), utc.date_of(event_time)
    ).alias("event_date")
    features_df = silver.select(
        event_date, *(F.col(name).cast("string") for name in features)
    )
    counts_df = materialize(
        features_df.unpivot("event_date", list(features), "feature", "value")
        .groupBy("event_date", "feature", "value")
        .count()
    )
    baseline_df = counts_df.filter(F.isnull("event_date")).selectExpr(
        "feature", "value", "count AS usual"
    )
    baseline_count = F.coalesce("usual", F.lit(0)) + SMOOTHING
    day_count = F.col("count") + SMOOTHING
    log_ratio = F.log(day_count / baseline_count)
    absent_log_ratio = F.log(SMOOTHING / baseline_count)
    baseline_totals_df = baseline_df.groupBy("feature").agg(
        F.sum("usual").alias("baseline_rows"),
        F.count("*").alias("baseline_values"),
        F.sum(SMOOTHING * absent_log_ratio).alias("day_side"),
        F.sum(baseline_count * absent_log_ratio).alias("baseline_side"),
    )
    daily_counts_df = counts_df.filter(F.isnotnull("event_date"))
    daily_totals_df = (
        join_lookup(daily_counts_df, baseline_df, ["feature", "value"], "left")
        .groupBy("event_date", "feature")
        .agg(
            F.sum("count").alias("transactions"),
            F.sum(F.when(F.isnull("usual"), F.col("count")).otherwise(0)).alias(
                "unseen_rows"
            ),
            F.count_if(F.isnull("usual")).alias("unseen_values"),
            F.sum(day_count * log_ratio - SMOOTHING * absent_log_ratio).alias(
                "day_correction"
            ),
            F.sum(baseline_count * (log_ratio - absent_log_ratio)).alias(
                "baseline_correction"
            ),
        )
    )

    def psi_term(prefix: str, count_col: str) -> Column:
        smoothed_total = F.col(count_col) + SMOOTHING * (
            F.col("baseline_values") + F.col("unseen_values")
        )
        return (
            F.col(f"{prefix}_side") + F.col(f"{prefix}_correction")
        ) / smoothed_total

    psi = psi_term("day", "transactions") - psi_term("baseline", "baseline_rows")
    return join_lookup(
        daily_totals_df,
        baseline_totals_df,
        ["feature"],
        "left",
        sized_by=daily_counts_df,
    ).select(
        "event_date",
        "feature",
        "transactions",
        "unseen_rows",
        F.when(psi < 0, 0.0).otherwise(psi).alias("psi"),
    )
