"""Seasonal forecast of hourly transaction counts per category, used as a monitoring baseline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.operators import gold
from tillwatch.rules import CURRENT_RULES, Rules

HOURS_PER_WEEK = 7 * 24
# Prior weight, in rows, for smoothing a category's hourly profile toward the global profile.
SHAPE_PRIOR_ROWS = 200


def forecast_hourly_volume(
    silver: DataFrame,
    start: datetime,
    training_weeks: int = 3,
    horizon_hours: int = 72,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Return forecast and actual hourly counts per category from `start`, which must be on the hour.

    The forecast is the category's daily level times its hourly profile times a weekday factor, all
    estimated only from the weeks before `start`. The level weights the last week more heavily to
    track growth. Window functions run over a fixed-size grid of categories and hours.
    """
    training_start = start - training_weeks * HOURS_PER_WEEK * utc.HOUR
    end = start + horizon_hours * utc.HOUR
    event_time = F.col("transaction_timestamp")
    counts_df = (
        gold.with_hour(
            silver.filter(
                (event_time >= utc.timestamp_literal(training_start))
                & (event_time < utc.timestamp_literal(end))
            )
        )
        .groupBy("merchant_category", gold.HOUR_COLUMN)
        .agg(F.count("*").alias("actual_count"))
    )
    hour_offset = F.col("id")
    offsets_df = silver.sparkSession.range(
        -training_weeks * HOURS_PER_WEEK, horizon_hours, numPartitions=1
    )
    hour = F.timestamp_micros(
        F.unix_micros(utc.timestamp_literal(start)) + hour_offset * utc.micros(utc.HOUR)
    )
    grid_df = (
        offsets_df.select(
            hour_offset,
            F.explode(F.lit(rules.category_names)).alias("merchant_category"),
            hour.alias(gold.HOUR_COLUMN),
        )
        .join(counts_df, ["merchant_category", gold.HOUR_COLUMN], "left")
        .fillna(0, ["actual_count"])
    )

    def sum_history(*keys: Column | str, weeks: int = training_weeks) -> Column:
        past_count = F.when(
            hour_offset.between(-weeks * HOURS_PER_WEEK, -1), F.col("actual_count")
        )
        return F.sum(past_count).over(Window.partitionBy(*keys))

    category = "merchant_category"
    hour_of_day = utc.hour_of_day(gold.HOUR_COLUMN)
    daily_level = (
        sum_history(category) / training_weeks + sum_history(category, weeks=1)
    ) / (2 * 7)
    global_profile = F.try_divide(sum_history(hour_of_day), sum_history())
    hourly_profile = (
        sum_history(category, hour_of_day) + SHAPE_PRIOR_ROWS * global_profile
    ) / (sum_history(category) + SHAPE_PRIOR_ROWS)
    weekday_factor = 7 * F.try_divide(
        sum_history(utc.weekday(gold.HOUR_COLUMN)), sum_history()
    )
    forecast = F.coalesce(daily_level * hourly_profile * weekday_factor, F.lit(0.0))
    return (
        grid_df.withColumn("forecast_count", forecast)
        .filter(hour_offset >= 0)
        .select(category, gold.HOUR_COLUMN, "actual_count", "forecast_count")
    )
