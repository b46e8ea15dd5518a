"""Detect bursts of rapid transactions per user with gap-based sessionization.

Sessions are built from mergeable partial aggregates, so late-arriving rows can extend or merge
them. A user has at most one partial session per `gap`-sized time bucket, regardless of row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.operators import gold
from tillwatch.operators.ordered import PRECEDING_FRAME

SESSION_GAP = timedelta(minutes=5)
MIN_ROWS = 3
TOTAL_COLUMNS = ("transaction_count", "fraud_count", "total_volume")
COLUMNS = ("user_id", "burst_start", "burst_end", *TOTAL_COLUMNS)
_USER_DAY_KEYS = ["user_id", "_day"]


def build_partial_sessions(
    silver: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate by user and `gap`-sized time bucket, whose rows always belong to one session."""
    time_col = "transaction_timestamp"
    return (
        silver.groupBy("user_id", utc.date_of(time_col), utc.slot(time_col, gap))
        .agg(
            F.min(time_col).alias("burst_start"),
            F.max(time_col).alias("burst_end"),
            *gold.additive_aggregates(),
        )
        .select(*COLUMNS)
    )


def get_changed_sessions(
    changelog_df: DataFrame, new_partials_df: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions, split at midnight, that new partial sessions create, extend or merge.

    Append the result to `changelog_df` to bring it up to date.
    """
    sessions_df = _get_current_sessions(changelog_df).withColumn("_new", F.lit(0))
    sessions_df = sessions_df.unionByName(
        _with_day(new_partials_df).withColumn("_new", F.lit(1))
    )
    return (
        _merge_sessions(sessions_df, _USER_DAY_KEYS, gap, "_new")
        .filter("_new > 0")
        .drop("_new")
    )


def bursts(
    changelog_df: DataFrame, gap: timedelta = SESSION_GAP, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Merge sessions across midnight and return those with at least `min_rows` transactions."""
    has_min_rows = F.col("transaction_count") >= min_rows
    near_midnight = utc.date_of(utc.add_duration("burst_start", -gap)) != utc.date_of(
        utc.add_duration("burst_end", gap)
    )
    return _merge_sessions(
        _get_current_sessions(changelog_df.filter(has_min_rows | near_midnight)),
        ["user_id"],
        gap,
    ).filter(has_min_rows)


def _with_day(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumn("_day", utc.date_of("burst_start"))


def _get_current_sessions(changelog_df: DataFrame) -> DataFrame:
    """Drop superseded sessions, whose time range is always contained in their replacement's."""
    window = Window.partitionBy(_USER_DAY_KEYS).orderBy(
        "burst_start", F.desc("transaction_count")
    )
    max_previous_end = F.max("burst_end").over(window.rowsBetween(*PRECEDING_FRAME))
    flagged_df = _with_day(changelog_df).withColumn(
        "_replaced", F.col("burst_start") <= max_previous_end
    )
    return flagged_df.filter("_replaced IS NOT TRUE").drop("_replaced")


def _merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], gap: timedelta, *extra_sum_cols: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("burst_start")
    session_expiry = utc.add_duration(
        F.max("burst_end").over(window.rowsBetween(*PRECEDING_FRAME)), gap
    )
    numbered_df = sessions_df.withColumn(
        "_opens", F.col("burst_start") > session_expiry
    ).withColumn("_run", F.count_if("_opens").over(window))
    merged_df = numbered_df.groupBy(*keys, "_run").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        *gold.sum_columns(*TOTAL_COLUMNS, *extra_sum_cols),
    )
    return merged_df.select(*COLUMNS, *extra_sum_cols)
