"""Per-user analyses: risk profiles, velocity, outliers and double charges.

Most users have few rows and are handled by a window function with a single shuffle. The few hot
keys use an equivalent skew-safe path that distributes each key across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import enrichment, utc
from tillwatch.functions.amounts import SCALES, exceeds, is_finite, without_overflow
from tillwatch.operators import gold, ordered
from tillwatch.operators.rows import most_frequent
from tillwatch.operators.skew import HotKeys, join_lookup
from tillwatch.rules import CURRENT_RULES, Rules

TIME_COLUMN = "transaction_timestamp"
# Maximum rows per key for the window function path. A sliding frame is re-aggregated for every
# row, so it needs a much lower limit than an expanding frame.
MAX_WINDOW_ROWS = 100_000
MAX_SLIDING_WINDOW_ROWS = 5_000

Transform = Callable[[DataFrame], DataFrame]


def _transform_with_skew_split(
    rows: DataFrame,
    keys: list[str],
    default_transform: Transform,
    hot_key_transform: Transform,
    busy_above: int,
) -> DataFrame:
    hot_keys = HotKeys(rows, keys, busy_above)
    result = default_transform(hot_keys.quiet(rows))
    return (
        result.unionByName(hot_key_transform(hot_keys.busy(rows)))
        if hot_keys.count
        else result
    )


def risk_profiles(silver: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Return one row per user with their activity, risk scores, high-risk hours and merchants."""
    is_high_risk = enrichment.is_high_risk(rules)
    rows = silver.withColumn(
        "risky_hour", F.when(is_high_risk, utc.hour_start(TIME_COLUMN))
    )
    grouping_sets = [["user_id", "merchant"], ["user_id", "risky_hour"]]
    subtotals = rows.groupingSets(
        grouping_sets, "user_id", "merchant", "risky_hour"
    ).agg(
        *gold.additive_aggregates(),
        F.sum("risk_score").alias("scores"),
        F.max("risk_score").alias("max_risk_score"),
        F.max(F.when(F.col("is_fraud_candidate"), F.col(TIME_COLUMN))).alias(
            "last_flagged_at"
        ),
    )

    def sum_over_merchants(name: str) -> Column:
        return F.sum(F.when(F.isnotnull("merchant"), F.col(name)))

    return subtotals.groupBy("user_id").agg(
        *(
            sum_over_merchants(name).alias(name)
            for name in ("transaction_count", "fraud_count", "total_volume")
        ),
        (sum_over_merchants("scores") / sum_over_merchants("transaction_count")).alias(
            "avg_risk_score"
        ),
        F.max("max_risk_score").alias("max_risk_score"),
        F.count("risky_hour").alias("high_risk_hours"),
        F.max("last_flagged_at").alias("last_flagged_at"),
        F.count("merchant").alias("merchant_count"),
        most_frequent("merchant", "transaction_count").alias("top_merchant"),
    )


def velocity(silver: DataFrame, busy_above: int = MAX_SLIDING_WINDOW_ROWS) -> DataFrame:
    """Compute rolling 1-hour and 24-hour user activity up to and including each transaction."""
    rows = silver.select(
        "transaction_id", "user_id", TIME_COLUMN, "amount", "is_fraud_candidate"
    )
    return _transform_with_skew_split(
        rows, ["user_id"], _velocity_by_window, _velocity_by_timeline, busy_above
    )


def _velocity_by_window(rows: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("_at")
    window_1h, window_24h = (
        user_window.rangeBetween(1 - utc.micros(span), 0)
        for span in (utc.HOUR, utc.DAY)
    )
    return rows.withColumn("_at", F.unix_micros(TIME_COLUMN)).select(
        "transaction_id",
        "user_id",
        TIME_COLUMN,
        F.count("*").over(window_1h).alias("count_1h"),
        F.count("*").over(window_24h).alias("count_24h"),
        F.sum("amount").over(window_24h).alias("volume_24h"),
        F.count_if("is_fraud_candidate").over(window_24h).alias("flagged_24h"),
    )


def _velocity_by_timeline(rows: DataFrame) -> DataFrame:
    """Compute velocity for hot keys from daily running totals of window entry and exit events.

    Each window total is the current day's net entries so far, plus the previous day's entries
    that have not yet expired.
    """
    measures = ("count_1h", "count_24h", "volume_24h", "flagged_24h")
    entry_columns = [f"{name}_in" for name in measures]
    exit_columns = [f"{name}_out" for name in measures]

    def build_event(timestamp: Column, **deltas: Column) -> Column:
        values = (
            deltas.get(name, F.lit(0)).alias(name)
            for name in (*entry_columns, *exit_columns)
        )
        return F.struct(timestamp.alias("_at"), *values)

    def build_24h_deltas(direction: str) -> dict[str, Column]:
        values = (F.lit(1), F.col("amount"), F.col("is_fraud_candidate").cast("int"))
        return {
            f"{name}_{direction}": value for name, value in zip(measures[1:], values)
        }

    crosses_midnight = (utc.hour_of_day(TIME_COLUMN) == 23).cast("int")
    events = F.array(
        build_event(F.col(TIME_COLUMN), count_1h_in=F.lit(1), **build_24h_deltas("in")),
        build_event(
            utc.add_duration(TIME_COLUMN, utc.HOUR),
            count_1h_in=crosses_midnight - 1,
            count_1h_out=crosses_midnight,
        ),
        build_event(utc.add_duration(TIME_COLUMN, utc.DAY), **build_24h_deltas("out")),
    )
    per_timestamp = (
        rows.select("user_id", F.inline(events))
        .groupBy("user_id", F.col("_at").alias(TIME_COLUMN))
        .agg(*gold.sum_columns(*entry_columns, *exit_columns))
        .withColumn("_day", utc.date_of(TIME_COLUMN))
    )
    partitioned = ordered.partition_by_range(per_timestamp, "user_id", TIME_COLUMN)
    totals = ordered.running_totals(
        partitioned, ["user_id", "_day"], TIME_COLUMN, entry_columns, exit_columns
    )
    window_totals = totals.filter(F.col("count_24h_in") > 0).select(
        "user_id",
        TIME_COLUMN,
        *(F.expr(f"{m}_in_before + {m}_in + {m}_out_after").alias(m) for m in measures),
    )
    base_columns = ["transaction_id", "user_id", TIME_COLUMN]
    return join_lookup(
        rows.select(base_columns), window_totals, ["user_id", TIME_COLUMN]
    ).select(*base_columns, *measures)


def amount_outliers(
    silver: DataFrame,
    min_history: int = 10,
    min_z_score: float = 3.0,
    busy_above: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Find transactions with a high amount z-score relative to the user's strictly earlier ones."""

    def z_score(amount_column: str) -> Column:
        # Halve the operands first, because the difference of two finite amounts can overflow.
        return 2 * F.try_divide(
            F.col(amount_column) / 2 - F.col("history_mean") / 2, "history_stddev"
        )

    def is_outlier(amount_column: str) -> Column:
        return (F.col("history_count") >= min_history) & exceeds(
            z_score(amount_column), min_z_score
        )

    def add_stats_by_window(rows: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy(F.unix_micros(TIME_COLUMN))
        history_window = user_window.rangeBetween(*ordered.PRECEDING_FRAME)

        def aggregate_history(agg_func: Callable[[Column], Column]) -> Column:
            return without_overflow(
                lambda scale: agg_func(F.col("amount") * SCALES[scale]).over(
                    history_window
                )
            )

        return rows.select(
            "*",
            F.count("*").over(history_window).alias("history_count"),
            aggregate_history(F.avg).alias("history_mean"),
            aggregate_history(F.stddev_samp).alias("history_stddev"),
        )

    def add_stats_for_hot_keys(rows: DataFrame) -> DataFrame:
        candidate_stats = (
            _prior_amount_stats(rows).filter(is_outlier("highest")).drop("highest")
        )
        return join_lookup(rows, candidate_stats, ["user_id", TIME_COLUMN])

    finite_rows = silver.filter(is_finite("amount")).select(
        "transaction_id", "user_id", TIME_COLUMN, "amount", "is_fraud_candidate"
    )
    with_stats = _transform_with_skew_split(
        finite_rows,
        ["user_id"],
        add_stats_by_window,
        add_stats_for_hot_keys,
        busy_above,
    )
    return with_stats.filter(is_outlier("amount")).withColumn(
        "z_score", z_score("amount")
    )


def _prior_amount_stats(rows: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation of earlier amounts per user and timestamp.

    `highest` is the maximum amount at that timestamp. Amounts are shifted by the user's first
    amount before summing, which avoids catastrophic cancellation and makes the standard deviation
    of a constant history exactly 0.
    """
    first_amounts = rows.groupBy("user_id").agg(
        F.min(F.struct(TIME_COLUMN, "amount"))["amount"].alias("origin")
    )
    sums = {"rows": F.count("*")}
    for scale, factor in SCALES.items():
        offset = F.col("amount") * factor - F.col("origin") * factor
        sums |= {
            f"{scale}_offsets": F.sum(offset),
            f"{scale}_squares": F.sum(offset * offset),
        }
    per_timestamp = (
        join_lookup(rows, first_amounts, ["user_id"])
        .groupBy("user_id", TIME_COLUMN, "origin")
        .agg(
            *(total.alias(name) for name, total in sums.items()),
            F.max("amount").alias("highest"),
        )
    )
    partitioned = ordered.partition_by_range(per_timestamp, "user_id", TIME_COLUMN)
    count = F.col("rows_before")

    def mean(scale: str) -> Column:
        return F.col("origin") * SCALES[scale] + F.try_divide(
            f"{scale}_offsets_before", count
        )

    def stddev(scale: str) -> Column:
        offset_sum = F.col(f"{scale}_offsets_before")
        sum_of_squares = F.col(f"{scale}_squares_before") - offset_sum * F.try_divide(
            offset_sum, count
        )
        return F.sqrt(F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), count - 1))

    return ordered.running_totals(
        partitioned, ["user_id"], TIME_COLUMN, list(sums)
    ).select(
        "user_id",
        TIME_COLUMN,
        "highest",
        count.alias("history_count"),
        without_overflow(mean).alias("history_mean"),
        without_overflow(stddev).alias("history_stddev"),
    )


def double_charges(
    silver: DataFrame,
    within: timedelta = timedelta(minutes=5),
    busy_above: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Find charges that repeat the previous charge for the same user, merchant and amount.

    The two charges must have different transaction ids and be at most `within` apart.
    """
    keys = ["user_id", "merchant", "amount"]
    charges = silver.filter(is_finite("amount") & (F.col("amount") > 0)).select(
        *keys, F.struct(TIME_COLUMN, "transaction_id").alias("charge")
    )

    def add_previous_by_window(rows: DataFrame) -> DataFrame:
        # Exact duplicates sort next to each other and share an id, so they are filtered out below.
        previous = F.lag("charge").over(Window.partitionBy(keys).orderBy("charge"))
        return rows.withColumn("previous", previous)

    def add_previous_for_hot_keys(rows: DataFrame) -> DataFrame:
        partitioned = ordered.partition_by_range(rows.distinct(), *keys, "charge")
        return ordered.with_previous(partitioned, keys, "charge")

    charge_time = F.col(f"charge.{TIME_COLUMN}")
    previous_time = F.col(f"previous.{TIME_COLUMN}")
    return (
        _transform_with_skew_split(
            charges, keys, add_previous_by_window, add_previous_for_hot_keys, busy_above
        )
        .filter(F.col("charge.transaction_id") != F.col("previous.transaction_id"))
        .filter(charge_time <= utc.add_duration(previous_time, within))
        .select(
            "charge.transaction_id",
            *keys,
            charge_time,
            F.col("previous.transaction_id").alias("previous_transaction_id"),
            utc.seconds_between(previous_time, charge_time).alias("gap_seconds"),
        )
    )


def watchlist(silver: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Return each user's high-risk totals and latest high-risk transaction. Supports streaming."""
    user_totals = (
        silver.filter(enrichment.is_high_risk(rules))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("flagged_count"),
            F.sum("amount").alias("flagged_volume"),
            F.max("risk_score").alias("max_risk_score"),
            F.min(TIME_COLUMN).alias("first_flagged_at"),
            F.max(F.struct(TIME_COLUMN, "transaction_id", "merchant")).alias("latest"),
        )
    )
    latest_columns = {
        "last_flagged_at": F.col(f"latest.{TIME_COLUMN}"),
        "last_transaction_id": F.col("latest.transaction_id"),
        "last_merchant": F.col("latest.merchant"),
    }
    return user_totals.withColumns(latest_columns).drop("latest")
