"""Merchant analytics: name variants, fraud spikes, typical ticket size and points of compromise."""

from __future__ import annotations

import string
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import enrichment, utc
from tillwatch.functions.amounts import SCALES, is_finite, without_overflow
from tillwatch.operators import gold
from tillwatch.operators.rows import most_frequent
from tillwatch.operators.skew import Lookup, join_lookup, repeated_join
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.sources.scratch import materialize

TIME_COLUMN = "transaction_timestamp"
_USER_PERIOD_KEYS = ["user_id", "period"]


def normalize_name(merchant: Column) -> Column:
    """Lowercase ASCII letters and remove spaces and underscores."""
    return F.translate(merchant, string.ascii_uppercase + " _", string.ascii_lowercase)


def spelling_variants(silver: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Find names that differ from the most frequent spelling only in case, spaces or underscores."""
    name_counts = materialize(
        silver.groupBy("merchant")
        .agg(F.count("*").alias("transactions"))
        .withColumn("_key", normalize_name(F.col("merchant")))
    )
    canonical_names = name_counts.groupBy("_key").agg(
        most_frequent("merchant", "transactions").alias("usual_spelling"),
        F.max("transactions").alias("usual_transactions"),
    )
    variant_category, canonical_category = (
        enrichment.merchant_category(F.col(name), rules)
        for name in ("merchant", "usual_spelling")
    )
    return (
        join_lookup(name_counts, canonical_names, ["_key"])
        .filter(F.col("merchant") != F.col("usual_spelling"))
        .select(
            "merchant",
            "usual_spelling",
            "transactions",
            "usual_transactions",
            (variant_category != canonical_category).alias("category_differs"),
        )
    )


def fraud_spikes(
    merchant_hours: DataFrame,
    baseline_hours: int = 24,
    min_flagged: int = 3,
    factor: int = 3,
) -> DataFrame:
    """Find hours in which a merchant's fraud rate exceeds `factor` times its trailing baseline.

    Takes the gold merchant table or `gold.merchant_hours`, so each merchant's window has one row
    per hour regardless of transaction volume.
    """
    baseline_window = (
        Window.partitionBy("merchant")
        .orderBy(utc.slot(gold.HOUR_COLUMN, utc.HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    with_baseline = merchant_hours.withColumns(
        {
            "baseline_transactions": F.sum("transaction_count").over(baseline_window),
            "baseline_flagged": F.sum("fraud_count").over(baseline_window),
        }
    )
    # Cross-multiply, because rounding errors could misclassify a rate exactly at the threshold.
    fraud_count, total_count = (
        F.col(n).cast("decimal(18, 0)") for n in ("fraud_count", "transaction_count")
    )
    threshold = F.col("baseline_flagged") * factor
    is_spike = fraud_count * F.col("baseline_transactions") > total_count * threshold
    return with_baseline.filter(
        (F.col("fraud_count") >= min_flagged) & is_spike
    ).select(
        "merchant",
        gold.HOUR_COLUMN,
        "transaction_count",
        "fraud_count",
        gold.fraud_rate(),
        "baseline_transactions",
        F.try_divide("baseline_flagged", "baseline_transactions").alias(
            "baseline_rate"
        ),
    )


def typical_amounts(
    silver: DataFrame, passes: int = 5, deviations: float = 3.0
) -> DataFrame:
    """Compute each merchant's mean positive amount, removing outliers by iterative sigma clipping.

    The retained amounts always form a single interval, so each pass only narrows a merchant's
    bounds. Passes run over a histogram of amounts that is much smaller than silver.
    """
    amount = F.col("amount")
    positive = silver.filter(is_finite(amount) & (amount > 0))
    histogram = materialize(positive.groupBy("merchant", "amount").count())
    initial_bounds = histogram.groupBy("merchant").agg(
        F.sum("count").alias("transaction_count"),
        F.min(amount).alias("low"),
        F.max(amount).alias("high"),
        F.min(amount).alias("origin"),
    )
    bounds = Lookup.store(initial_bounds)
    with repeated_join(histogram, ["merchant"]) as join_bounds:
        for _ in range(passes):
            bounds = bounds.updated(
                _narrow_bounds(_clipped_amount_stats(join_bounds(bounds)), deviations)
            )
        output_columns = (
            "merchant",
            "transaction_count",
            "kept_count",
            "typical_amount",
            "highest_kept",
        )
        return materialize(
            _clipped_amount_stats(join_bounds(bounds)).select(*output_columns)
        )


def _clipped_amount_stats(bounded_histogram: DataFrame) -> DataFrame:
    """Compute each merchant's count, mean, stddev, min and max of amounts in [`low`, `high`].

    Amounts are shifted by `origin`, a nearby value, to avoid catastrophic cancellation when they
    are large.
    """
    amount = F.col("amount")
    count = F.col("count")
    retained_count = F.sum("count")

    def offset(scale: str) -> Column:
        return (amount - F.col("origin")) * SCALES[scale]

    def mean_offset(scale: str) -> Column:
        return F.sum(count * offset(scale)) / retained_count

    def stddev(scale: str) -> Column:
        offset_sum = F.sum(count * offset(scale))
        sum_of_squares = F.sum(
            count * offset(scale) * offset(scale)
        ) - offset_sum * mean_offset(scale)
        return F.sqrt(
            F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), retained_count - 1)
        )

    return (
        bounded_histogram.filter(amount.between(F.col("low"), F.col("high")))
        .groupBy("merchant", "transaction_count", "origin")
        .agg(
            retained_count.alias("kept_count"),
            (F.col("origin") + without_overflow(mean_offset)).alias("typical_amount"),
            without_overflow(stddev).alias("deviation"),
            F.min(amount).alias("lowest_kept"),
            F.max(amount).alias("highest_kept"),
        )
    )


def _narrow_bounds(stats: DataFrame, deviations: float) -> DataFrame:
    """Compute the clipping bounds for the next pass. Nothing is clipped if all amounts are equal."""
    has_variance = F.col("lowest_kept") < F.col("highest_kept")
    margin = F.when(has_variance, deviations * F.col("deviation"))
    return stats.select(
        "merchant",
        "transaction_count",
        F.greatest("lowest_kept", F.col("typical_amount") - margin).alias("low"),
        F.least("highest_kept", F.col("typical_amount") + margin).alias("high"),
        F.col("lowest_kept").alias("origin"),
    )


def common_points_of_purchase(
    silver: DataFrame, within: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Count each merchant's customers flagged at another merchant soon after an unflagged purchase.

    To avoid joining every purchase to every flagged row, time is bucketed into periods of length
    `within`. A purchase is followed by fraud if its period's latest flagged row at another merchant
    comes after it, or the next period's earliest is at most `within` later. Two distinct merchants
    per user and period are enough, since at least one differs from the purchase's merchant.
    """
    bucketed = silver.withColumn("period", utc.slot(TIME_COLUMN, within))
    purchases = bucketed.filter("NOT is_fraud_candidate")
    flagged = bucketed.filter("is_fraud_candidate")
    fraud_lookup = _top_two_merchants(_aggregate_visits(flagged))

    def other_merchant_sort_key(side: str) -> Column:
        is_other_merchant = F.col(f"{side}_merchant1") != F.col("merchant")
        return F.when(is_other_merchant, F.col(f"{side}_mark1")).otherwise(
            F.col(f"{side}_mark2")
        )

    flagged_later_in_period = other_merchant_sort_key("own") < -F.col("first")
    flagged_in_next_period = other_merchant_sort_key("next") <= F.col(
        "last"
    ) + utc.micros(within)
    customers = (
        join_lookup(
            _aggregate_visits(purchases),
            fraud_lookup,
            _USER_PERIOD_KEYS,
            "left",
            sized_by=purchases,
        )
        .groupBy("merchant", "user_id")
        .agg(
            F.bool_or(flagged_later_in_period | flagged_in_next_period).alias(
                "affected"
            )
        )
    )
    return customers.groupBy("merchant").agg(
        F.count("*").alias("customers"),
        F.count_if("affected").alias("affected_customers"),
        (F.count_if("affected") / F.count("*")).alias("affected_share"),
    )


def _aggregate_visits(df: DataFrame) -> DataFrame:
    """Return the `first` and `last` time, in epoch microseconds, per user, merchant and period."""
    return df.groupBy(*_USER_PERIOD_KEYS, "merchant").agg(
        F.unix_micros(F.min(TIME_COLUMN)).alias("first"),
        F.unix_micros(F.max(TIME_COLUMN)).alias("last"),
    )


def _top_two_merchants(flagged_visits: DataFrame) -> DataFrame:
    """Per user and period, return the top two merchants in that period (`own`) and the `next`.

    Merchants are ranked ascending by the sort key `mark`: the negated latest timestamp for `own`,
    and the earliest timestamp for `next`.
    """

    def build_candidate(period: Column, side: str, sort_key: Column) -> Column:
        return F.struct(
            period.alias("period"), F.lit(side).alias("side"), sort_key.alias("mark")
        )

    def pivot_column(side: str, rank: int, name: str) -> Column:
        is_match = (F.col("side") == side) & (F.col("place") == rank)
        return F.max(F.when(is_match, F.col(name))).alias(f"{side}_{name}{rank}")

    candidates = F.array(
        build_candidate(F.col("period"), "own", -F.col("last")),
        build_candidate(F.col("period") - 1, "next", F.col("first")),
    )
    rank_window = Window.partitionBy(*_USER_PERIOD_KEYS, "side").orderBy(
        "mark", "merchant"
    )
    pivot_fields = ((1, "merchant"), (1, "mark"), (2, "mark"))
    return (
        flagged_visits.select("user_id", "merchant", F.inline(candidates))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 2)
        .groupBy(_USER_PERIOD_KEYS)
        .agg(
            *(
                pivot_column(side, *field)
                for side in ("own", "next")
                for field in pivot_fields
            )
        )
    )
