"""Comparisons and conversions of monetary amounts, which are doubles and may be NaN."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaling by a power of two preserves precision. At 2**-600, even the largest amount can be
# squared without overflow.
SCALES = {"plain": 1.0, "shrunk": 2.0**-600}


def is_finite(amount: Column | str) -> Column:
    """Return whether the amount is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(amount) < float("inf")


def exceeds(amount: Column, threshold: float) -> Column:
    """Return whether the amount is strictly above the threshold. False for NaN."""
    return (amount > threshold) & ~F.isnan(amount)


def without_overflow(stat_fn: Callable[[str], Column]) -> Column:
    """Compute a mean or deviation, falling back to scaled amounts if sums or squares overflow.

    `stat_fn` takes a `SCALES` key and computes the statistic on amounts multiplied by that factor.
    """
    unscaled = stat_fn("plain")
    return F.when(is_finite(unscaled), unscaled).otherwise(
        stat_fn("shrunk") / SCALES["shrunk"]
    )


def log_magnitude(amount: Column | str) -> Column:
    """Return the log-scaled absolute amount, which is also defined for refunds and zero."""
    return F.log1p(F.abs(amount))


def flagged_amount() -> Column:
    """Return the transaction amount for fraud candidates, otherwise 0."""
    return F.when(F.col("is_fraud_candidate"), F.col("amount")).otherwise(0.0)
