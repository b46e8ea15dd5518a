"""Derived columns for silver transactions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.amounts import exceeds
from tillwatch.rules import CURRENT_RULES, Rules


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def merchant_category(merchant: Column, rules: Rules = CURRENT_RULES) -> Column:
    """Map a merchant to its category by exact, case-sensitive name match."""
    cases = (
        (merchant.isin(*names), category)
        for category, names in rules.categories.items()
    )
    return first_match(cases, rules.other_category)


def risk_score(amount: Column, flagged: Column, rules: Rules = CURRENT_RULES) -> Column:
    """Compute the rule-based risk score of a transaction."""
    return (
        F.when(
            flagged & exceeds(amount, rules.large_flagged_amount),
            rules.large_flagged_score,
        )
        .when(flagged, rules.flagged_score)
        .when(
            exceeds(amount, rules.large_unflagged_amount), rules.large_unflagged_score
        )
        .otherwise(rules.base_score)
    )


def amount_bucket(amount: Column, rules: Rules = CURRENT_RULES) -> Column:
    """Return the amount's bucket label. Upper bounds are exclusive; NaN maps to the top bucket."""
    return first_match(
        ((amount < edge, label) for edge, label in rules.buckets), rules.top_bucket
    )


def is_high_risk(rules: Rules = CURRENT_RULES) -> Column:
    """Return whether a silver row's risk score meets the threshold for review."""
    return F.col("risk_score") >= rules.high_risk_score


def load_time() -> Column:
    """Return a silver row's ingestion timestamp, falling back to its transaction timestamp."""
    return F.coalesce("ingestion_timestamp", "transaction_timestamp")


def load_time_filter(predicate: Callable[[Column], Column]) -> Column:
    """Express `predicate(load_time())` in a form that supports Parquet predicate pushdown."""
    load_ts = F.col("ingestion_timestamp")
    return predicate(load_ts) | (
        load_ts.isNull() & predicate(F.col("transaction_timestamp"))
    )
