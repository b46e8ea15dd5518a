"""Test the enrichment rules and hourly rollups with boundary values."""

from __future__ import annotations

import math

import pytest

from tests import made_up
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import at, transaction
from tillwatch import EARLIER_RULES, Rules, schemas
from tillwatch.operators import gold
from tillwatch.operators.silver import enrich

SMALL = "Small (<$50)"
MEDIUM = "Medium ($50-$200)"
LARGE = "Large ($200-$1000)"
TOP = "Very Large (>$1000)"

# User, amount, merchant, time and fraud flag, then the expected category, risk score and bucket.
BOUNDARY_CASES = [
    ("u0", 49.99, "Amazon", "14:00:00", False, "E-commerce", 0.1, SMALL),
    ("u1", 50.0, "Amazon", "14:05:00.5", False, "E-commerce", 0.1, MEDIUM),
    ("u2", 199.99, "Apple", "14:10:00", False, "E-commerce", 0.1, MEDIUM),
    ("u3", 200.0, "Walmart", "14:15:00", False, "Retail", 0.1, LARGE),
    ("u4", 1000.0, "Unknown_Vendor", "14:20:00", True, "Other", 0.7, TOP),
    ("u4", 1000.01, "Amazon", "14:59:59.999999", True, "E-commerce", 0.9, TOP),
    ("u5", 500.0, "Target", "15:00:00", False, "Retail", 0.1, LARGE),
    ("u6", 500.01, "Steam", "15:10:00", False, "E-commerce", 0.3, LARGE),
    ("u7", 999.99, "Target", "15:20:00", False, "Retail", 0.3, LARGE),
    ("u8", 2000.0, "Steam", "15:30:00", False, "E-commerce", 0.3, TOP),
    ("u9", 1.0, "Local_Cafe", "16:00:00", True, "Food & Beverage", 0.7, SMALL),
    ("u10", 250.0, "Gas_Station", "16:10:00", True, "Fuel", 0.7, LARGE),
    ("u11", 10.0, "amazon", "16:20:00", False, "Other", 0.1, SMALL),
]
ROWS = [
    transaction(
        user,
        at(time_of_day),
        user_id=user,
        amount=amount,
        merchant=merchant,
        is_fraud_candidate=flag,
    )
    for user, amount, merchant, time_of_day, flag, *_ in BOUNDARY_CASES
]


def collect_derived_columns(df) -> list[tuple]:
    return [
        (r["merchant_category"], r["risk_score"], r["amount_bucket"])
        for r in collect_rows(df)
    ]


def test_enrichment_at_boundary_values(spark):
    silver_df = made_up.silver(spark, ROWS)
    assert silver_df.columns == schemas.SILVER.columns
    assert collect_derived_columns(silver_df) == [case[5:] for case in BOUNDARY_CASES]
    assert {
        (row["hour_of_day"], row["day_of_week"]) for row in collect_rows(silver_df)
    } == {(hour, "Monday") for hour in (14, 15, 16)}


def test_nan_amount_fails_all_threshold_comparisons(spark):
    row = transaction("t", at("00:00"), amount=math.nan)
    silver_df = made_up.silver(spark, [row | {"is_fraud_candidate": True}, row])
    assert collect_derived_columns(silver_df) == [
        ("E-commerce", 0.7, TOP),
        ("E-commerce", 0.1, TOP),
    ]


def test_rules_are_configurable(spark):
    core_df = made_up.make_dataframe(spark, schemas.SILVER_CORE, ROWS[3:5])
    assert [
        row[0] for row in collect_derived_columns(enrich(core_df, EARLIER_RULES))
    ] == ["Other", "Other"]
    custom_rules = Rules(
        categories={"Unknown": ("Unknown_Vendor",)},
        large_flagged_amount=999.0,
        large_unflagged_amount=100.0,
        buckets=((500.0, "low"),),
        top_bucket="high",
    )
    assert collect_derived_columns(enrich(core_df, custom_rules)) == [
        ("Other", 0.3, "low"),
        ("Unknown", 0.9, "high"),
    ]


def test_rejects_conflicting_rules():
    with pytest.raises(ValueError, match="one category"):
        Rules(categories={"A": ("Shop",), "B": ("Shop",)})
    with pytest.raises(ValueError, match="rise"):
        Rules(buckets=((5.0, "a"), (5.0, "b")))


def test_hourly_fraud_metrics(spark):
    expected = [
        (at("14:00"), 6, 2, 1 / 3, 2499.99, 2000.01, 416.665, 1000.005, "Amazon", 1),
        (at("15:00"), 4, 0, 0.0, 4000.0, 0.0, 1000.0, None, "Steam", 0),
        (at("16:00"), 3, 2, 2 / 3, 261.0, 251.0, 87.0, 125.5, "Gas_Station", 2),
    ]
    assert_rows_equal(
        gold.fraud_metrics(made_up.silver(spark, ROWS)),
        [dict(zip(schemas.FRAUD_METRICS.columns, row)) for row in expected],
    )


def test_hourly_merchant_analytics(spark):
    expected = [
        ("Amazon", "E-commerce", at("14:00"), 3, 1, 1 / 3, 1100.0, 1100 / 3),
        ("Apple", "E-commerce", at("14:00"), 1, 0, 0.0, 199.99, 199.99),
        ("Unknown_Vendor", "Other", at("14:00"), 1, 1, 1.0, 1000.0, 1000.0),
        ("Walmart", "Retail", at("14:00"), 1, 0, 0.0, 200.0, 200.0),
        ("Steam", "E-commerce", at("15:00"), 2, 0, 0.0, 2500.01, 1250.005),
        ("Target", "Retail", at("15:00"), 2, 0, 0.0, 1499.99, 749.995),
        ("Gas_Station", "Fuel", at("16:00"), 1, 1, 1.0, 250.0, 250.0),
        ("Local_Cafe", "Food & Beverage", at("16:00"), 1, 1, 1.0, 1.0, 1.0),
        ("amazon", "Other", at("16:00"), 1, 0, 0.0, 10.0, 10.0),
    ]
    assert_rows_equal(
        gold.merchant_analytics(made_up.silver(spark, ROWS)),
        [dict(zip(schemas.MERCHANT_ANALYTICS.columns, row)) for row in expected],
    )
