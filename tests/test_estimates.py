"""Tests that sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tillwatch.operators import bloom, messages, sketches
from tillwatch.plans import estimates
from tillwatch.plans.inputs import Inputs


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture
def silver(spark, data_dir) -> list[dict]:
    return collect_rows(Inputs(spark, data_dir).silver_core())


def test_distinct_users(spark, data_dir, silver):
    active_users = defaultdict(set)
    flagged_users = defaultdict(set)
    for row in silver:
        hour = row["transaction_timestamp"].replace(minute=0, second=0, microsecond=0)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            active_users[period].add(row["user_id"])
            if row["is_fraud_candidate"]:
                flagged_users[period].add(row["user_id"])

    results = collect_rows(estimates.approx_distinct_users(spark, data_dir))
    assert Counter((row["grain"], row["period_start"]) for row in results) == Counter(
        active_users.keys()
    )
    for row in results:
        for column, users_by_period in (
            ("active_users", active_users),
            ("high_risk_users", flagged_users),
        ):
            exact_count = len(users_by_period[row["grain"], row["period_start"]])
            assert abs(row[column] - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_amount_quantiles(spark, data_dir, silver):
    groups = defaultdict(list)
    for row in silver:
        if math.isfinite(row["amount"]):
            groups[row["merchant"], row["is_fraud_candidate"]].append(row["amount"])

    results = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(results) == len(groups)
    for row in results:
        amounts = sorted(groups[row["merchant"], row["is_fraud_candidate"]])
        size = len(amounts)
        assert row["transaction_count"] == size
        assert row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(amounts, row[column]) + 1
            max_rank = bisect_right(amounts, row[column])
            tolerance = 0.002 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def assert_heavy_hitters(results: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    reported_users = {row["user_id"] for row in results}
    assert {
        user for user, count in exact_counts.items() if count >= 0.002 * total
    } <= reported_users
    assert all(exact_counts[user] >= 0.001 * total for user in reported_users)
    for row in results:
        assert row["total_transactions"] == total
        assert (
            abs(row["estimated_transactions"] - exact_counts[row["user_id"]])
            <= 0.001 * total
        )


def test_heavy_users(spark, data_dir, silver):
    results = collect_rows(estimates.approx_heavy_users(spark, data_dir))
    assert_heavy_hitters(results, Counter(row["user_id"] for row in silver))


def test_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 500 < 5, row_id % 500)
        .when(row_id % 1001 == 7, 7)
        .otherwise(row_id + 9)
    )
    df = spark.range(0, 500_000, numPartitions=7).select(
        user_id.cast("string").alias("user_id")
    )
    exact_counts = Counter(df.toArrow()["user_id"].to_pylist())
    assert_heavy_hitters(collect_rows(sketches.heavy_users(df)), exact_counts)


def test_known_id_screen(spark, data_dir, silver):
    known_ids = {row["transaction_id"] for row in silver}
    parsed_df = (
        messages.parse(Inputs(spark, data_dir).bronze())
        .select("transaction_id")
        .dropna()
    )
    results = collect_rows(estimates.approx_known_id_screen(spark, data_dir))
    result_ids = [row["transaction_id"] for row in results]
    assert sorted(result_ids) == sorted(
        {row["transaction_id"] for row in collect_rows(parsed_df)}
    )
    assert all(
        row["maybe_known"] for row in results if row["transaction_id"] in known_ids
    )
    false_positive_flags = [
        row["maybe_known"] for row in results if row["transaction_id"] not in known_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


def test_bloom_filter_uses_about_two_bytes_per_id(spark):
    ids_df = spark.range(50_000).select(
        F.sha1(F.col("id").cast("string")).alias("transaction_id")
    )
    assert (
        sketches.build_id_filter(ids_df.union(ids_df)).count()
        * 8
        * len(bloom.WORD_COLUMNS)
        < 100_000
    )
