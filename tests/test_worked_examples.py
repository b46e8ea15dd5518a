"""Tests that check the analyses against hand-calculated results at each rule's boundary.

All payments here are synthetic test data.
"""

from __future__ import annotations

import statistics

import pytest

from tests import made_up
from tests.compare import collect_rows
from tests.made_up import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    at,
    bronze_row,
    make_dataframe,
    transaction,
)
from tillwatch import schemas
from tillwatch.operators import (
    drift,
    gold,
    ingest_health,
    merchants,
    network,
    schedule,
    users,
)

NOON = at("12:00")


def make_payment(
    user_id: str, merchant: str, event_time=NOON, flagged: bool = False
) -> dict:
    return transaction(
        "t", event_time, user_id=user_id, merchant=merchant, is_fraud_candidate=flagged
    )


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))
    )


def runs(spark, *rows: tuple):
    records = [dict(zip(("job_name", "run_time", "run_state"), row)) for row in rows]
    return make_dataframe(
        spark,
        schemas.SCHEDULED_RUNS,
        [{"run_state": "SUCCEEDED"} | row for row in records],
    )


def make_bronze_arrivals(spark, *publish_times):
    return make_dataframe(
        spark, schemas.BRONZE, [bronze_row("", time) for time in publish_times]
    )


@pytest.mark.parametrize("busy_above", [1, 1000])
def test_z_scores_stay_accurate_after_extreme_amount_on_both_code_paths(
    spark, busy_above
):
    amounts = [*map(float, range(10, 22)), 1e200, 11.0, 12.0, 1e201]
    rows = [
        transaction("t", NOON + n * MINUTE, amount=amount)
        for n, amount in enumerate(amounts)
    ]
    outliers_df = users.amount_outliers(
        made_up.silver(spark, rows), busy_above=busy_above
    )

    def z_score(index: int) -> float:
        history = amounts[:index]
        return (amounts[index] - statistics.mean(history)) / statistics.stdev(history)

    expected = [(amounts[index], pytest.approx(z_score(index))) for index in (12, 15)]
    assert collect_sorted_tuples(outliers_df, "amount", "z_score") == expected


def test_typical_amounts_include_three_sigma_boundary_and_handle_extreme_value(spark):
    # Seventeen 10s, a 7 and a 13 have a mean of 10 and a sample standard deviation of 1.
    amounts_by_merchant = {
        "on the edge": [10] * 17 + [7, 13],
        "beyond": [10] * 18 + [7, 13],
        "huge": [*range(1, 31), 1e200],
        "single": [5, 0, -1],
    }
    rows = [
        transaction("t", NOON, merchant=merchant, amount=float(amount))
        for merchant in amounts_by_merchant
        for amount in amounts_by_merchant[merchant]
    ]
    assert collect_sorted_tuples(
        merchants.typical_amounts(made_up.silver(spark, rows))
    ) == [
        ("beyond", 20, 18, 10.0, 10.0),
        ("huge", 31, 30, 15.5, 30.0),
        ("on the edge", 19, 19, 10.0, 13.0),
        ("single", 1, 1, 5.0, 5.0),
    ]


def test_fraud_spike_requires_rate_strictly_above_three_times_24_hour_baseline(spark):
    def make_payments(merchant: str, time, flagged: int, total: int) -> list[dict]:
        return [make_payment("u", merchant, time, n < flagged) for n in range(total)]

    rows = make_payments("exactly", NOON - HOUR, 1, 10) + make_payments(
        "exactly", NOON, 3, 10
    )
    rows += make_payments("above", NOON - DAY, 1, 10) + make_payments(
        "above", NOON, 3, 9
    )
    rows += make_payments(
        "no baseline", NOON - DAY - MICROSECOND, 0, 10
    ) + make_payments("no baseline", NOON, 3, 3)
    rows += make_payments("two flagged", NOON - HOUR, 0, 10) + make_payments(
        "two flagged", NOON, 2, 2
    )
    spikes_df = merchants.fraud_spikes(gold.merchant_hours(made_up.silver(spark, rows)))
    assert collect_sorted_tuples(spikes_df) == [("above", NOON, 9, 3, 3 / 9, 10, 0.1)]


@pytest.mark.parametrize("bought", [NOON, at("00:00", "2024-01-17")])
def test_common_points_of_purchase_count_fraud_up_to_72_hours_later(spark, bought):
    delays = {"same time": 0 * HOUR, "just after": MICROSECOND, "edge": 72 * HOUR}
    delays["too late"] = 72 * HOUR + MICROSECOND
    rows = [make_payment(name, name, bought) for name in (*delays, "same shop")]
    rows += [
        make_payment(name, "elsewhere", bought + delay, True)
        for name, delay in delays.items()
    ]
    rows += [
        make_payment("same shop", "same shop", bought + HOUR, True),
        make_payment("calm", "edge", bought),
    ]
    assert collect_sorted_tuples(
        merchants.common_points_of_purchase(made_up.silver(spark, rows))
    ) == [
        ("edge", 2, 1, 0.5),
        ("just after", 1, 1, 1.0),
        ("same shop", 1, 0, 0.0),
        ("same time", 1, 0, 0.0),
        ("too late", 1, 0, 0.0),
    ]


def test_fraud_rings_link_flagged_users_when_merchant_hour_is_exactly_half_flagged(
    spark,
):
    users_by_merchant = {
        "half": ("ab", "xy"),
        "all": ("bc", ""),
        "under half": ("cd", "xyz"),
        "alone": ("c", ""),
    }
    rows = [
        make_payment(user, merchant, flagged=user in flagged_users)
        for merchant, (flagged_users, unflagged_users) in users_by_merchant.items()
        for user in flagged_users + unflagged_users
    ]
    rows.append(make_payment("e", "all", NOON + HOUR, True))
    rings_df = network.fraud_rings(made_up.silver(spark, rows))
    assert collect_sorted_tuples(rings_df) == [(user, "a", 3, 3) for user in "abc"]


def test_risk_propagates_along_path_for_ten_iterations(spark):
    rows = [
        make_payment("a", "x", flagged=True),
        make_payment("b", "x"),
        make_payment("b", "y"),
    ]
    a, b = 1.0, 0.0
    for _ in range(10):
        x, y = (a + b) / 2, b
        a, b = 0.15 + 0.85 * x, 0.85 * (x + y) / 2
    risk_df = network.propagated_risk(made_up.silver(spark, rows))
    actual = collect_sorted_tuples(risk_df, "node_id", "propagated_risk")
    assert dict(actual) == pytest.approx({"a": a, "b": b, "x": x, "y": y}, rel=1e-12)


def test_insert_only_hourly_counts_keep_values_from_first_run(spark):
    run_time = at("12:30")
    rows = [
        transaction("loaded at the run", NOON, ingestion_timestamp=run_time),
        transaction("just after", NOON, ingestion_timestamp=run_time + MICROSECOND),
        transaction(
            "new merchant",
            NOON,
            merchant="Apple",
            ingestion_timestamp=run_time + MINUTE,
        ),
        transaction("a day old", run_time - DAY, ingestion_timestamp=run_time),
        transaction(
            "older", run_time - DAY - MICROSECOND, ingestion_timestamp=run_time
        ),
        transaction("complete", run_time + HOUR, ingestion_timestamp=None),
        transaction("never seen", run_time + 2 * HOUR),
    ]
    jobs = ("gold_fraud_metrics", "gold_merchant_analytics")
    runs_df = runs(
        spark, *((job, time) for job in jobs for time in (run_time, run_time + HOUR))
    )
    assert collect_sorted_tuples(
        schedule.insert_only_hourly_counts(made_up.silver(spark, rows), runs_df)
    ) == [
        (NOON - DAY, 2, run_time, 1, 1, True),
        (NOON, 3, run_time, 1, 2, True),
        (NOON + HOUR, 1, run_time + HOUR, 1, 1, False),
        (NOON + 2 * HOUR, 1, None, 0, 0, True),
    ]


def test_lookback_window_includes_run_time_and_excludes_start(spark):
    runs_df = runs(
        spark,
        ("silver", NOON),
        ("silver", at("12:30")),
        ("silver", at("11:40"), "FAILED"),
    )
    bronze_df = make_bronze_arrivals(
        spark, at("11:30"), at("11:30") + MICROSECOND, NOON, at("12:31"), None
    )
    sweep_df = schedule.lookback_sweep(bronze_df, runs_df, (30, 60))
    assert collect_sorted_tuples(sweep_df) == [(30, 5, 3, 0.4), (60, 5, 2, 1.0)]


def test_hour_without_rejects_ends_reject_streak(spark):
    times = [NOON, NOON, at("14:00") - MICROSECOND, at("15:00"), None]
    rows = [bronze_row("", time) | {"reject_reason": "a"} for time in times]
    rows.append(bronze_row("", at("14:30")) | {"reject_reason": "b"})
    assert collect_sorted_tuples(
        ingest_health.reject_spells(make_dataframe(spark, schemas.DEAD_LETTERS, rows))
    ) == [
        ("a", NOON, times[2], 2, 3, 2),
        ("a", at("15:00"), at("15:00"), 1, 1, 1),
        ("b", at("14:30"), at("14:30"), 1, 1, 1),
    ]


def test_stall_requires_gap_strictly_longer_than_schedule_interval(spark):
    late_run_time = at("13:00") + MICROSECOND
    runs_df = runs(
        spark,
        *(
            ("silver", time)
            for time in (NOON, at("12:30"), late_run_time, at("13:30"), at("18:00"))
        ),
        *(
            ("silver", time, "FAILED")
            for time in (at("12:29"), at("12:30"), late_run_time)
        ),
        ("gold_fraud_metrics", NOON, "PENDING"),
        ("unknown", at("01:00")),
    )
    bronze_df = make_bronze_arrivals(
        spark,
        at("12:30"),
        at("12:31"),
        late_run_time,
        late_run_time + MICROSECOND,
        None,
    )
    rows = [
        transaction("t", time, ingestion_timestamp=None) for time in (NOON, at("14:00"))
    ]
    assert collect_sorted_tuples(
        schedule.find_stalls(
            runs_df, bronze_df, made_up.silver(spark, rows), at("14:00")
        )
    ) == [
        ("gold_fraud_metrics", NOON, at("14:00"), True, 0, 1, 1),
        ("silver", at("12:30"), late_run_time, False, 2, 0, 2),
    ]


def test_drift_counts_values_present_in_only_one_distribution(spark):
    # The smoothed counts are (1.5, 0.5) and (0.5, 1.5) in the two distributions, so the PSI is ln 3.
    rows = [
        make_payment("u", "old", NOON - MICROSECOND),
        make_payment("u", "new"),
        make_payment("u", "old", NOON + DAY),
    ]
    silver_df = made_up.silver(spark, rows)
    assert collect_sorted_tuples(
        drift.compute_feature_drift(silver_df, NOON, ["merchant"])
    ) == [
        (NOON.date(), "merchant", 1, 1, pytest.approx(1.0986122886681098)),
        ((NOON + DAY).date(), "merchant", 1, 0, pytest.approx(0)),
    ]
    assert {
        row.psi for row in drift.compute_feature_drift(silver_df, NOON - DAY).collect()
    } == {None}
