"""Tests for user erasure across all layers. All users and corrupted payloads are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests import made_up
from tests.compare import assert_rows_equal
from tests.faults import crash_at
from tests.made_up import DAY, HOUR, at, delivery, make_dataframe, payload
from tillwatch import Warehouse, schemas
from tillwatch.jobs import bronze, erasure, gold, silver
from tillwatch.operators import gold as rollups

NOON = at("12:00")
RETAINED_PAYLOADS = {
    payload("1", NOON, user_id="bob", note="paid by ann"): NOON,
    payload("2", NOON + DAY, user_id="Ann"): NOON + DAY,
    payload("3", NOON + DAY, user_id="ann "): NOON + DAY,
    "{cut off": NOON,
    None: NOON,
}
ERASED_PAYLOADS = {
    payload("4", NOON, user_id="ann", is_fraud_candidate=True): NOON,
    payload("5", NOON + HOUR, user_id="ann").replace("ann", "\\u0061nn"): NOON,
    payload("6", NOON + 2 * DAY, user_id=4711): NOON + 2 * DAY,
    payload("7", NOON, user_id="ann", amount="NaN"): NOON,
    '{"user_id": "ann': NOON,
    b"\xff ann": NOON,
}


@pytest.fixture
def filled(spark, warehouse) -> Warehouse:
    messages = [
        delivery("1", *item) for item in (RETAINED_PAYLOADS | ERASED_PAYLOADS).items()
    ]
    topic_df = make_dataframe(spark, schemas.MESSAGES, messages)
    bronze.land(warehouse, topic_df)
    bronze.land_typed(warehouse, topic_df)
    silver.backfill(warehouse, NOON)
    gold.catch_up(warehouse)
    return warehouse


def test_erasure_covers_all_layers_after_crashes_and_skips_unaffected_partitions(
    spark, filled
):
    tables = [filled.table(spec) for spec in erasure.REPORT_AMOUNT_COLUMNS]
    unaffected_files = [
        table.read([(NOON + DAY).date()]).inputFiles() for table in tables
    ]
    for table_name in ("gold_merchant_analytics", "silver_summaries"):
        with crash_at(table_name):
            erasure.erase_users(filled, ["ann", "4711"])
    result = erasure.erase_users(filled, ["ann", "4711", "ann", None])

    assert {row.data for row in filled.bronze.read().collect()} == set(
        RETAINED_PAYLOADS
    )
    assert {row.data for row in filled.dead_letters.read().collect()} == {
        "{cut off",
        None,
    }
    assert filled.undecodable.read().isEmpty()
    for table in (filled.typed_bronze, filled.silver):
        assert sorted(row.user_id for row in table.read().collect()) == [
            "Ann",
            "ann ",
            "bob",
        ]
    assert_rows_equal(
        filled.fraud_metrics.read(), rollups.fraud_metrics(filled.silver.read())
    )
    assert_rows_equal(
        filled.merchant_analytics.read(),
        rollups.merchant_analytics(filled.silver.read()),
    )
    assert (
        filled.table(gold.SILVER_SUMMARIES)
        .read()
        .filter("high_risk_user = 'ann'")
        .isEmpty()
    )
    assert [
        table.read([(NOON + DAY).date()]).inputFiles() for table in tables
    ] == unaffected_files

    superseded_files = {row.file for row in result.superseded_files.collect()}
    assert {Path(file).parts[-5] for file in superseded_files} == {
        *(
            "bronze_transactions",
            "typed_bronze",
            "dead_letters",
            "undecodable_messages",
        ),
        *("silver_transactions", "silver_summaries"),
    }


def test_report_counts_rows_per_day_before_and_after_erasure(spark, filled, as_if_huge):
    users_df = spark.createDataFrame([("4711",)], "user_id string")
    report_df = erasure.erase_users(filled, users_df).report.filter(
        "rows_after < rows_before"
    )
    day = (NOON + 2 * DAY).date()
    assert sorted(map(tuple, report_df.collect())) == [
        ("bronze_transactions", day, 1, 0, None),
        ("gold_fraud_metrics", day, 1, 0, 0.0),
        ("gold_merchant_analytics", day, 1, 0, 0.0),
        ("silver_transactions", day, 1, 0, 0.0),
        ("typed_bronze", day, 1, 0, None),
    ]


def test_erasure_with_empty_user_list_writes_nothing(spark, warehouse):
    warehouse.bronze.append(
        make_dataframe(spark, schemas.BRONZE, [made_up.bronze_row("{", None)])
    )
    result = erasure.erase_users(warehouse, [])
    assert result.report.collect() == [("bronze_transactions", None, 1, 1, None)]
    assert warehouse.bronze.version() == 1 and result.superseded_files.isEmpty()
