"""Tests for how batch jobs update stored tables: lookbacks, reruns, crash recovery and repairs.

All payments and corrupted payloads here are synthetic.
"""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import crash_at, unreadable
from tests.made_up import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    NOT_UTF8,
    at,
    make_dataframe,
    payload,
    transaction,
)
from tillwatch import EARLIER_RULES, Warehouse, schemas
from tillwatch.jobs import bronze, gold, medallion, silver, upkeep
from tillwatch.operators import bloom
from tillwatch.operators import gold as rollups
from tillwatch.operators.silver import enrich
from tillwatch.plans.inputs import Inputs
from tillwatch.sources.table import ConcurrentWriteError, Snapshot

NOW = at("15:00")


def append_bronze(warehouse: Warehouse, *rows: tuple) -> None:
    bronze_rows = [made_up.bronze_row(*row) for row in rows]
    warehouse.bronze.append(
        make_dataframe(warehouse.spark, schemas.BRONZE, bronze_rows)
    )


def append_silver(warehouse: Warehouse, *rows: dict):
    return warehouse.silver.append(made_up.silver(warehouse.spark, list(rows)))


def values(df, column: str = "transaction_id") -> list:
    return sorted(row[column] for row in collect_rows(df))


def assert_gold_is_current(warehouse: Warehouse) -> None:
    silver_df = warehouse.silver.read()
    assert_rows_equal(warehouse.fraud_metrics.read(), rollups.fraud_metrics(silver_df))
    assert_rows_equal(
        warehouse.merchant_analytics.read(), rollups.merchant_analytics(silver_df)
    )


def test_silver_lookback_excludes_start_and_backfill_loads_remaining_rows(warehouse):
    publish_times = {
        "edge": NOW - HOUR,
        "in": NOW - HOUR + MICROSECOND,
        "later": NOW + DAY,
        "none": None,
    }
    append_bronze(
        warehouse, *((payload(txn_id), time) for txn_id, time in publish_times.items())
    )
    added_df = silver.load(warehouse, NOW)
    assert values(added_df) == ["in", "later"]
    assert values(added_df, "ingestion_timestamp") == [NOW, NOW]
    assert values(silver.backfill(warehouse, NOW)) == ["edge", "none"]


def test_deduplication_keeps_earliest_valid_message(warehouse):
    append_bronze(
        warehouse,
        (payload(amount="bad"), NOW - 2 * MINUTE, "1"),
        (payload(amount=1), NOW, "1"),
        (payload(amount=2), NOW - MINUTE, None),
        (payload(amount=4), NOW - MINUTE, "9"),
        (payload(amount=3), NOW - MINUTE, "9"),
        (payload(amount=5), None, "0"),
    )
    assert values(silver.backfill(warehouse, NOW), "amount") == [3.0]


@pytest.mark.parametrize("filter_blocks", [0, 1, 100])
def test_overlapping_runs_do_not_insert_duplicates(
    warehouse, monkeypatch, filter_blocks
):
    monkeypatch.setattr(bloom, "BROADCAST_BLOCKS", filter_blocks)
    append_silver(warehouse, transaction("old", NOW - 30 * DAY))
    append_bronze(
        warehouse, (payload("old"), NOW), (payload("new"), NOW), ("{", NOW), ("{", NOW)
    )
    with crash_at("silver_transactions"):
        silver.load(warehouse, NOW)
    assert values(silver.load(warehouse, NOW)) == ["new"]
    assert values(silver.load(warehouse, NOW + 30 * MINUTE)) == []
    assert values(warehouse.silver.read()) == ["new", "old"]
    assert (
        values(warehouse.dead_letters.read(), "reject_reason") == ["malformed_json"] * 2
    )


def test_all_or_nothing_drops_messages_without_id_and_fails_on_other_errors(warehouse):
    append_bronze(warehouse, (payload("a"), NOW), (payload("a"), NOW, "2"), ("{", NOW))
    policy = silver.LoadPolicy(all_or_nothing=True, keep_repeats=True)
    added_df = silver.load(warehouse, NOW, policy=policy)
    assert values(added_df) == ["a", "a"]
    append_bronze(warehouse, (payload("b"), NOW), (payload("c", amount="NaN"), NOW))
    with pytest.raises(silver.InvalidMessagesError, match="invalid_amount"):
        silver.load(warehouse, NOW, policy=silver.LoadPolicy(all_or_nothing=True))
    assert values(warehouse.silver.read()) == ["a", "a"]


def test_id_index_tracks_appends_and_rewrites(warehouse, monkeypatch):
    monkeypatch.setattr(bloom, "BROADCAST_BLOCKS", 0)
    historical_df = append_silver(warehouse, transaction("ancient", NOW - 999 * DAY))
    append_bronze(warehouse, *((payload(txn_id), NOW) for txn_id in ("ancient", "a")))
    assert values(silver.load(warehouse, NOW)) == ["a"]
    append_bronze(warehouse, (payload("b"), NOW))
    with unreadable(historical_df):
        assert values(silver.load(warehouse, NOW)) == ["b"]
    warehouse.silver.replace(warehouse.silver.read().filter("transaction_id != 'a'"))
    assert values(silver.load(warehouse, NOW)) == ["a"]


def test_append_checked_reports_every_required_column_with_nulls(spark, warehouse):
    table = warehouse.table(schemas.TRANSACTIONS)
    invalid_rows = [
        transaction("a", NOW, user_id=None, amount=None),
        transaction("b", NOW, amount=None),
    ]
    with pytest.raises(
        silver.MissingRequiredValuesError, match="'user_id': 1, 'amount': 2"
    ):
        silver.append_checked(
            table,
            make_dataframe(spark, table.spec, [*invalid_rows, transaction("c", NOW)]),
        )
    silver.append_checked(
        table, make_dataframe(spark, table.spec, [transaction("d", NOW)])
    )
    assert values(table.read()) == ["d"]


def test_strict_catch_up_sets_ingestion_timestamp_from_committing_run(spark, warehouse):
    append_bronze(
        warehouse,
        (payload("lost"), at("10:10")),
        (payload("bad", amount=None), at("10:20")),
        (payload("saved"), at("10:45")),
        (payload("saved"), at("11:15")),
        (payload("saved"), at("11:45")),
    )
    run_times = [at(time) for time in ("10:30", "11:00", "11:30", "12:00")]
    scheduled_runs = [{"job_name": "silver", "run_time": time} for time in run_times]
    runs_df = make_dataframe(spark, schemas.SCHEDULED_RUNS, scheduled_runs)
    report = collect_rows(
        silver.catch_up_strictly(warehouse, runs_df).orderBy("run_time")
    )
    assert [(row["outcome"], row["rows_added"]) for row in report] == [
        ("failed", 0),
        ("failed", 0),
        ("committed", 2),
        ("committed", 0),
    ]
    assert values(warehouse.silver.read(), "ingestion_timestamp") == [at("11:30")] * 2


def test_typed_loads_account_for_every_row_and_are_idempotent(
    spark, warehouse, awkward_dir
):
    topic_df = Inputs(spark, awkward_dir).topic()
    for _ in range(2):
        bronze.land_typed(warehouse, topic_df, token="export-1")
        added_df = silver.load_typed(warehouse, NOW)
    tables = (warehouse.typed_bronze, warehouse.dead_letters, warehouse.undecodable)
    assert sum(table.read().count() for table in tables) == topic_df.count()
    typed_df = warehouse.typed_bronze.read()
    invalid_count = typed_df.count() - typed_df.dropna().count()
    assert warehouse.typed_dead_letters.read().count() == invalid_count > 0
    assert added_df.isEmpty() and not warehouse.silver.read().isEmpty()


def test_routing_is_idempotent(spark, awkward_dir):
    warehouse = Inputs(spark, awkward_dir).warehouse(schemas.BRONZE)
    bronze.route(warehouse)
    bronze.route(warehouse)
    rejected_df = warehouse.dead_letters.read().drop("reject_reason")
    routed_df = warehouse.table(schemas.VALID_MESSAGES).read().unionByName(rejected_df)
    assert_rows_equal(routed_df, warehouse.bronze.read())


def test_routing_is_incremental_and_does_not_duplicate_dead_letters_across_jobs(
    warehouse,
):
    rows = (payload(), NOW), ("{", NOW)
    append_bronze(warehouse, *rows)
    bronze.route(warehouse)
    with unreadable(warehouse.bronze.read()):
        append_bronze(warehouse, *rows)
        for _ in range(2):
            bronze.route(warehouse)
    append_bronze(warehouse, *rows)
    silver.load(warehouse, NOW)
    bronze.route(warehouse)
    assert warehouse.table(schemas.VALID_MESSAGES).read().count() == 3
    assert warehouse.dead_letters.read().count() == 3


def test_redrive_lands_each_message_once(spark, warehouse):
    append_bronze(warehouse, ("first try", NOW, "1"))
    messages = [("1", "x"), ("2", "y"), ("2", "y"), ("3", NOT_UTF8), ("3", NOT_UTF8)]
    dead_letters_df = make_dataframe(
        spark, schemas.MESSAGES, [made_up.delivery(*pair, NOW) for pair in messages]
    )
    bronze.redrive(warehouse, dead_letters_df)
    rerun_df = bronze.redrive(warehouse, dead_letters_df)
    assert values(rerun_df, "outcome") == [
        "already_landed",
        "already_landed",
        "undecodable",
    ]
    assert values(warehouse.bronze.read(), "data") == ["first try", "y"]
    assert values(warehouse.undecodable.read(), "data") == [NOT_UTF8]


def test_daily_partition_expires_once_fully_past_retention(warehouse):
    midnight = at("00:00")
    append_bronze(
        warehouse, ("old", midnight - MICROSECOND), ("new", midnight), ("undated", None)
    )
    assert bronze.expire(warehouse, midnight + DAY - MICROSECOND) == []
    assert warehouse.bronze.read().count() == 3

    files_before = warehouse.bronze.read().inputFiles()
    for _ in range(2):
        assert bronze.expire(warehouse, midnight + DAY) == []
    assert values(warehouse.bronze.read(), "data") == ["new", "undated"]
    assert warehouse.bronze.version() == 2
    files_on_disk = {
        uri for uri in files_before if Path(uri.removeprefix("file://")).exists()
    }
    assert (
        files_on_disk == set(warehouse.bronze.read().inputFiles()) != set(files_before)
    )


def test_interrupted_deduplication_loses_no_rows(warehouse):
    append_silver(warehouse, *[transaction("a", NOW)] * 2, transaction("a", NOW - DAY))
    with crash_at("silver_transactions"):
        silver.deduplicate(warehouse)
    assert warehouse.silver.read().count() == 3
    assert values(silver.deduplicate(warehouse), "copies") == [3]
    assert values(warehouse.silver.read(), "transaction_timestamp") == [NOW - DAY]
    assert values(silver.deduplicate(warehouse), "copies") == [1]


@pytest.mark.parametrize(
    "job", [silver.deduplicate, lambda warehouse: silver.load_typed(warehouse, NOW)]
)
def test_job_aborts_on_concurrent_silver_write(warehouse, job):
    append_silver(warehouse, transaction("a", NOW))
    original_read = Snapshot.read

    def read_with_concurrent_append(snapshot: Snapshot, *args):
        if snapshot.table is warehouse.silver:
            append_silver(warehouse, transaction("b", NOW))
        return original_read(snapshot, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(Snapshot, "read", read_with_concurrent_append)
        job(warehouse)
    assert values(warehouse.silver.read()) == ["a", "b"]


def test_recategorize_rewrites_only_changed_partitions(spark, warehouse):
    rows = [transaction("a", NOW, merchant="Walmart"), transaction("b", NOW)]
    core_df = make_dataframe(
        spark, schemas.SILVER_CORE, [*rows, transaction("c", NOW + DAY)]
    )
    warehouse.silver.append(enrich(core_df, EARLIER_RULES))
    gold.rebuild(warehouse, rules=EARLIER_RULES)
    with crash_at("gold_merchant_analytics"):
        silver.recategorize(warehouse)
    silver.recategorize(warehouse)
    assert_rows_equal(warehouse.silver.read(), enrich(core_df))
    assert_gold_is_current(warehouse)
    assert values(warehouse.silver.written_by(warehouse.silver.commits()[1:])) == [
        "a",
        "b",
    ]

    assert values(silver.recategorize(warehouse), "changed") == [False] * 3
    assert warehouse.silver.version() == warehouse.merchant_analytics.version() == 2


def test_gold_lookback_includes_start_and_future_timestamps(warehouse):
    start = NOW - DAY
    timestamps = (start - MICROSECOND, start, NOW + 2 * HOUR)
    append_silver(
        warehouse,
        *(transaction("t", time, ingestion_timestamp=NOW) for time in timestamps),
    )
    added_df = gold.append_recent(warehouse, schemas.FRAUD_METRICS, NOW)
    assert values(added_df, "metric_timestamp") == [start, NOW + 2 * HOUR]
    assert gold.append_recent(warehouse, schemas.FRAUD_METRICS, NOW + MINUTE).isEmpty()


def test_insert_only_runs_leave_partial_hours_stale_until_refresh(warehouse):
    merchants = {
        "14:00": "Amazon",
        "14:10": "Apple",
        "14:15": "Walmart",
        "14:59": "Amazon",
    }
    append_silver(
        warehouse,
        *(
            transaction("t", at(time), merchant=name)
            for time, name in merchants.items()
        ),
    )
    for run_time in (at("14:12"), NOW):
        for spec in gold.GOLD_SPECS:
            gold.append_recent(warehouse, spec, run_time)
    assert values(warehouse.fraud_metrics.read(), "total_transactions") == [2]
    assert values(warehouse.merchant_analytics.read(), "transaction_count") == [1, 1, 1]
    for _ in range(2):
        gold.refresh_loaded_after(warehouse, at("14:12"))
        assert_gold_is_current(warehouse)


def test_refresh_does_not_rewrite_unaffected_partitions(warehouse):
    append_silver(
        warehouse,
        *(transaction("t", NOW + offset) for offset in (timedelta(0), HOUR, DAY)),
    )
    gold.rebuild(warehouse)
    unaffected_files = warehouse.fraud_metrics.read([(NOW + DAY).date()]).inputFiles()
    gold.refresh(
        warehouse, append_silver(warehouse, transaction("late", NOW, merchant="Apple"))
    )
    assert_gold_is_current(warehouse)
    assert (
        warehouse.fraud_metrics.read([(NOW + DAY).date()]).inputFiles()
        == unaffected_files
    )


def test_gold_catches_up_with_appends_and_rewrites(warehouse):
    append_silver(warehouse, transaction("a", NOW))
    gold.catch_up(warehouse)
    append_silver(warehouse, transaction("a", NOW + DAY))
    append_silver(warehouse, transaction("b", NOW))
    with crash_at("gold_fraud_metrics"):
        gold.catch_up(warehouse)
    gold.catch_up(warehouse)
    assert_gold_is_current(warehouse)
    silver.deduplicate(warehouse)
    gold.catch_up(warehouse)
    assert_gold_is_current(warehouse)
    assert warehouse.fraud_metrics.days() == {NOW.date()}


def test_repair_recomputes_only_hours_with_count_mismatches(warehouse):
    append_silver(warehouse, transaction("a", NOW), transaction("a", NOW + DAY))
    gold.rebuild(warehouse)
    append_silver(warehouse, transaction("b", NOW, merchant="Apple"))
    assert values(gold.repair(warehouse), "metric_timestamp") == [NOW]
    assert_gold_is_current(warehouse)
    assert gold.repair(warehouse).isEmpty() and warehouse.fraud_metrics.version() == 2
    silver.deduplicate(warehouse)
    assert values(gold.repair(warehouse), "actual_transactions") == [0]
    assert_gold_is_current(warehouse)


def test_compaction_preserves_rows_and_does_not_trigger_gold_refresh(warehouse):
    for txn_id in "abc":
        append_silver(
            warehouse, transaction(txn_id, NOW), transaction(txn_id.upper(), NOW + DAY)
        )
    gold.catch_up(warehouse)
    before_df = warehouse.silver.read()
    assert (
        upkeep.compact(warehouse.silver, max_writes=2, before=(NOW + DAY).date()) == 1
    )
    assert warehouse.silver.snapshot().writes_per_day() == {
        NOW.date(): 1,
        (NOW + DAY).date(): 3,
    }
    assert_rows_equal(warehouse.silver.read(), before_df)
    gold.catch_up(warehouse)
    assert warehouse.fraud_metrics.version() == 1

    append_silver(warehouse, transaction("late", NOW))
    upkeep.compact(warehouse.silver, max_writes=1)
    warehouse.silver.remove_own_unused()
    gold.catch_up(warehouse)
    assert_gold_is_current(warehouse)


def test_pipeline_recovers_from_crash_at_each_layer(spark, warehouse, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    topic_df = inputs.topic()
    source = inputs.path("topic_messages")
    for table_name in (
        "undecodable_messages",
        "silver_transactions",
        "gold_merchant_analytics",
    ):
        with crash_at(table_name):
            medallion.run(warehouse, source, NOW)
    medallion.run(warehouse, source, NOW)

    baseline = Warehouse.scratch(spark)
    medallion.run(baseline, source, NOW)
    for spec in (
        schemas.BRONZE,
        schemas.UNDECODABLE_MESSAGES,
        schemas.DEAD_LETTERS,
        schemas.SILVER,
    ):
        assert_rows_equal(warehouse.table(spec).read(), baseline.table(spec).read())
    assert_gold_is_current(warehouse)
    assert (
        warehouse.bronze.read().count() + warehouse.undecodable.read().count()
        == topic_df.count()
    )


def test_incremental_run_lands_redelivery_without_rereading_old_data(
    spark, warehouse, tmp_path
):
    def write_messages(filename: str, *messages: dict) -> None:
        pq.write_table(
            made_up.make_arrow_table(schemas.MESSAGES, list(messages)),
            source / filename,
        )

    source = tmp_path / "topic"
    source.mkdir()
    first_message = made_up.delivery("1", payload("a"), NOW)
    write_messages("1.parquet", first_message)
    medallion.run(warehouse, str(source), NOW)
    with unreadable(warehouse.bronze.read()):
        write_messages(
            "2.parquet", first_message, made_up.delivery("2", payload("b"), NOW)
        )
        medallion.run(warehouse, str(source), NOW)
        versions = [table.version() for table in warehouse.tables()]
        medallion.run(warehouse, str(source), NOW)
    assert [table.version() for table in warehouse.tables()] == versions
    assert values(warehouse.bronze.read(), "message_id") == ["1", "1", "2"]
    assert values(warehouse.silver.read()) == ["a", "b"]
    assert_gold_is_current(warehouse)


def test_gold_processes_late_row_without_rereading_existing_silver_rows(warehouse):
    existing_df = append_silver(
        warehouse, transaction("a", NOW, is_fraud_candidate=True)
    )
    gold.catch_up(warehouse)
    append_silver(warehouse, transaction("late", NOW, is_fraud_candidate=True))
    with unreadable(existing_df):
        gold.catch_up(warehouse)
    assert_gold_is_current(warehouse)
