"""Tests for streaming jobs under restarts, crashes and out-of-order data.

All payments and corrupted payloads here are synthetic test data.
"""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.faults import crash_at
from tests.made_up import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    at,
    delivery,
    payload,
    transaction,
)
from tillwatch import EARLIER_RULES, Warehouse, schemas
from tillwatch.jobs import medallion as batch_medallion
from tillwatch.jobs import silver as silver_jobs
from tillwatch.jobs import upkeep
from tillwatch.models.classifier import FraudModel
from tillwatch.operators import gold, messages
from tillwatch.operators.silver import enrich
from tillwatch.plans import silver as silver_plans
from tillwatch.plans import statements, streams
from tillwatch.plans.inputs import Inputs
from tillwatch.sources.inputs import stream_with_spec
from tillwatch.sources.payload_files import stream_payload_files, write_payload_files
from tillwatch.streaming import (
    alerts,
    batches,
    following,
    ingest,
    medallion,
    metrics,
    scoring,
)
from tillwatch.streaming.batches import TRIGGER_AVAILABLE_NOW, KeyedSink

STATEMENTS = statements.load_all()
NOON = at("12:00")


class FileStreamSource:
    """A file-based streaming source that tests can append rows to."""

    def __init__(self, spark, folder, spec):
        folder.mkdir()
        self._folder, self._spec = folder, spec
        self.stream = stream_with_spec(spark, str(folder), spec)

    def send(self, rows: list[dict]) -> None:
        staging_path = self._folder / "_incomplete"
        pq.write_table(made_up.make_arrow_table(self._spec, rows), staging_path)
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


@pytest.fixture
def feed(spark, tmp_path):
    return lambda spec: FileStreamSource(spark, tmp_path / "feed", spec)


def run_until_caught_up(start_query, *args) -> None:
    start_query(*args, every=TRIGGER_AVAILABLE_NOW).awaitTermination()


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    size = len(rows) // 3
    return [rows[:size], rows[size : 2 * size], rows[2 * size :]]


def table_reader(spec):
    return lambda warehouse: warehouse.table(spec).read()


def silver_stream(warehouse: Warehouse, name: str):
    return following.stream(warehouse, schemas.SILVER, name)


def append_silver(warehouse: Warehouse, *rows: dict) -> None:
    core_df = made_up.make_dataframe(warehouse.spark, schemas.SILVER_CORE, list(rows))
    warehouse.silver.append(enrich(core_df, EARLIER_RULES))


def compact_and_delete(warehouse: Warehouse) -> None:
    upkeep.compact(warehouse.silver, max_writes=1)
    warehouse.silver.remove_own_unused()


def follow_fraud_metrics(warehouse: Warehouse) -> None:
    run_until_caught_up(
        metrics.start_fraud_metrics,
        warehouse,
        silver_stream(warehouse, "fraud-metrics"),
    )
    assert_rows_equal(
        warehouse.fraud_metrics.read(), gold.fraud_metrics(warehouse.silver.read())
    )


# SQL statement name -> (start function, result reader, tables to inject a crash at in turn).
ORDER_INDEPENDENT_STREAMS = {
    "stream_hourly_fraud_metrics": (
        metrics.start_fraud_metrics,
        table_reader(schemas.FRAUD_METRICS),
        ("hour_summaries", "gold_fraud_metrics"),
    ),
    "stream_rolling_fraud_rate": (
        metrics.start_rolling_fraud_rate,
        table_reader(metrics.ROLLING_FRAUD_RATE),
        ("rolling_fraud_rate",),
    ),
    "stream_high_risk_watchlist": (
        alerts.start_watchlist,
        lambda warehouse: alerts.get_watchlist_sink(warehouse).read(),
        ("watchlist",),
    ),
    "stream_user_bursts": (alerts.start_bursts, alerts.read_bursts, ("user_runs",)),
    "stream_probe_then_purchase": (
        alerts.start_card_testing,
        alerts.read_card_testing_alerts,
        ("card_testing_signals", "card_testing_alerts"),
    ),
}


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_STREAMS)
def test_result_is_unaffected_by_arrival_order_and_crashes(
    warehouse, feed, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(KeyedSink, "BATCHES_PER_REWRITE", 2)
    start_query, read_result, crash_tables = ORDER_INDEPENDENT_STREAMS[name]
    rows = made_up.generate_edge_case_tables()["silver_core"]
    random.Random(5).shuffle(rows)
    source = feed(schemas.SILVER_CORE)
    for batch_index, batch in enumerate(split_into_thirds(rows)):
        source.send(batch)
        for table in crash_tables if batch_index else ():
            with crash_at(table, published=batch_index == 1):
                run_until_caught_up(start_query, warehouse, enrich(source.stream))
        run_until_caught_up(start_query, warehouse, enrich(source.stream))
    assert not read_result(warehouse).isEmpty()
    assert_matches_sql(read_result(warehouse), STATEMENTS[name], awkward_dir)


def test_running_stream_deletes_superseded_files(warehouse, feed, monkeypatch):
    monkeypatch.setattr(batches, "KEEP_REPLACED", 0 * HOUR)
    source = feed(schemas.SILVER_CORE)
    table = warehouse.table(metrics.ROLLING_FRAUD_RATE)
    query = metrics.start_rolling_fraud_rate(warehouse, enrich(source.stream))
    for target_version in (1, 2, 3, 4):
        source.send([transaction("t", NOON)])
        while table.version() < target_version:
            query.processAllAvailable()
    query.processAllAvailable()
    query.stop()
    assert len(table.unused_folders()) == 1
    assert {row.transaction_count for row in table.read().collect()} == {4}


def test_bronze_ingestion_is_exactly_once(warehouse, feed, awkward_dir):
    rows = made_up.generate_edge_case_tables()["topic_messages"]
    source = feed(schemas.MESSAGES)
    for batch_index, batch in enumerate(split_into_thirds(rows)):
        source.send(batch)
        with crash_at("bronze_transactions", published=batch_index == 1):
            run_until_caught_up(ingest.start_landing, warehouse, source.stream)
        run_until_caught_up(ingest.start_landing, warehouse, source.stream)
    assert_matches_sql(
        warehouse.bronze.read(), STATEMENTS["bronze_landing"], awkward_dir
    )
    assert (
        warehouse.bronze.read().count() + warehouse.undecodable.read().count()
        == len(rows)
    )


def test_silver_load_and_monitor_stream_from_bronze_table(warehouse, feed):
    source = feed(schemas.MESSAGES)
    truncated_message = delivery("2", "{", at("10:01"))
    input_batches = [
        [delivery("1", payload("a"), at("10:00")), truncated_message],
        [
            delivery("3", payload("a", amount=1), at("10:00") + 9 * DAY),
            truncated_message,
        ],
    ]
    for batch in input_batches:
        source.send(batch)
        run_until_caught_up(ingest.start_landing, warehouse, source.stream)
        with crash_at("dead_letters", published=True):
            run_until_caught_up(ingest.start_silver_load, warehouse)
        run_until_caught_up(ingest.start_silver_load, warehouse)
        run_until_caught_up(ingest.start_monitor, warehouse)
    assert [row.amount for row in warehouse.silver.read().collect()] == [10.0]
    assert warehouse.dead_letters.read().count() == 2
    health_rows = (
        ingest.get_health_sink(warehouse).read().orderBy("window_start").collect()
    )
    assert [(row.messages, row.malformed) for row in health_rows] == [(3, 2), (1, 0)]


@pytest.mark.parametrize(
    "rewrite", [silver_jobs.deduplicate, silver_jobs.recategorize, compact_and_delete]
)
def test_stream_started_after_rewrite_reads_full_table(warehouse, rewrite):
    append_silver(
        warehouse,
        transaction("a", NOON, merchant="Target"),
        transaction("b", NOON + DAY),
    )
    append_silver(warehouse, transaction("a", NOON), transaction("c", NOON))
    rewrite(warehouse)
    append_silver(warehouse, transaction("d", NOON))
    follow_fraud_metrics(warehouse)

    append_silver(warehouse, transaction("e", NOON), transaction("f", NOON + 2 * DAY))
    upkeep.compact(warehouse.silver, max_writes=1)
    follow_fraud_metrics(warehouse)


@pytest.mark.parametrize("rewrite", [silver_jobs.deduplicate, compact_and_delete])
def test_stream_fails_instead_of_missing_changes_after_source_rewrite(
    warehouse, rewrite
):
    append_silver(warehouse, transaction("a", NOON), transaction("a", NOON))
    stream_df = silver_stream(warehouse, "fraud-metrics")
    run_until_caught_up(metrics.start_fraud_metrics, warehouse, stream_df)
    append_silver(warehouse, transaction("b", NOON))
    rewrite(warehouse)
    append_silver(warehouse, transaction("c", NOON))
    with pytest.raises(Exception, match="changed under the stream"):
        run_until_caught_up(metrics.start_fraud_metrics, warehouse, stream_df)
    with pytest.raises(following.TableRewrittenError):
        silver_stream(warehouse, "fraud-metrics")
    assert warehouse.fraud_metrics.version() == 1


def test_gold_stream_retracts_rows_removed_by_rewrite(warehouse):
    append_silver(
        warehouse,
        transaction("a", NOON),
        transaction("a", NOON + DAY, merchant="Apple"),
    )
    run_until_caught_up(metrics.start_gold, warehouse)
    next_day_files = warehouse.merchant_analytics.read(
        [(NOON + DAY).date()]
    ).inputFiles()
    append_silver(warehouse, transaction("b", NOON))
    run_until_caught_up(metrics.start_gold, warehouse)
    assert (
        warehouse.merchant_analytics.read([(NOON + DAY).date()]).inputFiles()
        == next_day_files
        != []
    )

    silver_jobs.deduplicate(warehouse)
    with crash_at("gold_merchant_analytics"):
        run_until_caught_up(metrics.start_gold, warehouse)
    run_until_caught_up(metrics.start_gold, warehouse)
    assert warehouse.fraud_metrics.read().select("total_transactions").collect() == [
        (2,)
    ]
    assert warehouse.merchant_analytics.read().select(
        "transaction_count"
    ).collect() == [(2,)]


def test_streamed_silver_matches_backfill(spark, awkward_dir):
    streamed_df = streams.stream_silver_load(spark, awkward_dir)
    assert streamed_df.filter("ingestion_timestamp IS NULL").isEmpty()
    existing_ids_df = Inputs(spark, awkward_dir).silver_core().select("transaction_id")
    new_df = streamed_df.join(existing_ids_df, "transaction_id", "left_anti").drop(
        "ingestion_timestamp"
    )
    assert_rows_equal(
        new_df,
        silver_plans.silver_backfill(spark, awkward_dir).drop("ingestion_timestamp"),
    )
    assert (
        streamed_df.count() == streamed_df.select("transaction_id").distinct().count()
    )


def test_stop_and_resume_matches_single_batch_run(spark, warehouse, feed, awkward_dir):
    rows = sorted(
        made_up.generate_edge_case_tables()["topic_messages"],
        key=lambda row: row["publish_time"],
    )
    cutoffs = [chunk[0]["publish_time"] for chunk in split_into_thirds(rows)[1:]]
    input_batches = [
        [r for r in rows if sum(r["publish_time"] >= t for t in cutoffs) == n]
        for n in range(3)
    ]
    source = feed(schemas.MESSAGES)
    with pytest.raises(FileNotFoundError):
        medallion.resume(warehouse, source.stream)

    source.send(input_batches[0])
    medallion.start(warehouse, source.stream).processAllAvailable()
    assert medallion.stop(warehouse) and not medallion.stop(warehouse)
    assert not warehouse.merchant_analytics.read().isEmpty()
    for batch, table in zip(
        input_batches[1:], ("silver_transactions", "gold_fraud_metrics")
    ):
        source.send(batch)
        with crash_at(table, published=table == "silver_transactions"):
            run_until_caught_up(medallion.resume, warehouse, source.stream)
        run_until_caught_up(medallion.resume, warehouse, source.stream)

    batch_warehouse = Warehouse.scratch(spark)
    batch_medallion.run(
        batch_warehouse, Inputs(spark, awkward_dir).path("topic_messages"), at("00:00")
    )
    specs = (
        schemas.BRONZE,
        schemas.UNDECODABLE_MESSAGES,
        schemas.DEAD_LETTERS,
        schemas.SILVER,
    )
    for spec in (*specs, schemas.FRAUD_METRICS, schemas.MERCHANT_ANALYTICS):
        result_dfs = (
            w.table(spec).read().drop("ingestion_timestamp")
            for w in (warehouse, batch_warehouse)
        )
        assert_rows_equal(*result_dfs)


def test_streams_handle_min_and_max_dates(warehouse, feed):
    rows = [
        delivery(
            f"{day}-{amount}",
            payload(f"{day}-{amount}", at(time, day), amount=amount),
            NOON,
        )
        for day in ("0001-01-01", "9999-12-31")
        for time, amount in (("12:00", 1), ("12:05", 900))
    ]
    source = feed(schemas.MESSAGES)
    for batch in (rows[::2], rows[1::2]):
        source.send(batch)
        run_until_caught_up(medallion.start, warehouse, source.stream)
    run_until_caught_up(
        alerts.start_card_testing, warehouse, silver_stream(warehouse, "card-testing")
    )
    assert warehouse.fraud_metrics.read().filter("total_transactions = 2").count() == 2
    assert alerts.read_card_testing_alerts(warehouse).count() == 2


def test_dedup_state_survives_restarts_then_expires(warehouse, feed):
    old_event_time = at("00:00", "2020-01-01")
    input_batches = [
        [
            ("1", "a", "14:10"),
            ("1", "a", "14:10"),
            ("2", "a", "14:11"),
            ("3", "b", "14:30"),
        ],
        [("4", "a", "15:09"), ("5", "b", "15:00"), ("6", "c", "18:00")],
        [("7", "a", "18:01"), ("8", "c", "18:02")],
    ]
    source = feed(schemas.MESSAGES)
    for batch in input_batches:
        source.send(
            [
                delivery(msg_id, payload(txn_id, old_event_time), at(time))
                for msg_id, txn_id, time in batch
            ]
        )
        with crash_at("first_deliveries", published=True):
            run_until_caught_up(ingest.start_repeat_filter, warehouse, source.stream)
        run_until_caught_up(ingest.start_repeat_filter, warehouse, source.stream)
    deduplicated_rows = (
        warehouse.table(ingest.FIRST_DELIVERIES)
        .read()
        .orderBy("publish_time")
        .collect()
    )
    assert [row.transaction_id for row in deduplicated_rows] == ["a", "b", "c", "a"]


def test_delivery_behind_watermark_is_routed_to_overdue_table(warehouse, feed):
    source = feed(schemas.MESSAGES)
    for batch in ([("1", "14:00")], [("2", "14:01")], [("3", "12:00"), ("4", "13:30")]):
        source.send(
            [delivery(msg_id, payload(msg_id), at(time)) for msg_id, time in batch]
        )
        run_until_caught_up(ingest.start_repeat_filter, warehouse, source.stream)
    accepted_ids, overdue_ids = (
        sorted(row.message_id for row in warehouse.table(spec).read().collect())
        for spec in (ingest.FIRST_DELIVERIES, ingest.OVERDUE_DELIVERIES)
    )
    assert (accepted_ids, overdue_ids) == (["1", "2", "4"], ["3"])


def test_dedup_keeps_every_id_without_duplicates_within_an_hour(spark, awkward_dir):
    bronze_df = messages.to_bronze(Inputs(spark, awkward_dir).topic(), "any")
    input_df = messages.with_transaction_id(bronze_df).dropna(subset=["transaction_id"])
    deduplicated_df = streams.stream_dedup_within_hour(spark, awkward_dir)
    assert deduplicated_df.exceptAll(input_df.select(deduplicated_df.columns)).isEmpty()
    assert_rows_equal(
        *(df.select("transaction_id").distinct() for df in (deduplicated_df, input_df))
    )
    for previous, current in pairwise(
        collect_rows(deduplicated_df.orderBy("transaction_id", "publish_time"))
    ):
        same_id = previous["transaction_id"] == current["transaction_id"]
        assert not same_id or current["publish_time"] - previous["publish_time"] >= HOUR


def test_hourly_window_is_written_once_after_deadline(warehouse, feed):
    deadline = at("16:00")

    def make_row(txn_id: str, event_time, ingested_at) -> dict:
        return transaction(txn_id, event_time, ingestion_timestamp=ingested_at)

    source = feed(schemas.SILVER_CORE)
    closed_table = warehouse.table(metrics.CLOSED_MERCHANT_HOURS)
    source.send(
        [
            make_row("a", at("14:10"), deadline),
            make_row("future", at("14:00") + DAY, deadline),
        ]
    )
    run_until_caught_up(
        metrics.start_closed_merchant_hours, warehouse, enrich(source.stream)
    )
    assert closed_table.read().isEmpty()

    late_row = make_row("c", at("14:30"), deadline + MICROSECOND)
    source.send([make_row("b", at("14:20"), deadline), late_row])
    for table in ("late_transactions", "closed_merchant_hours", "open_merchant_hours"):
        with crash_at(table, published=True):
            run_until_caught_up(
                metrics.start_closed_merchant_hours, warehouse, enrich(source.stream)
            )
    source.send([make_row("out of order", at("14:40"), deadline - MINUTE)])
    run_until_caught_up(
        metrics.start_closed_merchant_hours, warehouse, enrich(source.stream)
    )

    assert [row.transaction_count for row in closed_table.read().collect()] == [2]
    late_transactions = warehouse.table(metrics.LATE_TRANSACTIONS).read().collect()
    assert sorted(row.transaction_id for row in late_transactions) == [
        "c",
        "out of order",
    ]
    assert warehouse.table(metrics.OPEN_MERCHANT_HOURS).read().count() == 1


def test_payload_file_lines_are_loaded_exactly_once(spark, warehouse, tmp_path):
    folder = str(tmp_path / "files")
    input_batches = [
        [payload("a").replace(", ", ",\r\n"), payload()[:20], "", None],
        [payload("a"), "{"],
    ]
    for batch in input_batches:
        rows = [made_up.bronze_row(text, None) for text in batch]
        write_payload_files(made_up.make_dataframe(spark, schemas.BRONZE, rows), folder)
        lines_df = stream_payload_files(spark, folder)
        with crash_at("transactions", published=True):
            run_until_caught_up(ingest.start_line_load, warehouse, lines_df)
        run_until_caught_up(ingest.start_line_load, warehouse, lines_df)
    loaded_rows = warehouse.table(schemas.TRANSACTIONS).read().collect()
    assert [row.transaction_id for row in loaded_rows] == ["a", "a"]
    rejected_rows = warehouse.table(ingest.REJECTED_LINES).read().collect()
    assert sorted(row.data for row in rejected_rows) == ["", "{", payload()[:20]]


def test_line_with_byte_order_mark_is_rejected_anywhere_in_file(
    spark, warehouse, tmp_path
):
    rows = [
        made_up.bronze_row("\ufeff" + payload(txn_id), None)
        for txn_id in ("first", "second")
    ]
    write_payload_files(
        made_up.make_dataframe(spark, schemas.BRONZE, rows).coalesce(1),
        f"{tmp_path}/in",
    )
    run_until_caught_up(
        ingest.start_line_load, warehouse, stream_payload_files(spark, f"{tmp_path}/in")
    )
    assert warehouse.table(schemas.TRANSACTIONS).read().isEmpty()
    assert warehouse.table(ingest.REJECTED_LINES).read().count() == 2


def test_stream_scoring_is_exactly_once_and_matches_batch(
    spark, warehouse, feed, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    model = FraudModel.train(inputs.silver_core())
    source = feed(schemas.MESSAGES)
    for batch_index, batch in enumerate(
        split_into_thirds(made_up.generate_edge_case_tables()["topic_messages"])
    ):
        source.send(batch)
        with crash_at("message_scores", published=batch_index == 1):
            run_until_caught_up(scoring.start_scoring, warehouse, source.stream, model)
        run_until_caught_up(scoring.start_scoring, warehouse, source.stream, model)

    parsed_df = messages.parse(messages.to_bronze(inputs.topic(), "any"))
    expected_df = model.score(
        messages.select_valid(parsed_df, ["message_id", "publish_time"]).distinct()
    )
    scores_table = warehouse.table(scoring.MESSAGE_SCORES)
    assert_rows_equal(
        scores_table.read(), expected_df.select(scores_table.spec.columns)
    )
    assert (
        warehouse.dead_letters.read().count()
        == messages.select_rejected(parsed_df).count()
    )
    assert not warehouse.undecodable.read().isEmpty()
