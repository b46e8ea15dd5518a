"""Tests for the CLI commands, invoked as a scheduler or an operator would run them."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.made_up import NOT_UTF8, at, delivery, payload, transaction
from tillwatch import cli, plans, schemas
from tillwatch.cli.choices import ANALYSES
from tillwatch.cli.commands import COMMANDS, analyze
from tillwatch.plans.inputs import Inputs

# All messages, including the corrupted payloads, are synthetic test data.
FIRST_MESSAGES = [
    delivery("1", payload("a", amount=600), at("14:00")),
    delivery(
        "2", payload("b", merchant="Corner_Shop", is_fraud_candidate=True), at("14:50")
    ),
    delivery("3", "{", at("14:51")),
    delivery("4", NOT_UTF8, at("14:52")),
]
TIMEOUT_SECONDS = 300


@pytest.fixture
def topic(tmp_path):
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    pq.write_table(
        made_up.make_arrow_table(schemas.MESSAGES, FIRST_MESSAGES),
        topic_dir / "first.parquet",
    )
    return topic_dir


@pytest.fixture
def call(spark, warehouse):
    return lambda command_line: cli.main(
        [*command_line.split(), "--root", warehouse.root], spark
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    "option", ["--lookback=soon", "--run-time=noon", "--rules=missing.json"]
)
def test_invalid_options_are_rejected_before_execution(option, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["load-silver", "--root=unused", option])
    assert exc_info.value.code == 2
    assert option.split("=")[1] in capsys.readouterr().err


def test_run_with_custom_rules_populates_dashboard(call, topic, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"categories": {"Groceries": ["Corner_Shop"]}}))
    call(f"run --source {topic} --rules {rules_path} --output {tmp_path}/counts")
    counts = pq.read_table(tmp_path / "counts").to_pylist()
    assert {row["table"]: row["row_count"] for row in counts if row["row_count"]} == {
        "bronze_transactions": 3,
        "undecodable_messages": 1,
        "dead_letters": 1,
        "silver_transactions": 2,
        "gold_fraud_metrics": 1,
        "gold_merchant_analytics": 2,
    }
    call(f"report --chart top-merchants --output {tmp_path}/chart")
    chart = pq.read_table(tmp_path / "chart").sort_by("volume_rank")
    assert chart["merchant_category"].to_pylist() == ["Other", "Groceries"]


def test_scheduled_jobs_respect_run_time_and_lookback(call, warehouse, topic):
    call(f"land --source {topic}")
    call("load-silver --run-time 2024-01-15T16:00+01:00 --lookback 30m")
    assert [row.transaction_id for row in warehouse.silver.read().collect()] == ["b"]
    call("append-gold --gold-table gold_fraud_metrics --run-time 2024-01-15T15:00")
    call("backfill-silver")
    assert warehouse.fraud_metrics.read().first().total_transactions == 1
    call("refresh-gold")
    assert warehouse.fraud_metrics.read().first().total_transactions == 2
    call("expire --run-time 2024-01-16T12:00 --retention 12h")
    assert warehouse.bronze.read().isEmpty()


def test_stream_can_be_stopped_externally_and_resumed(call, warehouse, topic):
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(call, f"start --source {topic} --every 1s")
        deadline = time.monotonic() + TIMEOUT_SECONDS
        while not (
            warehouse.bronze.version() or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.1)
        call("stop")
        future.result(TIMEOUT_SECONDS)

    new_messages = made_up.make_arrow_table(
        schemas.MESSAGES, [delivery("5", payload("c"), at("15:30"))]
    )
    pq.write_table(new_messages, topic / "second.parquet")
    call(f"resume --source {topic}")
    assert warehouse.bronze.read().count() == 4
    assert warehouse.fraud_metrics.read().first().total_transactions == 3


def test_plans_are_listed_and_run_by_name(spark, awkward_dir, capsys):
    cli.main(["list-plans"], spark)
    plan_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert plan_names == list(plans.get_plans_by_name())
    cli.main(["plan", "--name", "layer_counts", "--data-dir", awkward_dir], spark)
    assert "gold_merchant_analytics" in capsys.readouterr().out


def test_results_prints_output_of_followed_stream(spark, call, warehouse, capsys):
    flagged_row = transaction(
        "a", at("14:00"), user_id="suspect", is_fraud_candidate=True
    )
    warehouse.silver.append(
        made_up.silver(spark, [flagged_row, transaction("b", at("14:00"))])
    )
    call("follow --stream watchlist")
    call("results --stream watchlist")
    output = capsys.readouterr().out
    assert "suspect" in output and "user_1" not in output


def test_every_analysis_returns_rows_from_stored_tables(
    spark, call, warehouse, awkward_dir
):
    call(f"import-table --table bronze_transactions --source {awkward_dir}/bronze_*")
    warehouse.silver.append(Inputs(spark, awkward_dir).silver())
    call("route")
    call("rebuild-gold")
    with ThreadPoolExecutor(6) as executor:
        is_empty = executor.map(
            lambda name: analyze(warehouse, name).isEmpty(), ANALYSES
        )
    assert list(compress(ANALYSES, is_empty)) == []
