"""Tests for the operators' physical plans: scans, shuffles and joins."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests import made_up
from tests.made_up import HOUR, at, transaction
from tillwatch import schemas
from tillwatch.functions import enrichment, utc
from tillwatch.operators import bloom, gold, messages, silver, sketches, skew
from tillwatch.operators.hours import HourSet
from tillwatch.plans.inputs import Inputs
from tillwatch.sources.known_ids import lookup_existing_ids


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def steps(capsys):
    """Return a helper that lists the details of physical plan nodes matching a regex."""

    def find_plan_nodes(df: DataFrame, pattern: str) -> list[str]:
        df.explain("formatted")
        _, *nodes = re.split(r"\n\(\d+\) ", capsys.readouterr().out)
        return [node for node in nodes if re.match(pattern, node)]

    return find_plan_nodes


def test_filtering_parsed_rows_parses_json_once(inputs, steps):
    df = messages.select_valid(messages.parse(inputs.bronze())).filter("amount > 5")
    assert "parseJson" not in "".join(steps(df, "Filter"))
    assert "".join(steps(df, "Project")).count("parseJson") == 1
    assert not steps(df, r"Exchange|\w*Python")


def test_deduplication_uses_partial_aggregation_before_shuffle(inputs, steps):
    deduplicated_df = silver.first_arrivals(messages.parse(inputs.bronze()))
    partial_agg, shuffle, _ = steps(deduplicated_df, r"\w+Aggregate|Exchange|Window")
    assert "partial_min" in partial_agg and shuffle.startswith("Exchange")
    assert "data#" not in partial_agg


def test_fraud_metrics_use_one_column_pruned_scan_and_no_join(inputs, steps):
    metrics_df = gold.fraud_metrics(inputs.silver())
    (scan,) = steps(metrics_df, "Scan")
    assert "transaction_id" not in scan and "ingestion_timestamp" not in scan
    assert not steps(metrics_df, r"\w*Join|Window|ObjectHashAggregate")


def test_lookback_filter_is_pushed_down_to_parquet_scan(inputs, steps):
    (scan,) = steps(
        inputs.warehouse(schemas.BRONZE).bronze.read(since=at("10:00")), "Scan"
    )
    assert "GreaterThanOrEqual(publish_time" in scan


def test_load_time_filter_is_pushed_down_to_parquet_scan(inputs, steps):
    is_new = enrichment.load_time_filter(
        lambda time: time > utc.timestamp_literal(at("10:00"))
    )
    (scan,) = steps(inputs.silver().filter(is_new), "Scan")
    assert "GreaterThan(ingestion_timestamp" in scan


def test_processed_hours_are_not_rescanned(spark, warehouse, steps):
    timestamps = [at("22:10") + offset * HOUR for offset in range(5)]
    silver_df = warehouse.silver.append(
        made_up.silver(spark, [transaction("t", ts) for ts in timestamps])
    )
    processed_hours = HourSet.of(
        silver_df.filter("hour_of_day IN (22, 23, 1)"), "transaction_timestamp"
    )
    remaining_df = processed_hours.outside(silver_df, "transaction_timestamp")
    (scan,) = steps(remaining_df, "Scan")
    assert "LessThan(transaction_timestamp" in scan
    assert sorted(row.hour_of_day for row in remaining_df.collect()) == [0, 2]


@pytest.mark.parametrize("adopted", [True, False])
def test_refresh_hour_filter_is_pushed_down_to_parquet_scan(inputs, steps, adopted):
    table = inputs.warehouse(*[schemas.SILVER] * adopted).silver
    if not adopted:
        table.append(inputs.silver())
    hours = HourSet.of(
        inputs.silver().filter("hour_of_day = 12"), "transaction_timestamp"
    )
    (scan,) = steps(table.snapshot().read_hours(hours), "Scan")
    assert "GreaterThanOrEqual(transaction_timestamp" in scan
    assert "LessThan(transaction_timestamp" in scan


def test_non_contiguous_hours_filter_exactly_without_inlining_literals(spark, steps):
    df = spark.range(-100_000, 200_000).selectExpr(
        "id", "timestamp_seconds(id * 3600) AS time"
    )
    hours = HourSet.of(df.filter("id % 3 = 0"), "time")
    inside_df = hours.inside(df, "time")
    outside_df = hours.outside(df, "time")
    assert len("".join(steps(inside_df, "") + steps(outside_df, ""))) < 30_000
    assert inside_df.selectExpr("count(*)", "count_if(id % 3 = 0)").first() == (
        100_000,
        100_000,
    )
    assert outside_df.selectExpr("count(*)", "count_if(id % 3 = 0)").first() == (
        200_000,
        0,
    )


def test_id_lookup_over_bloom_filter_limit_shuffles_only_the_batch(inputs, steps):
    snapshot = inputs.warehouse(schemas.SILVER).silver.snapshot()
    batch_df = inputs.typed_bronze().select(silver.ID_COLUMNS)
    existing_ids_df = lookup_existing_ids(snapshot, batch_df, count=10**10)
    index_scan, batch_scan = steps(existing_ids_df, "Scan")
    (shuffle,) = steps(existing_ids_df, "Exchange")
    assert (
        "Bucketed: true" in index_scan
        and re.search(r"transaction_id#\d+", batch_scan)[0] in shuffle
    )
    expected_df = batch_df.intersect(snapshot.read().select(silver.ID_COLUMNS))
    assert sorted(existing_ids_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("estimate", [sketches.heavy_users, sketches.amount_quantiles])
def test_sketches_preserve_scan_parallelism(inputs, steps, estimate):
    assert not steps(estimate(inputs.silver_core()), "Coalesce")


def test_bloom_prefilter_does_not_shuffle_history(inputs, steps):
    filtered_df = bloom.prefilter(
        inputs.silver_core(), inputs.typed_bronze(), silver.ID_COLUMNS
    )
    (shuffle,) = steps(filtered_df, "Exchange")
    assert "transaction_id" not in shuffle


def test_lookup_over_size_limit_is_not_broadcast(inputs, steps, monkeypatch):
    df = inputs.silver_core()
    lookup = skew.Lookup.store(df.groupBy("user_id").count())
    monkeypatch.setattr(skew, "BROADCAST_BYTES", lookup.size)
    assert not steps(skew.join_lookup(df, lookup, ["user_id"]), "SortMergeJoin")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", lookup.size - 1)
    (join,) = steps(skew.join_lookup(df, lookup, ["user_id"]), "SortMergeJoin")
    assert skew.SALT_COLUMN in join
