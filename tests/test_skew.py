"""Test that the skew-handling code paths return the same results as the default paths."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.made_up import MICROSECOND, MINUTE, at, transaction
from tillwatch.operators import card_testing, ordered, skew, users
from tillwatch.operators.components import connected_components
from tillwatch.plans import statements
from tillwatch.plans.inputs import Inputs

PER_USER_QUERIES = {
    "user_velocity": users.velocity,
    "user_amount_outliers": users.amount_outliers,
    "double_charges": users.double_charges,
}


@pytest.mark.parametrize("busy_above", [0, 100])
@pytest.mark.parametrize("name", PER_USER_QUERIES)
def test_per_user_queries_match_sql_with_hot_keys(
    spark, awkward_dir, as_if_huge, name, busy_above
):
    result_df = PER_USER_QUERIES[name](
        Inputs(spark, awkward_dir).silver_core(), busy_above=busy_above
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, statements.load_all()[name], awkward_dir)


@pytest.mark.parametrize("busy_above", [0, 100])
def test_stddev_avoids_catastrophic_cancellation(spark, busy_above):
    amounts = {"steady": [0.1] * 12 + [9.0], "close": [1e8, 1e8 + 0.5] * 6 + [1e8 + 2]}
    rows = [
        transaction("t", at("10:00") + index * MINUTE, user_id=user, amount=amount)
        for user, history in amounts.items()
        for index, amount in enumerate(history)
    ]
    (outlier,) = collect_rows(
        users.amount_outliers(made_up.silver(spark, rows), busy_above=busy_above)
    )
    assert outlier["user_id"] == "close"
    assert outlier["history_stddev"] == pytest.approx(
        (12 * 0.25**2 / 11) ** 0.5, rel=1e-6
    )


def test_card_testing_with_dense_probes_and_duplicate_ids(spark, tmp_path, as_if_huge):
    rng = random.Random(8)
    rows = [
        transaction(
            f"t{rng.randrange(12)}",
            at("23:30")
            + rng.randrange(60) * MINUTE
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND,
            user_id=rng.choice("aaab"),
            amount=rng.choice([1.0, 1.5, 900.0]),
        )
        for _ in range(300)
    ]
    data_dir = made_up.write_data_dir(tmp_path, {"silver_core": rows + rows[:40]})
    alerts_df = card_testing.build_alerts(Inputs(spark, data_dir).silver_core())
    assert_matches_sql(
        alerts_df, statements.load_all()["stream_probe_then_purchase"], data_dir
    )


def hot_key_rows(spark):
    """Return 900 rows, a third of which share one hot key."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    return spark.range(0, 900, numPartitions=30).select(key.alias("key"))


def test_salting_distributes_identical_rows(spark):
    df = hot_key_rows(spark)
    hot_keys = skew.HotKeys(df, ["key"], 20)
    assert (hot_keys.count, hot_keys.busy(df).count(), hot_keys.quiet(df).count()) == (
        1,
        300,
        600,
    )
    assert (
        hot_keys.salted(df)
        .groupBy("key", "_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 80
    )


def test_threshold_increases_until_hot_keys_can_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_HASHES", 5)
    assert skew.HotKeys(hot_key_rows(spark), ["key"], 0).count == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    df = hot_key_rows(spark)
    lookup_df = spark.range(-1, 500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert_rows_equal(
        skew.join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_size_measures_strings_in_bytes(spark):
    lookup = skew.Lookup.store(
        spark.range(10).select(F.repeat(F.lit("é"), 1000).alias("name"))
    )
    assert lookup.count == 10 and 20_000 < lookup.size < 22_000


def test_running_totals_span_range_partitions(spark, as_if_huge):
    df = spark.range(200).select(
        (F.col("id") >= 190).alias("key"), "id", F.lit(1).alias("one")
    )
    partitioned_df = ordered.partition_by_range(df, "key", "id")
    assert (
        partitioned_df.filter(~F.col("key"))
        .select(ordered.SLICE_COLUMN)
        .distinct()
        .count()
        > 2
    )
    totals_df = ordered.running_totals(
        partitioned_df, ["key"], "id", ["one"], ["one"]
    ).orderBy("id")
    expected = [
        (index, size - 1 - index) for size in (190, 10) for index in range(size)
    ]
    assert [(row.one_before, row.one_after) for row in totals_df.collect()] == expected


def connected_components_in_python(edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    components: list[set[str]] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ]
        components.append(set(edge).union(*overlapping))
    return {frozenset(component) for component in components if len(component) > 1}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)]
    edges += [("", f"leaf{n}") for n in range(50)] + [("alone", "alone")]
    edges += [(f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(120)]
    labels_df = connected_components(
        spark.createDataFrame(edges + edges[:9], "a string, b string")
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    )
    assert {
        frozenset(row.nodes) for row in components
    } == connected_components_in_python(edges)
    assert labels_df.count() == labels_df.select("node").distinct().count()
