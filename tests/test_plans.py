"""Test every plan that has a SQL equivalent against DuckDB."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql
from tillwatch import plans
from tillwatch.plans import statements

PLANS = plans.get_plans_by_name()
STATEMENTS = statements.load_all()
MAX_CONCURRENT_PLANS = 6

# These plans use lookup joins or range partitioning, so large inputs take a separate code path.
SCALING_PLANS = (
    "amount_threshold_sweep",
    "arrival_lag_by_hour",
    "common_points_of_purchase",
    "fraud_rings",
    "gold_frozen_hour_audit",
    "merchant_spelling_variants",
    "merchant_typical_amount",
    "messages_missed_by_schedule",
    "payload_schema_drift",
    "risk_propagation",
    "silver_load_keeping_repeats",
    "silver_lookback_sweep",
    "silver_strict_catch_up",
    "stream_probe_then_purchase",
)

EMPTY_INPUT_ROW_COUNTS = {
    "fraud_by_weekday_hour": 168,
    "fraud_distribution": 2,
    "hourly_volume_forecast": 360,
    "ingest_throughput": 1,
    "layer_counts": 6,
    "required_column_check": 6,
    "silver_lookback_sweep": 6,
    "volume_scorecard": 1,
}


@pytest.fixture(scope="module")
def finished(spark, empty_dir) -> dict[pytest.Item, Future]:
    """Return a cache of precomputed plan results, keyed by test item."""
    # The session's first stream initializes state shared by later streams, so run it alone.
    PLANS["bronze_landing"](spark, empty_dir)
    return {}


@pytest.fixture
def result_on(request, spark, finished):
    """Return a function that gets the current test's plan result for a data directory.

    A single plan leaves most cores idle on small inputs, so a test's first parametrized case
    runs the plans for all of its selected cases concurrently.
    """

    def run_plan(name: str, data_dir: str) -> pa.Table:
        return PLANS[name](spark, data_dir).toArrow()

    def get_result(data_dir: str) -> pa.Table:
        if request.node not in finished:
            with ThreadPoolExecutor(MAX_CONCURRENT_PLANS) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        finished[item] = pool.submit(
                            run_plan, item.callspec.params["name"], data_dir
                        )
        return finished[request.node].result()

    return get_result


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(result_on, sample_dir, name):
    assert_matches_sql(result_on(sample_dir), STATEMENTS[name], sample_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(result_on, awkward_dir, name):
    assert_matches_sql(result_on(awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize("name", SCALING_PLANS)
def test_large_input_code_path_matches_sql(result_on, awkward_dir, as_if_huge, name):
    assert_matches_sql(result_on(awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize("name", PLANS)
def test_runs_on_empty_tables(result_on, empty_dir, name):
    result = result_on(empty_dir)
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    if name in STATEMENTS:
        assert_matches_sql(result, STATEMENTS[name], empty_dir)
