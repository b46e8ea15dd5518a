"""Approximate query plans that accept a bounded error to greatly reduce memory use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import messages, sketches
from tillwatch.plans.inputs import Inputs


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and high-risk users per hour, per day and overall from hourly sketches."""
    inputs = Inputs(spark, data_dir)
    table = inputs.warehouse().table(sketches.USER_SKETCHES)
    table.replace(sketches.hourly_user_sketches(inputs.silver()))
    return sketches.estimate_distinct_users(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles by merchant and fraud flag."""
    return sketches.amount_quantiles(Inputs(spark, data_dir).silver_core())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with roughly 0.2% or more of all transactions."""
    return sketches.heavy_users(Inputs(spark, data_dir).silver_core())


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each bronze ID may exist in silver, using a persisted membership filter."""
    inputs = Inputs(spark, data_dir)
    table = inputs.warehouse().table(sketches.ID_FILTER)
    table.replace(sketches.build_id_filter(inputs.silver_core()))
    return sketches.probe_id_filter(
        messages.with_transaction_id(inputs.bronze()), table.read()
    )
