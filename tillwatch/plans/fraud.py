"""Fraud detection plans over the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import gold, merchants, network, thresholds, users
from tillwatch.plans.inputs import Inputs


def user_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and risk metrics for each user."""
    return users.risk_profiles(Inputs(spark, data_dir).silver())


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's trailing 1-hour and 24-hour activity to each transaction."""
    return users.velocity(Inputs(spark, data_dir).silver_core())


def user_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with amounts far above the user's historical spending."""
    return users.amount_outliers(Inputs(spark, data_dir).silver_core())


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges made minutes apart with different transaction IDs."""
    return users.double_charges(Inputs(spark, data_dir).silver_core())


def merchant_fraud_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a merchant's fraud rate spikes relative to the previous 24 hours."""
    return merchants.fraud_spikes(
        gold.merchant_hours(Inputs(spark, data_dir).silver_core())
    )


def merchant_typical_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's typical transaction amount after trimming outliers."""
    return merchants.typical_amounts(Inputs(spark, data_dir).silver_core())


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each merchant's customers flagged elsewhere within three days."""
    return merchants.common_points_of_purchase(Inputs(spark, data_dir).silver_core())


def amount_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false positives for every possible amount threshold."""
    return thresholds.sweep(Inputs(spark, data_dir).silver_core())


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into suspected fraud rings."""
    return network.fraud_rings(Inputs(spark, data_dir).silver_core())


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user and merchant by propagating risk through the user-merchant graph."""
    return network.propagated_risk(Inputs(spark, data_dir).silver_core())
