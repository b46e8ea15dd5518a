"""Machine learning plans over the silver layer."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.functions.amounts import is_finite
from tillwatch.models import (
    anomalies,
    categories,
    classifier,
    forecast,
    risk_factors,
    segments,
)
from tillwatch.operators import drift
from tillwatch.parallel import run_concurrently
from tillwatch.plans.inputs import Inputs
from tillwatch.sources.scratch import materialize, generate_scratch_path

log = logging.getLogger(__name__)

# Train/test cutoff: models are trained on earlier data and evaluated on the rest.
HOLDOUT_START = datetime(2026, 3, 23, tzinfo=UTC)


def fraud_flag_classifier(
    spark: SparkSession,
    data_dir: str,
    hold_out_from: datetime = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train on transactions before `hold_out_from` and predict fraud probability for the rest.

    The model is saved along with its holdout evaluation metrics, which are also logged.
    """
    df = Inputs(spark, data_dir).silver_core().filter(is_finite("amount"))
    is_train = F.col("transaction_timestamp") < utc.timestamp_literal(hold_out_from)
    model = classifier.FraudModel.train(df.filter(is_train))
    output_cols = [
        "transaction_id",
        "transaction_timestamp",
        "amount",
        "is_fraud_candidate",
    ]
    scored_df = materialize(
        model.score(df.filter(~is_train)).select(*output_cols, "fraud_probability")
    )

    path = model_path or generate_scratch_path(spark, "model")
    _, metrics = run_concurrently(
        spark,
        lambda: model.save(path),
        lambda: classifier.evaluate_predictions(scored_df),
    )
    metrics.save(spark, path)
    log.info("stored the model in %s: %s", path, metrics)
    return scored_df


def transaction_mix_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime = HOLDOUT_START
) -> DataFrame:
    """Measure daily feature drift against the fraud model's training data."""
    return drift.compute_feature_drift(Inputs(spark, data_dir).silver(), baseline_end)


def fraud_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fraud odds ratios for amount, nighttime and merchant category."""
    return risk_factors.odds_ratios(Inputs(spark, data_dir).silver())


def user_spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five spending segments."""
    return segments.spending_segments(Inputs(spark, data_dir).silver_core())


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual hourly counts per category over a three-day horizon."""
    return forecast.forecast_hourly_volume(Inputs(spark, data_dir).silver(), start)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by anomaly score to find unflagged fraud."""
    return anomalies.anomaly_scores(Inputs(spark, data_dir).silver_core())


def merchant_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each unmapped merchant (categorized as 'Other')."""
    return categories.suggest(Inputs(spark, data_dir).silver_core())
