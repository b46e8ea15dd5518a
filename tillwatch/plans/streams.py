"""Plans that replay a table through a streaming job and return the job's persisted output.

Each table is replayed in several chunks, and the job is stopped and resumed between them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.enrichment import load_time
from tillwatch.models.classifier import FraudModel
from tillwatch.operators.silver import enrich
from tillwatch.plans.inputs import Inputs
from tillwatch.sources.replay import replay
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import alerts, ingest, medallion, metrics, scoring
from tillwatch.streaming.batches import TRIGGER_AVAILABLE_NOW

PAUSE_TIME = datetime(2026, 3, 31, 0, 30, tzinfo=UTC)

StreamStarter = Callable[..., StreamingQuery]


def _replay_by_arrival(rows: DataFrame, start: StreamStarter) -> Warehouse:
    warehouse = Warehouse.scratch(rows.sparkSession)
    for stream_df in replay(rows, F.col("publish_time")):
        start(warehouse, stream_df, every=TRIGGER_AVAILABLE_NOW).awaitTermination()
    return warehouse


def _replay_by_load_time(
    spark: SparkSession, data_dir: str, start: StreamStarter
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    for stream_df in replay(Inputs(spark, data_dir).silver_core(), load_time()):
        start(
            warehouse, enrich(stream_df), every=TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    return warehouse


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze and return the table."""
    return _replay_by_arrival(
        Inputs(spark, data_dir).topic(), ingest.start_landing
    ).bronze.read()


def medallion_stop_resume(
    spark: SparkSession, data_dir: str, pause: datetime = PAUSE_TIME
) -> DataFrame:
    """Stream the topic through all layers with one restart and return gold merchant analytics."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    replay_streams = replay(inputs.topic(), F.col("publish_time"), stops=[pause])
    medallion.start(warehouse, next(replay_streams)).processAllAvailable()
    medallion.stop(warehouse)
    medallion.resume(
        warehouse, next(replay_streams), TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.merchant_analytics.read()


def stream_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of bronze into silver and return the silver table."""
    return _replay_by_arrival(
        Inputs(spark, data_dir).bronze(), ingest.start_silver_load
    ).silver.read()


def stream_dedup_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic messages by ID within a one-hour window."""
    warehouse = _replay_by_arrival(
        Inputs(spark, data_dir).topic(), ingest.start_repeat_filter
    )
    return warehouse.table(ingest.FIRST_DELIVERIES).read()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and rejects per subscription and 30-minute window."""
    return ingest.get_health_sink(
        _replay_by_arrival(Inputs(spark, data_dir).bronze(), ingest.start_monitor)
    ).read()


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on silver, save and reload it, then score the topic's valid messages."""
    inputs = Inputs(spark, data_dir)
    model_path = f"{inputs.warehouse().root}/model"
    FraudModel.train(inputs.silver_core()).save(model_path)
    start_query = partial(
        scoring.start_scoring, model=FraudModel.load(spark, model_path)
    )
    scores_table = _replay_by_arrival(inputs.topic(), start_query).table(
        scoring.MESSAGE_SCORES
    )
    return scores_table.read().drop("publish_time")


def stream_hourly_fraud_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold fraud metrics incrementally from a silver stream and return the table."""
    return _replay_by_load_time(
        spark, data_dir, metrics.start_fraud_metrics
    ).fraud_metrics.read()


def stream_closed_merchant_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly merchant aggregates, each written once after its window's grace period."""
    warehouse = _replay_by_load_time(
        spark, data_dir, metrics.start_closed_merchant_hours
    )
    return warehouse.table(metrics.CLOSED_MERCHANT_HOURS).read()


def stream_rolling_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's fraud rate over a 24-hour window that slides hourly."""
    warehouse = _replay_by_load_time(spark, data_dir, metrics.start_rolling_fraud_rate)
    return warehouse.table(metrics.ROLLING_FRAUD_RATE).read()


def stream_high_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals and the latest incident for each user with high-risk transactions."""
    return alerts.get_watchlist_sink(
        _replay_by_load_time(spark, data_dir, alerts.start_watchlist)
    ).read()


def stream_user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more transactions by one user, with gaps of up to five minutes."""
    return alerts.read_bursts(
        _replay_by_load_time(spark, data_dir, alerts.start_bursts)
    )


def stream_probe_then_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: a user's tiny purchase followed by a large one within ten minutes."""
    return alerts.read_card_testing_alerts(
        _replay_by_load_time(spark, data_dir, alerts.start_card_testing)
    )
