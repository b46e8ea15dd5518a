"""Registries of the tables, charts, analyses and streaming jobs selectable from the CLI."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.models import anomalies, categories, risk_factors, segments
from tillwatch.operators import (
    audits,
    dashboards,
    gold,
    ingest_health,
    merchants,
    network,
    reports,
    silver,
    sketches,
    thresholds,
    users,
)
from tillwatch.schemas import (
    BRONZE,
    DEAD_LETTERS,
    FRAUD_METRICS,
    HOURLY_SUMMARIES,
    MEDALLION_TABLES,
    MERCHANT_ANALYTICS,
    SILVER,
    TRANSACTIONS,
    VALID_MESSAGES,
    TableSpec,
)
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import alerts, ingest, metrics, scoring


class StreamingJob(NamedTuple):
    """A streaming job's source table, start function and result reader."""

    source: TableSpec
    start: Callable[..., StreamingQuery]
    result: Callable[[Warehouse], DataFrame]


def _table_reader(spec: TableSpec) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: warehouse.table(spec).read()


_AUXILIARY_TABLES = (
    VALID_MESSAGES,
    TRANSACTIONS,
    ingest.REJECTED_LINES,
    ingest.OVERDUE_DELIVERIES,
    scoring.MESSAGE_SCORES,
    HOURLY_SUMMARIES,
    metrics.CLOSED_MERCHANT_HOURS,
    metrics.LATE_TRANSACTIONS,
    alerts.USER_BURSTS,
    alerts.CARD_TESTING_SIGNALS,
    alerts.CARD_TESTING_ALERTS,
)

TABLES = {spec.name: spec for spec in (*MEDALLION_TABLES, *_AUXILIARY_TABLES)}

GOLD_TABLES = {spec.name: spec for spec in (FRAUD_METRICS, MERCHANT_ANALYTICS)}

# Chart name -> (query function, source gold table).
CHARTS = {
    "fraud-rate": (dashboards.fraud_rate_trend, FRAUD_METRICS),
    "volume": (dashboards.volume_scorecard, FRAUD_METRICS),
    "distribution": (dashboards.fraud_distribution, FRAUD_METRICS),
    "newest-hours": (dashboards.newest_hours, FRAUD_METRICS),
    "top-merchants": (dashboards.top_merchants_by_volume, MERCHANT_ANALYTICS),
}

# Analysis name -> (analysis function, *input tables).
ANALYSES = {
    "throughput": (ingest_health.throughput, BRONZE),
    "arrival-lag": (ingest_health.arrival_lag_by_hour, BRONZE),
    "gaps": (ingest_health.gaps, BRONZE),
    "reject-spells": (ingest_health.reject_spells, DEAD_LETTERS),
    "duplicate-deliveries": (audits.duplicate_deliveries, BRONZE),
    "attribute-ids": (audits.attribute_id_mismatches, BRONZE),
    "schema-drift": (audits.schema_drift, BRONZE),
    "reconciliation": (audits.reconciliation, BRONZE, SILVER),
    "high-risk": (silver.high_risk, SILVER),
    "top-merchant-per-hour": (gold.top_merchants_per_hour, SILVER),
    "categories-by-day": (reports.category_daily_rollup, SILVER),
    "weekday-hours": (reports.fraud_by_weekday_hour, SILVER),
    "amount-buckets": (reports.risk_by_amount_bucket, SILVER),
    "amount-quantiles": (sketches.amount_quantiles, SILVER),
    "thresholds": (thresholds.sweep, SILVER),
    "risk-factors": (risk_factors.odds_ratios, SILVER),
    "user-profiles": (users.risk_profiles, SILVER),
    "heavy-users": (sketches.heavy_users, SILVER),
    "velocity": (users.velocity, SILVER),
    "amount-outliers": (users.amount_outliers, SILVER),
    "double-charges": (users.double_charges, SILVER),
    "segments": (segments.spending_segments, SILVER),
    "anomalies": (anomalies.anomaly_scores, SILVER),
    "spellings": (merchants.spelling_variants, SILVER),
    "category-suggestions": (categories.suggest, SILVER),
    "typical-amounts": (merchants.typical_amounts, SILVER),
    "fraud-spikes": (merchants.fraud_spikes, MERCHANT_ANALYTICS),
    "points-of-purchase": (merchants.common_points_of_purchase, SILVER),
    "rings": (network.fraud_rings, SILVER),
    "propagated-risk": (network.propagated_risk, SILVER),
}

STREAMING_JOBS = {
    "silver-load": StreamingJob(
        BRONZE, ingest.start_silver_load, _table_reader(SILVER)
    ),
    "monitor": StreamingJob(
        BRONZE,
        ingest.start_monitor,
        lambda warehouse: ingest.get_health_sink(warehouse).read(),
    ),
    "fraud-metrics": StreamingJob(
        SILVER, metrics.start_fraud_metrics, _table_reader(FRAUD_METRICS)
    ),
    "closed-merchant-hours": StreamingJob(
        SILVER,
        metrics.start_closed_merchant_hours,
        _table_reader(metrics.CLOSED_MERCHANT_HOURS),
    ),
    "rolling-fraud-rate": StreamingJob(
        SILVER,
        metrics.start_rolling_fraud_rate,
        _table_reader(metrics.ROLLING_FRAUD_RATE),
    ),
    "watchlist": StreamingJob(
        SILVER,
        alerts.start_watchlist,
        lambda warehouse: alerts.get_watchlist_sink(warehouse).read(),
    ),
    "bursts": StreamingJob(SILVER, alerts.start_bursts, alerts.read_bursts),
    "card-testing": StreamingJob(
        SILVER, alerts.start_card_testing, alerts.read_card_testing_alerts
    ),
}
