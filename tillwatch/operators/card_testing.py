"""Detect card testing: a large purchase shortly after small probe charges by the same user."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.functions.amounts import is_finite
from tillwatch.operators import ordered

TIME_COLUMN = "transaction_timestamp"
KEY_COLUMNS = ["transaction_id", "user_id", TIME_COLUMN, "amount"]
_USER_PERIOD_KEYS = ["user_id", "period"]


@dataclass(frozen=True)
class CardTestingPattern:
    """Probes are positive amounts below `probe_below`; purchases exceed `purchase_above`."""

    probe_below: float = 2.0
    purchase_above: float = 500.0
    within: timedelta = timedelta(minutes=10)

    def is_probe(self) -> Column:
        return (F.col("amount") > 0) & (F.col("amount") < self.probe_below)

    def is_purchase(self) -> Column:
        return is_finite("amount") & (F.col("amount") > self.purchase_above)

    def period(self) -> Column:
        return utc.slot(TIME_COLUMN, self.within)


def extract_signals(
    silver: DataFrame, pattern: CardTestingPattern = CardTestingPattern()
) -> DataFrame:
    """Return deduplicated probes and purchases, the only rows that can affect an alert."""
    return (
        silver.filter(pattern.is_probe() | pattern.is_purchase())
        .select(KEY_COLUMNS)
        .distinct()
    )


def build_alerts(
    df: DataFrame, pattern: CardTestingPattern = CardTestingPattern()
) -> DataFrame:
    """Return distinct purchases preceded by probes, with the probe id count and first probe time.

    To avoid joining probes to purchases, time is bucketed into periods of length `within`. A probe
    is active from its timestamp to the end of its period, then in the next period until it expires.
    Running totals per user and period give the active probes at each purchase.
    """
    signals_df = extract_signals(df, pattern).withColumn("period", pattern.period())
    boundaries_df = _probe_boundaries(signals_df.filter(pattern.is_probe()), pattern)
    events_df = signals_df.filter(pattern.is_purchase())
    for probe_events_df in (
        _id_events(boundaries_df, pattern),
        _time_events(boundaries_df),
    ):
        events_df = events_df.unionByName(probe_events_df, allowMissingColumns=True)

    # Purchases sort first on timestamp ties, so a probe starting at that instant is excluded and
    # one expiring at that instant is included.
    sort_key = F.struct(
        TIME_COLUMN, F.isnull("amount").alias("of_probe"), "transaction_id", "amount"
    )
    keyed_df = events_df.withColumn("place", sort_key).drop(
        TIME_COLUMN, "transaction_id", "amount"
    )
    totals_df = ordered.running_totals(
        ordered.partition_by_range(keyed_df, *_USER_PERIOD_KEYS, "place"),
        _USER_PERIOD_KEYS,
        "place",
        before=["started", "recent"],
        after=["ending", "expiring"],
        lowest=["recent", "expiring"],
    )
    probe_counts_df = totals_df.selectExpr(
        "user_id",
        "place.*",
        "started_before + ending_after AS probe_count",
        "least(recent_before, expiring_after) AS first_probe_at",
    )
    alerts_df = probe_counts_df.filter("NOT of_probe AND probe_count > 0")
    return alerts_df.select(*KEY_COLUMNS, "probe_count", "first_probe_at")


def _probe_boundaries(probes_df: DataFrame, pattern: CardTestingPattern) -> DataFrame:
    """Emit two rows per probe: `starts` in its own period and `ends` (its expiry) in the next."""
    null_timestamp = F.lit(None).cast("timestamp")
    period = F.col("period")

    def build_boundary(period_index: Column, starts: Column, ends: Column) -> Column:
        return F.struct(
            period_index.alias("period"), starts.alias("starts"), ends.alias("ends")
        )

    boundaries = F.array(
        build_boundary(period, F.col(TIME_COLUMN), null_timestamp),
        build_boundary(
            period + 1, null_timestamp, utc.add_duration(TIME_COLUMN, pattern.within)
        ),
    )
    return probes_df.select(
        "user_id",
        "transaction_id",
        F.col(TIME_COLUMN).alias("probed"),
        F.inline(boundaries),
    )


def _id_events(boundaries_df: DataFrame, pattern: CardTestingPattern) -> DataFrame:
    """Emit activation (`started`) and expiry (`ending`) events per transaction id and period.

    An id with probes in both periods must be counted once. If its active intervals overlap, it
    gets a single activation event before the period and no expiry event.
    """
    keys = [*_USER_PERIOD_KEYS, "transaction_id"]
    first_start = F.min("starts")
    last_end = F.max("ends")
    backdated_start = F.array(utc.add_duration(first_start, -pattern.within))
    event_times = F.when(first_start <= last_end, backdated_start).otherwise(
        F.array(first_start, last_end)
    )
    return (
        boundaries_df.groupBy(keys)
        .agg(event_times.alias("edges"))
        .select(*keys, F.posexplode("edges").alias("ending", TIME_COLUMN))
        .filter(F.isnotnull(TIME_COLUMN))
        .withColumn("started", 1 - F.col("ending"))
    )


def _time_events(boundaries_df: DataFrame) -> DataFrame:
    """Emit each probe's timestamp as `recent` on activation and as `expiring` on expiry."""
    return boundaries_df.select(
        *_USER_PERIOD_KEYS,
        "transaction_id",
        F.coalesce("starts", "ends").alias(TIME_COLUMN),
        F.col("starts").alias("recent"),
        F.when(F.isnotnull("ends"), F.col("probed")).alias("expiring"),
    )
