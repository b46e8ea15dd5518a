"""Per-user alerts from a stream of silver rows. Late-arriving rows are never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import utc
from tillwatch.operators import bloom, bursts, card_testing, users
from tillwatch.operators.card_testing import TIME_COLUMN, CardTestingPattern
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP, TableSpec, required
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.batches import TRIGGER_NO_DELAY, KeyedSink, start_foreach_batch

WATCHLIST = TableSpec(
    "watchlist",
    (
        required("user_id", STRING),
        required("flagged_count", LONG),
        required("flagged_volume", DOUBLE),
        required("max_risk_score", DOUBLE),
        required("first_flagged_at", TIMESTAMP),
        required("last_flagged_at", TIMESTAMP),
        required("last_transaction_id", STRING),
        required("last_merchant", STRING),
    ),
)

USER_BURSTS = TableSpec(
    "user_runs",
    (
        required("user_id", STRING),
        required("burst_start", TIMESTAMP),
        required("burst_end", TIMESTAMP),
        required("transaction_count", LONG),
        required("fraud_count", LONG),
        required("total_volume", DOUBLE),
    ),
    "burst_start",
    "event_date",
)

CARD_TESTING_SIGNALS = TableSpec(
    "card_testing_signals",
    (
        required("transaction_id", STRING),
        required("user_id", STRING),
        required(TIME_COLUMN, TIMESTAMP),
        required("amount", DOUBLE),
    ),
    TIME_COLUMN,
    "event_date",
)

CARD_TESTING_ALERTS = TableSpec(
    "card_testing_alerts",
    (
        *CARD_TESTING_SIGNALS.fields,
        required("probe_count", LONG),
        required("first_probe_at", TIMESTAMP),
    ),
)


def get_watchlist_sink(warehouse: Warehouse) -> KeyedSink:
    """Return the sink that `start_watchlist` writes to."""
    return KeyedSink(warehouse, WATCHLIST, ["user_id"])


def start_watchlist(
    warehouse: Warehouse,
    silver: DataFrame,
    every: timedelta | None = TRIGGER_NO_DELAY,
    rules: Rules = CURRENT_RULES,
) -> StreamingQuery:
    """Track each high-risk user's running totals and latest incident. State is one row per user."""
    updates_df = users.watchlist(silver, rules)
    sink = get_watchlist_sink(warehouse)
    return start_foreach_batch(
        warehouse, "watchlist", updates_df, sink.write, every, "update"
    )


def start_bursts(
    warehouse: Warehouse,
    silver: DataFrame,
    gap: timedelta = bursts.SESSION_GAP,
    every: timedelta | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Sessionize each user's transactions; `read_bursts` returns the sessions that are bursts.

    Spark's session windows would need a watermark, which drops late rows, and would send all of a
    user's rows to one task. Sessions are stored in day partitions instead. Each batch is merged
    with its users' sessions in the affected partitions, and only changed sessions are appended.
    """
    sessions_table = warehouse.table(USER_BURSTS)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        existing_df = sessions_table.read(
            set() if sessions_table.is_blank() else warehouse.silver.days_of(batch_df)
        )
        candidates_df = bloom.prefilter(existing_df, batch_df, ["user_id"])
        sessions_table.append(
            bursts.get_changed_sessions(
                candidates_df, bursts.build_partial_sessions(batch_df, gap), gap
            ),
            token,
        )

    return start_foreach_batch(warehouse, "bursts", silver, process_batch, every)


def read_bursts(
    warehouse: Warehouse,
    gap: timedelta = bursts.SESSION_GAP,
    min_rows: int = bursts.MIN_ROWS,
) -> DataFrame:
    """Return all bursts so far, including open ones. `gap` must match the stream's session gap."""
    return bursts.bursts(warehouse.table(USER_BURSTS).read(), gap, min_rows)


def start_card_testing(
    warehouse: Warehouse,
    silver: DataFrame,
    pattern: CardTestingPattern = CardTestingPattern(),
    every: timedelta | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Append an alert when a purchase follows probes in event time, regardless of arrival order.

    Probes and purchases are stored in day partitions. Each batch re-evaluates only its own users'
    stored rows within one period of the new rows.
    """
    signals_table = warehouse.table(CARD_TESTING_SIGNALS)
    alerts_table = warehouse.table(CARD_TESTING_ALERTS)
    period = pattern.period()
    scan_margin = utc.DAY + 2 * pattern.within

    def process_batch(batch_df: DataFrame, token: str) -> None:
        new_signals_df = signals_table.append(
            card_testing.extract_signals(batch_df, pattern), token
        )
        lookup_keys_df = new_signals_df.withColumn(
            "period", F.explode(F.sequence(period - 1, period + 1))
        )
        written_days = signals_table.days_written(token)
        days = {
            day
            for day in signals_table.days()
            if any(
                abs(day - written_day) <= scan_margin for written_day in written_days
            )
        }
        signals_df = signals_table.read(days).withColumn("period", period)
        candidates_df = bloom.prefilter(
            signals_df, lookup_keys_df, ["user_id", "period"]
        )
        alerts_table.append(card_testing.build_alerts(candidates_df, pattern), token)

    return start_foreach_batch(warehouse, "card-testing", silver, process_batch, every)


def read_card_testing_alerts(warehouse: Warehouse) -> DataFrame:
    """Return one alert per purchase. Probes only accumulate, so the highest count is current."""
    alerts_df = warehouse.table(CARD_TESTING_ALERTS).read()
    return alerts_df.groupBy(card_testing.KEY_COLUMNS).agg(
        F.max("probe_count").alias("probe_count"),
        F.min("first_probe_at").alias("first_probe_at"),
    )
