"""Live gold metrics from a stream of silver rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.functions import enrichment, utc
from tillwatch.jobs.gold import catch_up
from tillwatch.operators import gold
from tillwatch.operators.hours import HourSet
from tillwatch.parallel import run_concurrently
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TableSpec,
    optional,
    required,
)
from tillwatch.sources.commits import COMMIT_FILE
from tillwatch.sources.inputs import create_file_stream_reader
from tillwatch.sources.scratch import cached
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.batches import (
    TRIGGER_NO_DELAY,
    skip_replayed_batch,
    start_foreach_batch,
)

ALLOWED_LATENESS = timedelta(hours=1)
ROLLING_HOURS = 24

OPEN_MERCHANT_HOURS = TableSpec(
    "open_merchant_hours",
    (
        required("merchant", STRING),
        required(gold.HOUR_COLUMN, TIMESTAMP),
        *schemas.AGGREGATE_FIELDS,
    ),
)

CLOSED_MERCHANT_HOURS = TableSpec(
    "closed_merchant_hours",
    schemas.MERCHANT_ANALYTICS.fields,
    gold.HOUR_COLUMN,
    "metric_date",
)

LATE_TRANSACTIONS = TableSpec("late_transactions", schemas.SILVER.fields)

ROLLING_FRAUD_RATE = TableSpec(
    "rolling_fraud_rate",
    (
        required("window_end", TIMESTAMP),
        optional("merchant_category", STRING),
        required("transaction_count", LONG),
        required("fraud_count", LONG),
        required("fraud_rate", DOUBLE),
        required("fraud_volume", DOUBLE),
    ),
)


def start_gold(
    warehouse: Warehouse,
    every: timedelta | None = TRIGGER_NO_DELAY,
    rules: Rules = CURRENT_RULES,
) -> StreamingQuery:
    """Keep both gold tables in sync with the silver table across appends and rewrites.

    This streams silver's commits rather than its rows, so it can also retract rows that a rewrite
    removed. It starts by processing all existing silver data.
    """
    commit_glob = f"{warehouse.silver.folder.path}/commit=*/{COMMIT_FILE}"
    commits_df = create_file_stream_reader(warehouse.spark).text(commit_glob)
    return start_foreach_batch(
        warehouse, "gold", commits_df, lambda *_: catch_up(warehouse, rules), every
    )


def start_fraud_metrics(
    warehouse: Warehouse,
    silver: DataFrame,
    every: timedelta | None = TRIGGER_NO_DELAY,
    rules: Rules = CURRENT_RULES,
) -> StreamingQuery:
    """Maintain the gold fraud table, updating hourly metrics however late their rows arrive.

    An exact distinct user count in streaming state would hold each hour's users in a single set
    in one task. Instead, each batch appends its summaries to a table, and the affected hours are
    re-aggregated from that table.
    """
    summaries_table = warehouse.table(schemas.HOURLY_SUMMARIES)

    def update_metrics(batch_df: DataFrame, token: str) -> None:
        appended_df = summaries_table.append(
            gold.hour_summaries(batch_df, rules), token
        )
        if affected_hours := HourSet.of(appended_df, gold.HOUR_COLUMN):
            merged_df = gold.merge_hour_summaries(
                summaries_table.snapshot().read_hours(affected_hours)
            )
            metrics_df = gold.fraud_metrics_from_summaries(merged_df)
            warehouse.fraud_metrics.replace_hours(metrics_df, affected_hours, token)

    return start_foreach_batch(
        warehouse, "fraud-metrics", silver, update_metrics, every
    )


def start_closed_merchant_hours(
    warehouse: Warehouse,
    silver: DataFrame,
    grace: timedelta = ALLOWED_LATENESS,
    every: timedelta | None = TRIGGER_NO_DELAY,
    rules: Rules = CURRENT_RULES,
) -> StreamingQuery:
    """Append each hourly merchant aggregate to `closed_merchant_hours` once, after its grace period.

    Windows close based on the rows' load time. With an event-time watermark, one future-dated row
    would close every window, and lateness would depend on batch boundaries. Rows loaded after
    their window's deadline go to `late_transactions`.
    """
    closed_table = warehouse.table(CLOSED_MERCHANT_HOURS)
    open_table = warehouse.table(OPEN_MERCHANT_HOURS)
    late_table = warehouse.table(LATE_TRANSACTIONS)
    deadline = utc.add_duration(gold.HOUR_COLUMN, utc.HOUR + grace)

    def update_windows(batch_df: DataFrame, token: str) -> None:
        if open_table.has_token(token):
            return
        is_late = enrichment.load_time() > deadline
        if days := closed_table.days():
            # A row that arrives out of load order must not reopen a closed window.
            is_late |= F.unix_micros(gold.HOUR_COLUMN) <= _latest(
                closed_table.read([max(days)]), gold.HOUR_COLUMN
            )

        transactions_df = gold.with_hour(batch_df)
        combined_df = gold.merchant_hours(transactions_df.filter(~is_late)).unionByName(
            open_table.read()
        )
        totals_df = combined_df.groupBy("merchant", gold.HOUR_COLUMN).agg(
            *gold.sum_columns(*gold.TOTAL_COLUMNS)
        )
        with cached(totals_df) as hourly_df:
            # This write order ensures a replay still has the state it needs for each pending write.
            max_load_micros, _, _ = run_concurrently(
                warehouse.spark,
                lambda: _latest(batch_df, enrichment.load_time()),
                lambda: late_table.append(transactions_df.filter(is_late), token),
                hourly_df.count,
            )
            is_closed = (
                F.lit(False)
                if max_load_micros is None
                else F.unix_micros(deadline) < max_load_micros
            )
            closed_table.append(
                gold.merchant_analytics_from_totals(hourly_df.filter(is_closed), rules),
                token,
            )
            open_table.replace(hourly_df.filter(~is_closed), token)

    return start_foreach_batch(
        warehouse, "closed-merchant-hours", silver, update_windows, every
    )


def _latest(df: DataFrame, timestamp_col: Column | str) -> int | None:
    """Return the maximum timestamp in epoch microseconds."""
    return df.agg(F.unix_micros(F.max(timestamp_col))).first()[0]


def start_rolling_fraud_rate(
    warehouse: Warehouse,
    silver: DataFrame,
    hours: int = ROLLING_HOURS,
    every: timedelta | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Maintain `rolling_fraud_rate` per category, over a window of length `hours` that slides hourly.

    The streaming state is one row per category and hour. Sliding the window over these aggregates
    is much cheaper than copying every transaction into each window that it belongs to.
    """
    rates_table = warehouse.table(ROLLING_FRAUD_RATE)
    hourly_df = (
        gold.with_hour(silver)
        .groupBy(gold.HOUR_COLUMN, "merchant_category")
        .agg(*gold.additive_aggregates())
    )
    window_end = F.window(gold.HOUR_COLUMN, f"{hours} hours", "1 hour").getField("end")

    def update_rates(totals_df: DataFrame, token: str) -> None:
        if not skip_replayed_batch(rates_table, totals_df, token):
            window_groups = totals_df.groupBy(
                window_end.alias("window_end"), "merchant_category"
            )
            rates_df = window_groups.agg(*gold.sum_columns(*gold.TOTAL_COLUMNS)).select(
                "*", gold.fraud_rate()
            )
            rates_table.replace(rates_df, token)

    return start_foreach_batch(
        warehouse, "rolling-fraud-rate", hourly_df, update_rates, every, "complete"
    )
