"""Audits of which records scheduled job runs cover and which they miss.

The run schedule grows with elapsed time, not with data volume. Runs are indexed by hour, so that an
equi-join matches each row to only a few nearby runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import enrichment, utc
from tillwatch.operators import gold
from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.sources.scratch import materialize

SILVER_LOOKBACK = timedelta(hours=1)
GOLD_LOOKBACK = timedelta(hours=24)
CANDIDATE_MINUTES = (15, 30, 60, 120, 360, 1440)
JOB_INTERVALS = {
    "silver": timedelta(minutes=30),
    "gold_fraud_metrics": utc.HOUR,
    "gold_merchant_analytics": utc.HOUR,
}


def run_times(runs: DataFrame, job_name: str, succeeded_only: bool = True) -> DataFrame:
    """Return the distinct `job_name` and `run_time` of one job's runs."""
    job_runs = runs.filter(F.col("job_name") == job_name)
    if succeeded_only:
        job_runs = job_runs.filter(F.col("run_state") == "SUCCEEDED")
    return job_runs.select("job_name", "run_time").distinct()


def _index_runs_by_hour(job_runs: DataFrame, window_start: Column) -> Lookup:
    """Map each `_hour` to the sorted `_runs` whose window (`window_start` to run time) overlaps it."""
    hours = F.sequence(
        utc.slot(F.col("_reach"), utc.HOUR), utc.slot("run_time", utc.HOUR)
    )
    run_hours = job_runs.withColumn("_reach", window_start).select(
        "run_time", F.explode(hours).alias("_hour")
    )
    sorted_runs = F.sort_array(F.collect_list("run_time"))
    return Lookup.store(run_hours.groupBy("_hour").agg(sorted_runs.alias("_runs")))


def with_next_run(
    df: DataFrame, timestamp: Column, job_runs: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column` with the earliest run time at or after `timestamp`, or null if none."""
    previous_run = F.lag("run_time").over(
        Window.partitionBy("job_name").orderBy("run_time")
    )
    run_index = _index_runs_by_hour(job_runs, F.coalesce(previous_run, "run_time"))
    first_hour = run_index.rows.agg(F.min("_hour")).first()[0]
    keyed = df.withColumn(
        "_hour", F.greatest(utc.slot(timestamp, utc.HOUR), F.lit(first_hour))
    )
    next_run = F.get(F.filter("_runs", lambda run: run >= timestamp), 0)
    return join_lookup(keyed, run_index, ["_hour"], "left").select(
        *df.columns, next_run.alias(output_column)
    )


def within_lookback(run_time: Column, lookback: timedelta) -> Column:
    """Return whether a bronze row's `publish_time` is in `(run_time - lookback, run_time]`."""
    publish_time = F.col("publish_time")
    return (publish_time > utc.add_duration(run_time, -lookback)) & (
        publish_time <= run_time
    )


def strict_run_outcomes(
    parsed: DataFrame, job_runs: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count the messages each run reads and report whether an invalid message fails the run.

    Only invalid messages that have a transaction id fail a run. Messages without an id never do.
    """
    fails_run = F.isnotnull("transaction_id") & F.isnotnull("reject_reason")
    arrivals = parsed.select(
        "publish_time",
        fails_run.alias("_bad"),
        utc.slot("publish_time", utc.HOUR).alias("_hour"),
    )
    run_index = _index_runs_by_hour(job_runs, utc.add_duration("run_time", -lookback))
    message_counts = (
        join_lookup(arrivals, run_index, ["_hour"])
        .withColumn("run_time", F.explode("_runs"))
        .filter(within_lookback(F.col("run_time"), lookback))
        .groupBy("run_time")
        .agg(
            F.count("*").alias("messages_seen"),
            F.count_if("_bad").alias("bad_messages"),
        )
    )
    run_stats = job_runs.join(message_counts, "run_time", "left").fillna(
        0, ["messages_seen", "bad_messages"]
    )
    outcome = F.when(F.col("bad_messages") > 0, "failed").otherwise("committed")
    return run_stats.withColumn("outcome", outcome)


def missed_messages(
    bronze: DataFrame, runs: DataFrame, lookback: timedelta = SILVER_LOOKBACK
) -> DataFrame:
    """Return the bronze rows outside every successful silver run's lookback, with the reason."""
    arrivals = bronze.select("message_id", "publish_time")
    arrivals_with_run = with_next_run(
        arrivals, F.col("publish_time"), run_times(runs, "silver"), "next_run_time"
    )
    reason = (
        F.when(F.isnull("publish_time"), "no_publish_time")
        .when(F.isnull("next_run_time"), "waiting")
        .when(~within_lookback(F.col("next_run_time"), lookback), "lookback_passed")
    )
    return arrivals_with_run.withColumn("miss_reason", reason).filter(
        F.isnotnull("miss_reason")
    )


def lookback_sweep(
    bronze: DataFrame,
    runs: DataFrame,
    candidate_minutes: Sequence[int] = CANDIDATE_MINUTES,
) -> DataFrame:
    """Compute missed messages and read amplification of successful silver runs for each lookback.

    A longer lookback tolerates more failed runs and pauses, but each message is then read by more
    runs. Messages without a publish time are missed regardless of the lookback.
    """
    silver_runs = run_times(runs, "silver")
    lookbacks = {minutes: timedelta(minutes=minutes) for minutes in candidate_minutes}
    # Messages between two adjacent lookback boundaries are read by the same runs, so pre-aggregate
    # them as if they had all arrived at the later boundary.
    boundaries = F.array(
        "run_time",
        *(utc.add_duration("run_time", -lookback) for lookback in lookbacks.values()),
    )
    all_boundaries = silver_runs.withColumn(
        "run_time", F.explode(boundaries)
    ).distinct()
    arrival_counts = (
        with_next_run(
            bronze.select("publish_time"),
            F.col("publish_time"),
            all_boundaries,
            "_edge",
        )
        .groupBy(F.col("_edge").alias("publish_time"))
        .count()
        .withColumn("_hour", utc.slot("publish_time", utc.HOUR))
    )

    def weighted_sum(per_message: Column) -> Column:
        return F.coalesce(F.sum(per_message.cast("int") * F.col("count")), F.lit(0))

    def build_metrics(minutes: int) -> Column:
        covering_runs = F.filter(
            "_runs", lambda run: within_lookback(run, lookbacks[minutes])
        )
        read_count = F.coalesce(F.array_size(covering_runs), F.lit(0))
        return F.struct(
            F.lit(minutes).cast("long").alias("lookback_minutes"),
            weighted_sum(F.lit(1)).alias("messages"),
            weighted_sum(read_count == 0).alias("missed_messages"),
            F.try_divide(weighted_sum(read_count), weighted_sum(F.lit(1))).alias(
                "reads_per_message"
            ),
        )

    run_index = _index_runs_by_hour(
        silver_runs, utc.add_duration("run_time", -max(lookbacks.values()))
    )
    counts_with_runs = join_lookup(arrival_counts, run_index, ["_hour"], "left")
    metrics = F.array(*map(build_metrics, lookbacks)).alias("findings")
    return counts_with_runs.agg(metrics).select(F.inline("findings"))


def find_stalls(
    runs: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    check_time: datetime,
    intervals: Mapping[str, timedelta] = JOB_INTERVALS,
) -> DataFrame:
    """Find periods longer than a job's scheduled interval in which it had no successful run.

    Each job is checked from its first run to `check_time`. Each stall includes its failed and
    pending run counts and its input backlog: bronze rows for 'silver', silver rows for other jobs.
    """
    cutoff = utc.timestamp_literal(check_time)
    state = F.col("run_state")
    state_counts = (
        runs.filter(F.col("job_name").isin(*intervals) & (F.col("run_time") <= cutoff))
        .select("job_name", F.stack(F.lit(2), "run_time", state, cutoff, F.lit("")))
        .toDF("job_name", "run_time", "run_state")
        .groupBy("job_name", "run_time")
        .agg(
            *(
                F.count_if(state == n.upper()).alias(n)
                for n in ("succeeded", "failed", "pending")
            )
        )
    )
    job_window = Window.partitionBy("job_name").orderBy("run_time")
    unsuccessful_states = ("failed", "pending")
    running_counts = {
        f"{name}_so_far": F.sum(name).over(job_window) for name in unsuccessful_states
    }
    boundaries = state_counts.withColumns(
        running_counts | {"place": F.row_number().over(job_window)}
    ).filter(
        (F.col("place") == 1) | (F.col("succeeded") > 0) | (F.col("run_time") == cutoff)
    )

    def count_runs_in_gap(name: str) -> Column:
        running_count = F.col(f"{name}_so_far")
        return (
            running_count - F.lag(running_count - F.col(name)).over(job_window)
        ).alias(f"{name}_runs")

    gaps = boundaries.select(
        "job_name",
        F.lag("run_time").over(job_window).alias("stall_start"),
        F.col("run_time").alias("stall_end"),
        (F.col("succeeded") == 0).alias("ongoing"),
        *map(count_runs_in_gap, unsuccessful_states),
    )
    max_gap_micros = enrichment.first_match(
        (F.col("job_name") == job, utc.micros(interval))
        for job, interval in intervals.items()
    )
    gap_micros = F.unix_micros("stall_end") - F.unix_micros("stall_start")
    stalls = materialize(gaps.filter(gap_micros > max_gap_micros))

    is_silver = F.col("job_name") == "silver"
    backlogs = (
        _count_backlogs(
            bronze.select(F.col("publish_time").alias("_came")),
            stalls.filter(is_silver),
        ),
        _count_backlogs(
            silver.select(enrichment.load_time().alias("_came")),
            stalls.filter(~is_silver),
        ),
    )
    joined = stalls.join(
        reduce(DataFrame.union, backlogs), ["job_name", "stall_start"], "left"
    )
    return joined.fillna(0, ["backlog_rows"])


def _count_backlogs(arrivals: DataFrame, stalls: DataFrame) -> DataFrame:
    """Count the rows that arrived during each stall."""
    hours = F.sequence(
        utc.slot("stall_start", utc.HOUR), utc.slot("stall_end", utc.HOUR)
    )
    stall_index = stalls.select(
        "job_name", "stall_start", "stall_end", F.explode(hours).alias("_hour")
    )
    candidates = join_lookup(
        arrivals.withColumn("_hour", utc.slot("_came", utc.HOUR)),
        stall_index,
        ["_hour"],
    )
    backlog = candidates.filter("_came > stall_start AND _came <= stall_end")
    return backlog.groupBy("job_name", "stall_start").agg(
        F.count("*").alias("backlog_rows")
    )


def insert_only_hourly_counts(
    silver: DataFrame, runs: DataFrame, lookback: timedelta = GOLD_LOOKBACK
) -> DataFrame:
    """Count the transactions per hour that each insert-only gold table holds under the schedule.

    A row is first read by the next run after its load, unless it is outside the lookback by then.
    The earliest such run inserts the key, which is never updated, so it counts only that run's rows.
    """
    df = silver.select(
        "merchant", "transaction_timestamp", enrichment.load_time().alias("_load")
    )
    expires_at = utc.add_duration("transaction_timestamp", lookback)
    for run_column, job in (
        ("_fraud", "gold_fraud_metrics"),
        ("_merchant", "gold_merchant_analytics"),
    ):
        df = with_next_run(df, F.col("_load"), run_times(runs, job), run_column)
        df = df.withColumn(
            run_column, F.when(F.col(run_column) <= expires_at, F.col(run_column))
        )

    # One grouping set per table: fraud is keyed by hour, merchant analytics by hour and merchant.
    grouping_sets = [
        [gold.HOUR_COLUMN, "_fraud"],
        [gold.HOUR_COLUMN, "merchant", "_merchant"],
    ]
    per_run = (
        gold.with_hour(df)
        .groupingSets(
            grouping_sets, gold.HOUR_COLUMN, "merchant", "_fraud", "_merchant"
        )
        .agg(F.count("*").alias("rows"))
        .withColumn("run", F.coalesce("_fraud", "_merchant"))
    )
    first_run = F.min(F.when(F.isnotnull("run"), F.struct("run", "rows")))
    per_key = per_run.groupBy(gold.HOUR_COLUMN, "merchant").agg(
        F.sum("rows").alias("actual"), first_run.alias("frozen")
    )
    is_hour_total = F.isnull("merchant")
    inserted_count = F.coalesce("frozen.rows", F.lit(0))
    hourly_counts = per_key.groupBy(gold.HOUR_COLUMN).agg(
        F.sum(F.when(is_hour_total, F.col("actual"))).alias("actual_transactions"),
        F.min(F.when(is_hour_total, F.col("frozen.run"))).alias("frozen_at"),
        F.sum(F.when(is_hour_total, inserted_count)).alias("fraud_table_transactions"),
        F.sum(F.when(~is_hour_total, inserted_count)).alias(
            "merchant_table_transactions"
        ),
    )
    min_gold_count = F.least("fraud_table_transactions", "merchant_table_transactions")
    return hourly_counts.withColumn(
        "needs_repair", min_gold_count < F.col("actual_transactions")
    )
