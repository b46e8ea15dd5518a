"""CLI commands. Each function's parameters define its options; its docstring is its help text."""

from __future__ import annotations

import inspect
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch import plans, schemas
from tillwatch.cli.choices import ANALYSES, CHARTS, STREAMING_JOBS, GOLD_TABLES, TABLES
from tillwatch.jobs import bronze, erasure, gold, medallion, silver, upkeep
from tillwatch.models.classifier import FraudModel
from tillwatch.operators import messages, schedule
from tillwatch.operators.drift import compute_feature_drift
from tillwatch.operators.schedule import GOLD_LOOKBACK, JOB_INTERVALS, SILVER_LOOKBACK
from tillwatch.rules import CURRENT_RULES, EARLIER_RULES, Rules
from tillwatch.sources.inputs import read_with_spec, stream_with_spec
from tillwatch.sources.payload_files import stream_payload_files
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import control, following, ingest, metrics, scoring
from tillwatch.streaming import medallion as live_medallion


def run(
    warehouse: Warehouse,
    source: str,
    run_time: datetime | None = None,
    subscription: str = bronze.DEFAULT_SUBSCRIPTION,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Process new message files through bronze, silver and both gold tables."""
    medallion.run(warehouse, source, _resolve_run_time(run_time), subscription, rules)
    return counts(warehouse)


def start(
    warehouse: Warehouse,
    source: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    subscription: str = bronze.DEFAULT_SUBSCRIPTION,
    rules: Rules = CURRENT_RULES,
) -> None:
    """Stream messages from a directory through all medallion layers."""
    messages_df = stream_with_spec(
        warehouse.spark, source, schemas.MESSAGES, files_per_batch
    )
    control.run(
        live_medallion.start, warehouse, messages_df, every, subscription, rules
    )


def stop(warehouse: Warehouse) -> None:
    """Stop the streams started by CLI commands on this warehouse, in any process."""
    control.request_stop(warehouse)


def resume(
    warehouse: Warehouse,
    source: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    subscription: str = bronze.DEFAULT_SUBSCRIPTION,
    rules: Rules = CURRENT_RULES,
) -> None:
    """Resume the `start` pipeline, including messages that arrived while it was stopped."""
    messages_df = stream_with_spec(
        warehouse.spark, source, schemas.MESSAGES, files_per_batch
    )
    control.run(
        live_medallion.resume, warehouse, messages_df, every, subscription, rules
    )


def land(
    warehouse: Warehouse,
    source: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    subscription: str = bronze.DEFAULT_SUBSCRIPTION,
) -> None:
    """Stream raw messages from a directory into bronze."""
    messages_df = stream_with_spec(
        warehouse.spark, source, schemas.MESSAGES, files_per_batch
    )
    control.run(ingest.start_landing, warehouse, messages_df, subscription, every)


def land_typed(
    warehouse: Warehouse,
    source: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    subscription: str = bronze.TYPED_SUBSCRIPTION,
) -> None:
    """Load new message files into typed bronze, one column per payload field."""
    messages_df = stream_with_spec(
        warehouse.spark, source, schemas.MESSAGES, files_per_batch
    )
    control.run(ingest.start_typed_landing, warehouse, messages_df, subscription, every)


def load_lines(
    warehouse: Warehouse,
    source: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream a directory of JSON Lines payload files into the transactions table."""
    lines_df = stream_payload_files(warehouse.spark, source, files_per_batch)
    control.run(ingest.start_line_load, warehouse, lines_df, every)


def import_table(warehouse: Warehouse, table: str, source: str) -> DataFrame:
    """Idempotently append another system's export to a table."""
    spec = TABLES[table]
    return warehouse.table(spec).append_once(
        read_with_spec(warehouse.spark, source, spec)
    )


def route(warehouse: Warehouse) -> DataFrame:
    """Split bronze into valid messages and dead letters, and count dead letters by reason."""
    bronze.route(warehouse)
    return warehouse.dead_letters.read().groupBy("reject_reason").count()


def redrive(
    warehouse: Warehouse, source: str, subscription: str = bronze.DEFAULT_SUBSCRIPTION
) -> DataFrame:
    """Re-ingest dead-lettered messages, skipping those already in bronze."""
    return bronze.redrive(warehouse, _read_messages(warehouse, source), subscription)


def expire(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    retention: timedelta = bronze.RETENTION,
) -> None:
    """Drop expired bronze partitions and list the directories that can be deleted."""
    for folder in bronze.expire(warehouse, _resolve_run_time(run_time), retention):
        print(folder)


def load_silver(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    lookback: timedelta = SILVER_LOOKBACK,
    rules: Rules = CURRENT_RULES,
    all_or_nothing: bool = False,
    keep_repeats: bool = False,
) -> DataFrame:
    """Load new transactions from the lookback window into silver (half-hourly job)."""
    policy = silver.LoadPolicy(all_or_nothing, keep_repeats)
    return silver.load(warehouse, _resolve_run_time(run_time), lookback, rules, policy)


def backfill_silver(
    warehouse: Warehouse, run_time: datetime | None = None, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Backfill missing silver transactions from the full bronze table."""
    return silver.backfill(warehouse, _resolve_run_time(run_time), rules)


def load_typed(
    warehouse: Warehouse, run_time: datetime | None = None, rules: Rules = EARLIER_RULES
) -> DataFrame:
    """Load new typed bronze transactions into silver, using the earlier category mapping."""
    return silver.load_typed(warehouse, _resolve_run_time(run_time), rules)


def catch_up_silver(
    warehouse: Warehouse,
    source: str,
    lookback: timedelta = SILVER_LOOKBACK,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Replay each silver run in a table of scheduled runs as an all-or-nothing load."""
    runs_df = read_with_spec(warehouse.spark, source, schemas.SCHEDULED_RUNS)
    return silver.catch_up_strictly(warehouse, runs_df, lookback, rules)


def rebuild_silver(
    warehouse: Warehouse, run_time: datetime | None = None, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Rebuild silver from the combined history of typed and JSON bronze."""
    return silver.rebuild_from_both_bronzes(
        warehouse, _resolve_run_time(run_time), rules
    )


def deduplicate(warehouse: Warehouse) -> DataFrame:
    """Deduplicate silver and return the transactions that had duplicates."""
    return silver.deduplicate(warehouse).filter("copies > 1")


def recategorize(
    warehouse: Warehouse, old_rules: Rules = EARLIER_RULES, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Migrate silver and the gold merchant table to a new category mapping."""
    return silver.recategorize(warehouse, old_rules, rules)


def append_gold(
    warehouse: Warehouse,
    gold_table: str,
    run_time: datetime | None = None,
    lookback: timedelta = GOLD_LOOKBACK,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Append aggregates for recent hours missing from a gold table (hourly job)."""
    spec = GOLD_TABLES[gold_table]
    return gold.append_recent(
        warehouse, spec, _resolve_run_time(run_time), lookback, rules
    )


def refresh_gold(warehouse: Warehouse, rules: Rules = CURRENT_RULES) -> None:
    """Update both gold tables with the silver rows added since the last refresh."""
    gold.catch_up(warehouse, rules)


def repair_gold(warehouse: Warehouse, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Reconcile gold counts against silver and recompute the mismatched hours."""
    return gold.repair(warehouse, rules)


def rebuild_gold(warehouse: Warehouse, rules: Rules = CURRENT_RULES) -> None:
    """Rebuild both gold tables from the full silver table."""
    gold.rebuild(warehouse, rules=rules)


def follow_gold(
    warehouse: Warehouse, every: timedelta | None = None, rules: Rules = CURRENT_RULES
) -> None:
    """Keep both gold tables in sync with silver appends and rewrites."""
    control.run(metrics.start_gold, warehouse, every, rules)


def follow(
    warehouse: Warehouse,
    stream: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job over existing and newly appended bronze or silver rows."""
    job = STREAMING_JOBS[stream]
    source_df = following.stream(warehouse, job.source, stream, files_per_batch)
    control.run(job.start, warehouse, source_df, every=every)


def results(warehouse: Warehouse, stream: str) -> DataFrame:
    """Return the current results of a streaming job started by `follow`."""
    return STREAMING_JOBS[stream].result(warehouse)


def train(warehouse: Warehouse, model: str) -> None:
    """Train a fraud model on silver and save it to a new directory."""
    FraudModel.train(warehouse.silver.read()).save(model)


def score(
    warehouse: Warehouse,
    source: str,
    model: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Score messages streamed from a directory with a saved fraud model."""
    messages_df = stream_with_spec(
        warehouse.spark, source, schemas.MESSAGES, files_per_batch
    )
    fraud_model = FraudModel.load(warehouse.spark, model)
    control.run(scoring.start_scoring, warehouse, messages_df, fraud_model, every=every)


def encode(warehouse: Warehouse) -> DataFrame:
    """Serialize silver rows to wire-format messages for publishing or replay."""
    return messages.encode(warehouse.silver.read())


def report(warehouse: Warehouse, chart: str) -> DataFrame:
    """Return the data for a dashboard chart."""
    query_fn, spec = CHARTS[chart]
    return query_fn(warehouse.table(spec).read())


def analyze(warehouse: Warehouse, analysis: str) -> DataFrame:
    """Run an audit or a fraud analysis on the stored tables."""
    query_fn, *specs = ANALYSES[analysis]
    return query_fn(*(warehouse.table(spec).read() for spec in specs))


def stalls(
    warehouse: Warehouse,
    source: str,
    run_time: datetime | None = None,
    silver_interval: timedelta = JOB_INTERVALS["silver"],
    gold_interval: timedelta = JOB_INTERVALS["gold_fraud_metrics"],
) -> DataFrame:
    """Detect long gaps between a job's successful runs in a table of scheduled runs."""
    runs_df = read_with_spec(warehouse.spark, source, schemas.SCHEDULED_RUNS)
    intervals = dict.fromkeys(JOB_INTERVALS, gold_interval) | {
        "silver": silver_interval
    }
    input_dfs = warehouse.bronze.read(), warehouse.silver.read()
    return schedule.find_stalls(
        runs_df, *input_dfs, _resolve_run_time(run_time), intervals
    )


def drift(warehouse: Warehouse, baseline_end: datetime) -> DataFrame:
    """Measure daily drift in transaction features against an earlier baseline period."""
    return compute_feature_drift(warehouse.silver.read(), baseline_end)


def erase(warehouse: Warehouse, source: str, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Erase the users in a text file, one id per line, and list the files left to delete."""
    users_df = warehouse.spark.read.text(source).toDF("user_id").filter("user_id != ''")
    result = erasure.erase_users(warehouse, users_df, rules)
    for (file,) in result.superseded_files.toLocalIterator():
        print(file)
    return result.report


def counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each layer as a pipeline health check."""
    return upkeep.row_counts(map(warehouse.table, schemas.MEDALLION_TABLES))


def preview(warehouse: Warehouse, table: str, rows: int = 5) -> DataFrame:
    """Preview a few rows of a table."""
    return warehouse.table(TABLES[table]).read().limit(rows)


def compact(
    warehouse: Warehouse,
    table: str,
    max_writes: int = upkeep.MAX_WRITES_PER_DAY,
    before: date | None = None,
) -> None:
    """Compact a table's small files and list the directories that can be deleted."""
    target_table = warehouse.table(TABLES[table])
    upkeep.compact(target_table, max_writes, before)
    for folder in target_table.unused_folders():
        print(folder)


def plan(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined plan on a directory of input tables without modifying them."""
    return plans.get_plans_by_name()[name](spark, data_dir)


def list_plans(spark: SparkSession) -> None:
    """List the predefined plans and their descriptions."""
    for name, plan_fn in plans.get_plans_by_name().items():
        print(f"{name}: {inspect.getdoc(plan_fn).splitlines()[0]}")


def _resolve_run_time(run_time: datetime | None) -> datetime:
    return run_time or datetime.now(UTC)


def _read_messages(warehouse: Warehouse, source: str) -> DataFrame:
    return read_with_spec(warehouse.spark, source, schemas.MESSAGES)


COMMANDS = (
    *(run, start, stop, resume),
    *(land, land_typed, load_lines, import_table, route, redrive, expire),
    *(load_silver, backfill_silver, load_typed, catch_up_silver),
    *(rebuild_silver, deduplicate, recategorize),
    *(append_gold, refresh_gold, repair_gold, rebuild_gold),
    *(follow_gold, follow, results, train, score, encode),
    *(report, analyze, stalls, drift, counts, preview),
    *(compact, erase, plan, list_plans),
)
