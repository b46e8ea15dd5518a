"""A single resumable stream that updates bronze, silver and both gold tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.jobs import bronze, gold, silver
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.sources.folders import Folder
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import batches

STREAM_NAME = "medallion"


def process_batch(
    warehouse: Warehouse,
    deliveries: DataFrame,
    token: str,
    subscription: str = bronze.DEFAULT_SUBSCRIPTION,
    rules: Rules = CURRENT_RULES,
) -> None:
    """Process one micro-batch through all layers. A replay after a crash completes any missing writes."""
    bronze_df = bronze.land(warehouse, deliveries, subscription, token)
    silver.load_messages(warehouse, bronze_df, datetime.now(UTC), rules, token=token)
    gold.catch_up(warehouse, rules)


def start(
    warehouse: Warehouse,
    deliveries: DataFrame,
    every: timedelta | None = batches.TRIGGER_NO_DELAY,
    subscription: str = bronze.DEFAULT_SUBSCRIPTION,
    rules: Rules = CURRENT_RULES,
) -> StreamingQuery:
    """Start the stream, from its checkpoint if one exists. Late rows update their hourly aggregates."""

    def handle_batch(batch_df: DataFrame, token: str) -> None:
        process_batch(warehouse, batch_df, token, subscription, rules)

    return batches.start_foreach_batch(
        warehouse, STREAM_NAME, deliveries, handle_batch, every
    )


def stop(warehouse: Warehouse) -> bool:
    """Stop the stream, even mid-batch. The tables stay readable."""
    return batches.stop(warehouse, STREAM_NAME)


def resume(
    warehouse: Warehouse,
    deliveries: DataFrame,
    every: timedelta | None = batches.TRIGGER_NO_DELAY,
    subscription: str = bronze.DEFAULT_SUBSCRIPTION,
    rules: Rules = CURRENT_RULES,
) -> StreamingQuery:
    """Resume a stopped stream and process the message backlog.

    Unlike `start`, this requires a checkpoint, so a mistyped root path can't start a new stream.
    """
    checkpoint = Folder(warehouse.spark, warehouse.checkpoint(STREAM_NAME))
    if not checkpoint.exists():
        raise FileNotFoundError(f"no stream to resume: {checkpoint.path} doesn't exist")
    return start(warehouse, deliveries, every, subscription, rules)
