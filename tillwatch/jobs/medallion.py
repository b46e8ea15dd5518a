"""End-to-end job that runs the bronze, silver and gold layers."""

from __future__ import annotations

from datetime import datetime

from tillwatch import schemas
from tillwatch.jobs import bronze, gold, silver
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.sources.inputs import stream_with_spec
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import ingest
from tillwatch.streaming.batches import TRIGGER_AVAILABLE_NOW


def run(
    warehouse: Warehouse,
    source: str,
    run_time: datetime,
    subscription: str = bronze.DEFAULT_SUBSCRIPTION,
    rules: Rules = CURRENT_RULES,
) -> None:
    """Ingest the message files at `source` into bronze, then update silver and both gold tables.

    Ingestion checkpoints its files, and each later layer records the upstream version it processed.
    Runs are therefore incremental, and a rerun after a failure at any step gives the same tables.
    """
    message_stream = stream_with_spec(warehouse.spark, source, schemas.MESSAGES)
    ingest.start_landing(
        warehouse, message_stream, subscription, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    silver.catch_up(warehouse, run_time, rules)
    gold.catch_up(warehouse, rules)
