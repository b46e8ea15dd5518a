"""Score live messages with a stored fraud model."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.models.classifier import FraudModel
from tillwatch.operators import bloom, messages
from tillwatch.parallel import run_concurrently
from tillwatch.schemas import BOOLEAN, DOUBLE, STRING, TIMESTAMP, TableSpec, required
from tillwatch.sources.scratch import materialize
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.batches import TRIGGER_NO_DELAY, start_foreach_batch

# Distinguishes this stream's dead letters from those the landing stream writes for the same messages.
SUBSCRIPTION = "scoring"

MESSAGE_SCORES = TableSpec(
    "message_scores",
    (
        required("message_id", STRING),
        required("transaction_id", STRING),
        required("amount", DOUBLE),
        required("is_fraud_candidate", BOOLEAN),
        required("fraud_probability", DOUBLE),
        required("publish_time", TIMESTAMP),
    ),
    "publish_time",
    "publish_date",
)


def start_scoring(
    warehouse: Warehouse,
    deliveries: DataFrame,
    model: FraudModel,
    subscription: str = SUBSCRIPTION,
    every: timedelta | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Append one score per valid message to `message_scores` and dead-letter the rest.

    A redelivery keeps its publish time, so only the batch's date partitions are checked for existing scores.
    """
    scores_table = warehouse.table(MESSAGE_SCORES)

    def score_new_messages(bronze_df: DataFrame, token: str) -> None:
        valid_df = messages.select_valid(
            messages.parse(bronze_df), ["message_id", "publish_time"]
        )
        unscored_df = deduped_df = materialize(valid_df.distinct())
        if not scores_table.is_blank():
            existing_scores_df = scores_table.read(scores_table.days_of(deduped_df))
            candidate_scores_df = bloom.prefilter(
                existing_scores_df, deduped_df, ["message_id"]
            )
            unscored_df = deduped_df.join(
                candidate_scores_df, "message_id", "left_anti"
            )
        scores_table.append(model.narrowed_to(deduped_df).score(unscored_df), token)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        bronze_df = messages.to_bronze(batch_df, subscription)
        run_concurrently(
            warehouse.spark,
            lambda: score_new_messages(bronze_df, token),
            lambda: warehouse.dead_letters.append(messages.invalid(bronze_df), token),
            lambda: warehouse.undecodable.append(
                messages.undecodable(batch_df, subscription), token
            ),
        )

    return start_foreach_batch(warehouse, "scoring", deliveries, process_batch, every)
