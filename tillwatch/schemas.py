"""Schema definitions for the inputs and the bronze, silver and gold tables."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def required(name: str, data_type: DataType) -> StructField:
    """Define a non-nullable column. The constraint is enforced on write."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Define a nullable column."""
    return StructField(name, data_type, nullable=True)


class PartitionProfile(Enum):
    """Size and ordering of a table's daily partitions, used to distribute rows on write."""

    MANY = "any number, mixed with the rows of other days"
    IN_ORDER = "any number, appended in time order"
    FEW = "a number that the traffic doesn't change"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning.

    If `time_column` is set, the table is partitioned by that column's UTC date into directories
    named `<day_column>=YYYY-MM-DD`. A `keyless` table allows concurrent appends from several jobs.
    """

    name: str
    fields: tuple[StructField, ...]
    time_column: str | None = None
    day_column: str = "day"
    day_rows: PartitionProfile = PartitionProfile.MANY
    keyless: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def check(self, actual_schema: StructType) -> None:
        """Raise `SchemaMismatchError` if any declared column is missing or has the wrong type."""
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        errors = []
        for field in self.fields:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(f"column {field.name} is missing")
            elif actual_types[field.name] != expected_type:
                errors.append(
                    f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
                )
        if errors:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(errors)}")


def _arrival_table_spec(name: str, *fields: StructField) -> TableSpec:
    return TableSpec(
        name,
        fields,
        "publish_time",
        "publish_date",
        PartitionProfile.IN_ORDER,
        keyless=True,
    )


def _rejected_records_spec(name: str, *fields: StructField) -> TableSpec:
    reason_field = required("reject_reason", STRING)
    return TableSpec(
        name, (*fields, reason_field), "publish_time", "publish_date", keyless=True
    )


_DELIVERY_FIELDS = (
    optional("subscription_name", STRING),
    optional("message_id", STRING),
    optional("publish_time", TIMESTAMP),
)
_ATTRIBUTES_FIELD = optional("attributes", STRING)

MESSAGES = TableSpec(
    "messages",
    (
        required("message_id", STRING),
        optional("data", BINARY),
        optional("attributes", MapType(STRING, STRING)),
        required("publish_time", TIMESTAMP),
    ),
)

SCHEDULED_RUNS = TableSpec(
    "scheduled_runs",
    (
        required("run_id", LONG),
        required("job_name", STRING),
        required("run_time", TIMESTAMP),
        required("run_state", STRING),
    ),
)

BRONZE = _arrival_table_spec(
    "bronze_transactions",
    optional("data", STRING),
    *_DELIVERY_FIELDS,
    _ATTRIBUTES_FIELD,
)

TYPED_BRONZE = _arrival_table_spec(
    "typed_bronze",
    required("transaction_id", STRING),
    optional("user_id", STRING),
    optional("amount", DOUBLE),
    optional("merchant", STRING),
    optional("timestamp", TIMESTAMP),
    optional("is_fraud_candidate", BOOLEAN),
    *_DELIVERY_FIELDS,
)

VALID_MESSAGES = _arrival_table_spec("valid_messages", *BRONZE.fields)

UNDECODABLE_MESSAGES = _rejected_records_spec(
    "undecodable_messages",
    optional("data", BINARY),
    *_DELIVERY_FIELDS,
    _ATTRIBUTES_FIELD,
)

DEAD_LETTERS = _rejected_records_spec("dead_letters", *BRONZE.fields)

TYPED_DEAD_LETTERS = _rejected_records_spec(
    "typed_dead_letters",
    *(optional(field.name, field.dataType) for field in TYPED_BRONZE.fields),
)

TRANSACTIONS = TableSpec(
    "transactions",
    (
        required("transaction_id", STRING),
        required("user_id", STRING),
        required("amount", DOUBLE),
        required("merchant", STRING),
        required("transaction_timestamp", TIMESTAMP),
        required("is_fraud_candidate", BOOLEAN),
    ),
    "transaction_timestamp",
    "event_date",
)

SILVER_CORE = TableSpec(
    "silver_core", (*TRANSACTIONS.fields, optional("ingestion_timestamp", TIMESTAMP))
)

SILVER = TableSpec(
    "silver_transactions",
    (
        required("transaction_id", STRING),
        required("user_id", STRING),
        required("amount", DOUBLE),
        required("merchant", STRING),
        optional("merchant_category", STRING),
        required("transaction_timestamp", TIMESTAMP),
        required("is_fraud_candidate", BOOLEAN),
        optional("risk_score", DOUBLE),
        optional("amount_bucket", STRING),
        optional("hour_of_day", LONG),
        optional("day_of_week", STRING),
        optional("ingestion_timestamp", TIMESTAMP),
    ),
    "transaction_timestamp",
    "event_date",
)

FRAUD_METRICS = TableSpec(
    "gold_fraud_metrics",
    (
        required("metric_timestamp", TIMESTAMP),
        required("total_transactions", LONG),
        required("fraud_transactions", LONG),
        required("fraud_rate", DOUBLE),
        required("total_volume", DOUBLE),
        required("fraud_volume", DOUBLE),
        optional("avg_transaction_amount", DOUBLE),
        optional("avg_fraud_amount", DOUBLE),
        optional("top_merchant", STRING),
        optional("high_risk_users_count", LONG),
    ),
    "metric_timestamp",
    "metric_date",
    PartitionProfile.FEW,
)

MERCHANT_ANALYTICS = TableSpec(
    "gold_merchant_analytics",
    (
        required("merchant", STRING),
        optional("merchant_category", STRING),
        required("metric_timestamp", TIMESTAMP),
        required("transaction_count", LONG),
        required("fraud_count", LONG),
        required("fraud_rate", DOUBLE),
        required("total_volume", DOUBLE),
        optional("avg_transaction_amount", DOUBLE),
    ),
    "metric_timestamp",
    "metric_date",
)

AGGREGATE_FIELDS = (
    required("transaction_count", LONG),
    required("fraud_count", LONG),
    required("total_volume", DOUBLE),
    required("fraud_volume", DOUBLE),
)

HOURLY_SUMMARIES = TableSpec(
    "hour_summaries",
    (
        required("metric_timestamp", TIMESTAMP),
        optional("merchant", STRING),
        optional("high_risk_user", STRING),
        *AGGREGATE_FIELDS,
    ),
    "metric_timestamp",
    "metric_date",
)

# Medallion tables in pipeline order.
MEDALLION_TABLES = (
    BRONZE,
    TYPED_BRONZE,
    UNDECODABLE_MESSAGES,
    DEAD_LETTERS,
    TYPED_DEAD_LETTERS,
    SILVER,
    FRAUD_METRICS,
    MERCHANT_ANALYTICS,
)
