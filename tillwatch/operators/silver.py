"""Transaction enrichment, deduplication and validation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions import enrichment, utc
from tillwatch.operators import messages
from tillwatch.operators.rows import first_per_key
from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.schemas import TableSpec

ID_COLUMNS = ["transaction_id"]
# Non-key columns. Rows that share an id but differ here are different versions of a transaction.
CONTENT_COLUMNS = [
    "user_id",
    "amount",
    "merchant",
    "transaction_timestamp",
    "is_fraud_candidate",
]
ARRIVAL_ORDER = ["publish_time", "message_id"]


def enrich(transactions: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Add category, risk score, amount bucket, hour and weekday, in silver's column order."""
    amount = F.col("amount")
    time_column = "transaction_timestamp"
    enriched = transactions.withColumns(
        {
            "merchant_category": enrichment.merchant_category(F.col("merchant"), rules),
            "risk_score": enrichment.risk_score(
                amount, F.col("is_fraud_candidate"), rules
            ),
            "amount_bucket": enrichment.amount_bucket(amount, rules),
            "hour_of_day": utc.hour_of_day(time_column),
            "day_of_week": utc.weekday_name(utc.weekday(time_column)),
        }
    )
    columns = enriched.columns
    silver_columns = [name for name in schemas.SILVER.columns if name in columns]
    return enriched.select(
        *silver_columns, *(name for name in columns if name not in silver_columns)
    )


def to_silver(
    transactions: DataFrame, run_time: datetime, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Enrich the transactions and set `ingestion_timestamp` to `run_time`."""
    return enrich(
        transactions.withColumn("ingestion_timestamp", utc.timestamp_literal(run_time)),
        rules,
    )


def first_messages(parsed: DataFrame) -> DataFrame:
    """Return the first valid transaction per id, ordered by publish time, message id and payload."""
    order_by = [*ARRIVAL_ORDER, "data"]
    return first_per_key(
        messages.select_valid(parsed, order_by), ID_COLUMNS, order_by
    ).drop(*order_by)


def first_arrivals(parsed: DataFrame) -> DataFrame:
    """Deduplicate like `first_messages`, but omit the raw payload, which would dominate the shuffle.

    Only ids flagged as `contested` need the payload as a tiebreaker: their earliest messages have
    the same publish time and message id but different content.
    """
    sort_keys = [key for name in ARRIVAL_ORDER for key in (F.isnull(name), F.col(name))]
    content_hash = F.xxhash64(*CONTENT_COLUMNS)
    earliest = (
        messages.select_valid(parsed, ARRIVAL_ORDER)
        .groupBy(ID_COLUMNS)
        .agg(
            F.min(
                F.struct(*sort_keys, content_hash.alias("version"), *CONTENT_COLUMNS)
            ).alias("first"),
            F.min(
                F.struct(*sort_keys, F.bitwise_not(content_hash).alias("version"))
            ).alias("rival"),
        )
    )
    has_conflict = F.col("first.version") != F.bitwise_not("rival.version")
    output_columns = (f"first.{name}" for name in (*CONTENT_COLUMNS, *ARRIVAL_ORDER))
    return earliest.select(
        *ID_COLUMNS, *output_columns, has_conflict.alias("contested")
    )


def resolve_ties(earliest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the transactions from `first_arrivals`, re-parsing only tied messages to break ties."""
    tie_key = F.xxhash64(*ARRIVAL_ORDER).alias("_tie")
    conflicts = Lookup.store(earliest.filter("contested").select(*ID_COLUMNS, tie_key))
    tie_lookup = conflicts.updated(conflicts.rows.select("_tie").distinct())
    tied_messages = join_lookup(
        arrivals.select("*", tie_key), tie_lookup, ["_tie"], "left_semi"
    )
    candidates = join_lookup(
        messages.parse(tied_messages), conflicts, [*ID_COLUMNS, "_tie"], "left_semi"
    )
    return (
        earliest.filter("NOT contested")
        .select(*ID_COLUMNS, *CONTENT_COLUMNS)
        .unionByName(first_messages(candidates))
    )


def first_typed_rows(validated: DataFrame) -> DataFrame:
    """Return the first valid typed transaction per id, ordered by publish time and message id."""
    return first_per_key(
        messages.select_valid(validated, ARRIVAL_ORDER), ID_COLUMNS, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def first_across_sources(parsed: DataFrame, validated_typed: DataFrame) -> DataFrame:
    """Return the first transaction per id across bronze sources, with `origin` 'json' or 'typed'."""
    json_df = messages.select_valid(parsed, ARRIVAL_ORDER).withColumn(
        "origin", F.lit("json")
    )
    typed_df = messages.select_valid(validated_typed, ARRIVAL_ORDER).withColumn(
        "origin", F.lit("typed")
    )
    order_by = [*ARRIVAL_ORDER, "origin", *CONTENT_COLUMNS]
    return first_per_key(json_df.unionByName(typed_df), ID_COLUMNS, order_by).drop(
        *ARRIVAL_ORDER
    )


def deduplicate(silver: DataFrame) -> DataFrame:
    """Keep the earliest ingested row per id, with the id's original row count in `copies`."""
    order_by = [
        "ingestion_timestamp",
        "transaction_timestamp",
        "amount",
        "user_id",
        "merchant",
        "is_fraud_candidate",
    ]
    return first_per_key(silver, ID_COLUMNS, order_by, count_as="copies")


def high_risk(silver: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Return the transactions whose risk score requires review."""
    return silver.filter(enrichment.is_high_risk(rules)).select(
        "transaction_id",
        "user_id",
        "merchant",
        "amount",
        "transaction_timestamp",
        "risk_score",
    )


def required_column_report(
    df: DataFrame, spec: TableSpec = schemas.TRANSACTIONS
) -> DataFrame:
    """Count the NOT NULL violations that would fail a write, with one row per required column.

    `sole_cause_rows` counts rows in which no other required column is null. `first_offender` is
    the lowest transaction id among the violating rows.
    """
    spec.check(df.schema)
    required_columns = [field.name for field in spec.fields if not field.nullable]
    with_null_count = df.withColumn(
        "_nulls", F.expr(" + ".join(f"int({n} IS NULL)" for n in required_columns))
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.count_if(F.isnull(name) & (F.col("_nulls") == 1)).alias(
                "sole_cause_rows"
            ),
            F.min(F.when(F.isnull(name), F.col("transaction_id"))).alias(
                "first_offender"
            ),
        )
        for name in required_columns
    ]
    report = with_null_count.agg(F.array(*column_stats).alias("findings")).select(
        F.inline("findings")
    )
    return report.withColumn("passed", F.col("null_rows") == 0)
