"""Data quality audits: duplicates, id mismatches, schema drift and bronze/silver reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions import payload, utc
from tillwatch.operators import gold, messages
from tillwatch.operators.silver import CONTENT_COLUMNS, ID_COLUMNS
from tillwatch.operators.skew import join_lookup
from tillwatch.sources.scratch import materialize

# The JSON type that producers are expected to send for each field.
EXPECTED_TYPES = {
    "transaction_id": "string",
    "user_id": "string",
    "amount": "number",
    "merchant": "string",
    "timestamp": "string",
    "is_fraud_candidate": "boolean",
}


def duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Classify each duplicate id in bronze as 'redelivered', 'republished' or 'conflicting'.

    Versions are compared after parsing, so whitespace, key order and extra keys are ignored.
    """
    parsed_df = messages.parse(bronze).filter(F.isnotnull("transaction_id"))
    id_stats_df = parsed_df.groupBy(ID_COLUMNS).agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct(F.struct(*CONTENT_COLUMNS)).alias("versions"),
        F.min("publish_time").alias("first_published"),
        F.max("publish_time").alias("last_published"),
    )
    duplicate_kind = (
        F.when(F.col("versions") > 1, "conflicting")
        .when(F.col("messages") > 1, "republished")
        .otherwise("redelivered")
    )
    return id_stats_df.filter(F.col("deliveries") > 1).withColumn(
        "duplicate_kind", duplicate_kind
    )


def attribute_id_mismatches(bronze: DataFrame) -> DataFrame:
    """Return messages whose attribute id and payload id differ, or where either is missing."""
    df = messages.with_transaction_id(bronze, "attributes", "attribute_id")
    df = messages.with_transaction_id(df, "data", "payload_id")
    attribute_missing = F.isnull("attribute_id")
    payload_missing = F.isnull("payload_id")
    finding = (
        F.when(attribute_missing & payload_missing, "both_missing")
        .when(attribute_missing, "attribute_missing")
        .when(payload_missing, "payload_missing")
        .when(F.col("attribute_id") != F.col("payload_id"), "different")
    )
    return df.select(
        "message_id",
        "publish_time",
        "attribute_id",
        "payload_id",
        finding.alias("finding"),
    ).filter(F.isnotnull("finding"))


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Return the frequency of each top-level field and JSON type per publish date."""
    payloads_df = messages.with_parsed_json(
        bronze, F.col("data"), "map<string, variant>"
    ).select(
        utc.date_of("publish_time").alias("publish_date"),
        F.explode(F.array("_document")).alias("fields"),
    )
    # The outer explode keeps empty objects, so counting first fields counts each payload once.
    fields_df = payloads_df.filter(F.isnotnull("fields")).select(
        "publish_date",
        F.posexplode_outer("fields").alias("position", "field_name", "value"),
    )
    counts_df = materialize(
        fields_df.groupBy(
            "publish_date",
            "field_name",
            payload.json_type(F.col("value")).alias("json_type"),
        ).agg(
            F.count("*").alias("messages"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("payloads"),
        )
    )
    keyed_df = counts_df.withColumn(
        "_day", F.coalesce(F.col("publish_date").cast("string"), F.lit(""))
    )
    daily_totals_df = keyed_df.groupBy("_day").agg(F.sum("payloads").alias("day_total"))
    expected_types = F.create_map(
        *(F.lit(item) for pair in EXPECTED_TYPES.items() for item in pair)
    )
    return join_lookup(
        keyed_df.filter(F.isnotnull("field_name")), daily_totals_df, ["_day"]
    ).select(
        "publish_date",
        "field_name",
        "json_type",
        "messages",
        (F.col("messages") / F.col("day_total")).alias("share_of_day"),
        F.try_element_at(expected_types, "field_name")
        .eqNullSafe(F.col("json_type"))
        .alias("expected"),
    )


def reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count ids per day that are bronze-only, silver-only, equal in both layers, or different.

    Uses a union and aggregation instead of a join, so duplicates can't cause fan-out.
    """

    def tag_source(df: DataFrame, count_col: str) -> DataFrame:
        indicators = {name: F.lit(int(name == count_col)) for name in count_cols}
        return df.select(schemas.TRANSACTIONS.columns).withColumns(indicators)

    count_cols = ("bronze_rows", "silver_rows")
    in_bronze, in_silver = (F.col(name) > 0 for name in count_cols)
    combined_df = tag_source(
        messages.select_valid(messages.parse(bronze)), "bronze_rows"
    ).unionByName(tag_source(silver, "silver_rows"))
    versions_df = combined_df.groupBy(*ID_COLUMNS, *CONTENT_COLUMNS).agg(
        *gold.sum_columns(*count_cols)
    )
    id_stats_df = versions_df.groupBy(ID_COLUMNS).agg(
        *gold.sum_columns(*count_cols),
        F.bool_and(in_bronze & in_silver).alias("all_shared"),
        F.min("transaction_timestamp").alias("earliest"),
    )
    status = (
        F.when(~in_silver, "bronze_only")
        .when(~in_bronze, "silver_only")
        .when(F.col("all_shared"), "equal")
        .otherwise("different")
    )
    return id_stats_df.groupBy(
        utc.date_of("earliest").alias("event_date"), status.alias("match_status")
    ).agg(F.count("*").alias("transactions"), *gold.sum_columns(*count_cols))
