"""Ingestion health metrics: row counts per layer, throughput, arrival lag and gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.operators import gold, messages, ordered, silver
from tillwatch.operators.rows import first_per_key

LAG_LIMITS = {"over_1s": timedelta(seconds=1), "over_1h": utc.HOUR, "over_24h": utc.DAY}
LAG_PERCENTILES = (50, 99)


def layer_counts(bronze: DataFrame) -> DataFrame:
    """Count the rows a full load of bronze would write to each layer, in a single scan.

    The counts satisfy bronze = rejected + duplicate + silver.
    """
    is_valid = F.isnull("reject_reason")
    order_by = [*silver.ARRIVAL_ORDER, "data"]
    # All rejected rows are grouped under a null ID, with a null merchant and hour.
    required_columns = ("transaction_id", *order_by, "merchant", gold.HOUR_COLUMN)
    projected = gold.with_hour(messages.parse(bronze)).select(
        *(F.when(is_valid, F.col(name)).alias(name) for name in required_columns)
    )
    merchant_hours = (
        first_per_key(projected, silver.ID_COLUMNS, order_by, count_as="rows")
        .groupBy(gold.HOUR_COLUMN, "merchant")
        .agg(F.sum("rows").alias("rows"), F.count("transaction_id").alias("ids"))
    )
    hourly_counts = merchant_hours.groupBy(gold.HOUR_COLUMN).agg(
        *gold.sum_columns("rows", "ids"), F.count("merchant").alias("merchants")
    )
    is_accepted = F.isnotnull(gold.HOUR_COLUMN)
    row_count = F.col("rows")
    id_count = F.col("ids")
    layer_aggregates = {
        "bronze": F.sum(row_count),
        "rejected": F.sum(F.when(~is_accepted, row_count)),
        "duplicate": F.sum(F.when(is_accepted, row_count - id_count)),
        "silver": F.sum(id_count),
        "gold_fraud_metrics": F.count(gold.HOUR_COLUMN),
        "gold_merchant_analytics": F.sum("merchants"),
    }
    counts = hourly_counts.agg(
        *(F.coalesce(n, F.lit(0)).alias(layer) for layer, n in layer_aggregates.items())
    )
    return counts.unpivot([], list(layer_aggregates), "layer", "row_count")


def throughput(bronze: DataFrame) -> DataFrame:
    """Compute messages per second between the first and last arrival, per hour and overall."""
    hourly = (
        bronze.filter(F.isnotnull("publish_time"))
        .groupBy(utc.hour_start("publish_time").alias("period_start"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("publish_time").alias("first"),
            F.max("publish_time").alias("last"),
        )
    )
    overall = hourly.agg(
        F.coalesce(F.sum("message_count"), F.lit(0)).alias("message_count"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    elapsed = utc.seconds_between("first", "last")
    return hourly.unionByName(overall, allowMissingColumns=True).select(
        F.when(F.isnull("period_start"), "all").otherwise("hour").alias("grain"),
        "period_start",
        "message_count",
        elapsed.alias("elapsed_seconds"),
        F.try_divide("message_count", elapsed).alias("messages_per_second"),
    )


def arrival_lag_by_hour(bronze: DataFrame) -> DataFrame:
    """Compute lag statistics for valid messages per arrival hour, including exact percentiles.

    Percentiles are derived from cumulative counts over the distinct lags, so a high-volume hour
    is distributed across many tasks rather than sorted in one.
    """
    parsed = messages.parse(bronze.filter(F.isnotnull("publish_time")))
    lag_groups = messages.select_valid(parsed, ["publish_time"]).groupBy(
        utc.hour_start("publish_time").alias("publish_hour"),
        (F.unix_micros("publish_time") - F.unix_micros("transaction_timestamp")).alias(
            "lag"
        ),
    )
    partitioned = ordered.partition_by_range(lag_groups.count(), "publish_hour", "lag")
    running_counts = ordered.running_totals(
        partitioned, ["publish_hour"], "lag", ["count"], ["count"]
    )
    lag, count = F.col("lag"), F.col("count")
    cumulative_count = F.col("count_before") + count
    total = cumulative_count + F.col("count_after")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return running_counts.groupBy("publish_hour").agg(
        F.sum(count).alias("messages"),
        count_where(lag < 0).alias("future_dated"),
        *(
            count_where(lag > utc.micros(limit)).alias(name)
            for name, limit in LAG_LIMITS.items()
        ),
        *(
            F.min(F.when(cumulative_count * 100 >= total * percentile, lag)).alias(
                f"p{percentile}_lag_us"
            )
            for percentile in LAG_PERCENTILES
        ),
        F.max(lag).alias("max_lag_us"),
    )


def gaps(bronze: DataFrame, longer_than: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Find gaps between consecutive arrivals that strictly exceed `longer_than`.

    No such gap fits within a time bucket of that length, so each bucket is pre-aggregated to its
    first and last arrival.
    """
    buckets = (
        bronze.filter(F.isnotnull("publish_time"))
        .groupBy(utc.slot("publish_time", longer_than))
        .agg(
            F.min("publish_time").alias("gap_end"), F.max("publish_time").alias("last")
        )
    )
    by_day = buckets.select(
        F.struct("last", "gap_end").alias("period"),
        utc.date_of("last").alias(ordered.SLICE_COLUMN),
    )
    candidate_gaps = ordered.with_previous(by_day, [], "period").select(
        F.col("previous.last").alias("gap_start"), "period.gap_end"
    )
    long_gaps = candidate_gaps.filter(
        F.col("gap_end") > utc.add_duration("gap_start", longer_than)
    )
    return long_gaps.withColumn(
        "gap_seconds", utc.seconds_between("gap_start", "gap_end")
    )


def reject_spells(dead_letters: DataFrame) -> DataFrame:
    """Find runs of consecutive arrival hours with the same reject reason (gaps and islands).

    A faulty producer release appears as one run with a clear start and end. The window function
    processes one row per reason and hour, regardless of the number of rejects.
    """
    hourly_rejects = (
        dead_letters.filter(F.isnotnull("publish_time"))
        .groupBy("reject_reason", utc.slot("publish_time", utc.HOUR).alias("hour"))
        .agg(
            F.count("*").alias("rejects"),
            F.min("publish_time").alias("first"),
            F.max("publish_time").alias("last"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("reject_reason").orderBy("hour")
    )
    runs = hourly_rejects.withColumn("spell", F.col("hour") - row_number).groupBy(
        "reject_reason", "spell"
    )
    return runs.agg(
        F.min("first").alias("first_rejected_at"),
        F.max("last").alias("last_rejected_at"),
        F.count("*").alias("hours"),
        F.sum("rejects").alias("rejects"),
        F.max("rejects").alias("worst_hour_rejects"),
    ).drop("spell")


def rejects_by_window(
    bronze: DataFrame, window_duration: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count messages, bytes and rejects per subscription and arrival window. Supports streaming."""
    reason = F.col("reject_reason")
    window = F.window("publish_time", f"{utc.micros(window_duration)} microseconds")
    counts = (
        messages.parse(bronze.filter(F.isnotnull("publish_time")))
        .groupBy("subscription_name", window)
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.coalesce(F.octet_length("data"), F.lit(0))).alias("payload_bytes"),
            F.count_if(reason == messages.MALFORMED).alias("malformed"),
            F.count_if(reason != messages.MALFORMED).alias("invalid_fields"),
        )
    )
    return counts.select(
        "subscription_name",
        F.col("window.start").alias("window_start"),
        "messages",
        "payload_bytes",
        "malformed",
        "invalid_fields",
        ((F.col("malformed") + F.col("invalid_fields")) / F.col("messages")).alias(
            "reject_rate"
        ),
    )
