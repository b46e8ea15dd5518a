"""Approximate queries using sketches and Bloom filters that are far smaller than silver."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import enrichment, utc
from tillwatch.functions.amounts import is_finite
from tillwatch.operators import bloom, gold
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.schemas import BINARY, LONG, TIMESTAMP, TableSpec, required

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
LOG2_REGISTERS = 14
USER_KINDS = ("active_users", "high_risk_users")

USER_SKETCHES = TableSpec(
    "hourly_user_sketches",
    (
        required(gold.HOUR_COLUMN, TIMESTAMP),
        *(required(kind, BINARY) for kind in USER_KINDS),
    ),
)

# About the square root of the number of tasks that scan a very large table.
MERGE_SALT_BUCKETS = 512

FILTER_BITS_PER_ID = 14

ID_FILTER = TableSpec(
    "silver_id_filter",
    tuple(required(name, LONG) for name in ("blocks", "block", *bloom.WORD_COLUMNS)),
)


def hourly_user_sketches(silver: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Build hourly HyperLogLog sketches of active users and high-risk users."""
    # Hash the id first, because HLL sketches ignore empty strings.
    user_hash = F.xxhash64("user_id")
    return (
        gold.with_hour(silver)
        .groupBy(gold.HOUR_COLUMN)
        .agg(
            F.hll_sketch_agg(user_hash, LOG2_REGISTERS).alias("active_users"),
            F.hll_sketch_agg(
                F.when(enrichment.is_high_risk(rules), user_hash), LOG2_REGISTERS
            ).alias("high_risk_users"),
        )
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per hour, per day and overall, using only `hourly_user_sketches`."""
    hourly = sketches.withColumn("day", utc.period_start(gold.HOUR_COLUMN, utc.DAY))
    estimates = hourly.rollup("day", gold.HOUR_COLUMN).agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(kind)).alias(kind)
            for kind in USER_KINDS
        )
    )
    grain = (
        F.when(F.isnull("day"), "all")
        .when(F.isnull(gold.HOUR_COLUMN), "day")
        .otherwise("hour")
    )
    return estimates.select(
        grain.alias("grain"),
        F.coalesce(gold.HOUR_COLUMN, "day").alias("period_start"),
        *USER_KINDS,
    )


def amount_quantiles(silver: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount per merchant and fraud flag.

    Spark merges a group's sketches in a single task, with no multi-stage merge. The three columns
    are therefore scanned at full parallelism and then repartitioned evenly, which caps the sketches
    per group at the number of shuffle partitions, regardless of the number of input files.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "amount", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    amounts = silver.filter(is_finite("amount")).select(
        "merchant", "is_fraud_candidate", "amount"
    )
    aggregated = (
        amounts.repartition("merchant", F.spark_partition_id())
        .groupBy("merchant", "is_fraud_candidate")
        .agg(F.count("*").alias("transaction_count"), estimates.alias("estimates"))
    )
    quantile_columns = {
        name: F.get("estimates", index) for index, name in enumerate(quantiles)
    }
    return aggregated.withColumns(quantile_columns).drop("estimates")


def heavy_users(silver: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all users with at least `share` of the rows, and none below `share / 2`.

    The fixed-size frequent-items sketch has an error of at most `share / 8`, so a threshold of
    `0.75 * share` is guaranteed to separate the two groups. Each scan task builds one sketch, and
    the sketches are merged in two stages.
    """
    max_items_tracked = math.ceil(32 / share)
    top_k = math.ceil(2 / share)
    salted = silver.select(
        "user_id", (F.spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane")
    )
    partial_sketches = salted.groupBy("lane").agg(
        F.expr(f"approx_top_k_accumulate(user_id, {max_items_tracked})").alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    # Group by a constant to handle empty input, because combining zero sketches raises an error.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate({combine_sql}, {top_k})").alias("top"),
        F.sum("rows").alias("total_transactions"),
    )
    top_users = summary.select(
        F.inline("top").alias("user_id", "estimated_transactions"), "total_transactions"
    )
    threshold = 0.75 * share * F.col("total_transactions")
    return top_users.filter(F.col("estimated_transactions") >= threshold)


def build_id_filter(silver: DataFrame) -> DataFrame:
    """Build a Bloom filter of silver's ids (about 2 bytes each), with its block count in `blocks`."""
    id_count = silver.agg(F.approx_count_distinct("transaction_id", 0.02)).first()[0]
    num_blocks = 1 + id_count * FILTER_BITS_PER_ID // bloom.BLOCK_BITS
    bloom_filter = bloom.build(silver, ["transaction_id"], num_blocks)
    return bloom_filter.withColumn("blocks", F.lit(num_blocks).cast("long"))


def probe_id_filter(arrivals: DataFrame, stored_filter: DataFrame) -> DataFrame:
    """Check each distinct id against the Bloom filter of silver ids, with no false negatives."""
    first_row = stored_filter.select("blocks").first()
    ids = arrivals.select("transaction_id").dropna().distinct()
    return bloom.probe(
        ids, ids.columns, stored_filter, first_row.blocks if first_row else 1
    )
