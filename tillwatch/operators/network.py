"""Fraud ring detection and risk propagation over the user-merchant graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators import gold
from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import Lookup, join_lookup, repeated_join
from tillwatch.sources.scratch import materialize


def fraud_rings(silver: DataFrame) -> DataFrame:
    """Find connected components of users flagged in the same suspicious merchant-hour.

    A merchant-hour is suspicious if at least half of its rows are flagged. Its flagged users are
    linked to a hub (the lowest user ID) rather than pairwise, which yields the same components
    with one edge per user.
    """
    keys = ["merchant", gold.HOUR_COLUMN]
    is_flagged = F.col("is_fraud_candidate")
    transactions = gold.with_hour(silver)
    counts = transactions.groupBy(keys).agg(*gold.additive_aggregates())
    suspicious = counts.filter(
        F.col("fraud_count") * 2 >= F.col("transaction_count")
    ).select(keys)
    members = materialize(
        join_lookup(
            transactions.filter(is_flagged).select(*keys, "user_id"), suspicious, keys
        ).distinct()
    )
    hubs = Lookup.store(members.groupBy(keys).agg(F.min("user_id").alias("hub")))
    edges = join_lookup(members, hubs, keys).select(
        F.col("user_id").alias("a"), F.col("hub").alias("b")
    )
    users = connected_components(edges).withColumnRenamed("node", "user_id")

    # Each suspicious merchant-hour has exactly one hub in its ring, so count the hours by hub.
    hours_per_hub = hubs.rows.groupBy(F.col("hub").alias("user_id")).count()
    rings = (
        users.join(hours_per_hub, "user_id", "left")
        .groupBy("component")
        .agg(
            F.min("user_id").alias("ring_id"),
            F.count("*").alias("ring_size"),
            F.sum("count").alias("ring_merchant_hours"),
        )
    )
    return join_lookup(users, rings, ["component"]).drop("component")


def propagated_risk(
    silver: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the fraud rate and propagated risk score of each user and merchant.

    Each iteration sets a merchant's score to the mean score of its users. A user's score then
    becomes `damping` times the mean score of their merchants plus `1 - damping` times their own
    fraud rate. Both means are weighted by transaction count.
    """
    if iterations < 1:
        raise ValueError("risk must be spread at least once")
    edges = materialize(
        silver.groupBy("user_id", "merchant").agg(
            F.count("*").alias("rows"),
            F.count_if("is_fraud_candidate").alias("flagged"),
        )
    )
    own_rate = F.sum("flagged") / F.sum("rows")
    neighbour_mean = F.sum(F.col("rows") * F.col("score")) / F.sum("rows")
    damped_score = (1 - damping) * own_rate + damping * neighbour_mean

    def score_nodes(df: DataFrame, node_column: str, score: Column) -> DataFrame:
        return df.groupBy(node_column).agg(
            own_rate.alias("own_rate"), score.alias("score")
        )

    with (
        repeated_join(edges, ["user_id"]) as join_users,
        repeated_join(edges, ["merchant"]) as join_merchants,
    ):
        users = Lookup.store(score_nodes(edges, "user_id", own_rate))
        merchants = Lookup.store(
            score_nodes(join_users(users), "merchant", neighbour_mean)
        )
        for _ in range(iterations - 1):
            users = users.updated(
                score_nodes(join_merchants(merchants), "user_id", damped_score)
            )
            # Truncate lineage on the merchant side, which has fewer rows to materialize.
            merchant_scores = materialize(
                score_nodes(join_users(users), "merchant", neighbour_mean)
            )
            merchants = merchants.updated(merchant_scores)
        final_users = materialize(
            score_nodes(join_merchants(merchants), "user_id", damped_score)
        )

    def format_nodes(scores: DataFrame, node_type: str) -> DataFrame:
        renamed = scores.toDF("node_id", "own_rate", "propagated_risk")
        return renamed.select(F.lit(node_type).alias("node_type"), "*")

    return format_nodes(final_users, "user").unionByName(
        format_nodes(merchants.rows, "merchant")
    )
