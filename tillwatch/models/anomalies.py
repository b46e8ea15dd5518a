"""Score transaction anomalies by merchant, user and time, independently of fraud flags."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.functions.amounts import is_finite, log_magnitude
from tillwatch.operators.ordered import partition_by_range, running_totals
from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.parallel import run_concurrently
from tillwatch.sources.scratch import materialize

TIME_COLUMN = "transaction_timestamp"
OUTPUT_COLUMNS = (
    "transaction_id",
    "user_id",
    "merchant",
    "amount",
    TIME_COLUMN,
    "is_fraud_candidate",
)
QUARTERS = range(4)
BURST_WINDOW = timedelta(minutes=10)
# Weight of the global prior, in rows, when smoothing per-merchant and per-user statistics.
PRIOR_ROWS = 5
MIN_VARIANCE = 0.01


def anomaly_scores(silver: DataFrame) -> DataFrame:
    """Return each finite-amount transaction with its `anomaly_score`, rank and `main_reason`.

    The score is the sum of four components, each on a negative log-likelihood scale:
    `amount_for_merchant`, `amount_for_user`, `time_of_day` for that user, and `rush` (a burst of
    transactions above the user's baseline rate). Rank 1 is the most anomalous; ties share a rank.
    """
    features = silver.filter(is_finite("amount")).select(
        *OUTPUT_COLUMNS,
        log_magnitude("amount").alias("size"),
        F.floor(utc.hour_of_day(TIME_COLUMN) / 6).cast("int").alias("quarter"),
        utc.slot(TIME_COLUMN, BURST_WINDOW).alias("slot"),
    )
    merchant_stats, user_stats, bursts = _build_baselines(features)
    joined = join_lookup(features, merchant_stats, ["merchant"])
    joined = join_lookup(joined, bursts, ["user_id", "slot"], "left", sized_by=features)
    joined = join_lookup(joined, user_stats, ["user_id"], sized_by=features)

    baseline_share = F.get("quarter_shares", F.col("quarter"))
    components = {
        "amount_for_merchant": _amount_surprisal("merchant"),
        "amount_for_user": _amount_surprisal("user"),
        "time_of_day": F.greatest(-F.log(len(QUARTERS) * baseline_share), F.lit(0.0)),
        "rush": _burst_score(),
    }
    reasons = (
        F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
        for name in components
    )
    scored = joined.withColumns(components).select(
        *OUTPUT_COLUMNS,
        *components,
        F.expr(" + ".join(components)).alias("anomaly_score"),
        F.greatest(*reasons).getField("name").alias("main_reason"),
    )
    return _with_rank(materialize(scored))


def _build_baselines(features: DataFrame) -> list[Lookup]:
    """Build lookups of merchant baselines, user baselines and user time slots with multiple rows."""
    count = F.count("*")
    in_quarter = [F.col("quarter") == quarter for quarter in QUARTERS]
    global_aggs = [
        F.avg("size"),
        F.var_pop("size"),
        *(F.avg(cond.cast("int")) for cond in in_quarter),
    ]
    mean, variance, *shares = (
        value or 0.0 for value in features.agg(*global_aggs).first()
    )

    def smooth(total: Column, prior: float) -> Column:
        return (total + PRIOR_ROWS * prior) / (count + PRIOR_ROWS)

    def build_amount_aggs(entity: str) -> list[Column]:
        smoothed_mean = smooth(F.sum("size"), mean)
        smoothed_var = smooth(F.var_pop("size") * count, variance) + MIN_VARIANCE
        return [
            smoothed_mean.alias(f"{entity}_mean"),
            smoothed_var.alias(f"{entity}_variance"),
        ]

    user_shares = F.array(
        *(smooth(F.count_if(cond), s) for cond, s in zip(in_quarter, shares))
    )
    active_slots = F.greatest(
        F.max("slot") - F.min("slot"), F.lit(utc.DAY // BURST_WINDOW)
    )
    user_aggs = [
        user_shares.alias("quarter_shares"),
        (count / active_slots).alias("pace"),
    ]
    bursts = (
        features.groupBy("user_id", "slot")
        .agg(count.alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    return run_concurrently(
        features.sparkSession,
        lambda: Lookup.store(
            features.groupBy("merchant").agg(*build_amount_aggs("merchant"))
        ),
        lambda: Lookup.store(
            features.groupBy("user_id").agg(*build_amount_aggs("user"), *user_aggs)
        ),
        lambda: Lookup.store(bursts),
    )


def _burst_score() -> Column:
    """Return the log-scaled Poisson deviance of the slot's other rows from the user's usual rate."""
    other_count = F.coalesce(F.col("crowd") - 1, F.lit(0))
    rate = F.col("pace")
    deviance = other_count * F.log(other_count / rate) - other_count + rate
    return F.when(other_count > rate, F.log1p(deviance)).otherwise(0.0)


def _amount_surprisal(entity: str) -> Column:
    """Return the surprisal of the log amount under a Student's t with 4 degrees of freedom."""
    squared_z = (F.col("size") - F.col(f"{entity}_mean")) ** 2 / F.col(
        f"{entity}_variance"
    )
    return 2.5 * F.log1p(squared_z / 4)


def _with_rank(scored: DataFrame) -> DataFrame:
    """Add `anomaly_rank`, range-partitioning the distinct scores to avoid a single-task sort."""
    partitioned = partition_by_range(
        scored.groupBy("anomaly_score").count(), "anomaly_score"
    )
    totals = running_totals(partitioned, [], "anomaly_score", after=["count"])
    ranks = totals.select(
        "anomaly_score", (F.col("count_after") + 1).alias("anomaly_rank")
    )
    return join_lookup(scored, ranks, ["anomaly_score"]).select(
        *scored.columns, "anomaly_rank"
    )
