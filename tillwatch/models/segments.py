"""User segmentation by transaction count, transaction amount and night-time activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.functions.amounts import is_finite, log_magnitude
from tillwatch.parallel import run_concurrently
from tillwatch.sources.scratch import cached, materialize_with_metrics

FEATURES = ("log_count", "mean_log_amount", "night_share")
# A standard deviation below this is floating-point noise in a constant feature.
MIN_STDDEV = 1e-12


def spending_segments(
    silver: DataFrame, segments: int = 5, starts: int = 3
) -> DataFrame:
    """Return each user's features and `segment`, assigned by k-means on standardized features.

    k-means can converge to a poor local optimum, so the lowest-cost model of `starts` runs is used.
    """
    features_df = (
        silver.filter(is_finite("amount"))
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("log_count"),
            F.avg(log_magnitude("amount")).alias("mean_log_amount"),
            F.avg(utc.is_night("transaction_timestamp").cast("int")).alias(
                "night_share"
            ),
        )
    )
    users_df, metrics = materialize_with_metrics(
        features_df,
        F.count("*").alias("users"),
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURES),
        *(F.stddev_pop(name).alias(f"spread_{name}") for name in FEATURES),
    )
    if not metrics["users"]:
        return users_df.withColumn("segment", F.lit(0))

    scaled_cols = (
        (
            (F.col(name) - metrics[f"mean_{name}"]) / metrics[f"spread_{name}"]
            if metrics[f"spread_{name}"] > MIN_STDDEV
            else F.lit(0.0)
        )
        for name in FEATURES
    )
    vectors_df = users_df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    with cached(vectors_df.select("features")) as training_df:

        def fit(seed: int):
            return KMeans(
                k=segments, seed=seed, tol=0.01, maxIter=60, predictionCol="segment"
            ).fit(training_df)

        models = run_concurrently(
            silver.sparkSession, *(lambda s=seed: fit(s) for seed in range(starts))
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors_df).drop("features")
