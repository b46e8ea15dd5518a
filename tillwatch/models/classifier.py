"""Fraud probability model trained on historical transactions, for scoring unlabeled ones."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.functions.amounts import is_finite, log_magnitude
from tillwatch.operators import bloom
from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.parallel import run_concurrently
from tillwatch.sources.scratch import materialize

# Prior weight, in rows, for smoothing merchant and user fraud rates toward the global rate.
PRIOR_ROWS = 50
# Linear spline knots for the log amount and for its difference from the merchant's mean.
SIZE_KNOTS = (1.0, 1.5, 2.0, 4.0, 5.0, 6.0, 7.0, 8.0)
EXCESS_KNOTS = (-1.5, 0.0, 1.0, 2.0, 3.0)
# Log amounts are capped at this value so that outliers can't dominate the fit.
MAX_SIZE = 10.0
MIN_PROBABILITY = 1e-6
# Bin width per feature. Training aggregates rows that fall into the same bins.
GRID_STEPS = {
    "size": 0.1,
    "excess": 0.25,
    "refund": 1.0,
    "night": 1.0,
    "merchant_lift": 0.25,
    "user_lift": 0.25,
}


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression on amount, night time, and merchant and user fraud history.

    Fraud history is held in lookup tables with one row per merchant or user, joined at scoring
    time. Merchants and users not seen in training are treated as average.
    """

    merchants: Lookup
    users: Lookup
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def train(cls, transactions: DataFrame) -> FraudModel:
        """Fit the model on transactions with a finite amount, labeled by `is_fraud_candidate`."""
        spark = transactions.sparkSession
        label = F.col("is_fraud_candidate").cast("double")
        labeled_df = transactions.filter(is_finite("amount")).withColumn("label", label)
        row_count, fraud_count = labeled_df.agg(
            F.count("*"), F.count_if("is_fraud_candidate")
        ).first()
        base_rate = (fraud_count + 1) / (row_count + 2)

        def build_fraud_history(key: str, prefix: str, *extra_aggs: Column) -> Lookup:
            expected = F.count("*") * base_rate + PRIOR_ROWS * base_rate
            return Lookup.store(
                labeled_df.groupBy(key).agg(
                    (F.sum("label") + PRIOR_ROWS * base_rate).alias(
                        f"{prefix}_flagged"
                    ),
                    expected.alias(f"{prefix}_expected"),
                    *extra_aggs,
                )
            )

        mean_log_amount = F.avg(_size()).alias("usual_size")
        merchants, users = run_concurrently(
            spark,
            lambda: build_fraud_history("merchant", "merchant", mean_log_amount),
            lambda: build_fraud_history("user_id", "user"),
        )
        # Leave-one-out encoding: exclude each training row from its own history, as in scoring.
        features = _feature_columns(F.col("label"), F.lit(base_rate))
        training_df = _with_fraud_history(labeled_df, merchants, users).withColumns(
            features
        )
        return cls(merchants, users, *_fit(training_df))

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add `fraud_probability`, strictly between 0 and 1, without reading the fraud label."""
        enriched_df = _with_fraud_history(transactions, self.merchants, self.users)
        weighted_terms = (
            f"{weight!r}D * {term}"
            for weight, term in zip(self.weights, _regression_terms())
        )
        log_odds = F.expr(" + ".join(weighted_terms)) + self.intercept
        floored = F.greatest(1 / (1 + F.exp(-log_odds)), F.lit(MIN_PROBABILITY))
        probability = F.least(floored, F.lit(1 - MIN_PROBABILITY))
        return enriched_df.withColumns(_feature_columns(F.lit(0), F.lit(0))).select(
            *transactions.columns, probability.alias("fraud_probability")
        )

    def narrowed_to(self, batch_df: DataFrame) -> FraudModel:
        """Return an equivalent model for this batch, with lookups pruned to avoid a full shuffle."""

        def prune_lookup(lookup: Lookup, key: str) -> Lookup:
            if lookup.fits_broadcast:
                return lookup
            return Lookup.store(bloom.prefilter(lookup.rows, batch_df, [key]))

        merchants = prune_lookup(self.merchants, "merchant")
        users = prune_lookup(self.users, "user_id")
        return FraudModel(merchants, users, self.intercept, self.weights)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.users.rows.sparkSession
        regression = {"intercept": self.intercept, "weights": self.weights}
        run_concurrently(
            spark,
            lambda: self.merchants.rows.write.parquet(f"{path}/merchants"),
            lambda: self.users.rows.write.parquet(f"{path}/users"),
            lambda: _write_json(spark, regression, f"{path}/regression"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Load a model written by `save`."""
        merchants, users, regression = run_concurrently(
            spark,
            lambda: Lookup.measure(spark.read.parquet(f"{path}/merchants")),
            lambda: Lookup.measure(spark.read.parquet(f"{path}/users")),
            lambda: json.loads(spark.read.text(f"{path}/regression").first().value),
        )
        return cls(
            merchants, users, regression["intercept"], tuple(regression["weights"])
        )


@dataclass(frozen=True)
class EvaluationMetrics:
    """Classification metrics for scored rows. Metrics that are undefined for the data are None."""

    rows: int
    area_under_roc: float | None
    log_loss: float | None
    constant_log_loss: float | None

    def save(self, spark: SparkSession, model_path: str) -> None:
        """Write the metrics as a single JSON line under the model directory."""
        _write_json(spark, asdict(self), f"{model_path}/quality")


def evaluate_predictions(scored_df: DataFrame) -> EvaluationMetrics:
    """Compute ROC AUC and log loss, with the best constant predictor's log loss as a baseline."""
    label = F.col("is_fraud_candidate")
    probability = F.col("fraud_probability")
    loss = -F.log(F.when(label, probability).otherwise(1 - probability))
    row_count, fraud_rate, log_loss = scored_df.agg(
        F.count("*"), F.avg(label.cast("int")), F.avg(loss)
    ).first()
    if not row_count or fraud_rate in (0, 1):
        return EvaluationMetrics(row_count, None, log_loss, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability")
    # Round the scores to reduce their cardinality and keep the evaluator's sort small.
    labeled_df = scored_df.select(
        label.cast("double").alias("label"),
        F.round(probability, 5).alias("fraud_probability"),
    )
    baseline_loss = -fraud_rate * math.log(fraud_rate) - (1 - fraud_rate) * math.log(
        1 - fraud_rate
    )
    return EvaluationMetrics(
        row_count, evaluator.evaluate(labeled_df), log_loss, baseline_loss
    )


def _write_json(spark: SparkSession, values: dict, path: str) -> None:
    spark.range(0, 1, numPartitions=1).select(F.lit(json.dumps(values))).write.text(
        path
    )


def _size() -> Column:
    return F.least(log_magnitude("amount"), F.lit(MAX_SIZE))


def _with_fraud_history(df: DataFrame, merchants: Lookup, users: Lookup) -> DataFrame:
    with_merchants_df = join_lookup(df, merchants, ["merchant"], "left")
    return join_lookup(with_merchants_df, users, ["user_id"], "left", sized_by=df)


def _feature_columns(row_flagged: Column, row_expected: Column) -> dict[str, Column]:
    """Return the feature expressions, excluding the row's own contribution to the fraud history."""

    def log_lift(prefix: str) -> Column:
        flagged = F.col(f"{prefix}_flagged")
        expected = F.col(f"{prefix}_expected")
        return F.coalesce(
            F.log((flagged - row_flagged) / (expected - row_expected)), F.lit(0.0)
        )

    return {
        "size": _size(),
        "excess": F.coalesce(_size() - F.col("usual_size"), F.lit(0.0)),
        "refund": (F.col("amount") <= 0).cast("double"),
        "night": utc.is_night("transaction_timestamp").cast("double"),
        "merchant_lift": log_lift("merchant"),
        "user_lift": log_lift("user"),
    }


def _regression_terms() -> list[str]:
    """Return the regression terms as SQL: each feature, plus one hinge term per spline knot."""
    knots = {"size": SIZE_KNOTS, "excess": EXCESS_KNOTS}
    return [
        *GRID_STEPS,
        *(f"greatest({name} - {knot}D, 0D)" for name in knots for knot in knots[name]),
    ]


def _fit(training_df: DataFrame) -> tuple[float, tuple[float, ...]]:
    """Fit the regression and return the intercept and a weight for each of `_regression_terms`.

    The training data is scanned once and aggregated into counts per feature bin. The solver then
    iterates over this grid, whose size is bounded regardless of the number of training rows.
    """
    binned_cols = (
        (F.rint(F.col(name) / step) * step).alias(name)
        for name, step in GRID_STEPS.items()
    )
    # One all-zero row per label lets the fit succeed on any input, even an empty one.
    dummy_df = training_df.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        *(F.lit(0.0).alias(name) for name in GRID_STEPS),
    )
    grid_df = (
        training_df.select("label", *binned_cols)
        .unionByName(dummy_df)
        .groupBy("label", *GRID_STEPS)
        .count()
    )
    features = array_to_vector(F.expr(f"array({', '.join(_regression_terms())})"))
    # IRLS converges in a few passes, whereas gradient methods need dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-4, tol=1e-3, weightCol="count"
    )
    model = estimator.fit(materialize(grid_df).withColumn("features", features))
    return model.intercept, tuple(model.coefficients.tolist())
