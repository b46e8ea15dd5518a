"""Odds ratios for the effect of amount, night time and merchant category on the fraud flag."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.functions.amounts import is_finite, log_magnitude
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.sources.scratch import materialize_with_metrics

MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the error after a step this small is negligible.
CONVERGENCE_TOLERANCE = 1e-6
ROUNDING_TOLERANCE = 1e-12


def odds_ratios(
    silver: DataFrame, rules: Rules = CURRENT_RULES, penalty: float = 0.0005
) -> DataFrame:
    """Return an `odds_ratio` per logistic regression `term`, or no rows unless both classes occur.

    The weights minimize the mean log loss plus `penalty` times their squared L2 norm, excluding
    the intercept. Identical rows are first aggregated into weighted rows, so the solver's input
    scales with the number of distinct amounts rather than the number of transactions.
    """
    terms = {
        "intercept": F.lit(1),
        "log_amount": log_magnitude("amount"),
        "night": F.col("night"),
        **{name: F.col("merchant_category") == name for name in rules.categories},
    }
    grouped = silver.filter(is_finite("amount")).groupBy(
        F.col("is_fraud_candidate").cast("double").alias("label"),
        "amount",
        utc.is_night("transaction_timestamp").alias("night"),
        "merchant_category",
    )
    feature_cols = (
        term.cast("double").alias(f"x{i}") for i, term in enumerate(terms.values())
    )
    weighted_df, metrics = materialize_with_metrics(
        grouped.count().select("label", "count", *feature_cols),
        (F.min("label") < F.max("label")).alias("both_flags"),
    )
    weights = _fit(weighted_df, len(terms), penalty) if metrics["both_flags"] else []
    weight_map = F.create_map(
        *(F.lit(value) for pair in zip(terms, weights) for value in pair)
    )
    weights_df = silver.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(weight_map.cast("map<string, double>")).alias("term", "weight")
    )
    return weights_df.select("term", F.exp("weight").alias("odds_ratio"))


def _fit(weighted_df: DataFrame, num_terms: int, penalty: float) -> list[float]:
    """Fit the weights by Newton's method with step halving, using one aggregation per iteration.

    With so few terms this takes under ten iterations. MLlib's L-BFGS takes dozens and stops
    before reaching the optimum.
    """
    ridge = np.diag([0.0] + [2 * penalty] * (num_terms - 1))
    weights = np.zeros(num_terms)
    step = np.zeros(num_terms)
    best_loss = math.inf
    for _ in range(MAX_ITERATIONS):
        candidate = weights - step
        loss, gradient, hessian = _log_loss(weighted_df, candidate)
        loss += candidate @ ridge @ candidate / 2
        if loss > best_loss + ROUNDING_TOLERANCE:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return (weights - step).tolist()
    raise ArithmeticError(f"the regression didn't converge in {MAX_ITERATIONS} passes")


def _log_loss(
    weighted_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, its gradient and its Hessian at the given weights."""
    term_indices = range(len(weights))
    log_odds = " + ".join(
        f"{weight!r}D * x{i}" for i, weight in enumerate(weights.tolist())
    )
    scored_df = weighted_df.selectExpr("*", f"{log_odds} AS z").selectExpr(
        "*", "1 / (1 + exp(-z)) AS p"
    )
    upper_indices = np.triu_indices(len(weights))
    row_exprs = [
        "greatest(z, 0) + log1p(exp(-abs(z))) - label * z",
        *(f"(p - label) * x{i}" for i in term_indices),
        *(f"p * (1 - p) * x{i} * x{j}" for i, j in zip(*upper_indices)),
    ]
    row_count, *sums = scored_df.selectExpr(
        *(f"sum(count * ({expr}))" for expr in ("1", *row_exprs))
    ).first()
    (loss,), gradient, upper_triangle = np.split(
        np.array(sums) / row_count, [1, 1 + len(weights)]
    )
    hessian = np.zeros((len(weights), len(weights)))
    hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
    return loss, gradient, hessian
