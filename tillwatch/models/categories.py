"""Suggest categories for merchants missing from the static category mapping."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import enrichment, utc
from tillwatch.functions.amounts import is_finite, log_magnitude
from tillwatch.operators.merchants import normalize_name
from tillwatch.rules import CURRENT_RULES, Rules
from tillwatch.sources.scratch import materialize

# Keywords that unambiguously identify a business type. Don't add words that only hint at one.
CATEGORY_KEYWORDS = {
    "E-commerce": ("ecommerce", "online", "webshop"),
    "Retail": ("retail", "supermarket"),
    "Food & Beverage": ("bakery", "cafe", "café", "coffee", "restaurant"),
    "Fuel": ("fuel", "gas", "petrol"),
}
PROFILE_FEATURES = ("size", "size_spread", "night", "morning", "evening", "weekend")
MIN_VARIANCE = 1e-4
# Thresholds for a profile-based suggestion: the merchant's row count, its root mean square
# distance from the category centroid in standard deviations, and the category's probability.
MIN_ROWS = 20
MAX_DEVIATIONS = 3.0
MIN_PROBABILITY = 0.9
# Maximum p-value for the held-out accuracy, tested against the majority-class baseline.
SIGNIFICANCE = 0.05


def suggest(
    silver: DataFrame,
    rules: Rules = CURRENT_RULES,
    trade_words: Mapping[str, tuple[str, ...]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Return one row per unmapped merchant with a `suggested_category` and its `basis`.

    In priority order, the basis is 'spelling' (the normalized name matches a mapped merchant),
    'name' (the name contains keywords of exactly one category) or 'pattern' (the transaction
    profile clearly matches one category). Profiles are used only if their leave-one-out accuracy on
    mapped merchants, reported as `held_out_accuracy`, significantly beats the majority-class
    baseline. Merchants with no match fall back to `rules.other_category` with basis 'none'.
    """
    merchant = F.col("merchant")
    mapped = F.nullif(
        enrichment.merchant_category(merchant, rules), F.lit(rules.other_category)
    )
    merchants = materialize(
        _build_merchant_profiles(silver).withColumn("mapped", mapped)
    )
    spelling_match = enrichment.first_match(
        (
            normalize_name(merchant).isin(
                *(normalize_name(F.lit(name)) for name in names)
            ),
            category,
        )
        for category, names in rules.categories.items()
    )
    keyword_exprs = (
        F.when(_contains_keyword(merchant, trade_words.get(category, ())), category)
        for category in rules.categories
    )
    keyword_matches = F.array_compact(F.array(*keyword_exprs))
    profile_match, accuracy = _predict_from_profiles(merchants)
    candidates = {
        "spelling": spelling_match,
        "name": F.when(F.size(keyword_matches) == 1, F.get(keyword_matches, 0)),
        "pattern": profile_match,
    }
    basis_cases = (
        (candidate.isNotNull(), name) for name, candidate in candidates.items()
    )
    basis = enrichment.first_match(basis_cases, "none")
    return merchants.filter(F.isnull("mapped")).select(
        "merchant",
        "transactions",
        F.coalesce(*candidates.values(), F.lit(rules.other_category)).alias(
            "suggested_category"
        ),
        basis.alias("basis"),
        F.when(basis == "pattern", accuracy).alias("held_out_accuracy"),
    )


class _Centroids(NamedTuple):
    """Nearest-centroid classifier with per-category means and pooled within-category variances."""

    means: dict[str, np.ndarray]
    variances: np.ndarray

    @classmethod
    def fit(cls, profiles: np.ndarray, labels: np.ndarray) -> _Centroids:
        means = {
            name: profiles[labels == name].mean(axis=0) for name in sorted(set(labels))
        }
        residuals = profiles - np.array([means[name] for name in labels])
        degrees_of_freedom = max(len(labels) - len(means), 1)
        return cls(
            means, (residuals**2).sum(axis=0) / degrees_of_freedom + MIN_VARIANCE
        )

    def nearest(self, profile: np.ndarray) -> str:
        return min(
            self.means,
            key=lambda n: sum((profile - self.means[n]) ** 2 / self.variances),
        )

    def distance(self, category: str) -> Column:
        """Return a merchant's squared standardized distance from the category centroid."""
        feature_stats = zip(
            PROFILE_FEATURES, self.means[category].tolist(), self.variances.tolist()
        )
        return sum(
            (F.col(name) - mean) ** 2 / variance
            for name, mean, variance in feature_stats
        )


def _predict_from_profiles(merchants: DataFrame) -> tuple[Column, float]:
    """Return the predicted category (null unless confident) and the leave-one-out accuracy."""
    has_min_rows = F.col("transactions") >= MIN_ROWS
    # Safe to collect: the row count is bounded by the number of names in the category mapping.
    examples = (
        merchants.filter(has_min_rows)
        .select("mapped", *PROFILE_FEATURES)
        .dropna()
        .collect()
    )
    count = len(examples)
    no_prediction = (F.lit(None).cast("string"), 0.0)
    if count < 2:
        return no_prediction
    labels = np.array([row.mapped for row in examples], object)
    profiles = np.array([row[1:] for row in examples])
    num_correct = sum(
        _Centroids.fit(np.delete(profiles, i, 0), np.delete(labels, i)).nearest(
            profiles[i]
        )
        == labels[i]
        for i in range(count)
    )
    if (
        _binomial_p_value(num_correct, count, max(Counter(labels).values()) / count)
        > SIGNIFICANCE
    ):
        return no_prediction

    centroids = _Centroids.fit(profiles, labels)
    distances = {category: centroids.distance(category) for category in centroids.means}
    candidates = (
        F.struct(d.alias("distance"), F.lit(n).alias("name"))
        for n, d in distances.items()
    )
    best = F.least(*candidates)
    normalizer = sum(
        F.exp((best["distance"] - distance) / 2) for distance in distances.values()
    )
    is_near = best["distance"] <= len(PROFILE_FEATURES) * MAX_DEVIATIONS**2
    return (
        F.when(
            has_min_rows & is_near & (1 / normalizer >= MIN_PROBABILITY), best["name"]
        ),
        num_correct / count,
    )


def _binomial_p_value(successes: int, trials: int, success_rate: float) -> float:
    """Return P(X >= `successes`) for X ~ Binomial(`trials`, `success_rate`)."""
    if success_rate == 1:
        return 1.0
    log_success = math.log(success_rate)
    log_failure = math.log1p(-success_rate)
    return sum(
        math.exp(
            math.log(math.comb(trials, n))
            + n * log_success
            + (trials - n) * log_failure
        )
        for n in range(successes, trials + 1)
    )


def _contains_keyword(merchant: Column, keywords: tuple[str, ...]) -> Column:
    if not keywords:
        return F.lit(False)
    alternation = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
    return merchant.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})")


def _build_merchant_profiles(silver: DataFrame) -> DataFrame:
    time_col = "transaction_timestamp"
    log_amount = F.when(is_finite("amount"), log_magnitude("amount"))
    hour = utc.hour_of_day(time_col)
    periods = {
        "night": utc.is_night(time_col),
        "morning": hour.between(6, 11),
        "evening": hour >= 18,
        "weekend": utc.weekday(time_col) >= 5,
    }
    return silver.groupBy("merchant").agg(
        F.count("*").alias("transactions"),
        F.avg(log_amount).alias("size"),
        F.stddev_pop(log_amount).alias("size_spread"),
        *(
            F.avg(in_period.cast("int")).alias(name)
            for name, in_period in periods.items()
        ),
    )
