"""Configurable business rules for transaction enrichment."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Merchants in each category, matched by exact name.
CURRENT_CATEGORIES = {
    "E-commerce": ("Amazon", "Apple", "Steam"),
    "Retail": ("Walmart", "Target"),
    "Food & Beverage": ("Local_Cafe",),
    "Fuel": ("Gas_Station",),
}

# Category mapping used when bronze still had a typed schema.
LEGACY_CATEGORIES = {
    "E-commerce": ("Amazon", "Apple", "Steam"),
    "Food & Beverage": ("Local_Cafe",),
}

# (exclusive upper bound in dollars, label) for each amount bucket except the last.
AMOUNT_BUCKETS = (
    (50.0, "Small (<$50)"),
    (200.0, "Medium ($50-$200)"),
    (1000.0, "Large ($200-$1000)"),
)


@dataclass(frozen=True)
class Rules:
    """Settings for category mapping, risk scoring and amount bucketing.

    A transaction gets one of four risk scores, based on whether the producer flagged it and
    whether its amount is strictly above the corresponding flagged or unflagged threshold.
    """

    categories: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: dict(CURRENT_CATEGORIES)
    )
    other_category: str = "Other"

    large_flagged_amount: float = 1000.0
    large_unflagged_amount: float = 500.0
    large_flagged_score: float = 0.9
    flagged_score: float = 0.7
    large_unflagged_score: float = 0.3
    base_score: float = 0.1
    high_risk_score: float = 0.7

    buckets: tuple[tuple[float, str], ...] = AMOUNT_BUCKETS
    top_bucket: str = "Very Large (>$1000)"

    def __post_init__(self) -> None:
        merchants = [name for names in self.categories.values() for name in names]
        if len(merchants) != len(set(merchants)):
            raise ValueError("a merchant may belong to one category only")
        edges = [edge for edge, _ in self.buckets]
        if edges != sorted(set(edges)):
            raise ValueError("bucket edges must rise strictly")

    @property
    def category_names(self) -> list[str]:
        """All merchant categories, with the fallback category last."""
        return [*self.categories, self.other_category]

    @property
    def scores(self) -> list[float]:
        """All distinct risk scores, in ascending order."""
        flagged_scores = {self.flagged_score, self.large_flagged_score}
        return sorted(flagged_scores | {self.base_score, self.large_unflagged_score})


CURRENT_RULES = Rules()
EARLIER_RULES = Rules(categories=LEGACY_CATEGORIES)
