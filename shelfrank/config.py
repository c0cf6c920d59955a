"""Configuration for a recommendation run."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

VIEW = "view"
CART = "addtocart"
PURCHASE = "transaction"

# Implicit feedback weight per event type. Unlisted event types carry no weight.
EVENT_WEIGHTS = {VIEW: 1.0, CART: 3.0, PURCHASE: 5.0}


@dataclass(frozen=True)
class Weights:
    """Weights of the scaled features in the behavioral score. Omitted weights default to 0."""

    preference: float = 0.0
    popularity: float = 0.0
    recency: float = 0.0
    candidate: float = 0.0


def check_test_ratio(test_ratio: float) -> None:
    """Raise ``ValueError`` unless the fraction of held-out purchases is in (0, 1]."""
    if not 0 < test_ratio <= 1:
        raise ValueError(f"test_ratio must lie in (0, 1], got {test_ratio}")


@dataclass(frozen=True)
class Settings:
    """Parameters for generating and evaluating recommendations.

    Attributes:
        top_k: Length of each recommendation list, and the cutoff for metrics.
        n_per_source: Number of candidates retrieved from each source per visitor.
        category_limit: Maximum candidates per category in a visitor's pool.
        seed_count: Number of a visitor's top items used to seed co-occurrence retrieval.
        robot_guard: Bot threshold. The item graph excludes visitors with more distinct items.
        half_life_days: Age at which an interaction's recency decays to one half.
        weights: Feature weights of the behavioral score.
        alpha: Score boost for a list's highest margin relative to its lowest.
        high_margin_quantile: Margins at or above this quantile of a list count as high.
        high_margin_bonus: Additional score multiplier for high-margin rows.
        test_ratio: Fraction of purchases held out for evaluation, taken from the most recent.
        event_weights: Weight of each event type.
    """

    top_k: int = 20
    n_per_source: int = 50
    category_limit: int = 25
    seed_count: int = 30
    robot_guard: int = 50
    half_life_days: float = 7.0
    weights: Weights = Weights(
        preference=0.4, popularity=0.2, recency=0.3, candidate=0.1
    )
    alpha: float = 0.15
    high_margin_quantile: float = 0.9
    high_margin_bonus: float = 1.05
    test_ratio: float = 0.2
    event_weights: Mapping[str, float] = field(
        default_factory=EVENT_WEIGHTS.copy, hash=False
    )

    def __post_init__(self) -> None:
        positive_fields = (
            "top_k",
            "n_per_source",
            "category_limit",
            "seed_count",
            "robot_guard",
            "half_life_days",
        )
        for name in positive_fields:
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")
        if not 0 <= self.high_margin_quantile <= 1:
            raise ValueError(
                f"high_margin_quantile must lie in [0, 1], got {self.high_margin_quantile}"
            )
        if not self.event_weights:
            raise ValueError("event_weights must name at least one kind of event")
        check_test_ratio(self.test_ratio)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Settings:
        values = json.loads(text)
        return cls(**{**values, "weights": Weights(**values["weights"])})


DEFAULTS = Settings()
