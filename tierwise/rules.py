"""Business rules: weights, rates and percentile levels, defaulting to the bank's current values."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

# Priority tiers, from highest to lowest.
TIERS = ("Alta", "Media", "Baja")

# Weight of each component in the adoption score.
SCORE_WEIGHTS = {
    "c_ingreso": 0.28,
    "c_riqueza": 0.24,
    "c_saldo": 0.18,
    "c_meses": 0.12,
    "c_estimador": 0.10,
    "c_producto": 0.08,
}

# Share of yearly disposable income, net wealth and invested balance that a customer could invest.
AMOUNT_RATES = {"ingreso": 0.15, "riqueza": 0.015, "saldo": 0.06}


class MixedRulesError(ValueError):
    """Raised when a job depends on stored results that were produced with different rules."""


def _validate_fractions(rules: object, *field_names: str) -> None:
    for name in field_names:
        if not 0 <= getattr(rules, name) <= 1:
            raise ValueError(
                f"{name} must lie between 0 and 1, not at {getattr(rules, name)}"
            )


@dataclass(frozen=True)
class ScoringRules:
    """Parameters for customer scores, tiers and potential amounts.

    Attributes:
        weights: weight of each score component.
        scale_level: percentile at which a log-scaled component reaches 1.
        full_months: months of investment activity at which the activity component reaches 1.
        alta_level, media_level: percentiles at which the two upper tiers start.
        rates: investable share of each capacity term.
        score_floor: share of the capacity retained at a score of 0.
        cap_level: percentile at which the 12-month amount is capped.
        conservative_share: share of the amount used as the conservative planning estimate.
        probability_floor: share of the amount retained at a model probability of 0.
    """

    weights: Mapping[str, float] = field(default_factory=SCORE_WEIGHTS.copy)
    scale_level: float = 0.95
    full_months: int = 13
    alta_level: float = 0.95
    media_level: float = 0.80
    rates: Mapping[str, float] = field(default_factory=AMOUNT_RATES.copy)
    score_floor: float = 0.40
    cap_level: float = 0.99
    conservative_share: float = 0.30
    probability_floor: float = 0.35

    def __post_init__(self) -> None:
        if self.weights.keys() != SCORE_WEIGHTS.keys():
            raise ValueError(f"The score needs weights for {', '.join(SCORE_WEIGHTS)}")
        if not math.isclose(sum(self.weights.values()), 1, abs_tol=1e-6):
            raise ValueError("The score weights must add up to 1")
        if self.rates.keys() != AMOUNT_RATES.keys():
            raise ValueError(f"The amount needs rates for {', '.join(AMOUNT_RATES)}")
        if self.media_level > self.alta_level:
            raise ValueError("The Media tier cannot start above the Alta tier")
        _validate_fractions(
            self, "scale_level", "alta_level", "media_level", "cap_level"
        )


@dataclass(frozen=True)
class ProxyRules:
    """Thresholds for labelling likely adopters until real adoption data is available.

    Attributes:
        min_months: months of investment activity that qualify an investor as active.
        balance_level, history_level: percentiles of current and summed historical balance, either
            of which also qualifies an investor as active.
        capacity_level: percentile of both income and wealth that qualifies a saver as a prospect.
    """

    min_months: int = 6
    balance_level: float = 0.70
    history_level: float = 0.75
    capacity_level: float = 0.80

    def __post_init__(self) -> None:
        _validate_fractions(self, "balance_level", "history_level", "capacity_level")


@dataclass(frozen=True)
class TrainingRules:
    """Training parameters for the two classifiers, and the size of the top-customer list.

    Attributes:
        partitions: number of training data partitions. The random forest samples per partition,
            so changing this changes the fitted model, much like changing the seed.
        rows_per_partition: target rows per partition when ``partitions`` is unset. The random
            forest uses about 2 KB of memory per row, so keep this below 100,000.
        partitions_per_logistic_task: partitions read by each logistic regression task, since its
            per-row cost is much lower than the random forest's.
    """

    seed: int = 42
    test_share: float = 0.25
    max_iterations: int = 1000
    trees: int = 200
    max_depth: int = 10
    min_leaf_rows: int = 80
    top_customers: int = 20_000
    partitions: int | None = None
    rows_per_partition: int = 4_000
    partitions_per_logistic_task: int = 8

    def __post_init__(self) -> None:
        _validate_fractions(self, "test_share")
        for name in (
            "partitions",
            "rows_per_partition",
            "partitions_per_logistic_task",
        ):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    def partitions_for(self, num_rows: int) -> int:
        """Return the partition (and random forest task) count for ``num_rows`` training rows."""
        return self.partitions or math.ceil(num_rows / self.rows_per_partition)

    def logistic_tasks_for(self, num_rows: int) -> int:
        """Return the logistic regression task count for ``num_rows`` training rows."""
        return math.ceil(
            self.partitions_for(num_rows) / self.partitions_per_logistic_task
        )


@dataclass(frozen=True)
class Rules:
    """The complete rule configuration, passed to every query and job that depends on any rule."""

    scoring: ScoringRules = field(default_factory=ScoringRules)
    proxy: ProxyRules = field(default_factory=ProxyRules)
    training: TrainingRules = field(default_factory=TrainingRules)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Mapping[str, Any]]) -> "Rules":
        """Build rules from the defaults plus overrides, e.g. ``{"scoring": {"cap_level": 0.9}}``."""
        sections = {
            "scoring": ScoringRules,
            "proxy": ProxyRules,
            "training": TrainingRules,
        }
        if unknown := settings.keys() - sections.keys():
            raise ValueError(f"Unknown rule sections: {', '.join(sorted(unknown))}")
        return cls(
            **{name: sections[name](**values) for name, values in settings.items()}
        )


RULES = Rules()
