"""Decision lists: ordered rules, each a conjunction of thresholds, learned by sequential covering.

Based on incremental reduced-error pruning (IREP) by Fuernkranz and Widmer. Each rule is grown on two
thirds of the examples using FOIL information gain, then pruned to the prefix that scores best on the
held-out third. The examples it covers are removed, and the next rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def covers(self, features: Features) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    min_precision: float = 0.75,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules covering the target examples, stopping when the next is not precise enough.

    Examples should be shuffled, because every third one is held out for pruning. Precision is
    Laplace-smoothed, so a rule that covers a single example never meets the default minimum.
    """
    holdout_mask = np.arange(len(is_target)) % 3 == 2
    remaining = np.ones(len(is_target), bool)
    rules = []
    while conditions := _grow_rule(
        features, is_target, remaining & ~holdout_mask, max_conditions
    ):
        rule = _prune_rule(conditions, features, is_target, remaining & holdout_mask)
        covered = remaining & rule.covers(features)
        meets_min_precision = _smoothed_precision(is_target[covered]) >= min_precision
        if (
            not meets_min_precision
            or _smoothed_precision(is_target[covered & holdout_mask]) < 0.5
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions:
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[covered], is_target[covered])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_splits(
    feature_name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the best upper and lower bounds on one feature as (gain, condition) pairs."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2 or not is_target.any():
        return []
    n_below = np.bincount(value_indices).cumsum()[:-1]
    n_positives_below = np.bincount(value_indices, is_target).cumsum()[:-1]
    splits = []
    for above in (False, True):
        n_covered = len(values) - n_below if above else n_below
        n_positives = (
            is_target.sum() - n_positives_below if above else n_positives_below
        )
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_covered / is_target.mean()
        )
        best_idx = gains.argmax()
        threshold = _pick_round_threshold(
            float(unique_values[best_idx]), float(unique_values[best_idx + 1])
        )
        splits.append((gains[best_idx], Condition(feature_name, above, threshold)))
    return splits


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of [low, high]."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix of `conditions` with the highest precision on the holdout set."""
    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    return max(
        prefixes,
        key=lambda rule: _smoothed_precision(
            is_target[holdout_mask & rule.covers(features)]
        ),
    )


def _smoothed_precision(is_target: np.ndarray) -> float:
    return (is_target.sum() + 1) / (len(is_target) + 2)
