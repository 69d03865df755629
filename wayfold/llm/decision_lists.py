"""Decision lists, learned by sequential covering and applied as a single Spark CASE expression.

A rule is a conjunction of threshold conditions. It is grown on two thirds of the examples not covered by
earlier rules and pruned on the held-out third. Learning stops when the next rule fails validation.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CONDITIONS = 4
# Minimum number of true positives and minimum precision required to accept a rule.
MIN_SUPPORT = 3
MIN_PRECISION = 0.8

_COMPARISONS = {">": operator.gt, "<=": operator.le}


@dataclass(frozen=True)
class Condition:
    """A comparison between a feature and a threshold."""

    feature: str
    comparison: str
    threshold: float

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        """Evaluate the condition on a pandas DataFrame or a mapping of Spark columns."""
        return _COMPARISONS[self.comparison](features[self.feature], self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.4g}"


Rule = Sequence[Condition]


def evaluate_rule(
    rule: Rule, features: pd.DataFrame | Mapping[str, Column]
) -> pd.Series | Column:
    """Return whether each row satisfies all conditions of a rule."""
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Return the description of the first rule that matches each row, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            evaluate_rule(rule, features), " AND ".join(map(str, rule))
        )
    return case_expr


def learn_rules(features: pd.DataFrame, target: np.ndarray) -> list[Rule]:
    """Learn an ordered list of rules that predict a true ``target``. Examples must be in random order."""
    rules: list[Rule] = []
    while rule := _learn_next_rule(features, target):
        rules.append(rule)
        uncovered = ~evaluate_rule(rule, features).to_numpy()
        features = features[uncovered]
        target = target[uncovered]
    return rules


def _learn_next_rule(features: pd.DataFrame, target: np.ndarray) -> Rule:
    """Return a rule that passes validation, or an empty rule if none is found.

    Each of three stratified folds is tried as the holdout set, so one bad split doesn't stop learning early.
    """
    folds = np.where(target, np.cumsum(target), np.cumsum(~target)) % 3
    for holdout in (folds == fold for fold in range(3)):
        if unpruned_rule := _grow_rule(features[~holdout], target[~holdout]):
            rule = _prune_rule(unpruned_rule, features[holdout], target[holdout])
            covered = evaluate_rule(rule, features).to_numpy()
            correct = target[covered]
            holdout_correct = target[covered & holdout]
            if (
                correct.sum() >= MIN_SUPPORT
                and correct.mean() >= MIN_PRECISION
                and 2 * holdout_correct.sum() > len(holdout_correct)
            ):
                return rule
    return []


def _grow_rule(features: pd.DataFrame, target: np.ndarray) -> Rule:
    rule = []
    while len(rule) < MAX_CONDITIONS and target.any() and not target.all():
        splits = [
            split
            for name in features
            for split in _find_best_thresholds(name, features[name].to_numpy(), target)
        ]
        score, condition = max(
            splits, key=lambda split: split[0], default=((0, 0), None)
        )
        if score[0] <= 0:
            break
        rule.append(condition)
        covered = condition.holds(features).to_numpy()
        features, target = features[covered], target[covered]
    return rule


def _find_best_thresholds(
    feature: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the condition with the highest FOIL gain for each comparison operator, with its score.

    The score is the gain followed by a tiebreaker: the relative gap between the values around the threshold.
    """
    unique_values, value_idx = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    count_below = np.cumsum(np.bincount(value_idx))[:-1]
    positives_below = np.cumsum(np.bincount(value_idx, target))[:-1]
    counts = {
        "<=": (count_below, positives_below),
        ">": (len(target) - count_below, target.sum() - positives_below),
    }
    splits = []
    for comparison, (num_covered, num_positives) in counts.items():
        gains = num_positives * np.log2(
            np.maximum(num_positives, 1) / num_covered / target.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        condition = Condition(feature, comparison, float(low + high) / 2)
        splits.append(((gains.max(), (high - low) / np.ptp(unique_values)), condition))
    return splits


def _prune_rule(rule: Rule, features: pd.DataFrame, target: np.ndarray) -> Rule:
    """Return the shortest prefix of a rule that minimizes errors on the holdout examples."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return min(
        prefixes,
        key=lambda prefix: (evaluate_rule(prefix, features).to_numpy() != target).sum(),
    )
