"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, "Fast effective rule
induction", 1995) and compiled to Spark expressions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Measures = Mapping[str, np.ndarray]

# One in every N examples is held out of the growing set and used for pruning.
_PRUNE_ONE_IN = 3


@dataclass(frozen=True)
class Condition:
    """A threshold comparison on a single feature."""

    measure: str
    above: bool
    threshold: float

    def holds(self, features: Measures | Mapping[str, Column]):
        value = features[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the label predicted for rows that satisfy it."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(self, features: Measures | Mapping[str, Column]):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first matching rule labels a row; unmatched rows get ``default``."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    @classmethod
    def learn(
        cls,
        features: Measures,
        labels: np.ndarray,
        max_rules: int = 16,
        min_cover: int = 2,
    ) -> "DecisionList":
        """Fit rules one at a time to the minority class of the uncovered examples, until no rule qualifies.

        A rule must make at least ``min_cover`` more correct than incorrect predictions. The default label is true
        on a tie or when there are no examples.
        """
        uncovered = np.ones(len(labels), bool)
        rules = []
        while len(rules) < max_rules:
            target_label = not _majority_label(labels[uncovered])
            is_target = labels == target_label
            prune_mask = _pruning_mask(uncovered & is_target) | _pruning_mask(
                uncovered & ~is_target
            )
            conditions = _grow_rule(features, is_target, uncovered & ~prune_mask)
            if not conditions:
                break
            # Longest first, so a condition is dropped only if that strictly improves the pruning-set score.
            candidates = [
                Rule(conditions[:length], target_label)
                for length in range(len(conditions), 0, -1)
            ]
            rule = max(
                candidates,
                key=lambda r: _net_correct_count(
                    r.covers(features) & prune_mask, is_target
                ),
            )
            covered = rule.covers(features) & uncovered
            if (
                _net_correct_count(covered & prune_mask, is_target) < 0
                or _net_correct_count(covered, is_target) < min_cover
            ):
                break
            rules.append(rule)
            uncovered &= ~covered
        return cls(tuple(rules), _majority_label(labels[uncovered]))

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted label as a single ``CASE WHEN`` expression."""
        return self._first_match(
            features, [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if the default applies."""
        return self._first_match(
            features, list(map(str, self.rules)), F.lit(None).cast("string")
        )

    def _first_match(
        self, features: Mapping[str, Column], outcomes: list, otherwise: Column
    ) -> Column:
        case_expr = F.when(F.lit(False), otherwise)
        for rule, outcome in zip(self.rules, outcomes, strict=True):
            case_expr = case_expr.when(rule.covers(features), outcome)
        return case_expr.otherwise(otherwise)

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"if {rule}: {rule.verdict}" for rule in self.rules),
                f"else: {self.default}",
            ]
        )


def _majority_label(labels: np.ndarray) -> bool:
    return bool(2 * labels.sum() >= len(labels))


def _pruning_mask(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % _PRUNE_ONE_IN == 0)


def _net_correct_count(covered: np.ndarray, is_target: np.ndarray) -> int:
    """Return the number of correct minus incorrect predictions over the covered examples."""
    return int((covered & is_target).sum() - (covered & ~is_target).sum())


def _grow_rule(
    features: Measures, is_target: np.ndarray, mask: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until only the target class is covered."""
    conditions = []
    while is_target[mask].any() and not is_target[mask].all():
        splits = [
            _find_best_split(name, above, values[mask], is_target[mask])
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return tuple(conditions)


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the best ``(gain, condition)``. Wide margins tend to generalize better, so they boost gain up to 2x."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    split_indices = np.flatnonzero(values[:-1] != values[1:])
    if not len(split_indices):
        return 0.0, None
    true_positives = np.cumsum(is_target[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / is_target.mean()
    )
    gains *= 1 + np.diff(values)[split_indices] / (values[-1] - values[0])
    best_idx = split_indices[gains.argmax()]
    midpoint = (values[best_idx] + values[best_idx + 1]) / 2
    lower, upper = sorted(values[best_idx : best_idx + 2])
    return float(gains.max()), Condition(
        name, above, float(midpoint if midpoint < upper else lower)
    )
