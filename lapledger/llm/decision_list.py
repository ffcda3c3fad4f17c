"""Learn a decision list of threshold rules by sequential covering (Cohen, "Fast effective rule induction", 1995).

Each rule is grown on two thirds of the examples, adding one condition at a time by information gain, and pruned on
the remaining third. The examples it covers are removed, and the next rule is learnt from the rest.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", np.ndarray, Column)

# A rule's true positives must exceed its false positives by this many standard deviations under a 50/50 null hypothesis.
_SIGNIFICANCE = 2.0


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        values = statistics[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a CASE expression, one branch per rule, that returns the text of the first matching rule or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _covers(rule, statistics), " AND ".join(map(str, rule))
        )
    return case_expr


def learn_rules(
    statistics: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that match the positive examples. The examples must be in random order."""
    rules: list[Rule] = []
    uncovered = np.ones(len(is_positive), bool)
    is_holdout = np.arange(len(is_positive)) % 3 == 2
    signed_labels = np.where(is_positive, 1, -1)
    while unpruned_rule := _grow_rule(
        statistics, is_positive, uncovered & ~is_holdout, max_conditions
    ):
        prefixes = [unpruned_rule[:end] for end in range(1, len(unpruned_rule) + 1)]
        margins = [
            signed_labels[uncovered & is_holdout & _covers(rule, statistics)].sum()
            for rule in prefixes
        ]
        rule = prefixes[np.argmax(margins)]
        covered = uncovered & _covers(rule, statistics)
        if max(margins) <= 0 or signed_labels[covered].sum() < _SIGNIFICANCE * np.sqrt(
            covered.sum()
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _covers(rule: Rule, statistics: Mapping[str, Values]) -> Values:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _grow_rule(
    statistics: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and is_positive[covered].any():
        candidates = [
            _best_condition(name, above, values[covered], is_positive[covered])
            for name, values in statistics.items()
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule, covered = (*rule, condition), covered & condition.holds(statistics)
    return rule


def _best_condition(
    name: str, above: bool, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition, over all split points between distinct values."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(is_positive[order])[:-1]
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives > 0))
    if not len(splits):
        return 0.0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / is_positive.mean()
    )
    split = splits[gains.argmax()]
    return gains.max(), Condition(
        name,
        above,
        _simplest_threshold_between(*sorted(values[split : split + 2].tolist())),
    )


def _simplest_threshold_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )
