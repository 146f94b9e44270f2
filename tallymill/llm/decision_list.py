"""Ordered threshold rules, learned by sequential covering (based on Cohen's IREP* and RIPPER)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray]

_MAX_CONDITIONS = 4
# Every third example of each class is held out from rule growing as the pruning set.
_PRUNE_EVERY = 3


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics | Column):
        """Evaluate the condition on a mapping of NumPy arrays or a Spark struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def tightens(self, other: "Condition") -> bool:
        """Return whether both conditions bound the same statistic in the same direction."""
        return (self.statistic, self.above) == (other.statistic, other.above)

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, each a conjunction of conditions. The first match applies."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Column) -> Column:
        """Build a ``CASE WHEN`` expression that returns the first matching rule's text, or null."""
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            cases = cases.when(_covers(rule, statistics), " AND ".join(map(str, rule)))
        return cases


def learn_decision_list(
    statistics: Statistics,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that match the bad examples, removing the covered examples after each rule.

    Each iteration grows and prunes one candidate per statistic. A candidate must cover at least
    ``min_support`` bad examples, reach ``min_precision`` and reduce the description length, net of
    its own encoding cost. The one with the highest gain is added, until no candidate qualifies.
    """

    def mdl_gain(rule: Rule) -> float:
        covered = _covers(rule, statistics)
        matched = is_bad[covered]
        unmatched = is_bad[~covered]
        if matched.sum() < min_support or matched.mean() < min_precision:
            return 0
        bits_saved = (
            _label_description_length(is_bad)
            - _label_description_length(matched)
            - _label_description_length(unmatched)
        )
        return bits_saved - len(rule) * np.log2(2 * len(statistics) * len(is_bad))

    rules = []
    while is_bad.sum() >= min_support:
        candidates = (
            _build_candidate_rule(name, statistics, is_bad) for name in statistics
        )
        rule = max(filter(None, candidates), key=mdl_gain, default=None)
        if not rule or mdl_gain(rule) <= 0:
            break
        rules.append(rule)
        uncovered = ~_covers(rule, statistics)
        statistics, is_bad = _subset(statistics, uncovered), is_bad[uncovered]
    return DecisionList(tuple(rules))


def _build_candidate_rule(
    first_stat: str, statistics: Statistics, is_bad: np.ndarray
) -> Rule:
    """Grow, prune and tune a rule starting from ``first_stat``. The result may be empty."""
    rank_in_class = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad))
    prune_mask = rank_in_class % _PRUNE_EVERY == 0
    rule = _grow_rule(first_stat, _subset(statistics, ~prune_mask), is_bad[~prune_mask])
    return rule and _tune_thresholds(
        _prune_rule(rule, _subset(statistics, prune_mask), is_bad[prune_mask]),
        statistics,
        is_bad,
    )


def _grow_rule(first_stat: str, statistics: Statistics, is_bad: np.ndarray) -> Rule:
    """Greedily add conditions, up to ``_MAX_CONDITIONS``, until no good example is covered."""
    rule = ()
    while len(rule) < _MAX_CONDITIONS and not is_bad.all():
        condition = _find_best_condition(
            statistics, is_bad, list(statistics) if rule else [first_stat]
        )
        if condition is None:
            break
        covered = condition.holds(statistics)
        rule = tuple(existing for existing in rule if not condition.tightens(existing))
        rule, statistics, is_bad = (
            (*rule, condition),
            _subset(statistics, covered),
            is_bad[covered],
        )
    return rule


def _prune_rule(rule: Rule, statistics: Statistics, is_bad: np.ndarray) -> Rule:
    """Return the shortest prefix of the rule that scores best on the pruning set."""

    def score_prefix(length: int) -> int:
        covered_labels = is_bad[_covers(rule[:length], statistics)]
        return covered_labels.sum() - (~covered_labels).sum()

    return rule[: max(range(1, len(rule) + 1), key=score_prefix)]


def _tune_thresholds(rule: Rule, statistics: Statistics, is_bad: np.ndarray) -> Rule:
    """Refit each threshold on all examples covered by the rule's other conditions."""
    for i, condition in enumerate(rule):
        before, after = rule[:i], rule[i + 1 :]
        mask = np.ones(len(is_bad), bool) & _covers(before + after, statistics)
        tuned = _find_best_condition(
            _subset(statistics, mask), is_bad[mask], [condition.statistic]
        )
        rule = (*before, tuned or condition, *after)
    return rule


def _find_best_condition(
    statistics: Statistics, is_bad: np.ndarray, names: Sequence[str]
) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by widest relative margin."""
    best, best_score = None, (0.0, np.inf)
    for name in names:
        values, inverse, counts = np.unique(
            statistics[name], return_inverse=True, return_counts=True
        )
        if len(values) < 2 or not is_bad.any():
            continue
        bad_below = np.cumsum(np.bincount(inverse, is_bad))[:-1]
        total_below = np.cumsum(counts)[:-1]
        margins = np.diff(values) / (values[-1] - values[0])
        counts_by_side = {
            False: (bad_below, total_below),
            True: (is_bad.sum() - bad_below, len(is_bad) - total_below),
        }
        for above, (num_bad, num_covered) in counts_by_side.items():
            gains = num_bad * np.log2(
                np.maximum(num_bad, 1) / num_covered / is_bad.mean()
            )
            split = np.lexsort((margins, gains))[-1]
            if (gains[split], margins[split]) > best_score:
                best = Condition(name, above, float(values[split : split + 2].mean()))
                best_score = gains[split], margins[split]
    return best


def _label_description_length(is_bad: np.ndarray) -> float:
    """Return the number of bits needed to encode the labels."""
    return -sum(
        n * np.log2(n / len(is_bad)) for n in (is_bad.sum(), (~is_bad).sum()) if n
    )


def _covers(rule: Rule, statistics: Statistics | Column):
    return reduce(lambda acc, condition: condition.holds(statistics) & acc, rule, True)


def _subset(statistics: Statistics, rows: np.ndarray) -> Statistics:
    return {name: values[rows] for name, values in statistics.items()}
