"""Quality rules, learned as a decision list and applied as one CASE expression.

Sequential covering learns one rule at a time: it grows a conjunction of thresholds on two thirds of
the examples, prunes it on the other third, removes the covered examples and repeats (Cohen, "Fast
Effective Rule Induction", 1995). Spark computes the statistics; only a bounded sample of them, a few
numbers per example, is collected to the driver for the threshold search. No Python runs on the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when, xxhash64

from insightmill.llm.documents import sample_labelled_docs
from insightmill.llm.statistics import FEATURES, with_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_FEATURE_NAMES = list(FEATURES)
_BASE_FAILED_EXPR = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
)


@dataclass(frozen=True)
class Condition:
    """A threshold test: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, examples: np.ndarray) -> np.ndarray:
        return (
            examples[:, _FEATURE_NAMES.index(self.feature)] > self.threshold
        ) == self.above


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. The first matching rule rejects a document; if none matches, the document is kept."""

    rules: tuple[Rule, ...]

    def rejecting_rule(self) -> Column:
        """Return the SQL text of the first matching rule, or null. Requires the columns of `with_statistics`."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            sql = " AND ".join(map(str, rule))
            case_expr = case_expr.when(expr(sql), sql)
        return case_expr


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
) -> DecisionList:
    """Learn rejection rules from `labels`, where `label` is 0 for a low-quality `doc_id`.

    At most `max_examples` labelled documents are used, excluding those that fail the base rules of
    `apply_rules`. Null labels are ignored, and duplicate rows count once. Unless both classes have
    examples, the list is empty and keeps every document.
    """
    sample = with_statistics(
        sample_labelled_docs(docs, labels, label, max_examples)
    ).where(f"NOT ({_BASE_FAILED_EXPR})")
    training_df = sample.select(
        "document.doc_id", "document.label", *_FEATURE_NAMES
    ).distinct()
    rows = (
        training_df.orderBy(xxhash64("doc_id"), *training_df.columns)
        .limit(max_examples)
        .collect()
    )
    matrix = np.array([row[1:] for row in rows], dtype=float).reshape(
        -1, 1 + len(_FEATURE_NAMES)
    )
    return fit_sequential_covering(matrix[:, 1:], matrix[:, 0] == 0)


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the output of `with_statistics` plus the rule results, one row per input row regardless of its id.

    `base_failed` flags texts that are too short (including null and empty ones) or mostly repetition.
    `rule` is the learned rule that rejects the text, and `kept` is true when neither applies.
    """
    evaluated = with_statistics(docs).withColumns(
        {"base_failed": expr(_BASE_FAILED_EXPR), "rule": rules.rejecting_rule()}
    )
    return evaluated.withColumn("kept", expr("NOT base_failed AND rule IS NULL"))


def drop_rejected(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `apply_rules` keeps, with all their original columns."""
    return apply_rules(docs, rules).where("kept").select("document.*")


def fit_sequential_covering(examples: np.ndarray, is_bad: np.ndarray) -> DecisionList:
    """Add rules while each saves more bits on the labels than it costs to encode (minimum description length).

    `examples` has one row per document, in no meaningful order, and one column for each of the `FEATURES`.
    """
    rules = []
    while is_bad.any() and not is_bad.all():
        prune_mask = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        unpruned_rule = _grow_rule(examples[~prune_mask], is_bad[~prune_mask])
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, examples[prune_mask], is_bad[prune_mask])
        covered = _rule_matches(rule, examples)
        bits_saved = (
            _label_entropy_bits(is_bad)
            - _label_entropy_bits(is_bad[covered])
            - _label_entropy_bits(is_bad[~covered])
        )
        if is_bad[covered].mean() <= 0.5 or bits_saved <= len(rule) * math.log2(
            examples.size
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _rule_matches(rule: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(examples) for condition in rule])


def _label_entropy_bits(is_bad: np.ndarray) -> float:
    return -sum(
        count * math.log2(count / len(is_bad))
        for count in (is_bad.sum(), (~is_bad).sum())
        if count
    )


def _grow_rule(examples: np.ndarray, is_bad: np.ndarray) -> Rule:
    rule = []
    while not is_bad.all() and (condition := _find_best_condition(examples, is_bad)):
        rule.append(condition)
        covered = condition.holds(examples)
        examples = examples[covered]
        is_bad = is_bad[covered]
    return tuple(rule)


def _find_best_condition(examples: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest standardised gap between values."""
    best, best_score = None, (0.0, math.inf)
    for name, column in zip(_FEATURE_NAMES, examples.T, strict=True):
        values, inverse = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        gaps = np.diff(values) / column.std()
        total_below, bad_below = (
            np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, is_bad)
        )
        counts_by_side = {
            False: (bad_below, total_below),
            True: (is_bad.sum() - bad_below, len(is_bad) - total_below),
        }
        for above, (true_positives, covered) in counts_by_side.items():
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / covered / is_bad.mean()
            )
            split = np.lexsort((gaps, gains))[-1]
            if (gains[split], gaps[split]) > best_score:
                best = Condition(name, above, float(values[split : split + 2].mean()))
                best_score = (gains[split], gaps[split])
    return best


def _prune_rule(rule: Rule, examples: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest prefix of the rule with the highest accuracy on the held-out examples."""
    prefixes = (rule[:length] for length in range(1, len(rule) + 1))
    return max(
        prefixes, key=lambda prefix: (_rule_matches(prefix, examples) == is_bad).sum()
    )
