"""Plan sequence packing using only the histogram of chunk lengths.

A pattern is a combination of up to three lengths that fills a sequence exactly. Non-negative least squares
finds the repeat count for each pattern that best matches the histogram, as in Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). The counts are rounded, and the remaining chunks are packed with
best-fit decreasing. The cost depends on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

_ROUNDS, _STEPS_PER_ROUND = 60, 120
# Stop fitting when a round reduces the squared error by less than this fraction.
_MIN_GAIN = 0.01
# Scale factors tried on the repeat counts of triples, until a plan is within this tolerance of having no padding.
_TRIPLE_SHARES = np.linspace(1, 0, 9)
_TOLERATED_EXCESS = 0.001


class PackGroup(NamedTuple):
    """A group of `repeats` sequences with the same `content`, given as `(length, chunk count)` pairs."""

    content: tuple[tuple[int, int], ...]
    repeats: int


class PackingPlan(NamedTuple):
    """The sequences filled by the fitted patterns, and those holding the residual chunks."""

    fitted: list[PackGroup]
    residual: list[PackGroup]

    @property
    def sequences(self) -> int:
        """Total number of sequences in the plan."""
        return sum(group.repeats for group in (*self.fitted, *self.residual))


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Return a plan that packs every chunk. `histogram[n]` is the number of chunks of length n, from 1 to the capacity.

    Packing two chunks that fill a sequence exactly is always optimal. Triples may not be: they can consume the only
    chunks that fit beside long ones with no pattern. Their repeat counts are scaled down when that saves sequences.
    """
    patterns = enumerate_patterns(histogram)
    capacity = len(histogram) - 1
    repeats = fit_repeats(patterns, histogram)
    is_triple = patterns[2] > 0
    lower_bound = -(
        -sum(length * count for length, count in enumerate(histogram.tolist()))
        // capacity
    )
    best_plan = None
    for scale in _TRIPLE_SHARES:
        fitted, remaining = round_repeats(
            patterns, np.where(is_triple, scale * repeats, repeats), histogram
        )
        plan = PackingPlan(fitted, best_fit_decreasing(remaining))
        if best_plan is None or plan.sequences < best_plan.sequences:
            best_plan = plan
        if best_plan.sequences <= lower_bound * (1 + _TOLERATED_EXCESS) + 1:
            break
    return best_plan


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return one column per descending triple of observed lengths that sums to the capacity. 0 marks an empty slot."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    lengths = np.flatnonzero(is_present)
    patterns = [np.empty((3, 0), np.int64)]
    for longest in lengths[3 * lengths >= capacity]:
        free_space = capacity - longest
        second = lengths[
            (lengths <= min(longest, free_space)) & (2 * lengths >= free_space)
        ]
        second = second[is_present[free_space - second]]
        patterns.append(
            np.stack([np.full_like(second, longest), second, free_space - second])
        )
    return np.concatenate(patterns, axis=1)


def error_weights(histogram: np.ndarray) -> np.ndarray:
    """Return the squared-error weight for each length. Short chunks weigh less, as they are easier to pack if left over."""
    return np.linspace(0, 1, len(histogram))


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Optimizing all patterns at once would give a dense solution in which every count rounds to zero. Instead,
    each round adds only the steepest-descent pattern for each length to the active set and solves over that set.
    """
    weights = error_weights(histogram)
    repeats = np.zeros(patterns.shape[1])
    # Break gradient ties with jitter so that different lengths do not all select the same complementary lengths.
    jitter = 1 + 1e-3 * np.random.default_rng(0).random(len(repeats))
    residual = histogram.astype(float)
    last_error = np.inf
    for _ in range(_ROUNDS):
        error = (weights * residual**2).sum()
        if error < 0.01 or error > last_error * (1 - _MIN_GAIN):
            break
        neg_gradient = (weights * residual)[patterns].sum(axis=0) * jitter
        steepest = np.zeros(len(histogram))
        for lengths in patterns:
            np.maximum.at(steepest, lengths, neg_gradient)
        active = np.flatnonzero(
            (repeats > 0)
            | ((neg_gradient > 0) & (steepest[patterns] == neg_gradient).any(axis=0))
        )
        repeats[active] = _projected_gradient_descent(
            patterns[:, active], repeats[active], histogram, weights
        )
        residual = histogram - _usage_by_length(
            patterns[:, active], repeats[active], len(histogram)
        )
        last_error = error
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackGroup], np.ndarray]:
    """Return pack groups with integer repeat counts, capped by the available chunks, and the remaining histogram.

    All counts are rounded down first. Those with a fractional part of at least 0.5 are then rounded up, largest first.
    """
    remaining, allocated = histogram.copy(), Counter()
    fractional_parts, integer_parts = np.modf(repeats)
    for priority, requested in (
        (integer_parts, integer_parts),
        (fractional_parts, fractional_parts >= 0.5),
    ):
        for index in sorted(
            np.flatnonzero(requested), key=priority.__getitem__, reverse=True
        ):
            content = tuple(Counter(filter(None, patterns[:, index].tolist())).items())
            feasible_repeats = int(
                min(
                    requested[index],
                    *(remaining[length] // count for length, count in content)
                )
            )
            allocated[content] += feasible_repeats
            for length, count in content:
                remaining[length] -= feasible_repeats * count
    return [PackGroup(*entry) for entry in (+allocated).items()], remaining


def best_fit_decreasing(histogram: np.ndarray) -> list[PackGroup]:
    """Pack chunks longest first, each into the fullest sequence it fits in. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    groups_by_free_space = defaultdict(list)
    free_spaces = []

    def add_group(free_space: int, group: PackGroup) -> None:
        if group.repeats:
            groups_by_free_space[free_space].append(group)
            insort(free_spaces, free_space)

    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(index) if index < len(free_spaces) else capacity
            )
            group = (
                groups_by_free_space[free_space].pop()
                if free_space < capacity
                else PackGroup((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(group.repeats, remaining // per_sequence)
            add_group(
                free_space - per_sequence * length,
                PackGroup((*group.content, (length, per_sequence)), num_filled),
            )
            if group.content:
                add_group(
                    free_space, group._replace(repeats=group.repeats - num_filled)
                )
            remaining -= per_sequence * num_filled
    return [
        group
        for free_space in sorted(groups_by_free_space)
        for group in groups_by_free_space[free_space]
    ]


def _usage_by_length(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, size) for lengths in patterns)


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent. A pattern's step size shrinks as more patterns share its lengths."""
    patterns = np.ascontiguousarray(patterns)
    curvature = (
        weights * _usage_by_length(patterns, np.ones(len(repeats)), len(histogram))
    )[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(_STEPS_PER_ROUND):
        neg_gradient = (
            weights
            * (histogram - _usage_by_length(patterns, lookahead, len(histogram)))
        )[patterns].sum(axis=0)
        previous = repeats
        repeats = np.maximum(lookahead + neg_gradient / curvature, 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats
