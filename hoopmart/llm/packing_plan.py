"""Compute a bin-packing plan for training sequences from a histogram of chunk lengths.

A *pattern* is a multiset of lengths that fits in one sequence. The configuration linear program (LP)
minimizes total pattern usage subject to covering the histogram (Gilmore and Gomory, 1961). Its size depends
only on the capacity, not on the corpus.

The LP is solved with multiplicative weights and column generation. A length's price is its fraction of a
sequence, increased while that length is under-covered. Each pattern's usage is multiplied by a power of its
value at those prices, so patterns worth more than one sequence grow and the others decay. A knapsack
subproblem generates new patterns worth more than one sequence. At a fixed point with no such patterns, the
prices certify that the solution is optimal.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

PRICING_PASSES = 60
UPDATES_PER_PASS = 20
FINAL_UPDATES = 200
FINAL_SHARPNESS = 4.0
NEGLIGIBLE_SHARE = 1e-4
ROUNDING_STEPS = 5

# With exact prices, the highest-priced length would complete every pattern. Damped prices and a small
# per-chunk penalty produce diverse patterns with few chunks, while seeding patterns with repeated chunks
# handles frequent lengths. Passes cycle through these (exponent, penalty, use_repeats) settings.
_PRICING_CONFIGS = (
    (0.01, 1e-3, False),
    (0.01, 1e-3, True),
    (0.1, 1e-3, False),
    (1.0, 0.0, False),
)


class SequenceBatch(NamedTuple):
    """``count`` sequences with the same layout, given by ``contents`` as ordered (length, repeats) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]

    @property
    def length(self) -> int:
        return sum(length * repeats for length, repeats in self.contents)


class Patterns(NamedTuple):
    """A sparse COO matrix sorted by pattern: ``pattern[n]`` contains ``times[n]`` chunks of ``length[n]``."""

    pattern: np.ndarray
    length: np.ndarray
    times: np.ndarray

    def totals(self, values_by_length: np.ndarray) -> np.ndarray:
        return np.bincount(self.pattern, values_by_length[self.length] * self.times)

    def coverage(self, usage: np.ndarray, capacity: int) -> np.ndarray:
        return np.bincount(self.length, usage[self.pattern] * self.times, capacity + 1)

    def select(self, mask: np.ndarray) -> "Patterns":
        entry_mask = mask[self.pattern]
        return Patterns(
            (np.cumsum(mask) - 1)[self.pattern[entry_mask]],
            self.length[entry_mask],
            self.times[entry_mask],
        )

    def extended(self, other: "Patterns") -> "Patterns":
        renumbered = other._replace(pattern=other.pattern + self.pattern[-1] + 1)
        return Patterns(*map(np.concatenate, zip(self, renumbered, strict=True)))


def plan_sequences(histogram: np.ndarray) -> list[SequenceBatch]:
    """Plan sequences with exactly ``histogram[n]`` slots of length ``n``. The last index is the capacity.

    Uses iterative rounding. Each iteration solves the LP for the remaining chunks and fixes its fullest
    patterns until they cover half of the remaining tokens. Each solution is also rounded to a complete plan,
    and the plan with the fewest sequences is returned. The search stops early if a plan's total unused
    space is less than one sequence.
    """
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    lengths = np.arange(capacity + 1)
    fixed = []
    plans = []
    lower_bound = -(-int(histogram @ lengths) // capacity)
    for _ in range(ROUNDING_STEPS):
        if not remaining.any() or any(
            _count_sequences(plan) == lower_bound for plan in plans
        ):
            break
        patterns, usage = solve_relaxation(remaining)
        rounded_batches = _round_pattern_counts(patterns, usage, capacity)
        full_batches = [
            batch
            for batch in _round_pattern_counts(patterns, np.floor(usage), capacity)
            if batch.length == capacity
        ]
        for candidates in (rounded_batches, full_batches):
            residual = remaining.copy()
            plans.append(
                _pack_best_fit_decreasing(
                    fixed + _allocate_sequences(candidates, residual, lower_bound),
                    residual,
                )
            )
        fixed = fixed + _allocate_sequences(
            rounded_batches, remaining, int(remaining @ lengths) // (2 * capacity) + 1
        )
    return min(plans, key=_count_sequences, default=[])


def solve_relaxation(histogram: np.ndarray) -> tuple[Patterns, np.ndarray]:
    """Return patterns and their fractional usage. More passes approach the LP optimum; rounding fixes residual error."""
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    base_prices = np.arange(capacity + 1) / capacity
    max_repeats = np.minimum(capacity // lengths, histogram[lengths])
    patterns = Patterns(np.arange(len(lengths)), lengths, max_repeats)
    usage = histogram[lengths] / max_repeats
    multipliers = np.where(histogram > 0, 2.0, 0.0)

    for pass_idx in range(PRICING_PASSES):
        sharpness = FINAL_SHARPNESS ** (pass_idx / (PRICING_PASSES - 1))
        exponent, penalty, use_repeats = _PRICING_CONFIGS[
            pass_idx % len(_PRICING_CONFIGS)
        ]
        prices = base_prices * multipliers**exponent
        repeats = (
            max_repeats - pass_idx // len(_PRICING_CONFIGS) % max_repeats
            if use_repeats
            else np.ones_like(lengths)
        )
        candidates = find_best_patterns(lengths, repeats, prices - penalty)
        candidates = candidates.select(candidates.totals(prices) > 1 + 1e-6)
        patterns = patterns.extended(candidates)
        usage = np.concatenate(
            [usage, _compute_feasible_counts(candidates, histogram) / (2 * sharpness)]
        )

        for _ in range(
            FINAL_UPDATES if pass_idx == PRICING_PASSES - 1 else UPDATES_PER_PASS
        ):
            multipliers = (
                histogram / np.maximum(patterns.coverage(usage, capacity), 1e-9)
            ) ** sharpness
            usage = usage * patterns.totals(base_prices * multipliers) ** (
                1 / sharpness
            )
        is_significant = (
            usage * patterns.totals(1 / np.maximum(histogram, 1)) > NEGLIGIBLE_SHARE
        )
        patterns = patterns.select(is_significant)
        usage = usage[is_significant]
    return patterns, usage


def find_best_patterns(
    lengths: np.ndarray, repeats: np.ndarray, prices: np.ndarray
) -> Patterns:
    """For each length, find the highest-value pattern that contains it at least ``repeats`` times.

    All lengths share one unbounded knapsack table. A length with a non-positive price represents unused space.
    """
    capacity = len(prices) - 1
    reversed_prices = np.maximum(prices[:0:-1], 0)
    best_value = np.zeros(capacity + 1)
    last_length = np.zeros(capacity + 1, np.int64)
    for free_space in range(1, capacity + 1):
        candidate_values = best_value[:free_space] + reversed_prices[-free_space:]
        remainder = candidate_values.argmax()
        best_value[free_space], last_length[free_space] = (
            candidate_values[remainder],
            free_space - remainder,
        )

    active_patterns = np.arange(len(lengths))
    free_space = capacity - lengths * repeats
    entries = [np.repeat(active_patterns * (capacity + 1) + lengths, repeats)]
    while free_space.any():
        active_patterns = active_patterns[free_space > 0]
        free_space = free_space[free_space > 0]
        added_lengths = last_length[free_space]
        entries.append(
            (active_patterns * (capacity + 1) + added_lengths)[
                prices[added_lengths] > 0
            ]
        )
        free_space = free_space - added_lengths
    unique_entries, counts = np.unique(np.concatenate(entries), return_counts=True)
    return Patterns(*np.divmod(unique_entries, capacity + 1), counts)


def _compute_feasible_counts(patterns: Patterns, histogram: np.ndarray) -> np.ndarray:
    """Return pattern usage whose combined demand does not exceed the available chunks of any length."""
    demand = np.bincount(patterns.length, patterns.times, len(histogram))
    usage = np.full(patterns.pattern.max(initial=-1) + 1, np.inf)
    np.minimum.at(
        usage, patterns.pattern, histogram[patterns.length] / demand[patterns.length]
    )
    return usage


def _round_pattern_counts(
    patterns: Patterns, usage: np.ndarray, capacity: int
) -> list[SequenceBatch]:
    """Round usage by the largest remainder method, preserving the total. Return the fullest patterns first."""
    counts = np.floor(usage).astype(np.int64)
    counts[np.argsort(counts - usage)[: round(usage.sum() - counts.sum())]] += 1
    order = np.lexsort((-usage, -patterns.totals(np.arange(capacity + 1))))
    bounds = np.searchsorted(patterns.pattern, np.arange(len(usage) + 1))

    def get_contents(pattern_id: int) -> tuple[tuple[int, int], ...]:
        entries = slice(bounds[pattern_id], bounds[pattern_id + 1])
        return tuple(
            zip(
                patterns.length[entries].tolist(),
                patterns.times[entries].tolist(),
                strict=True,
            )
        )[::-1]

    return [
        SequenceBatch(int(counts[pattern_id]), get_contents(pattern_id))
        for pattern_id in order[counts[order] > 0]
    ]


def _allocate_sequences(
    candidates: list[SequenceBatch], remaining: np.ndarray, limit: int
) -> list[SequenceBatch]:
    """Allocate up to ``limit`` candidate sequences from the available chunks, decrementing ``remaining`` in place."""
    allocated = []
    for requested, contents in candidates:
        if count := min(
            requested,
            limit,
            *(int(remaining[length]) // repeats for length, repeats in contents),
        ):
            for length, repeats in contents:
                remaining[length] -= count * repeats
            allocated.append(SequenceBatch(count, contents))
            limit -= count
    return allocated


def _count_sequences(plan: list[SequenceBatch]) -> int:
    return sum(batch.count for batch in plan)


def _pack_best_fit_decreasing(
    batches: list[SequenceBatch], histogram: np.ndarray
) -> list[SequenceBatch]:
    """Place each chunk in the histogram, longest first, into the smallest gap that fits or into a new sequence."""
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    batches_by_gap = defaultdict(list)
    has_gap = np.zeros(capacity + 1, bool)

    def add_batch(batch: SequenceBatch, gap: int) -> None:
        if batch.count:
            batches_by_gap[gap].append(batch)
        has_gap[gap] = bool(batches_by_gap[gap])

    for batch in batches:
        add_batch(batch, capacity - batch.length)
    add_batch(SequenceBatch(sum(remaining), ()), capacity)
    for length in range(capacity, 0, -1):
        while remaining[length]:
            gap = length + int(has_gap[length:].argmax())
            best_fit = batches_by_gap[gap].pop()
            repeats = min(gap // length, remaining[length])
            count = min(best_fit.count, remaining[length] // repeats)
            add_batch(SequenceBatch(best_fit.count - count, best_fit.contents), gap)
            add_batch(
                SequenceBatch(count, (*best_fit.contents, (length, repeats))),
                gap - length * repeats,
            )
            remaining[length] -= count * repeats
    return [batch for gap in range(capacity) for batch in batches_by_gap[gap]]
