"""Plan bin packing from a length histogram using linear grouping.

Sequences with the same piece lengths share a layout, so planning cost and plan size depend on
the sequence capacity rather than the number of documents.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in linear time"
(1981), and Gilmore and Gomory, "A linear programming approach to the cutting-stock problem".
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np

# The LP solver stops once it is provably within this relative gap of the optimum, or once the
# objective improves by less than this fraction over `_MAX_STALLED_ITERATIONS` iterations.
_OPTIMALITY_GAP = 2e-4
_MAX_STALLED_ITERATIONS = 20
_DUAL_SMOOTHING = 0.9


class Layout(NamedTuple):
    """A packing pattern: unused capacity (`room`), piece `lengths` and number of `sequences`."""

    room: int
    lengths: tuple[int, ...]
    sequences: int


def find_best_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    *,
    groups: int,
    small_shares: Sequence[float],
) -> list[Layout]:
    """Run `plan_layouts` for each of `small_shares` and return the plan with the fewest sequences.

    A high threshold reduces rounding waste and leaves more small pieces to fill gaps. A low one
    finds combinations that best fit misses. The search stops early if a plan is within
    `_OPTIMALITY_GAP` of the lower bound on the number of sequences.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    plans: dict[int, list[Layout]] = {}
    for small_share in small_shares:
        layouts = plan_layouts(
            histogram, capacity, groups=groups, small_share=small_share
        )
        plans.setdefault(sum(layout.sequences for layout in layouts), layouts)
        if min(plans) <= ceil((1 + _OPTIMALITY_GAP) * total_tokens / capacity):
            break
    return plans[min(plans)]


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, *, groups: int, small_share: float
) -> list[Layout]:
    """Plan layouts that pack exactly `histogram[length]` pieces of each length.

    1. Split pieces longer than `small_share * capacity` into at most `groups` groups of equal
       count, and round each length up to its group's maximum.
    2. Solve a linear program (LP) for how often to use each configuration of rounded sizes.
    3. Replace the rounded sizes with actual piece lengths.
    4. Pack small pieces, and any left over from rounding the LP solution down, using
       best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be 1 to {capacity}")
    layouts = (
        [Layout(0, (capacity,), histogram[capacity])] if capacity in histogram else []
    )
    unassigned = Counter(
        {length: count for length, count in histogram.items() if length < capacity}
    )
    large_counts = {
        length: count
        for length, count in unassigned.items()
        if length > small_share * capacity
    }
    if large_counts:
        size_groups = _group_by_rounded_size(large_counts, groups)
        sizes = np.array(list(size_groups))
        demand = np.array([group.total() for group in size_groups.values()])
        for num_sequences, configuration in _solve_configuration_lp(
            sizes, demand, capacity
        ):
            slot_groups = [
                size_groups[size] for size in np.repeat(sizes, configuration).tolist()
            ]
            layouts += _assign_actual_lengths(slot_groups, num_sequences, capacity)
        unassigned = sum(size_groups.values(), unassigned - Counter(large_counts))
    return _best_fit_decreasing(layouts, unassigned, capacity)


def _group_by_rounded_size(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Map each rounded size to the counts of the actual lengths in its group."""
    pieces_per_group = ceil(sum(histogram.values()) / groups)
    size_groups: dict[int, Counter] = {}
    free_slots = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not free_slots:
                group = size_groups.setdefault(length, Counter())
                free_slots = pieces_per_group
            assigned = min(remaining, free_slots)
            group[length] += assigned
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return size_groups


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Solve the configuration LP by column generation.

    Returns (sequence count, configuration) pairs, with the sequence counts rounded down.

    The simplex dual prices oscillate, so pricing smooths them towards `feasible_duals`, under
    which no configuration's total price exceeds 1. These also provide the lower bound.
    """
    # Perturb each demand differently, since equal demands would stall the simplex method.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-4, 2e-4, len(sizes))
    basis = _SimplexBasis(perturbed_demand)
    available_sizes = dict(enumerate(sizes.tolist()))
    while available_sizes:
        greedy_configuration = np.zeros(len(sizes))
        free_space = capacity
        for item, size in available_sizes.items():
            greedy_configuration[item], free_space = divmod(free_space, size)
        del available_sizes[basis.enter(greedy_configuration)]

    feasible_duals = sizes / capacity
    objective_history = [np.inf] * _MAX_STALLED_ITERATIONS
    while (objective := basis.uses.sum()) > (1 + _OPTIMALITY_GAP) * _total_price(
        perturbed_demand, feasible_duals
    ):
        if (
            objective
            > (1 - _OPTIMALITY_GAP) * objective_history[-_MAX_STALLED_ITERATIONS]
        ):
            break
        objective_history.append(objective)
        smoothed_duals = (
            _DUAL_SMOOTHING * feasible_duals + (1 - _DUAL_SMOOTHING) * basis.prices
        )
        candidates = _solve_pricing_knapsack(sizes, smoothed_duals, capacity)
        feasible_duals = max(
            feasible_duals,
            smoothed_duals / _total_price(candidates, smoothed_duals).max(),
            key=partial(_total_price, perturbed_demand),
        )
        for _ in candidates:
            if (
                total_prices := _total_price(candidates, basis.prices)
            ).max() <= 1 + _OPTIMALITY_GAP / 2:
                break
            basis.enter(candidates[total_prices.argmax()])
    sequence_counts = np.floor(basis.uses + 0.01).astype(int).tolist()
    return [
        (count, row)
        for count, row in zip(sequence_counts, basis.configurations)
        if count > 0
    ]


class _SimplexBasis:
    """A simplex basis with one configuration per size, whose weights (`uses`) meet the demand.

    Each configuration initially contains a single piece.
    """

    def __init__(self, demand: np.ndarray) -> None:
        self.configurations = np.eye(len(demand), dtype=int)
        self.uses = demand.copy()
        self.prices = np.ones(len(demand))
        self._inverse = np.eye(len(demand))

    def enter(self, configuration: np.ndarray) -> int:
        """Pivot a configuration into the basis and return the index of the leaving row."""
        items = np.flatnonzero(configuration)
        direction = _total_price(self._inverse[:, items], configuration[items])
        eligible_rows = np.flatnonzero(direction > 1e-7)
        row = eligible_rows[
            np.argmin(self.uses[eligible_rows] / direction[eligible_rows])
        ]
        pivot = self._inverse[row] / direction[row]
        step = self.uses[row] / direction[row]
        changed_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self._inverse[changed_rows] -= np.outer(direction[changed_rows], pivot)
        self.uses -= step * direction
        self.prices += (1 - direction.sum()) * pivot
        self.configurations[row], self._inverse[row], self.uses[row] = (
            configuration,
            pivot,
            step,
        )
        return row


def _total_price(counts: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Compute `counts @ prices` without BLAS, whose threads stall when Spark saturates the CPU."""
    return np.einsum("...i,i", counts, prices)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, find the highest-priced configuration containing it (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > 0):
        size = sizes[item]
        while (
            improved := (new_value := best_value[:-size] + prices[item])
            > best_value[size:] + 1e-12
        ).any():
            best_value[size:][improved], last_item[size:][improved] = (
                new_value[improved],
                item,
            )
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active_rows]]
        configurations[active_rows, items] += 1
        free_space[active_rows] -= sizes[items]
    return configurations


def _assign_actual_lengths(
    slot_groups: list[Counter], num_sequences: int, capacity: int
) -> list[Layout]:
    """Fill `num_sequences` copies of a configuration, consuming pieces from each slot's group."""
    layouts = [Layout(capacity, (), num_sequences)]
    for group in slot_groups:
        pending, layouts = layouts, []
        for free_space, lengths, remaining in pending:
            while remaining and group:
                length = next(iter(group))
                assigned = min(remaining, group[length])
                layouts.append(
                    Layout(free_space - length, (*lengths, length), assigned)
                )
                group -= Counter({length: assigned})
                remaining -= assigned
            if remaining:
                layouts.append(Layout(free_space, lengths, remaining))
    return [layout for layout in layouts if layout.lengths]


def _best_fit_decreasing(
    layouts: list[Layout], unassigned: Counter, capacity: int
) -> list[Layout]:
    """Assign each piece, longest first, to the fullest sequence that can fit it."""
    layouts = sorted(layouts)
    for length, remaining in sorted(unassigned.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, (length,))
            fits_existing = index < len(layouts)
            target = (
                layouts.pop(index) if fits_existing else Layout(capacity, (), remaining)
            )
            per_sequence = min(target.room // length, remaining)
            num_sequences = min(target.sequences, remaining // per_sequence)
            new_lengths = (*target.lengths, *[length] * per_sequence)
            insort(
                layouts,
                Layout(target.room - per_sequence * length, new_lengths, num_sequences),
            )
            if fits_existing and num_sequences < target.sequences:
                insort(
                    layouts, target._replace(sequences=target.sequences - num_sequences)
                )
            remaining -= num_sequences * per_sequence
    return layouts
