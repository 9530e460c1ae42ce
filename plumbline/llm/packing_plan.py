"""Plan a bin packing from a length histogram using the configuration linear program (LP).

A *configuration* is a multiset of items that fits in one bin. The LP minimises the fractional
number of bins whose configurations cover the demand for every item (Gilmore and Gomory, 1961).
It is solved with multiplicative weights (Plotkin, Shmoys and Tardos, 1995) over size classes of
similar lengths, then rounded to an integer solution over the actual lengths.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np

Plan = Counter[tuple[int, ...]]

_MAX_CLASSES = 128
# Max fraction of an item's demand covered per step, and the price multiplier at full coverage.
_STEP = 0.1
_PRICE_DECAY = 0.3


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Return the bin count for each layout of lengths, giving every piece exactly one slot.

    `histogram` holds the number of pieces of each length. Its last index is the bin capacity.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return Plan()
    class_ids = (
        lengths
        if len(lengths) <= _MAX_CLASSES
        else (lengths - 1) * _MAX_CLASSES // capacity
    )
    size_classes = np.split(lengths, np.flatnonzero(np.diff(class_ids)) + 1)
    sizes = np.array(
        [round(np.average(group, weights=histogram[group])) for group in size_classes]
    )
    demand = np.array([histogram[group].sum() for group in size_classes])
    return round_solution(
        solve_configurations(sizes, demand, capacity), size_classes, histogram
    )


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> dict[tuple[int, ...], float]:
    """Return fractional bin counts per configuration that cover the `demand` for each item size.

    Each item's price is initialised to its size. Each step adds a small amount of the highest-value
    configuration and decays its items' prices, which prioritises under-covered items in later steps.
    """
    unmet_demand = demand.astype(float)
    prices = sizes.astype(float)
    solution = Counter()
    while prices.any():
        configuration = best_configuration(sizes, prices, capacity)
        items, counts = np.unique(configuration, return_counts=True)
        n_bins = (np.minimum(_STEP * demand[items], unmet_demand[items]) / counts).min()
        solution[configuration] += n_bins
        unmet_demand[items] -= n_bins * counts
        prices[items] *= _PRICE_DECAY ** (n_bins * counts / demand[items])
        prices[unmet_demand <= 1e-9 * demand] = 0
    return solution


def best_configuration(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[int, ...]:
    """Solve the unbounded knapsack by dynamic programming. Return item indices, highest first."""
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        # Binary splitting: considering 1, 2, 4... copies of an item once each covers any count.
        while size <= capacity and price > best_value[size]:
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price
    free_space, items = capacity, []
    while best_value[free_space]:
        feasible = np.flatnonzero((sizes <= free_space) & (prices > 0))[::-1]
        items.append(
            int(
                feasible[
                    (
                        best_value[free_space - sizes[feasible]] + prices[feasible]
                    ).argmax()
                ]
            )
        )
        free_space -= sizes[items[-1]]
    return tuple(sorted(items, reverse=True))


def round_solution(
    solution: dict[tuple[int, ...], float],
    size_classes: Sequence[np.ndarray],
    histogram: np.ndarray,
) -> Plan:
    """Round a fractional solution over size classes to whole bins of actual lengths.

    Configurations are processed longest items first, carrying each rounding error over to the next,
    similar configuration. A bin's last slot is filled by best fit to compensate for length
    differences within a class. The few pieces left after rounding are packed into additional bins.
    """
    remaining = histogram.copy()
    plan = Plan()
    carry = 0.0
    for configuration, n_bins in sorted(solution.items(), reverse=True):
        slots = [size_classes[item] for item in configuration[:-1] or configuration]
        carry += n_bins
        while (whole_bins := round(carry)) > 0:
            carry -= (
                _add_bins(plan, remaining, slots, whole_bins)
                if remaining[slots[0]].any()
                else whole_bins
            )
    while remaining.any():
        _add_bins(plan, remaining, [], remaining.sum())
    return plan


def _add_bins(
    plan: Plan, remaining: np.ndarray, slots: Sequence[np.ndarray], max_bins: int
) -> int:
    """Add up to `max_bins` identical bins from the `remaining` pieces. Return the number added."""
    free_space, layout = len(remaining) - 1, []

    def add_piece(length: int) -> None:
        nonlocal free_space
        layout.append(int(length))
        remaining[length] -= 1
        free_space -= length

    for lengths in slots:
        if (available := remaining[lengths] * (lengths <= free_space)).any():
            add_piece(lengths[available.argmax()])
    while len(feasible := np.flatnonzero(remaining[: free_space + 1])):
        add_piece(feasible[-1])
    lengths, counts = np.unique(layout, return_counts=True)
    n_bins = int(min(max_bins, 1 + (remaining[lengths] // counts).min()))
    remaining[lengths] -= (n_bins - 1) * counts
    plan[tuple(sorted(layout, reverse=True))] += n_bins
    return n_bins
