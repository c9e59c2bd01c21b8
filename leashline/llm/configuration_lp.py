"""Bin packing of a length histogram using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a multiset of item lengths that fits in one sequence. The LP chooses how many times
to use each configuration so that the demand for every length is covered with the fewest sequences.
Its size depends only on the capacity, not on the number of items.

The solver uses multiplicative weights, following Garg and Könemann (1998) and Young (2001). Each length
has a price, initially about its fraction of the capacity. Each step solves a knapsack problem for the
highest-priced configuration, increases its usage, and scales down the prices of its lengths according to
the demand covered. The prices of under-covered lengths thus come to outweigh the space wasted by packing them.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Configuration = tuple[int, ...]

# A step covers at most this fraction of a length's remaining demand, with a floor of 0.1% of its total demand.
STEP_FRACTION = 0.25
MIN_STEP_FRACTION = 0.001
PRICE_EXPONENT = 0.05

# Long items start at a slightly higher relative price, which saves short items for filling gaps.
_LONG_PIECE_BIAS = 1.15
# Rebuild the knapsack table once the backtracked value falls this fraction below the table's optimum.
_STALENESS_TOLERANCE = 0.015
_COVERAGE_TOLERANCE = 1e-6


def pack_histogram(demand: Mapping[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration, packing each length exactly `demand[length]` times.

    The LP solution is rounded twice, once with all configurations and once with only those that fill the
    capacity exactly. The plan with fewer sequences is returned.
    """
    usage = solve_lp_relaxation(demand, capacity)
    exact_fit_usage = {
        configuration: amount
        for configuration, amount in usage.items()
        if sum(configuration) == capacity
    }
    return min(
        (
            round_lp_solution(solution, demand, capacity)
            for solution in (usage, exact_fit_usage)
        ),
        key=Counter.total,
    )


def solve_lp_relaxation(
    demand: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return a near-optimal fractional solution, taking a few dozen steps per length regardless of demand."""
    remaining = {length: float(count) for length, count in demand.items() if count}
    prices = np.zeros(capacity + 1)
    usage = defaultdict(float)
    prices[list(remaining)] = [
        (length / capacity) ** _LONG_PIECE_BIAS for length in remaining
    ]

    def get_step_limit(length: int) -> float:
        return min(
            remaining[length],
            max(
                STEP_FRACTION * remaining[length], MIN_STEP_FRACTION * demand[length], 1
            ),
        )

    while remaining:
        dp_table = build_knapsack_table(prices)
        while (
            prices[
                list(configuration := backtrack_best_configuration(prices, dp_table))
            ].sum()
            >= (1 - _STALENESS_TOLERANCE) * dp_table[-1]
        ):
            counts = Counter(configuration)
            step_size = min(
                get_step_limit(length) / count for length, count in counts.items()
            )
            usage[configuration] += step_size
            for length, count in counts.items():
                before = remaining[length]
                after = remaining.pop(length) - step_size * count
                if after > _COVERAGE_TOLERANCE:
                    remaining[length] = after
                prices[length] *= (remaining.get(length, 0) / before) ** PRICE_EXPONENT
    return usage


def build_knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Build the unbounded knapsack table: for each capacity, the maximum total price of lengths that fit."""
    dp_table = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        dp_table[capacity] = _compute_candidate_values(prices, dp_table, capacity).max()
    return dp_table


def backtrack_best_configuration(
    prices: np.ndarray, dp_table: np.ndarray
) -> Configuration:
    """Backtrack through the knapsack table. Prices only decrease, so a slightly stale table is still usable."""
    selected, free_space = [], len(prices) - 1
    while (
        free_space
        and prices[
            length := int(
                (
                    _compute_candidate_values(prices, dp_table, free_space)
                    * (prices[1 : free_space + 1] > 0)
                ).argmax()
            )
            + 1
        ]
    ):
        selected.append(length)
        free_space -= length
    return tuple(sorted(selected, reverse=True))


def _compute_candidate_values(
    prices: np.ndarray, dp_table: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the best knapsack value for each choice of first item length, from 1 to `capacity`."""
    return prices[1 : capacity + 1] + dp_table[capacity - 1 :: -1]


def round_lp_solution(
    usage: Mapping[Configuration, float], demand: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Round usage down, round up where the remaining demand allows, then pack leftover items by subset sum."""
    remaining, plan = Counter(demand), Counter()

    def add_to_plan(configuration: Configuration, num_sequences: int) -> None:
        required = Counter(configuration)
        num_sequences = min(
            num_sequences,
            *(remaining[length] // count for length, count in required.items()),
        )
        plan[configuration] += num_sequences
        remaining.subtract(
            {length: count * num_sequences for length, count in required.items()}
        )

    for configuration in sorted(usage, reverse=True):
        add_to_plan(configuration, int(usage[configuration]))
    for configuration in sorted(
        usage, key=lambda configuration: -(usage[configuration] % 1)
    ):
        if usage[configuration] % 1 >= 0.5:
            add_to_plan(configuration, 1)
    while remaining := +remaining:
        add_to_plan(_fill_by_subset_sum(remaining, capacity), remaining[max(remaining)])
    return +plan


def _fill_by_subset_sum(remaining: Counter[int], capacity: int) -> Configuration:
    """Take the longest item and fill the rest of its sequence by bitset subset sum, preferring longer items."""
    longest = max(remaining)
    free_space = capacity - longest
    candidates, reachable = [], [1]
    for length in sorted(remaining, reverse=True):
        for _ in range(
            min(remaining[length] - (length == longest), free_space // length)
        ):
            candidates.append(length)
            reachable.append(
                (reachable[-1] | reachable[-1] << length) & ((2 << free_space) - 1)
            )
        if reachable[-1] >> free_space:
            break
    selected = []
    target_sum = reachable[-1].bit_length() - 1
    for length, reachable_without_item in zip(
        reversed(candidates), reversed(reachable[:-1])
    ):
        if not reachable_without_item >> target_sum & 1:
            selected.append(length)
            target_sum -= length
    return longest, *reversed(selected)
