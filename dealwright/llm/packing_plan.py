"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP minimises the fractional number of
configurations needed to cover the demand for every length (Gilmore and Gomory, 1961). It is solved by multiplicative
weights (Plotkin, Shmoys and Tardos, 1995): each length has a price that decreases as its demand is covered, and a
knapsack solver finds the highest-value configurations. The solution is rounded, and the residual demand is packed
with best-fit decreasing. Runtime depends on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from math import exp

import numpy as np

# (length, number of copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# A configuration is used while its value is within a tolerance of the best value. The solver makes one pass over
# the demand per tolerance; the earlier passes only let the prices converge, and the last produces the solution.
_TOLERANCES = (0.05, 0.02, 0.008, 0.004)

# Each step covers at most this fraction of a length's demand and lowers its price by roughly the tolerance.
_STEP_SIZE = 1 / 12

# A length that reaches this coverage ratio is skipped for the rest of the pass, which bounds the number of steps.
_MAX_COVER = 1.5

# Residual demand after rounding is solved again, unless the plan is within this tolerance of the lower bound
# given by the total chunk length.
_MAX_ROUNDINGS = 4
_CONVERGENCE_TOLERANCE = 1e-4


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration, such that length counts match ``histogram`` exactly."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    demand = +Counter(dict(sorted(histogram.items())))
    plan = Counter()
    prices = [float(length) for length in range(capacity + 1)]
    lower_bound = -(-_total_length(demand.items()) // capacity)
    candidate_plans = []
    for _ in range(_MAX_ROUNDINGS):
        _round_into_plan(solve_relaxation(demand, capacity, prices), demand, plan)
        demand = +demand
        candidate_plans.append(_pack_best_fit(plan, demand, capacity))
        if (
            candidate_plans[-1].total() <= lower_bound * (1 + _CONVERGENCE_TOLERANCE)
            or not demand
        ):
            break
    return min(candidate_plans, key=Counter.total)


def solve_relaxation(
    demand: Mapping[int, int], capacity: int, prices: list[float]
) -> dict[Configuration, float]:
    """Return fractional configuration amounts that nearly cover ``demand``. Updates per-length ``prices`` in place."""
    for tolerance in _TOLERANCES:
        amounts = _run_covering_pass(demand, capacity, prices, tolerance)
    return amounts


def _run_covering_pass(
    demand: Mapping[int, int], capacity: int, prices: list[float], tolerance: float
) -> dict[Configuration, float]:
    amounts = defaultdict(float)
    coverage = dict.fromkeys(demand, 0.0)
    remaining_volume = _total_length(demand.items())
    while remaining_volume > 0:
        active_lengths = np.array(
            [length for length in sorted(demand) if coverage[length] < _MAX_COVER]
        )
        best_values, choices = _solve_knapsack(
            active_lengths, np.array(prices)[active_lengths], capacity
        )
        min_value = best_values[capacity] * (1 - tolerance)
        # One knapsack table gives the best configuration containing each length, so take a step for every
        # configuration that meets the threshold.
        for first_length in active_lengths[::-1].tolist():
            if (
                prices[first_length] + best_values[capacity - first_length] < min_value
                or remaining_volume <= 0
            ):
                continue
            lengths = [
                length
                for length in _complete_configuration(first_length, choices, capacity)
                if coverage[length] < _MAX_COVER
            ]
            if sum(prices[length] for length in lengths) < min_value:
                continue
            configuration = _to_configuration(Counter(lengths))
            amount = _STEP_SIZE * min(
                demand[length] / copies for length, copies in configuration
            )
            amounts[configuration] += amount
            remaining_volume -= amount * sum(lengths)
            for length, copies in configuration:
                coverage[length] += amount * copies / demand[length]
                prices[length] *= exp(
                    -tolerance * amount * copies / (_STEP_SIZE * demand[length])
                )
    return amounts


def _solve_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[list[float], list[int]]:
    """Solve the unbounded knapsack, returning the best value and one chosen length for each size up to ``capacity``."""
    # Store prices by descending length so that each aligns with the capacity remaining after choosing that length.
    reversed_prices = np.full(capacity, -np.inf)
    reversed_prices[capacity - lengths] = prices
    best_values = np.zeros(capacity + 1)
    choices = [0] * (capacity + 1)
    for size in range(lengths[0], capacity + 1):
        candidate_values = reversed_prices[-size:] + best_values[:size]
        remaining = int(candidate_values.argmax())
        best_values[size], choices[size] = candidate_values[remaining], size - remaining
    return best_values.tolist(), choices


def _complete_configuration(
    first_length: int, choices: list[int], capacity: int
) -> list[int]:
    """Return the lengths in the best configuration that contains ``first_length``."""
    lengths = [first_length]
    free_space = capacity - first_length
    while length := choices[free_space]:
        lengths.append(length)
        free_space -= length
    return lengths


def _to_configuration(length_counts: Mapping[int, int]) -> Configuration:
    return tuple(sorted(length_counts.items(), reverse=True))


def _total_length(configuration: Iterable[tuple[int, int]]) -> int:
    return sum(length * copies for length, copies in configuration)


def _round_into_plan(
    amounts: Mapping[Configuration, float], demand: Counter, plan: Counter
) -> None:
    """Move whole sequences from ``demand`` to ``plan``. Fractions carry over to the next, similar configuration."""
    carry = 0.0
    for configuration in sorted(amounts, reverse=True):
        carry += amounts[configuration]
        count = min(
            int(carry), *(demand[length] // copies for length, copies in configuration)
        )
        carry = min(carry - count, 1.0)
        if count:
            plan[configuration] += count
            demand.subtract(
                {length: count * copies for length, copies in configuration}
            )


def _pack_best_fit(
    plan: Counter, demand: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return ``plan`` extended with ``demand`` using best-fit decreasing. Identical sequences are updated in bulk."""
    bins = sorted(
        (capacity - _total_length(configuration), configuration, count)
        for configuration, count in plan.items()
    )
    for length, remaining in sorted(demand.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, configuration, count = (
                bins.pop(index) if index < len(bins) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            n_used = min(count, remaining // copies)
            new_configuration = _to_configuration(
                Counter(dict(configuration)) + Counter({length: copies})
            )
            insort(bins, (free_space - copies * length, new_configuration, n_used))
            if configuration and n_used < count:
                insort(bins, (free_space, configuration, count - n_used))
            remaining -= n_used * copies
    packed_plan = Counter()
    for _, configuration, count in bins:
        packed_plan[configuration] += count
    return packed_plan
