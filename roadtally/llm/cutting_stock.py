"""Solve the cutting-stock problem for a histogram of lengths using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each length are packed into one sequence. The problem size depends only on
the capacity, not on the number of pieces.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = 1e-7
_PIVOTS_PER_PRICING = 32


class CuttingPlan(NamedTuple):
    """Patterns and usage counts: pattern p has `patterns[p, i]` pieces of the i-th length and is used `uses[p]` times."""

    patterns: np.ndarray
    uses: np.ndarray


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> CuttingPlan:
    """Build an integer plan with exactly `demand[i]` pieces of `lengths[i]`. `lengths` must be in ascending order.

    Rounds the LP solution down, to the nearest integer and up, and returns the plan with the fewest sequences.
    """
    if not len(lengths):
        return CuttingPlan(np.zeros((0, 0), np.int64), np.zeros(0, np.int64))
    lp_plan = solve_relaxation(lengths, demand, capacity)
    plans = (
        _round_relaxation(lp_plan, bias, lengths, demand, capacity)
        for bias in (0.001, 0.5, 0.999)
    )
    return min(plans, key=lambda plan: plan.uses.sum())


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float = 1e-4,
    max_pricings: int = 100,
) -> CuttingPlan:
    """Solve the LP relaxation: minimize the sequence count with fractional pattern uses that meet demand exactly.

    Uses the revised simplex method. Given the dual price of each length, the knapsack subproblem generates patterns
    with negative reduced cost, and the best of them gives a lower bound on the optimum (Farley, 1990).
    Stops within `tolerance` of that bound or after `max_pricings` pricing rounds, as convergence tails off.
    """
    # Perturb the demand slightly to prevent cycling on degenerate pivots.
    demand = demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(demand))
    basis, uses = _build_greedy_basis(lengths, demand, capacity)
    basis_inverse = np.linalg.inv(basis.T.astype(float))
    lower_bound = demand @ lengths / capacity
    for _ in range(max_pricings):
        dual_prices = basis_inverse.sum(axis=0)
        columns = find_best_patterns(lengths, dual_prices, capacity).astype(float)
        column_values = columns @ dual_prices
        lower_bound = max(lower_bound, uses.sum() / column_values.max())
        if uses.sum() <= (1 + tolerance + _EPSILON) * lower_bound:
            break
        columns = columns[column_values > 1 + _EPSILON]
        for _ in range(_PIVOTS_PER_PRICING):
            column_values = columns @ dual_prices
            if column_values.max() <= 1 + _EPSILON:
                break
            leaving = _pivot(basis_inverse, uses, columns[column_values.argmax()])
            basis[leaving] = columns[column_values.argmax()]
            dual_prices -= (column_values.max() - 1) * basis_inverse[leaving]
    return CuttingPlan(basis, uses)


def find_best_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, using a single unbounded knapsack DP table."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(lengths)), np.int32)
    for size in range(lengths[0], capacity + 1):
        feasible_lengths = lengths[: np.searchsorted(lengths, size, side="right")]
        candidate_values = (
            best_values[size - feasible_lengths] + dual_prices[: len(feasible_lengths)]
        )
        if candidate_values[best_index := candidate_values.argmax()] > 0:
            best_values[size], best_patterns[size] = (
                candidate_values[best_index],
                best_patterns[size - lengths[best_index]],
            )
            best_patterns[size, best_index] += 1
    return best_patterns[capacity - lengths] + np.eye(len(lengths), dtype=np.int32)


def _pivot(basis_inverse: np.ndarray, uses: np.ndarray, column: np.ndarray) -> int:
    """Pivot `column` into the basis, updating `basis_inverse` and `uses` in place. Return the leaving index."""
    nonzero = np.flatnonzero(column)
    direction = basis_inverse[:, nonzero] @ column[nonzero]
    candidates = np.flatnonzero(direction > _EPSILON)
    leaving = candidates[(uses[candidates] / direction[candidates]).argmin()]
    step = uses[leaving] / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    uses[:] = np.maximum(uses - step * direction, 0)
    uses[leaving], basis_inverse[leaving] = step, pivot_row
    return leaving


def _round_relaxation(
    lp_plan: CuttingPlan,
    bias: float,
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> CuttingPlan:
    """Floor each pattern's uses, round up according to `bias` where demand allows, and pack the remainder greedily."""
    patterns, fractional_uses = lp_plan
    uses = np.zeros(len(patterns), np.int64)
    remaining = demand.astype(np.int64)
    for target_uses in (fractional_uses, fractional_uses + bias):
        for index in np.argsort(uses - fractional_uses, kind="stable"):
            nonzero = np.flatnonzero(patterns[index])
            extra_uses = min(
                int(target_uses[index]) - uses[index],
                (remaining[nonzero] // patterns[index, nonzero]).min(),
            )
            uses[index] += extra_uses
            remaining -= extra_uses * patterns[index]
    residual = _pack_greedily(lengths, remaining, capacity)
    return CuttingPlan(
        np.concatenate([patterns[uses > 0], residual.patterns]),
        np.concatenate([uses[uses > 0], residual.uses]),
    )


def _build_greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern by repeatedly adding the longest available piece that fits."""
    pattern = np.zeros(len(lengths), np.int64)
    remaining_capacity = capacity
    candidates = np.flatnonzero(available)
    while len(candidates := candidates[lengths[candidates] <= remaining_capacity]):
        longest = candidates[-1]
        candidates = candidates[:-1]
        pattern[longest] = min(
            available[longest], remaining_capacity // lengths[longest]
        )
        remaining_capacity -= pattern[longest] * lengths[longest]
    return pattern


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> CuttingPlan:
    """Build an initial basis greedily. Each pattern exhausts the demand for one length, making the matrix triangular."""
    remaining = demand.copy()
    is_active = np.ones(len(lengths), bool)
    basis = np.zeros((len(lengths),) * 2, np.int64)
    uses = np.zeros(len(lengths))
    for index in range(len(lengths)):
        basis[index] = _build_greedy_pattern(
            lengths, np.maximum(remaining, 1).astype(np.int64) * is_active, capacity
        )
        nonzero = np.flatnonzero(basis[index])
        limiting_index = nonzero[(remaining[nonzero] / basis[index, nonzero]).argmin()]
        uses[index], is_active[limiting_index] = (
            remaining[limiting_index] / basis[index, limiting_index],
            False,
        )
        remaining = np.maximum(remaining - uses[index] * basis[index], 0)
    return CuttingPlan(basis, uses)


def _pack_greedily(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> CuttingPlan:
    patterns, uses = [], []
    while demand.any():
        patterns.append(pattern := _build_greedy_pattern(lengths, demand, capacity))
        uses.append((demand[pattern > 0] // pattern[pattern > 0]).min())
        demand = demand - uses[-1] * pattern
    return CuttingPlan(
        np.array(patterns, np.int64).reshape(-1, len(lengths)), np.array(uses, np.int64)
    )
