"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) over a histogram of chunk lengths.

Sequences with the same layout are represented as a single run, so time and memory depend on the capacity and the
number of groups, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Mapping
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# The LP solver stops once the relative optimality gap is provably within this tolerance.
_TOLERANCE = 1e-3
_PIVOTS_PER_SIZE = 30

LengthCounts = deque[tuple[int, int]]
"""Unassigned chunks as ``(length, count)`` pairs, longest first."""


class GroupingConfig(NamedTuple):
    """Linear grouping settings: chunks longer than ``small_share * capacity`` are rounded up within ``n_groups`` groups."""

    n_groups: int
    small_share: float


class Run(NamedTuple):
    """A run of ``n_sequences`` sequences with the same layout, each with ``free`` tokens of remaining capacity."""

    free: int
    n_sequences: int
    content: tuple[tuple[int, int], ...] = ()
    """Run-length encoded chunk lengths, as ``(length, repeats)`` pairs in sequence order."""

    def extended(self, n_sequences: int, length: int, repeats: int = 1) -> "Run":
        """Return a run of ``n_sequences`` sequences with ``repeats`` chunks of ``length`` appended to this layout."""
        return Run(
            self.free - length * repeats,
            n_sequences,
            (*self.content, (length, repeats)),
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, grouping: GroupingConfig
) -> list[Run]:
    """Build a plan that packs exactly the chunks in ``histogram``, a mapping of length (1 to ``capacity``) to count."""
    n_groups, small_share = grouping
    length_counts = sorted(histogram.items(), reverse=True)
    full_chunks = [(length, n) for length, n in length_counts if length == capacity]
    small_chunks = [
        (length, n)
        for length, n in length_counts
        if length <= small_share * capacity and length < capacity
    ]
    large_chunks = deque(
        (length, n)
        for length, n in length_counts
        if small_share * capacity < length < capacity
    )

    groups = build_linear_groups(large_chunks, n_groups)
    demand = {size: sum(n for _, n in group) for size, group in groups.items()}
    runs = []
    for pattern, n_sequences in solve_cutting_stock(demand, capacity):
        pattern_runs = [Run(capacity, n_sequences)]
        for size in pattern:
            pattern_runs = [
                run.extended(n, length)
                for run in pattern_runs
                for length, n in _pop_longest(groups[size], run.n_sequences)
            ]
        runs += pattern_runs

    unassigned_chunks = [entry for group in groups.values() for entry in group]
    return _pack_best_fit(
        runs, full_chunks + unassigned_chunks + small_chunks, capacity
    )


def build_linear_groups(
    large_chunks: LengthCounts, n_groups: int
) -> dict[int, LengthCounts]:
    """Partition the chunks into groups of equal cardinality, keyed by their rounded-up length."""
    total = sum(n for _, n in large_chunks)
    groups = {}
    for start, stop in pairwise(
        total * group_index // n_groups for group_index in range(n_groups + 1)
    ):
        if members := list(_pop_longest(large_chunks, stop - start)):
            groups.setdefault(members[0][0], deque()).extend(members)
    return groups


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield packing patterns of rounded sizes and the number of sequences for each, never exceeding the demand.

    Solves the cutting-stock LP using the simplex method with column generation (Gilmore and Gomory, 1961). Rounding
    the solution down leaves less than one sequence per size unassigned.
    """
    if not demand:
        return
    sizes = np.array(list(demand))
    remaining_demand = np.array(list(demand.values()))
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        column = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ column <= 1 + _TOLERANCE:
            break
        direction = (basis_inverse * column).sum(axis=1)
        candidates = np.flatnonzero(direction > 1e-9)
        leaving = candidates[
            np.argmin(
                (basis_inverse[candidates] * remaining_demand).sum(axis=1)
                / direction[candidates]
            )
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[:, leaving] = pivot_row, column

    for column, fractional_count in zip(
        basis.T, basis_inverse @ remaining_demand, strict=True
    ):
        is_used = column > 0
        if (
            n_sequences := min(
                int(fractional_count + 1e-6),
                int((remaining_demand[is_used] // column[is_used]).min()),
            )
        ) > 0:
            remaining_demand = remaining_demand - n_sequences * column
            yield np.repeat(sizes, column).tolist(), n_sequences


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack: return the count of each size that maximises the total price within ``capacity``."""
    min_size = sizes.min()
    # Indexed by remaining capacity; negative indices wrap around to the -inf padding in the second half.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        best_value[capacities] = np.maximum(
            (best_value[capacities[:, None] - sizes] + dual_prices).max(axis=1), 0
        )

    column = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while (gains := best_value[remaining_capacity - sizes] + dual_prices).max() > 0:
        column[gains.argmax()] += 1
        remaining_capacity -= sizes[gains.argmax()]
    return column


def _pop_longest(
    length_counts: LengthCounts, n_chunks: int
) -> Iterator[tuple[int, int]]:
    """Remove the ``n_chunks`` longest chunks and yield them as ``(length, count)`` pairs."""
    while n_chunks:
        length, n = length_counts.popleft()
        if n > n_chunks:
            length_counts.appendleft((length, n - n_chunks))
        yield length, min(n, n_chunks)
        n_chunks -= min(n, n_chunks)


def _pack_best_fit(
    runs: list[Run], length_counts: list[tuple[int, int]], capacity: int
) -> list[Run]:
    """Assign each chunk to the fullest sequence it fits in, opening a new sequence if there is none."""
    by_free_capacity = attrgetter("free")
    runs = sorted(runs, key=by_free_capacity)
    for length, n in length_counts:
        while n:
            index = bisect_left(runs, length, key=by_free_capacity)
            run = runs.pop(index) if index < len(runs) else Run(capacity, n)
            # The chosen sequence remains the best fit as long as another chunk of this length fits.
            repeats = min(run.free // length, n)
            n_sequences = min(run.n_sequences, n // repeats)
            insort(
                runs, run.extended(n_sequences, length, repeats), key=by_free_capacity
            )
            if run.content and n_sequences < run.n_sequences:
                insort(
                    runs,
                    run._replace(n_sequences=run.n_sequences - n_sequences),
                    key=by_free_capacity,
                )
            n -= n_sequences * repeats
    return runs
