"""Bin packing by linear grouping, based on Fernandez de la Vega and Lueker (1981).

Large lengths are rounded up within groups of equal cardinality. The few resulting sizes are packed by solving the
configuration LP, actual lengths are substituted for the rounded ones, and the remaining pieces are placed by best fit.

The plan is computed from a length histogram and operates on runs of identically filled sequences. Its size and cost
are bounded by the capacity, regardless of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

NUM_LENGTH_GROUPS = 256
# Small pieces fill the gaps left by rounding. A lower ratio leaves more gaps that are too narrow for any of them.
SMALL_PIECE_RATIO = 1 / 3
_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 20


class Placement(NamedTuple):
    """An assignment of equal-length pieces, starting at `first_rank`, to consecutive sequences.

    Each sequence receives `per_sequence` pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


class _PackingLayout:
    """Packing state: the placements made so far and the sequence runs, sorted by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def open(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self.capacity, self._sequences - count, count)

    def put(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int = 1
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Place pieces in the first `num_sequences` sequences of a run and return the (filled, remaining) runs."""
        offset = self.capacity - run.room
        self.placements.append(
            Placement(
                length,
                self.placed[length],
                run.first,
                num_sequences,
                per_sequence,
                offset,
            )
        )
        self.placed[length] += num_sequences * per_sequence
        filled_run = _SequenceRun(
            run.room - length * per_sequence, run.first, num_sequences
        )
        return filled_run, _SequenceRun(
            run.room, run.first + num_sequences, run.count - num_sequences
        )

    def offer(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.room and run.count:
                insort(self._runs, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place `count` pieces of the given length using best fit.

        The best-fitting sequence remains the best fit until it runs out of space, so it takes as many pieces as fit.
        """
        while count:
            best_index = bisect_left(self._runs, (length,))
            has_room = best_index < len(self._runs)
            run = (
                self._runs.pop(best_index)
                if has_room
                else self.open(max(count // (self.capacity // length), 1))
            )
            per_sequence = min(run.room // length, count)
            num_sequences = min(run.count, count // per_sequence)
            self.offer(*self.put(run, length, num_sequences, per_sequence))
            count -= num_sequences * per_sequence


def build_linear_groups(
    length_counts: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split the pieces, longest first, into groups of equal cardinality.

    Return each group's (length, count) pairs, keyed by the group's maximum length.
    """
    group_size = -(-sum(length_counts.values()) // groups)
    groups_by_size, free_slots = {}, 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                group = groups_by_size.setdefault(length, deque())
                free_slots = group_size
            num_assigned = min(count, free_slots)
            group.append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return groups_by_size


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack for one sequence and return the optimal count per size. `sizes` must be ascending."""
    non_dominated = np.flatnonzero(
        prices > np.maximum.accumulate(np.append(0, prices[:-1])) + _TOLERANCE
    )
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in non_dominated:
        size = sizes[index]
        for _ in range(capacity // size):
            candidate_values = best_values[:-size] + prices[index]
            is_better = candidate_values > best_values[size:]
            np.copyto(best_values[size:], candidate_values, where=is_better)
            np.copyto(last_item[size:], index, where=is_better)
    configuration = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while last_item[remaining_capacity] >= 0:
        configuration[last_item[remaining_capacity]] += 1
        remaining_capacity -= sizes[last_item[remaining_capacity]]
    return configuration


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Return (configuration, sequence count) pairs that meet the demand exactly with the fewest fractional sequences.

    A configuration holds the piece count for each of `sizes`, which must be ascending. Uses the simplex method with
    column generation (Gilmore and Gomory, 1961). The solution is feasible at every iteration.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-6:
            break
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(
                (basis_inverse @ demand)[candidate_rows] / direction[candidate_rows]
            )
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[leaving] = pivot_row, entering
    return zip(basis, np.linalg.solve(basis.T, demand), strict=True)


def _assign_group_pieces(
    layout: _PackingLayout, runs: list[_SequenceRun], group: deque[tuple[int, int]]
) -> Iterator[_SequenceRun]:
    """Assign each sequence the group's next piece at its actual length, splitting runs where the length changes."""
    for run in runs:
        while run.count and group:
            length, count = group.popleft()
            filled_run, run = layout.put(run, length, min(count, run.count))
            if count > filled_run.count:
                group.appendleft((length, count - filled_run.count))
            yield filled_run
        if run.count:
            yield run


def plan_packing(
    length_counts: Mapping[int, int],
    capacity: int,
    groups: int = NUM_LENGTH_GROUPS,
    small_share: float = SMALL_PIECE_RATIO,
) -> list[Placement]:
    """Build a packing plan from a length histogram. Pieces of length up to `small_share * capacity` skip the LP."""
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    groups_by_size = build_linear_groups(
        {
            length: n
            for length, n in length_counts.items()
            if length > small_share * capacity
        },
        groups,
    )
    sizes = np.array(sorted(groups_by_size), np.int64)
    demand = np.array(
        [sum(count for _, count in groups_by_size[size]) for size in sizes], np.float64
    )
    layout = _PackingLayout(capacity)
    for configuration, num_sequences in solve_configuration_lp(sizes, demand, capacity):
        runs = [layout.open(max(int(num_sequences + 1e-6), 0))]
        for size in np.repeat(sizes, configuration)[::-1]:
            runs = list(_assign_group_pieces(layout, runs, groups_by_size[size]))
        layout.offer(*runs)
    for length in sorted(length_counts, reverse=True):
        layout.best_fit(length, length_counts[length] - layout.placed[length])
    return layout.placements
