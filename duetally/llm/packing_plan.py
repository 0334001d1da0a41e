"""Plan how to pack items into as few sequences as possible, using only their length histogram.

A configuration is a multiset of lengths that fits in one sequence. The cutting-stock LP relaxation
(Gilmore and Gomory, 1961) minimises the number of configurations needed to cover the histogram. It
is solved by multiplicative weights (Young, 1995; Garg and Koenemann, 2007): each length has a dual
price, a knapsack finds the highest-value configuration, a small amount of it is added, and the
prices of its lengths decay. The histogram is covered many times and the amounts are averaged.

Any price vector also gives a lower bound: the histogram's total value divided by the maximum
configuration value. Increasingly long runs, each warm-started from the best prices so far, continue
until a solution is close to that bound. The fractional solution is then rounded, and the remaining
items are placed by best-fit decreasing.

Time and memory depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil, exp, inf

import numpy as np

Configuration = tuple[int, ...]

# Per run: (number of times the histogram is covered, price decay rate per cover).
SCHEDULE = ((1, 0.005), (8, 0.1), (32, 0.05), (128, 0.03), (512, 0.015))

# Accept a solution within this relative gap of the lower bound, plus one sequence.
GAP = 0.003

# Limits runtime: after the first run, stop if covers * distinct lengths would exceed this.
MAX_LENGTH_COVERS = 50_000

# Maximum fraction of a length's items covered in one step, unless that is less than one item.
STEP = 0.25

# Allowed relative shortfall from the knapsack optimum, as a fraction of the decay rate.
SLACK = 0.2

# Initial price premium at the maximum length, so that long items are packed first.
LONG_FIRST = 0.04

# Maximum attempts with a stale DP table before rebuilding it. Fewer are made when there are few
# distinct lengths, because rebuilding is then cheap.
_TRIES_PER_TABLE = 8


def plan_packing(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, giving every item exactly one slot.

    histogram[n] is the number of items of length n, from 0 to the capacity. Zero-length items are
    ignored.
    """
    return min(
        (round_solution(amounts, histogram) for amounts in _iter_solutions(histogram)),
        key=Counter.total,
    )


def solve_lp_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration amounts that cover the histogram with a near-minimal total."""
    return min(_iter_solutions(histogram), key=lambda amounts: sum(amounts.values()))


def _iter_solutions(histogram: np.ndarray) -> Iterator[dict[Configuration, float]]:
    """Yield the solution of each scheduled run until one is provably near-optimal."""
    relative_lengths = np.arange(len(histogram)) / (len(histogram) - 1)
    prices = np.where(
        histogram > 0, relative_lengths * (1 + LONG_FIRST * relative_lengths), 0.0
    )
    best_total = inf
    lower_bound = relative_lengths @ histogram
    for n_covers, decay in SCHEDULE:
        if n_covers > 1 and n_covers * np.count_nonzero(histogram) > MAX_LENGTH_COVERS:
            return
        knapsack = _Knapsack(histogram, prices, n_covers)
        amounts = _run_multiplicative_weights(knapsack, n_covers, decay)
        yield amounts
        best_total = min(best_total, sum(amounts.values()))
        if knapsack.bound > lower_bound:
            # Floor the prices: a length priced at zero would never be selected.
            lower_bound = knapsack.bound
            prices = np.maximum(knapsack.proof, prices / 20)
        if best_total <= (1 + GAP) * lower_bound + 1:
            return


def _run_multiplicative_weights(
    knapsack: "_Knapsack", n_covers: int, decay: float
) -> dict[Configuration, float]:
    """Run multiplicative weights once and return the amounts averaged over `n_covers` covers."""
    histogram = knapsack.histogram.tolist()
    uncovered = knapsack.uncovered
    amounts = defaultdict(float)
    amount_since_rebuild = 0.0
    while configuration := knapsack.dearest(SLACK * decay):
        length_counts = Counter(configuration)
        amount = min(
            min(max(STEP * histogram[length] / count, 1), uncovered[length] / count)
            for length, count in length_counts.items()
        )
        amounts[configuration] += amount / n_covers
        for length, count in length_counts.items():
            uncovered[length] -= amount * count
            factor = exp(-decay * amount * count / histogram[length])
            knapsack.prices[length] *= factor if uncovered[length] > 1e-3 else 0
        if (amount_since_rebuild := amount_since_rebuild + amount) > knapsack.bound:
            knapsack.fill_table()
            amount_since_rebuild = 0.0
    return dict(amounts)


class _Knapsack:
    """Dynamic programming (DP) solver for the pricing problem.

    `_best[c]` is the maximum value achievable with capacity c. Prices only decrease, so a stale
    table is an upper bound. It is reused while it yields configurations close to that bound
    (Fleischer, 2000). Each rebuild gives a lower bound on the number of sequences; `bound` is the
    best one so far, and `proof` holds the dual prices that certify it.
    """

    def __init__(self, histogram: np.ndarray, prices: np.ndarray, n_covers: int):
        self.capacity = len(histogram) - 1
        self.histogram = histogram
        self.prices = prices.copy()
        self.uncovered = (histogram * float(n_covers)).tolist()
        self.bound, self.proof = 0.0, prices
        self._lengths = np.flatnonzero(prices)
        self._fitting = np.cumsum(prices > 0).tolist()
        self._best = np.zeros(self.capacity + 1)
        self.fill_table()

    def dearest(self, slack: float) -> Configuration:
        """Return a configuration within relative `slack` of optimal, or () once all are covered."""
        for _ in range(min(len(self._lengths) // 8, _TRIES_PER_TABLE)):
            configuration, value = self._trace()
            if value >= (1 - slack) * self._best[self.capacity]:
                return configuration
        self.fill_table()
        return self._trace()[0]

    def fill_table(self) -> None:
        """Rebuild the DP table from 1, 2, 4, ... copies of each length, skipping dominated ones."""
        best = self._best
        best[:] = 0
        for length in np.flatnonzero(self.prices).tolist():
            size, price = length, self.prices[length]
            while size <= self.capacity and price > best[size]:
                np.maximum(best[size:], best[:-size] + price, out=best[size:])
                size, price = 2 * size, 2 * price
        if self.prices @ self.histogram > self.bound * best[-1]:
            self.proof = self.prices / best[-1]
            self.bound = self.proof @ self.histogram

    def _trace(self) -> tuple[Configuration, float]:
        """Backtrack through the DP table at current prices, tightening each visited entry."""
        lengths = []
        free_space = self.capacity
        candidate_prices = self.prices[self._lengths]
        candidate_prices[candidate_prices == 0] = -inf
        while n_fitting := self._fitting[free_space]:
            values = (
                candidate_prices[:n_fitting]
                + self._best[free_space - self._lengths[:n_fitting]]
            )
            best_index = values.argmax()
            self._best[free_space] = max(values[best_index], 0)
            if values[best_index] < 0:
                break
            lengths.append(length := int(self._lengths[best_index]))
            if lengths.count(length) >= min(
                self.uncovered[length], self.histogram[length]
            ):
                candidate_prices[best_index] = -inf
            free_space -= length
        return tuple(sorted(lengths, reverse=True)), self.prices[lengths].sum()


def round_solution(
    amounts: dict[Configuration, float], histogram: np.ndarray
) -> Counter[Configuration]:
    """Round down, then round up by largest remainder while items remain, and best-fit the rest."""
    remaining, plan = histogram.tolist(), Counter()
    for round_fn in (int, ceil):
        for configuration in sorted(amounts, key=lambda c: -(amounts[c] % 1)):
            max_count = min(
                remaining[length] // n for length, n in Counter(configuration).items()
            )
            n_added = min(
                round_fn(amounts[configuration]) - plan[configuration], max_count
            )
            plan[configuration] += n_added
            for length in configuration:
                remaining[length] -= n_added
    return best_fit_decreasing(+plan, remaining)


def best_fit_decreasing(
    plan: Counter[Configuration], remaining: list[int]
) -> Counter[Configuration]:
    """Add each remaining item, longest first, to the fullest sequence it fits in.

    Identical sequences are processed as a group, so runtime does not grow with the number of items.
    """
    capacity = len(remaining) - 1
    by_free_space = defaultdict(Counter)
    free_spaces = []

    def add_sequences(
        configuration: Configuration, free_space: int, count: int
    ) -> None:
        if count:
            if not by_free_space[free_space]:
                insort(free_spaces, free_space)
            by_free_space[free_space][configuration] += count

    add_sequences((), capacity, sum(remaining))
    for configuration, count in plan.items():
        add_sequences(configuration, capacity - sum(configuration), count)
    for length in range(capacity, 0, -1):
        n_pending = remaining[length]
        while n_pending:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            configuration, count = by_free_space[free_space].popitem()
            if not by_free_space[free_space]:
                free_spaces.remove(free_space)
            n_copies = min(free_space // length, n_pending)
            n_updated = min(count, n_pending // n_copies)
            add_sequences(configuration, free_space, count - n_updated)
            add_sequences(
                configuration + (length,) * n_copies,
                free_space - n_copies * length,
                n_updated,
            )
            n_pending -= n_copies * n_updated
    return Counter(
        {
            c: n
            for free_space in free_spaces
            for c, n in by_free_space[free_space].items()
            if c
        }
    )
