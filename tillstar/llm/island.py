"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin index. Bin indices are contiguous.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

UNPLACED = -1

_MAX_INJECTED_BINS = 4
_MUTATED_BINS = 2
_ORDER_NOISE = 0.05


class Island:
    """Evolves packings for a fixed list of item sizes. Deterministic for a given seed."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)
        num_large_items = int((2 * self.sizes > capacity).sum())
        self._fewest_possible = max(
            -(-int(self.sizes.sum()) // capacity), num_large_items
        )

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the bin count and the negated sum of squared loads. Lower is better.

        Ties on bin count favor uneven loads, because a nearly empty bin is easy to eliminate.
        """
        loads = self._loads(packing)
        return len(loads), -float(np.square(loads).sum())

    def evolve(
        self, packings: Sequence[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Grow the population to ``size``, breed ``children`` offspring and sort by ascending cost.

        An empty population is seeded with best-fit decreasing, so the result is never worse than
        that baseline. Stops early and returns only the best packing if it reaches the lower bound
        on the bin count.
        """
        population = {
            self.cost(packing): packing
            for packing in sorted(packings, key=np.ndarray.tobytes)
        }
        for step in range(len(population), size + children):
            if population and min(population)[0] == self._fewest_possible:
                return [population[min(population)]]
            if step < size:
                child = self._founder(_ORDER_NOISE if population else 0)
            else:
                ranked = [population[cost] for cost in sorted(population)]
                receiver_idx, donor_idx = self._random.integers(
                    len(ranked), size=(2, 2)
                ).min(axis=1)
                child = self.crossover(ranked[receiver_idx], ranked[donor_idx])
            population[self.cost(child)] = child
            if len(population) > size:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins into a copy of the receiver and repack displaced items.

        Receiver bins that contain an injected item are removed to avoid duplicating it. A few
        random bins are also removed as a mutation, weighted by their free space.
        """
        free_space = self.capacity - self._loads(receiver)
        donor_loads = self._loads(donor)
        is_well_filled = donor_loads >= np.median(donor_loads)
        injection_weights = is_well_filled * np.bincount(
            donor, free_space[receiver] + 0.01
        )
        is_injected = self._draw(
            injection_weights, self._random.integers(1, _MAX_INJECTED_BINS + 1)
        )[donor]

        is_bin_removed = self._draw(free_space + 0.01, _MUTATED_BINS)
        is_bin_removed[receiver[is_injected]] = True
        child = np.where(is_bin_removed[receiver], UNPLACED, receiver)
        child[is_injected] = len(free_space) + donor[is_injected]
        self._trade_up(child)
        displaced = np.flatnonzero(child == UNPLACED)
        return self._best_fit(
            child, displaced[np.argsort(-self.sizes[displaced], kind="stable")]
        )

    def _founder(self, noise: float) -> np.ndarray:
        noisy_sizes = self.sizes * (
            1 + noise * self._random.standard_normal(len(self.sizes))
        )
        return self._best_fit(
            np.full(len(noisy_sizes), UNPLACED), np.argsort(-noisy_sizes, kind="stable")
        )

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Return a boolean mask of up to ``count`` indices, sampled by weight with replacement."""
        return self._random.multinomial(count, weights / weights.sum()) > 0

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - UNPLACED, self.sizes)[1:].astype(np.int64)

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap each unplaced item with a smaller placed item, in place, where capacity allows."""
        free_space = np.append(self.capacity - self._loads(packing), 0)
        for item in self._random.permutation(np.flatnonzero(packing == UNPLACED)):
            gains = self.sizes[item] - self.sizes
            gains[gains > free_space[packing]] = 0
            swap_item = gains.argmax()
            if gains[swap_item] > 0:
                free_space[packing[swap_item]] -= gains[swap_item]
                packing[item], packing[swap_item] = packing[swap_item], UNPLACED

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in order, to the fullest bin it fits in, opening a new bin if needed."""
        loads = self._loads(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_free_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        num_bins = len(loads)
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            best_fit_idx = bisect_left(bins_by_free_space, (size, 0))
            if best_fit_idx < len(bins_by_free_space):
                free_space, bin_id = bins_by_free_space.pop(best_fit_idx)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            if free_space > size:
                insort(bins_by_free_space, (free_space - size, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1).astype(np.int32)[packing]
