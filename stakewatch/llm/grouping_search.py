"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* maps each item to a bin index, numbered consecutively from 0. Genes are whole bins, so that offspring
inherit well-filled bins intact.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 8
_MUTATED_BINS = 4


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key favoring fewer bins, then fuller ones, which concentrates free space in removable bins."""
        loads = self._fills(packing)
        return len(loads), -float(loads @ loads)

    def evolve(
        self, seed_packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve ``size`` packings from ``seed_packings``, padded with best-fit packings. Return them best first."""
        new_packings = [
            self._founder(disorder=i) for i in range(size - len(seed_packings))
        ]
        population = sorted(seed_packings + new_packings, key=self.cost)[:size]
        for _ in range(generations):
            if np.count_nonzero(self._fills(population[0]) < self.capacity) <= 1:
                break
            recipient_index, donor_index = sorted(
                self.random.choice(size, 2, replace=False)
            )
            child = self.crossover(population[recipient_index], population[donor_index])
            if self.cost(child) not in map(self.cost, population):
                population = sorted([*population, child], key=self.cost)[:size]
        return population

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting some of the donor's fullest bins intact into the recipient.

        Recipient bins that would duplicate an item are removed. Mutation removes a few more, favoring emptier
        bins. Displaced items are reinserted by best fit, in roughly decreasing order of length.
        """
        recipient_loads = self._fills(recipient)
        donor_loads = self._fills(donor)
        candidate_bins = self.random.permutation(
            np.unique(donor[donor_loads[donor] > recipient_loads[recipient]])
        )
        ranked_bins = candidate_bins[
            np.argsort(-donor_loads[candidate_bins], kind="stable")
        ]
        is_injected = np.isin(
            donor, ranked_bins[: self.random.integers(1, _INJECTED_BINS + 1)]
        )
        mutation_scores = (self.capacity - recipient_loads) * self.random.exponential(
            size=len(recipient_loads)
        )
        mutated_bins = np.argsort(-mutation_scores)[
            : self.random.integers(1, _MUTATED_BINS + 1)
        ]
        child = np.where(
            np.isin(recipient, np.append(recipient[is_injected], mutated_bins)),
            _UNPLACED,
            recipient,
        )
        child[is_injected] = donor[is_injected] + len(recipient_loads)
        return self.best_fit(child, self._priorities(self.random.random()))

    def best_fit(
        self, partial_packing: np.ndarray, priorities: np.ndarray
    ) -> np.ndarray:
        """Assign each unplaced item, in descending priority order, to the fullest bin it fits in or to a new bin."""
        packing = partial_packing.copy()
        unplaced = np.flatnonzero(partial_packing == _UNPLACED)
        loads = np.bincount(partial_packing + 1, self.lengths)[1:].astype(np.int64)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        num_bins = len(loads)
        items = unplaced[np.argsort(-priorities[unplaced], kind="stable")]
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            if (index := bisect_left(bins_by_space, (length,))) < len(bins_by_space):
                free_space, bin_id = bins_by_space.pop(index)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            if free_space > length:
                insort(bins_by_space, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _founder(self, disorder: float) -> np.ndarray:
        return self.best_fit(
            np.full(len(self.lengths), _UNPLACED), self._priorities(disorder)
        )

    def _priorities(self, disorder: float) -> np.ndarray:
        """Scale each length by a random factor between 1 and ``1 + disorder`` to diversify the packings."""
        return self.lengths * (1 + disorder * self.random.random(len(self.lengths)))

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)
