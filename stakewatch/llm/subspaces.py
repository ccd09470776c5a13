"""Subspace partitioning for the pigeonhole join: blocks of rotated coordinates, each with a distance budget and a grid.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t, which rotation preserves.
The squared distance is a sum over the blocks, so at least one block is within its proportional share (its budget).

Coordinates are quantized to multiples of ``1 / _QUANTIZATION_STEPS``. This makes dot products exact in double
precision, so all tasks agree on which blocks make a pair a candidate. The budgets account for the quantization error.
"""

import math
from dataclasses import dataclass

import numpy as np

_QUANTIZATION_STEPS = 1 << 22
_SCREENING_SLACK = 1e-5


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding intermediate overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Block:
    """A subspace defined by its axes, its squared-distance budget and the grid boundaries along each axis."""

    axes: slice
    budget: float
    cuts: list[np.ndarray]

    def in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of ``left`` and ``right`` points within the distance budget."""
        left = left[:, self.axes]
        right = right[:, self.axes]
        scores = left @ right.T
        scores -= (right * right).sum(axis=1) / 2
        return scores >= ((left * left).sum(axis=1, keepdims=True) - self.budget) / 2

    def screening_factors(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return float32 rows whose dot product is positive for every pair ``in_range``, with few false positives."""
        coords = points[:, self.axes] / _QUANTIZATION_STEPS
        bias = (
            self.budget / _QUANTIZATION_STEPS**2 / 2 - (coords * coords).sum(axis=1)
        ) / 2 + _SCREENING_SLACK
        ones = np.ones(len(coords))
        factors = np.column_stack([coords, bias, ones]), np.column_stack(
            [coords, ones, bias]
        )
        return factors[0].astype(np.float32), factors[1].astype(np.float32)

    def home_cells(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the grid cell containing each point."""
        cells = np.zeros(len(points), np.int64)
        for values, boundaries in zip(points[:, self.axes].T, self.cuts):
            cells = cells * (len(boundaries) + 1) + np.searchsorted(boundaries, values)
        return cells

    def cells_in_range(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cell ids of all (point, cell) pairs within the distance budget."""
        rows = np.arange(len(points))
        cells = np.zeros(len(points), np.int64)
        sq_distances = np.zeros(len(points))
        for values, boundaries in zip(points[:, self.axes].T, self.cuts):
            coords = values[rows, None]
            deltas = coords - np.clip(
                coords, np.append(-np.inf, boundaries), np.append(boundaries, np.inf)
            )
            totals = sq_distances[:, None] + deltas * deltas
            matches, bins = np.nonzero(totals <= self.budget)
            rows = rows[matches]
            cells = cells[matches] * (len(boundaries) + 1) + bins
            sq_distances = totals[matches, bins]
        return rows, cells


@dataclass(frozen=True)
class Subspaces:
    """A random rotation that balances variance across dimensions, and the blocks of the rotated space."""

    rotation: np.ndarray
    blocks: list[Block]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        min_cosine: float,
        block_dimensions: int,
        min_cells: int,
    ) -> "Subspaces":
        """Fit blocks whose grids split the unit vectors in ``sample`` into at least ``min_cells`` balanced cells."""
        dimensions = sample.shape[1]
        rotation = np.rint(
            np.linalg.qr(
                np.random.default_rng(0).normal(size=(dimensions, dimensions))
            )[0]
            * _QUANTIZATION_STEPS
        )
        points = _rotate(sample, rotation)
        rounding_margin = dimensions + 2 * math.sqrt(dimensions) + 1
        total_budget = (
            math.sqrt(2 - 2 * min_cosine) * _QUANTIZATION_STEPS + rounding_margin
        ) ** 2
        num_splits = (min_cells - 1).bit_length()

        def build_block(start: int) -> Block:
            axes = range(start, min(start + block_dimensions, dimensions))
            bins_per_axis = [
                1 << len(range(i, num_splits, len(axes))) for i in range(len(axes))
            ]
            boundaries = [
                np.rint(np.quantile(points[:, axis], np.arange(1, n) / n))
                for axis, n in zip(axes, bins_per_axis)
            ]
            return Block(
                slice(axes.start, axes.stop),
                math.ceil(total_budget * len(axes) / dimensions),
                boundaries,
            )

        return cls(
            rotation,
            [build_block(start) for start in range(0, dimensions, block_dimensions)],
        )

    def points(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the rotated, quantized coordinates of the unit vectors."""
        return _rotate(unit_vectors, self.rotation)


def _rotate(unit_vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.rint(
        np.rint(unit_vectors * _QUANTIZATION_STEPS) @ rotation / _QUANTIZATION_STEPS
    )
