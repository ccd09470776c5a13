"""Code lengths under prediction by partial matching (PPM), with escape method C and exclusion (Moffat, 1990).

A *gram* is a byte n-gram packed into one integer, with its last byte in the least significant position. The context
tree is stored as sorted arrays per level, so that lookups can be vectorized. The model is static: encoding a text
does not update its counts, so the result does not depend on what else a task has processed.
"""

from dataclasses import dataclass

import numpy as np

from stakewatch.llm.arrays import lengths_to_offsets, compute_run_lengths, sum_runs

MAX_ORDER = 6
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class _ContextLevel:
    """The contexts of one order, with counts of the bytes observed after them."""

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # Number of distinct bytes observed after each context, which is also its escape count.
    escapes: np.ndarray
    # Total count of those bytes in the next shorter context, where they are excluded after an escape.
    exclusions: np.ndarray


class ContextTree:
    """A PPM model of one language, built from the ``counts`` of its n-grams with ``order`` bytes of context."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_ContextLevel] = []
        for level_order in range(order + 1):
            level_grams, inverse = np.unique(
                _truncate_grams(grams, level_order), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts).astype(np.int64)
            escapes = compute_run_lengths(level_grams >> 8)
            exclusions = np.zeros_like(escapes)
            if self._levels:
                prev_level = self._levels[-1]
                exclusions = sum_runs(
                    prev_level.counts[
                        _search_sorted(
                            prev_level.grams,
                            _truncate_grams(level_grams, level_order - 1),
                        )[0]
                    ],
                    escapes,
                )
            contexts = level_grams[lengths_to_offsets(escapes)[:-1]] >> 8
            totals = sum_runs(level_counts, escapes)
            self._levels.append(
                _ContextLevel(
                    level_order,
                    level_grams,
                    level_counts,
                    contexts,
                    totals,
                    escapes,
                    exclusions,
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes from longer contexts."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams))
        for level in reversed(self._levels):
            keys = _truncate_grams(grams[pending], level.order)
            context_indices, has_context = _search_sorted(level.contexts, keys >> 8)
            gram_indices, has_gram = _search_sorted(level.grams, keys)
            weight = np.where(
                has_gram, level.counts[gram_indices], level.escapes[context_indices]
            )
            total = (
                level.totals[context_indices]
                + level.escapes[context_indices]
                - excluded
            )
            bits[pending[has_context]] += np.log2(
                total[has_context] / weight[has_context]
            )
            pending = pending[~has_gram]
            excluded = (level.exclusions[context_indices] * has_context)[~has_gram]
        bits[pending] += np.log2(max(_ALPHABET_SIZE - len(self._levels[0].grams), 1))
        return bits


def _truncate_grams(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & ((1 << 8 * (order + 1)) - 1)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
