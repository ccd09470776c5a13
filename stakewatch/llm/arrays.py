"""Arrow and NumPy helpers for vectorized text processing inside a task.

A *run* is a group of consecutive values in a flat array, such as the words of one text.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 12 << 20

Kernel = Callable[[pa.Array], pa.Array]


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split elements into slices of similar total size. Each slice exceeds ``limit`` by at most one element."""
    offsets = lengths_to_offsets(sizes)
    targets = np.linspace(0, offsets[-1], offsets[-1] // limit + 1, endpoint=False)
    return [
        slice(*bounds)
        for bounds in pairwise(
            sorted({*np.searchsorted(offsets, targets).tolist(), len(sizes)})
        )
    ]


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since NumPy cannot reuse it in the worker's later steps."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Group flat ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of integer values."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def compute_run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.diff(np.flatnonzero(is_boundary))


def get_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def columns_to_numpy(table: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def join_to_buffer(values: pa.Array, separator: bytes = b"") -> pa.Buffer:
    """Concatenate string or binary values into one buffer. The values must not contain nulls."""
    return pc.binary_join(
        build_list_array(values.cast(pa.binary()), [len(values)]), separator
    )[0].as_buffer()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace. A null text yields an empty list."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return build_list_array(
        parts.flatten().filter(is_word), sum_runs(is_word, get_list_lengths(parts))
    )


def map_distinct(values: pa.Array, kernel: Kernel) -> pa.Array:
    """Apply ``kernel`` to ``values``, evaluating each distinct value only once."""
    encoded = values.dictionary_encode()
    return kernel(encoded.dictionary).take(encoded.indices)


def concatenate_runs(lists: pa.ListArray, lengths: np.ndarray) -> pa.ListArray:
    """Concatenate each run of ``lists`` into a single list."""
    return build_list_array(lists.flatten(), sum_runs(get_list_lengths(lists), lengths))
