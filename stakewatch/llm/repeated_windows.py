"""Find repeated word windows in a corpus using prefix doubling (Karp, Miller and Rosenberg, 1972).

A window can repeat only if both of its halves do, so only the shortest windows are extracted from the texts. Repeated
windows are identified by a 64-bit hash (the ``name`` column). Each subsequent level pairs the hashes of two repeated
halves, and the search stops when no candidates remain. Windows are compared on both half hashes.

Each task pre-aggregates its windows and shuffles only one row per key by window hash. This avoids skew when, for
example, a third of the documents share a passage.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from stakewatch.llm.arrays import (
    columns_to_numpy,
    join_to_buffer,
    get_list_lengths,
    lengths_to_offsets,
    compute_run_lengths,
    get_run_indices,
    sum_runs,
    split_words,
    chunk_texts,
)
from stakewatch.llm.parcels import Batches, BucketPartitioner, packed_block_schema
from stakewatch.scratch import intermediates, iterations

# ``variant`` distinguishes different texts with the same id. Positions are ordered by these columns, left to right.
DOCUMENT_KEY_COLUMNS = ("doc_id", "variant")
POSITION_COLUMNS = (*DOCUMENT_KEY_COLUMNS, "start")
# Window states: no duplicate seen yet, first of several occurrences, or duplicate of an earlier window.
ALONE, EARLIEST, LATER = range(3)

_POSITION_FIELDS = {"doc_id": "int64", "variant": "int32", "start": "int32"}
_CANDIDATES_SCHEMA = packed_block_schema(
    {**_POSITION_FIELDS, "left": "int64", "right": "int64", "state": "int8"}
)
_REPEATS_SCHEMA = packed_block_schema(
    {**_POSITION_FIELDS, "state": "int8", "name": "int64"}
)
_CHUNK_BYTES = 4 << 20
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


@dataclass(frozen=True)
class WindowSearch:
    """Repeated-window search over ``texts``, which has ``doc_id`` (long), ``variant`` (int) and ``text`` columns.

    The first level has one window per word and is by far the largest. It is processed in ``passes`` scans of the
    texts, each covering one partition of the hash range, which reduces temporary disk usage by that factor.
    """

    texts: DataFrame
    parcels: BucketPartitioner
    passes: int

    def levels(self, lengths: Iterable[int]) -> Iterator[tuple[int, DataFrame]]:
        """Yield each length that has repeats, along with its repeated windows as packed blocks bucketed by document.

        Each length can be at most twice the previous one. A level is only readable until the next one is requested.
        """
        spark = self.texts.sparkSession
        lengths = iter(lengths)
        length = next(lengths)
        with ExitStack() as first_level_stack, iterations(
            spark, "windows"
        ) as checkpoint:
            store = first_level_stack.enter_context(intermediates(spark, "windows"))
            pass_dfs = [
                store(self._repeated(self._shortest(length, part)))
                for part in range(self.passes)
            ]
            repeats_df = reduce(DataFrame.union, pass_dfs)
            while not repeats_df.isEmpty():
                yield length, repeats_df
                prev_length, length = length, next(lengths, None)
                if length is None:
                    return
                candidates_df = checkpoint(
                    self._extended(repeats_df, length - prev_length)
                )
                first_level_stack.close()
                repeats_df = checkpoint(self._repeated(candidates_df))

    def _shortest(self, length: int, part: int) -> DataFrame:
        return self.texts.mapInArrow(
            partial(_generate_text_windows, self.parcels, length, part, self.passes),
            _CANDIDATES_SCHEMA,
        )

    def _extended(self, repeats_df: DataFrame, shift: int) -> DataFrame:
        return self.parcels.apply(
            repeats_df,
            partial(_pair_half_windows, self.parcels, shift),
            _CANDIDATES_SCHEMA,
        )

    def _repeated(self, candidates_df: DataFrame) -> DataFrame:
        return self.parcels.apply(
            candidates_df,
            partial(_filter_repeated_windows, self.parcels),
            _REPEATS_SCHEMA,
        )


def sort_windows_by_position(batches: Batches) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a document bucket's windows, deduplicated and sorted by position, along with their sort keys.

    A sort key holds the document index in the high 32 bits and the window's start in the low 32 bits.
    """
    buffered, position_keys = [], None
    for batch in batches:
        windows = pa.concat_batches([*buffered, batch])
        doc_indices = _factorize(
            (_factorize(windows["doc_id"]) << 32) + windows["variant"].to_numpy()
        )
        position_keys = (doc_indices << 32) + windows["start"].to_numpy()
        order = np.argsort(position_keys)
        order = order[
            lengths_to_offsets(compute_run_lengths(position_keys[order]))[:-1]
        ]
        buffered = [windows.take(order)]
        position_keys = position_keys[order]
    return buffered[0], position_keys


def _generate_text_windows(
    parcels: BucketPartitioner, length: int, part: int, parts: int, batches: Batches
) -> Batches:
    for texts in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES)
    ):
        words = split_words(texts["text"])
        hashes = _hash_windows(_hash_words(words.flatten()), length)
        rows, starts = (
            indices[: len(hashes)]
            for indices in get_run_indices(get_list_lengths(words))
        )
        is_within_text = starts + length <= get_list_lengths(words)[rows]
        selected = np.flatnonzero(
            is_within_text & (hashes.astype(np.uint32) % parts == part)
        )
        fields = {
            name: texts[name].take(rows[selected]) for name in DOCUMENT_KEY_COLUMNS
        }
        fields |= {
            "start": starts[selected].astype(np.int32),
            "left": hashes[selected],
            "right": np.zeros_like(selected),
        }
        yield _partition_candidates(parcels, fields)


def _pair_half_windows(
    parcels: BucketPartitioner, shift: int, batches: Batches
) -> Batches:
    halves, starts = sort_windows_by_position(batches)
    right_rows = np.minimum(np.searchsorted(starts, starts + shift), len(starts) - 1)
    left_rows = np.flatnonzero(starts[right_rows] == starts + shift)
    fields = {name: halves[name].take(left_rows) for name in POSITION_COLUMNS}
    fields |= {
        "left": halves["name"].take(left_rows),
        "right": halves["name"].take(right_rows[left_rows]),
    }
    yield _partition_candidates(parcels, fields)


def _partition_candidates(parcels: BucketPartitioner, fields: dict) -> pa.RecordBatch:
    """Partition each key's first occurrence by window hash. Known duplicates need no co-location and go by document."""
    windows = _update_duplicate_states(
        pa.record_batch(
            {**fields, "state": np.full(len(fields["start"]), ALONE, np.int8)}
        )
    )
    is_duplicate = windows["state"].to_numpy() == LATER
    partition_keys = _hash_window_keys(windows)
    partition_keys[is_duplicate] = _hash_document_keys(
        windows.select(DOCUMENT_KEY_COLUMNS).filter(is_duplicate)
    )
    return parcels.pack(windows, partition_keys)


def _filter_repeated_windows(parcels: BucketPartitioner, batches: Batches) -> Batches:
    """Yield the repeated windows of one bucket, buffering only one window per key between batches."""

    def pack_by_state(state: int, *parts: pa.RecordBatch) -> pa.RecordBatch:
        matching = pa.concat_batches(
            [windows.filter(windows["state"].to_numpy() == state) for windows in parts]
        )
        hashed = matching.drop_columns(["left", "right"]).append_column(
            "name", pa.array(_hash_window_keys(matching))
        )
        return parcels.pack(hashed, _hash_document_keys(hashed))

    def drop_known_duplicates(windows: pa.RecordBatch) -> pa.RecordBatch:
        return windows.filter(windows["state"].to_numpy() != LATER)

    buffered = []
    for batch in batches:
        updated = _update_duplicate_states(
            pa.concat_batches([*buffered, drop_known_duplicates(batch)])
        )
        buffered = [drop_known_duplicates(updated)]
        yield pack_by_state(LATER, batch, updated)
    yield pack_by_state(EARLIEST, *buffered)


def _update_duplicate_states(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Mark repeats as EARLIEST or LATER and drop duplicate rows of the earliest. No input row may be LATER yet."""
    duplicate_rows, group_sizes = _group_equal_windows(windows)
    doc_ids, variants, starts = (
        column[duplicate_rows]
        for column in columns_to_numpy(windows, *POSITION_COLUMNS)
    )
    is_earliest = np.ones(len(duplicate_rows), bool)
    for key in (doc_ids, variants, starts):
        group_min = np.minimum.reduceat(
            np.where(is_earliest, key, np.iinfo(key.dtype).max),
            lengths_to_offsets(group_sizes)[:-1],
        )
        is_earliest &= key == np.repeat(group_min, group_sizes)

    states = windows["state"].to_numpy().copy()
    keep_mask = np.ones(windows.num_rows, bool)
    earliest_rows = duplicate_rows[is_earliest][
        lengths_to_offsets(sum_runs(is_earliest, group_sizes))[:-1]
    ]
    states[
        earliest_rows[
            sum_runs(~is_earliest | (states[duplicate_rows] == EARLIEST), group_sizes)
            > 0
        ]
    ] = EARLIEST
    states[duplicate_rows[~is_earliest]] = LATER
    keep_mask[duplicate_rows[is_earliest]] = False
    keep_mask[earliest_rows] = True
    updated = windows.drop_columns("state").append_column("state", pa.array(states))
    return updated if keep_mask.all() else updated.filter(keep_mask)


def _group_equal_windows(windows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of windows that have a duplicate, grouped by key, and the size of each group."""
    hashes = _hash_window_keys(windows)
    order = np.argsort(hashes)
    hash_counts = compute_run_lengths(hashes[order])
    duplicate_rows = order[np.repeat(hash_counts > 1, hash_counts)]
    halves = [
        column[duplicate_rows] for column in columns_to_numpy(windows, "left", "right")
    ]
    if len(group_sizes := compute_run_lengths(*halves)) == np.count_nonzero(
        hash_counts > 1
    ):
        return duplicate_rows, group_sizes
    # Hash collision between different (left, right) pairs: fall back to the slower sort on both columns.
    order = np.lexsort(halves)
    return duplicate_rows[order], compute_run_lengths(*(half[order] for half in halves))


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as dense integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _hash_window_keys(windows: pa.RecordBatch) -> np.ndarray:
    return _combine_hashes(*columns_to_numpy(windows, "left", "right"))


def _hash_document_keys(windows: pa.RecordBatch) -> np.ndarray:
    return _splitmix64(
        _splitmix64(windows["doc_id"].to_numpy()) + windows["variant"].to_numpy()
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word. Nearly all words fit in two 64-bit integers and take a vectorized fast path."""
    lengths = pc.binary_length(words).to_numpy()
    buffer = join_to_buffer(words).to_pybytes() + bytes(16)
    starts = lengths_to_offsets(lengths)[:-1]
    int64_view = np.ndarray(len(buffer) - 7, "<i8", buffer, strides=(1,))
    head, tail = (
        int64_view[starts + offset] & _LOW_BYTE_MASKS[np.clip(lengths - offset, 0, 8)]
        for offset in (0, 8)
    )
    hashes = _combine_hashes(_combine_hashes(head, tail), lengths)
    for i in np.flatnonzero(lengths > 16).tolist():
        hashes.view(np.uint64)[i] = xxh3_64_intdigest(
            buffer[starts[i] : starts[i] + lengths[i]]
        )
    return hashes


def _hash_windows(word_hashes: np.ndarray, length: int) -> np.ndarray:
    num_windows = max(len(word_hashes) - length + 1, 0)
    return reduce(
        _combine_hashes,
        (word_hashes[offset : offset + num_windows] for offset in range(length)),
    )


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _splitmix64(first) + second


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele, Lea and Flood, 2014), a bijective bit mixer with full avalanche."""
    bits = values.view(np.uint64) ^ (values.view(np.uint64) >> 30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits.view(np.int64)
