"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints that differ in few bits."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from xxhash import xxh64_intdigest

from stakewatch.llm.arrays import (
    join_to_buffer,
    get_list_lengths,
    lengths_to_offsets,
    get_run_indices,
    split_words,
)
from stakewatch.llm.columns import map_texts
from stakewatch.llm.hamming_trie import MAX_PAIR_ROWS, find_hamming_components
from stakewatch.operators.joins import join_many_to_one
from stakewatch.scratch import intermediates, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
_CHUNK_BYTES = 2 << 20


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: each bit is a strict majority vote over the XXH64 hashes of all shingles.

    ASCII letters are lowercased, and a shingle is consecutive words joined by a single space. Every occurrence of a
    shingle counts. Text with fewer than ``shingle_words`` words is one shingle. Null, empty or blank text returns 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words), "long", _CHUNK_BYTES
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_pair_rows: int = MAX_PAIR_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Fingerprints are
    deduplicated before the search, so texts without words form one group and exact duplicates add no search cost.
    Duplicate rows are preserved, and different texts with the same id share a component. A row with a null ``doc_id``
    adds no edges and gets a null component. Other columns are ignored. ``max_pair_rows`` only affects partitioning.
    """
    with intermediates(docs.sparkSession, "simhash") as store:
        hashed_df = store(
            docs.select(
                col("doc_id").cast("long"),
                simhash("text", shingle_words).alias("fingerprint"),
            )
        )
        distinct_df = store(
            hashed_df.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        roots_df = distinct_df.join(
            find_hamming_components(distinct_df, max_distance, max_pair_rows),
            "node",
            "left",
        )
        groups_df = roots_df.select(
            "fingerprint", coalesce("root", "node").alias("root")
        )
        component_id = when(col("doc_id").isNotNull(), col("root")).alias(
            "component_id"
        )
        return materialize(
            join_many_to_one(hashed_df, groups_df, ["fingerprint"], "left").select(
                "doc_id", "fingerprint", component_id
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, one is kept. Rows with a null ``doc_id`` belong to no group and are dropped.
    """
    canonical_df = find_near_duplicate_groups(docs, shingle_words, max_distance).where(
        "doc_id = component_id"
    )
    return (
        docs.dropDuplicates(["doc_id"])
        .join(canonical_df, "doc_id", "left_semi")
        .select(*docs.columns)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_counts = get_list_lengths(words)
    flat_words = words.flatten()
    buffer = join_to_buffer(flat_words, b" ").to_pybytes()
    word_starts = lengths_to_offsets(pc.binary_length(flat_words).to_numpy() + 1)

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    rows, positions = get_run_indices(shingle_counts)
    first_word_indices = lengths_to_offsets(word_counts)[rows] + positions
    ends = (
        word_starts[first_word_indices + np.minimum(word_counts, shingle_words)[rows]]
        - 1
    )
    bounds = zip(word_starts[first_word_indices].tolist(), ends.tolist())
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], SEED) for start, end in bounds),
        "<u8",
        len(rows),
    )
    return pa.array(_compute_majority_bits(hashes, rows, shingle_counts))


def _compute_majority_bits(
    hashes: np.ndarray, rows: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute each row's bitwise majority from byte-value histograms, which is cheaper than counting bit by bit."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    votes = [
        np.bincount(rows * 256 + byte_values, minlength=len(counts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1).view("<i8").ravel()
    )
