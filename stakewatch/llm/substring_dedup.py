"""Exact substring deduplication: remove passages that already occur earlier in the corpus."""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    when,
    zip_with,
)

from stakewatch.functions.once import evaluate_once
from stakewatch.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    compute_run_lengths,
)
from stakewatch.llm.columns import compute_num_buckets, count_text_bytes, extract_words
from stakewatch.llm.parcels import Batches, BucketPartitioner
from stakewatch.llm.repeated_windows import (
    DOCUMENT_KEY_COLUMNS,
    LATER,
    WindowSearch,
    sort_windows_by_position,
)
from stakewatch.scratch import materialize

WINDOW_WORDS = 20
BUCKET_BYTES = 8 << 20
PASSES = 2
# The search starts at five to eight words. Shorter windows mostly repeat by chance, so they prune few candidates.
_MAX_FIRST_LEVEL_WORDS = 8
_SPANS_SCHEMA = "doc_id long, variant int, removed array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    passes: int = PASSES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by ``doc_id``, then by position.
    Duplicates are detected on the original input, not on the text left after removal. Each word is removed with its
    trailing whitespace, and the rest of the text is unchanged. Adds ``n_words``, ``n_removed`` and ``removed``, the
    spans of word positions from ``start`` to ``end`` (exclusive). Existing columns with these names are overwritten;
    other columns are preserved.

    Null, empty or short text is unchanged. Duplicate rows count as one document and get the same result. Different
    texts with the same id are ordered by hash. A row with a null ``doc_id`` is unchanged and causes no removals.
    ``passes`` and ``bucket_bytes`` only affect partitioning. ``docs`` is scanned several times, so it should be a
    materialized table.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    search = _build_window_search(docs, passes, bucket_bytes)
    spans_df = docs.sparkSession.createDataFrame([], _SPANS_SCHEMA).limit(0)
    # A longer repeat consists of repeated windows of this length, so further levels would not remove anything more.
    for length, repeats_df in search.levels(get_doubling_lengths(window)):
        if length == window:
            spans_df = materialize(
                search.parcels.apply(
                    repeats_df, partial(_merge_duplicate_spans, window), _SPANS_SCHEMA
                )
            )

    joined_df = docs.select(*_document_key(), struct("*").alias("row")).join(
        spans_df, list(DOCUMENT_KEY_COLUMNS), "left"
    )
    text = col("row.text")
    removed = coalesce("removed", array())
    updated_row = (
        col("row")
        .withField(
            "text",
            when(col("removed").isNull(), text).otherwise(_remove_spans(text, removed)),
        )
        .withField("n_words", size(extract_words(text)).cast("long"))
        .withField(
            "n_removed",
            aggregate(
                removed, lit(0), lambda acc, span: acc + span.end - span.start
            ).cast("long"),
        )
        .withField("removed", removed)
    )
    return joined_df.select(updated_row.alias("row")).select("row.*")


def count_repeats_by_length(docs: DataFrame, min_length: int = 5) -> dict[int, int]:
    """Count repeated windows by length, starting at ``min_length`` words and doubling until none repeat.

    Use the resulting distribution of repeated passage lengths to choose ``window``.
    """

    def count_windows(batches: Batches) -> Batches:
        yield pa.record_batch(
            {"windows": [sort_windows_by_position(batches)[0].num_rows]}
        )

    search = _build_window_search(docs, PASSES, BUCKET_BYTES)
    return {
        length: search.parcels.apply(repeats_df, count_windows, "windows long")
        .agg(F.sum("windows"))
        .first()[0]
        for length, repeats_df in search.levels(
            min_length << level for level in count()
        )
    }


def get_doubling_lengths(window: int) -> list[int]:
    """Return the doubling sequence of lengths ending at ``window``. The halves of an odd length overlap by one word."""
    return (
        [window]
        if window <= _MAX_FIRST_LEVEL_WORDS
        else [*get_doubling_lengths((window + 1) // 2), window]
    )


def _build_window_search(
    docs: DataFrame, passes: int, bucket_bytes: int
) -> WindowSearch:
    texts_df = docs.select(*_document_key(), "text").dropna()
    return WindowSearch(
        texts_df,
        BucketPartitioner(
            compute_num_buckets(texts_df, count_text_bytes(texts_df), bucket_bytes)
        ),
        passes,
    )


def _document_key() -> list[Column]:
    return [col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")]


def _merge_duplicate_spans(window: int, batches: Batches) -> Batches:
    """Merge overlapping or adjacent duplicate windows into spans for each document in a bucket."""
    duplicates, position_keys = sort_windows_by_position(
        batch.filter(batch["state"].to_numpy() == LATER) for batch in batches
    )
    if not duplicates.num_rows:
        return
    starts = duplicates["start"].to_numpy()
    first_rows = np.flatnonzero(np.diff(position_keys, prepend=-window - 1) > window)
    last_rows = np.append(first_rows[1:], len(position_keys)) - 1
    spans = pa.StructArray.from_arrays(
        [starts[first_rows], starts[last_rows] + window], ["start", "end"]
    )
    spans_per_doc = compute_run_lengths(position_keys[first_rows] >> 32)
    doc_keys = duplicates.select(DOCUMENT_KEY_COLUMNS).take(
        first_rows[lengths_to_offsets(spans_per_doc)[:-1]]
    )
    yield doc_keys.append_column("removed", build_list_array(spans, spans_per_doc))


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, size(words))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(segments), "")

    words_with_whitespace = regexp_extract_all(text, lit(r"\S+\s*"), 0)
    return concat(
        regexp_extract(text, r"^\s*", 0),
        evaluate_once(words_with_whitespace, join_remaining_words),
    )
