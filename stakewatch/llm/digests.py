"""Compact digests of operator outputs, for comparing runs without transferring the full outputs."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    flatten,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from stakewatch.llm.arrays import get_list_lengths, lengths_to_offsets
from stakewatch.llm.chat_format import parse_turns, extract_span_text
from stakewatch.llm.columns import null_to_empty, extract_words


def sha256(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of UTF-8 text, treating null as an empty string."""
    return sha2(null_to_empty(text), 256)


def words_sha256(text: Column | str) -> Column:
    """Return the SHA-256 of the text's words joined by single spaces."""
    return sha256(concat_ws(" ", extract_words(text)))


def ids_sha256(ids: Column | str) -> Column:
    """Return the SHA-256 of token ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("string")
    def hash_ids(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        bounds = pairwise(lengths_to_offsets(get_list_lengths(id_lists)).tolist())
        return pa.array(
            [hashlib.sha256(values[start:end]).hexdigest() for start, end in bounds],
            pa.string(),
        )

    return hash_ids(ids)


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and hash each conversation's turns and the text covered by its loss spans.

    Partial SHA-256 digests cannot be merged, so the segments are regrouped by conversation before hashing.
    """
    turns = parse_turns(col("formatted"))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = extract_span_text(col("formatted"), col("loss_spans"))
    parsed = struct(
        isnull("segment"), "segment", lines.alias("lines"), loss_text.alias("loss")
    )
    conversations = segments.groupBy("conv_id").agg(
        sort_array(collect_list(parsed)).alias("segments"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    all_lines = flatten("segments.lines")
    all_loss_text = array_join("segments.loss", "")
    return conversations.select(
        "conv_id",
        size(all_lines).cast("long").alias("n_turns"),
        sha256(array_join(all_lines, "")).alias("turns_sha256"),
        length(all_loss_text).cast("long").alias("loss_chars"),
        sha256(all_loss_text).alias("loss_sha256"),
        "formatted_chars",
    )
