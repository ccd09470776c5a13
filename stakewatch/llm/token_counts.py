"""Exact token counts, with a fast path for pre-tokens that encode to a single token.

Vocabulary membership is not sufficient: merges are applied in rank order and may never produce a given token. Each
vocabulary string is therefore encoded once up front, and only those that yield one token take the fast path.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stakewatch.llm.arrays import (
    Kernel,
    get_list_lengths,
    map_distinct,
    sum_runs,
    split_words,
)
from stakewatch.llm.columns import map_texts
from stakewatch.llm.tokenizer import WordTokenizer


def find_single_token_strings(tokenizer: WordTokenizer) -> pa.Array:
    """Return the strings verified to encode to a single token. The result is bounded by the vocabulary size."""
    candidates = pa.array(tokenizer.word_final_strings(), pa.string())
    return candidates.filter(get_list_lengths(tokenizer.merge(candidates)) == 1)


def count_tokens(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, without adding special tokens. Does not shuffle.

    Null, empty or blank text counts as 0, and a special token appearing in the text counts as 1. Rows are counted
    independently, including duplicates. Other columns are preserved; an existing ``n_tokens`` column is overwritten.
    """
    single_token_strings = find_single_token_strings(tokenizer)

    def count_per_pre_token(pre_tokens: pa.Array) -> pa.Array:
        needs_merging = ~pc.is_in(pre_tokens, single_token_strings).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_merging] = get_list_lengths(
            tokenizer.merge(pre_tokens.filter(needs_merging))
        )
        return pa.array(counts)

    def count_per_word(words: pa.Array) -> pa.Array:
        return _sum_counts_per_list(tokenizer.pre_tokens(words), count_per_pre_token)

    def count_per_text(texts: pa.Array) -> pa.Array:
        return _sum_counts_per_list(split_words(texts), count_per_word)

    return docs.withColumn("n_tokens", map_texts("text", count_per_text, "long"))


def _sum_counts_per_list(lists: pa.ListArray, count_fn: Kernel) -> pa.Array:
    return pa.array(
        sum_runs(
            map_distinct(lists.flatten(), count_fn).to_numpy(), get_list_lengths(lists)
        )
    )
