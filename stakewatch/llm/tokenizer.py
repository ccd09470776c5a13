"""Apply the stages of a word-level BPE tokenizer to Arrow arrays.

The tokenizer lowercases text, drops whitespace and marks word endings. Tokens therefore never span whitespace, and a
text's token ids are the concatenation of its words' ids. BPE merges are delegated to the ``tokenizers`` library.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stakewatch.llm.arrays import (
    concatenate_runs,
    get_list_lengths,
    map_distinct,
    lengths_to_offsets,
    split_words,
)

DEFAULT_FILE_NAME = "word_bpe_49k.json"

# Normalization and pre-tokenization steps that the tokenizer file must declare.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin characters, which are unchanged by NFC and have the same category and case in every Unicode version.
_PLAIN_WORD_PATTERN = r"^[\x21-\x7E\xA1-\x{12F}]*$"
# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_SYMBOL = {byte: 0x100 + rank for rank, byte in enumerate(_UNPRINTABLE_BYTES)}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}


class WordTokenizer:
    """A word-level BPE tokenizer, loaded from a file on the driver and broadcast to executors.

    ``path`` defaults to ``DEFAULT_FILE_NAME`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a tokenizer file, or set TOKENIZER_DIR to the folder that holds the default one"
            )
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE_NAME)
        )
        config_json = file.read_text(encoding="utf-8")
        config = json.loads(config_json)
        if not _is_word_level(config):
            raise ValueError(f"{file} is not a BPE tokenizer that works word by word")
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._word_end = config["model"]["end_of_word_suffix"]
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special_pattern = "|".join(map(re.escape, longest_first)) or r"[^\s\S]"
        self._library = spark.sparkContext.broadcast(Tokenizer.from_str(config_json))

    def vocabulary(self) -> dict[str, int]:
        """Return the token-to-id mapping, including special tokens."""
        return self._library.value.get_vocab()

    def word_final_strings(self) -> list[str]:
        """Return the decoded text of every end-of-word token. Incomplete UTF-8 sequences decode to U+FFFD."""
        tokens = (
            token.removesuffix(self._word_end)
            for token in self.vocabulary()
            if token.endswith(self._word_end)
        )
        return sorted(
            {
                token.translate(_SYMBOL_TO_BYTE)
                .encode("latin-1")
                .decode(errors="replace")
                for token in tokens
            }
        )

    def pre_tokens(self, words: pa.Array) -> pa.ListArray:
        """Split each word into special tokens and normalized pre-tokens, the units within which BPE merges apply."""
        has_special = pc.match_substring_regex(words, self._special_pattern)
        is_plain = pc.and_not(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), has_special
        ).to_numpy(zero_copy_only=False)
        plain_splits = split_words(
            pc.replace_substring_regex(
                pc.utf8_lower(words.filter(is_plain)), _SPLIT_PATTERN, r"\0 "
            )
        )
        fallback_splits = pa.array(
            map(self._pre_tokens_of, words.filter(~is_plain).to_pylist()),
            plain_splits.type,
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_splits) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_splits, fallback_splits]).take(indices)

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids for each pre-token."""
        tokenize = self._library.value.model.tokenize

        def encode_pre_token(pre_token: str) -> list[int]:
            if pre_token in self.special_ids:
                return [self.special_ids[pre_token]]
            return [token.id for token in tokenize(_as_byte_symbols(pre_token))]

        return pa.array(
            map(encode_pre_token, pre_tokens.to_pylist()),
            pa.list_(pa.int32()),
            size=len(pre_tokens),
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        pre_tokens = self.pre_tokens(words)
        return concatenate_runs(
            map_distinct(pre_tokens.flatten(), self.merge), get_list_lengths(pre_tokens)
        )

    def encode_texts(self, *chunks: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids for each chunk of texts, without adding special tokens.

        Each distinct word is encoded once across all chunks, but only one chunk's ids are in memory at a time.
        """
        word_counts, words = zip(
            *(
                (get_list_lengths(lists), lists.flatten())
                for lists in map(split_words, chunks)
            )
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids = self.encode_words(words.dictionary)
        offsets = lengths_to_offsets([counts.sum() for counts in word_counts])
        for counts, (start, end) in zip(word_counts, pairwise(offsets)):
            yield concatenate_runs(ids.take(words.indices[start:end]), counts)

    def _pre_tokens_of(self, word: str) -> list[str]:
        tokenizer, pre_tokens = self._library.value, []
        for segment in re.split(f"({self._special_pattern})", word):
            if segment in self.special_ids:
                pre_tokens.append(segment)
            else:
                splits = tokenizer.pre_tokenizer[0].pre_tokenize_str(
                    tokenizer.normalizer.normalize_str(segment)
                )
                pre_tokens.extend(pre_token for pre_token, _ in splits)
        return pre_tokens


def _as_byte_symbols(text: str) -> str:
    if text.isascii() and text.isprintable():
        return text
    return text.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)


def _is_word_level(config: dict) -> bool:
    model = config["model"]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return bool(
        model.get("end_of_word_suffix")
        and not model.get("dropout")
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and config["decoder"] is None
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
