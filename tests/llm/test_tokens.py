"""Tests that token counting, encoding and decoding match the tokenizers library."""

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stakewatch.llm import bpe, queries
from stakewatch.llm.token_counts import count_tokens, find_single_token_strings
from stakewatch.llm.tokenizer import WordTokenizer
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_corpus_texts,
    with_extra_columns,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, EDGE_CASE_TEXTS[4]),
    (4, "another text"),
    (None, "no id"),
]
FRAGMENTS = st.text(max_size=6) | st.sampled_from(
    ["'s", "'LL", " ", "\n", "<|endoftext|>", "É", "́", "7"]
)


def encode_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS, max_size=8).map("".join), max_size=4))
def test_encoding_matches_library_for_arbitrary_text(tokenizer, library, texts):
    batches = tokenizer.encode_texts(
        pa.array(texts[:1], pa.string()), pa.array(texts[1:], pa.string())
    )
    assert [ids for batch in batches for ids in batch.to_pylist()] == [
        encode_token_ids(library, text) for text in texts
    ]


def test_encoding_matches_library_for_latin_characters(tokenizer, library):
    texts = [
        f"a{character}b {character}{character} 1{character}! '{character}"
        for character in map(chr, range(0x400))
    ]
    assert next(tokenizer.encode_texts(pa.array(texts))).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


def test_rejects_tokenizer_with_tokens_spanning_whitespace(spark):
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        )


def test_fast_path_includes_only_single_token_strings(tokenizer, library):
    single_token_strings = find_single_token_strings(tokenizer).to_pylist()
    assert {"the", "café", "!"} <= set(
        single_token_strings
    ) and "thhable" not in single_token_strings
    assert all(
        len(encode_token_ids(library, word)) == 1
        for word in single_token_strings
        if word.isascii() and word.isalpha()
    )


def test_count_tokens_handles_edge_cases_and_preserves_extra_columns(
    spark, tokenizer, library
):
    counts_df = count_tokens(
        with_extra_columns(create_documents_df(spark, ROWS), "n_tokens", "word"),
        tokenizer,
    )
    assert_same_rows(
        counts_df,
        [(*row, len(encode_token_ids(library, row[1])), "extra") for row in ROWS],
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer, library):
    word_rows = bpe.build_word_table(
        create_documents_df(spark, ROWS), tokenizer
    ).collect()
    distinct_words = sorted({word for _, text in ROWS for word in split_words(text)})
    assert sorted(map(tuple, word_rows)) == [
        (word, encode_token_ids(library, word)) for word in distinct_words
    ]


def test_edge_case_and_duplicate_rows_round_trip_across_blocks(
    spark, tokenizer, library
):
    docs_df = with_extra_columns(
        create_documents_df(spark, ROWS), "ids", "word", "block"
    )
    encoded_df = bpe.encode(
        docs_df, bpe.build_word_table(docs_df, tokenizer), block_bytes=5000
    )
    decoded_df = bpe.decode(
        encoded_df.selectExpr("*", "array_join(ids, ' ') AS position"), tokenizer
    )
    expected = [(doc_id, encode_token_ids(library, text)) for doc_id, text in ROWS]
    assert_same_rows(
        decoded_df,
        [
            (doc_id, " ".join(map(str, ids)), library.decode(ids, False))
            for doc_id, ids in expected
        ],
    )


def test_decode_skips_invalid_token_ids_without_shuffle(spark, tokenizer):
    encoded_df = with_extra_columns(
        spark.createDataFrame(
            [(None,), ([],), ([0, None, 10**6, 1],)], "ids array<int>"
        ),
        "decoded",
    )
    decoded_df = bpe.decode(encoded_df, tokenizer)
    assert_same_rows(decoded_df, [("",), ("",), ('! "',)])
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_encode_raises_on_word_missing_from_word_table(spark, tokenizer):
    word_table = bpe.build_word_table(
        create_documents_df(spark, [(1, "known")]), tokenizer
    )
    with pytest.raises(PythonException, match="does not cover"):
        bpe.encode(
            create_documents_df(spark, [(1, "known unknown")]), word_table
        ).collect()


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_and_blank_input(spark, tokenizer, rows):
    docs_df = create_documents_df(spark, rows)
    assert_same_rows(count_tokens(docs_df, tokenizer), [(*row, 0) for row in rows])
    decoded_df = bpe.decode(
        bpe.encode(docs_df, bpe.build_word_table(docs_df, tokenizer)), tokenizer
    )
    assert_same_rows(decoded_df, [(doc_id, "") for doc_id, _ in rows])


def test_reports_match_library_on_multi_file_corpus(
    spark, library, sample_folder, tmp_path
):
    corpus_dir = str(tmp_path / "a corpus")
    texts = read_corpus_texts(sample_folder) | {-1: None}
    create_documents_df(spark, texts.items()).repartition(3).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    expected_counts, expected_digests = [], []
    for doc_id, text in texts.items():
        ids = encode_token_ids(library, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_counts.append(
            (doc_id, len((text or "").encode()), len(ids), len(ids) > 2048)
        )
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected_counts)
    assert_same_rows(
        queries.bpe_round_trip(spark, corpus_dir, portions=2), expected_digests
    )
