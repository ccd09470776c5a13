"""Tests that PPM code lengths match a byte-by-byte reference and identify the language of held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakewatch.llm import queries
from stakewatch.llm.corpus import read_table
from stakewatch.llm.language_id import identify_language, train_language_models
from stakewatch.llm.ppm import ContextTree
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support.plans import get_physical_plan

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren"),
    "bb": ("sch", "ü", "ung", "ber"),
    "cc": ("пр", "ив", "ет", "ми"),
}
LABELLED_SCHEMA = "lang string, text string"


def build_context_tree(training_data, order):
    ngram_counts = Counter(
        int.from_bytes(training_data[i : i + order + 1])
        for i in range(len(training_data) - order)
    )
    return ContextTree(
        np.array(list(ngram_counts)), np.array(list(ngram_counts.values())), order
    )


def reference_code_length(training_data, order, context, byte):
    bits, excluded = 0.0, set()
    for length in range(order, -1, -1):
        suffix = context[len(context) - length :]
        symbol_counts = Counter(
            training_data[i]
            for i in range(order, len(training_data))
            if training_data[i - length : i] == suffix
        )
        if symbol_counts:
            total = sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            ) + len(symbol_counts)
            if byte in symbol_counts:
                return bits + math.log2(total / symbol_counts[byte])
            bits += math.log2(total / len(symbol_counts))
            excluded |= set(symbol_counts)
    return bits + math.log2(256 - len(excluded))


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (lang, generate_text(seed, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    edge_case_rows = [(None, "no label"), ("dd", None), ("dd", "12 34"), *rows[:3]]
    return train_language_models(
        with_extra_columns(
            spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA),
            "size",
            "draw",
            "gram",
        )
    )


@settings(deadline=None, max_examples=40)
@given(
    st.text("abc ", min_size=4, max_size=40), st.text("abcd", min_size=3, max_size=3)
)
def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    training_data, context
):
    training_data, context = training_data.encode(), context.encode()
    bits = build_context_tree(training_data, 3).code_lengths(
        int.from_bytes(context) * 256 + np.arange(256)
    )
    assert bits == pytest.approx(
        [reference_code_length(training_data, 3, context, byte) for byte in range(256)]
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_text_code_length_is_sum_of_byte_code_lengths(spark):
    trained_models = train_language_models(
        spark.createDataFrame([("aa", "Abra, cadabra")], LABELLED_SCHEMA), order=2
    )
    text = b"  a cab "
    bits = sum(
        reference_code_length(b"  abra cadabra", 2, text[i - 2 : i], text[i])
        for i in range(2, len(text))
    )
    assert trained_models.judge(pa.array(["other", "A cab!"]))[1][
        "bits_per_byte"
    ].as_py() == pytest.approx(bits / 6)


def test_prediction_is_robust_to_case_punctuation_and_foreign_prefix(models):
    uppercase_text = generate_text(50, 30, SYLLABLES["bb"]).upper().replace(" ", "!! ")
    mixed_language_text = f"{generate_text(51, 3000, SYLLABLES['aa'])} {generate_text(52, 20_000, SYLLABLES['cc'])}"
    assert models.judge(pa.array([uppercase_text, mixed_language_text])).field(
        "lang_pred"
    ).to_pylist() == ["bb", "cc"]


def test_classifies_edge_case_and_duplicate_rows_without_shuffle(spark, models):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂"]),
        (3, "one"),
        (None, "kalo"),
    ]
    predictions = identify_language(
        with_extra_columns(create_documents_df(spark, rows), "score", "lang"), models
    )
    actual = predictions.collect()
    assert len(actual) == len(rows) and "Exchange" not in get_physical_plan(predictions)
    for row in actual:
        if any(char.isalpha() for char in row.text or ""):
            assert (
                row.lang_pred in SYLLABLES
                and 1 / 3 <= row.score <= 1
                and row.bits_per_byte > 0
            )
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte, row.lang) == (
                "und",
                0,
                None,
                "extra",
            )


def test_breaks_ties_by_language_code(spark):
    identical_models = train_language_models(
        spark.createDataFrame([("bb", "same"), ("aa", "same")], LABELLED_SCHEMA)
    )
    result = identical_models.judge(pa.array(["some"]))[0].as_py()
    assert (result["lang_pred"], result["score"]) == ("aa", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    untrained_models = train_language_models(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        identify_language(create_documents_df(spark, [(1, "text")]), untrained_models)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_language(create_documents_df(spark, []), untrained_models).collect()
        == []
    )


def test_enforces_training_limits_without_dropping_rare_languages(spark):
    rows = [*(("aa", chr(0x4E00 + i)) for i in range(500)), ("bb", "b")]
    labelled_docs = spark.createDataFrame(rows, LABELLED_SCHEMA)
    assert list(
        train_language_models(labelled_docs, training_bytes=30, max_grams=31).trees
    ) == ["aa", "bb"]
    with pytest.raises(ValueError, match="max_grams"):
        train_language_models(labelled_docs, max_grams=31)


def test_identifies_language_of_held_out_documents(spark, sample_folder):
    labels = read_table(spark, sample_folder, "documents")
    rows = queries.language_id(spark, sample_folder).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
