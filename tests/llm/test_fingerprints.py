"""Tests that scaled sketches approximate the similarity scores of the full shingle sets."""

import pytest
from pyspark.sql.functions import lit

from stakewatch.llm.fingerprints import (
    Sketcher,
    sketch_to_hex,
    containment,
    compute_corpus_containment,
    resemblance,
    with_sketch,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support.plans import get_physical_plan


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_similarity_scores(spark, first, second, sketcher=Sketcher()):
    pair = spark.range(1).select(
        lit(first).cast("string").alias("x"), lit(second).cast("string").alias("y")
    )
    sketched = with_sketch(with_sketch(pair, "x", "a", sketcher), "y", "b", sketcher)
    return tuple(
        sketched.select(
            resemblance("a", "b"), containment("a", "b"), containment("b", "a")
        ).first()
    )


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    docs = with_sketch(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
        name="all",
        sketcher=Sketcher(scale=1),
    )
    for row in (
        with_sketch(docs).withColumn("spelled", sketch_to_hex("sketch")).collect()
    ):
        assert len(row.all) == len(shingles(row.text))
        assert row.sketch == (
            [value for value in row.all if value < 2**63 // 8] or row.all[:1]
        )
        assert row.spelled == "".join(f"{value:016x}" for value in row.sketch)


def test_estimates_are_exact_at_scale_one(spark):
    first = f"{generate_text(1, 60)} {generate_text(2, 40)}"
    second = f"{generate_text(1, 60)}\n{generate_text(3, 90)}"
    a, b = shingles(first), shingles(second)
    expected = len(a & b) / len(a | b), len(a & b) / len(a), len(a & b) / len(b)
    assert compute_similarity_scores(
        spark, first, second, Sketcher(scale=1)
    ) == pytest.approx(expected)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    long_text = f"{generate_text(1, 20_000)} {generate_text(2, 1000)} {generate_text(3, 20_000)}"
    jaccard, short_in_long, long_in_short = compute_similarity_scores(
        spark, generate_text(2, 1000), long_text
    )
    assert short_in_long == 1 and jaccard == long_in_short == pytest.approx(
        1 / 41, abs=0.008
    )
    assert compute_similarity_scores(
        spark, f"{generate_text(2, 1000)} {generate_text(4, 1000)}", long_text
    )[1] == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        (None, " ", (1, 1, 1)),
        ("", "a b", (0, 1, 0)),
        ("a b", "a  b\n", (1, 1, 1)),
        ("a b", "b a", (0, 0, 0)),
    ],
)
def test_similarity_scores_for_empty_and_short_texts(spark, first, second, expected):
    assert compute_similarity_scores(spark, first, second) == expected


def test_merged_sketches_of_overlapping_parts_equal_full_text_sketch(spark):
    sketcher = Sketcher()
    word_lists = [
        split_words(generate_text(seed, length))
        for seed in range(20)
        for length in (7, 200)
    ]
    rows = [
        (" ".join(words), " ".join(words[:6]), " ".join(words[2:]))
        for words in word_lists
    ]
    parts = spark.createDataFrame(rows, "whole string, head string, tail string")
    merged = sketcher.merge(sketcher.sketch("head"), sketcher.sketch("tail"))
    assert parts.where(merged != sketcher.sketch("whole")).isEmpty()


def test_corpus_containment_uses_union_of_document_sketches(spark):
    corpus = with_sketch(
        create_documents_df(
            spark,
            [
                (1, generate_text(1, 400)),
                (2, generate_text(2, 400)),
                (2, generate_text(2, 400)),
            ],
        )
    )
    query_docs = create_documents_df(
        spark,
        [
            (7, f"{generate_text(1, 400)} {generate_text(2, 400)}"),
            (8, generate_text(3, 400)),
            (9, None),
        ],
    )
    actual = dict(compute_corpus_containment(with_sketch(query_docs), corpus).collect())
    assert actual == pytest.approx({7: 1, 8: 0, 9: 1}, abs=0.04)


def test_with_sketch_preserves_rows_and_other_columns_without_udfs_or_shuffle(spark):
    docs = with_extra_columns(
        create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a b")]),
        "sketch",
        "hash",
    )
    sketched = with_sketch(docs)
    assert sketched.columns == ["doc_id", "text", "hash", "sketch"]
    assert [len(row.sketch) for row in sketched.collect()] == [1, 1, 1]
    assert with_sketch(docs.limit(0)).collect() == []
    assert not any(
        node in get_physical_plan(sketched) for node in ("Python", "Arrow", "Exchange")
    )
