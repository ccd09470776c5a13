"""Tests that every pipeline stage is applied and clean documents pass through unchanged. The credential is fake."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from stakewatch.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_extra_columns
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_cleans_injected_quality_issues_before_packing(spark, library, tmp_path):
    passage = generate_text(99, 60)
    clean = {
        1: generate_text(1, 900),
        2: f"{generate_text(2, 80)}\n{passage}",
        3: generate_text(3, 5000),
    }
    dropped = {
        4: None,
        5: "12345 !!!",
        6: "完全不同的文字",
        7: clean[1],
        8: generate_text(1, 901),
        9: generate_text(3, 40),
    }
    dirty = {
        10: f"first {passage} {generate_text(10, 80)}",
        11: f"{generate_text(11, 30)} password=not-a-real-one-123 end",
    }
    sanitized = {
        10: f"first {generate_text(10, 80)}",
        11: f"{generate_text(11, 30)} password=[SECRET] end",
    }
    rows = [
        (key, text, "aa" if key in clean else None, "web", 0)
        for key, text in (clean | dropped | dirty).items()
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected = []
    for doc_id, text in (clean | sanitized).items():
        token_ids = np.array(
            [*library.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(token_ids[start : start + 4096]))
            for start in range(0, len(token_ids), 4096)
        ]
    result = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "start", "ids_crc32"
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("substring_dedup", [1, 2, 3, 3, 4, None]),
        ("secret_scan", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_returns_document_columns(spark, name, kept):
    texts = [
        (1, None),
        (2, ""),
        (3, "kalo mi"),
        (3, "kalo mi"),
        (4, EDGE_CASE_TEXTS[-1]),
        (None, "rentu sha"),
    ]
    rows = [
        (doc_id, text, "aa", None, None if text is None else len(text))
        for doc_id, text in texts
    ]
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA),
        "bits_per_byte",
        "component_id",
        "n_removed",
        "secrets",
    )
    result = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, "unused")
    assert tuple(result.columns) == DOCUMENT_COLUMNS
    assert_same_rows(
        result, [next(row for row in rows if row[0] == key) for key in kept]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
