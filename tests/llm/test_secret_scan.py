"""Tests that rule-based spans match Python's ``re`` and that the Markov models flag only random tokens.

All credentials in this module are fake.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col, lit

from stakewatch.llm import queries
from stakewatch.llm.corpus import read_table
from stakewatch.llm.secret_model import RandomnessModel, generate_labelled_samples
from stakewatch.llm.secret_scan import redact, scan_secrets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_corpus_texts,
    with_extra_columns,
)
from tests.support.plans import get_physical_plan

PLAIN_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é🙂",
        ".",
    ),
    *(
        "AKIA",
        "EXAMPLE",
        "0123456",
        "deadbeef",
        "0a1b2c3d4e5f6071",
        "short",
        "not-a-real-value",
    ),
]
IDENTIFIERS = [
    "getUserAccountBalanceById",
    "internationalization_settings",
    "MAXIMUM_RETRY_INTERVAL_SECONDS",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/documentation",
    "quarterly-report-final-2024",
    "Donaudampfschifffahrtsgesellschaft",
    "-" * 40,
]


def reference_secret_spans(text, whole_match=False):
    matches = [
        (match.start(0 if whole_match else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(PLAIN_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, sample_folder):
    return RandomnessModel.fit(
        generate_labelled_samples(
            read_table(spark, sample_folder, "documents"), max_documents=300
        )
    )


def test_rule_spans_and_redaction_match_python_reference(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        "é token=0123456789abcdef " * 5000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    scanned = scan_secrets(
        with_extra_columns(create_documents_df(spark, rows), "secrets", "span"), model
    )
    actual = scanned.withColumn(
        "redacted", redact(col("text"), col("secrets"), "\x01")
    ).collect()
    assert len(actual) == len(rows) and not any(
        node in get_physical_plan(scanned) for node in ("Python", "Exchange")
    )
    for row in actual:
        rule_spans = [
            (span.kind, span.start, span.end)
            for span in row.secrets
            if span.kind != "random"
        ]
        assert rule_spans == reference_secret_spans(row.text)
        redacted_offsets = {
            i for span in row.secrets for i in range(span.start, span.end)
        }
        remaining_text = row.text and "".join(
            char for i, char in enumerate(row.text) if i not in redacted_offsets
        )
        assert (row.redacted and row.redacted.replace("\x01", "")) == remaining_text


def test_merges_overlapping_spans_into_one_placeholder(spark, model):
    docs = create_documents_df(
        spark, [(1, 'é token = "0a1b2c3d4e5f60718293" or x7Qp2LmZ9vKd4RtYb8WnC3hJ.')]
    )
    row = (
        scan_secrets(docs, model)
        .select("secrets.kind", redact(col("text"), col("secrets")))
        .first()
    )
    assert tuple(row) == (
        ["assign", "hex", "random"],
        'é token = "[SECRET]" or [SECRET].',
    )


def test_model_flags_unseen_random_tokens_but_not_identifiers(spark, model):
    rng = random.Random(1)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    scanned = scan_secrets(
        create_documents_df(spark, enumerate(keys + IDENTIFIERS)), model
    )
    flagged = {row.text for row in scanned.collect() if row.secrets}
    assert flagged <= set(keys) and len(flagged) >= 0.97 * len(keys)


def test_model_learns_from_training_labels(spark):
    rows = [
        ("abababab", True),
        ("cdcdcdcd", False),
        (None, True),
        ("", False),
        ("ab", None),
        ("é🙂", False),
    ] * 20
    trained_model = RandomnessModel.fit(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    scores = [trained_model.score(lit(token)) for token in ("baba", "dcdc", "")]
    random_score, non_random_score, empty_score = spark.range(1).select(scores).first()
    assert random_score > empty_score == 0 > non_random_score


def test_model_fitted_on_empty_input_flags_nothing(spark):
    untrained_model = RandomnessModel.fit(
        generate_labelled_samples(create_documents_df(spark, []))
    )
    assert scan_secrets(create_documents_df(spark, []), untrained_model).collect() == []
    assert (
        scan_secrets(
            create_documents_df(spark, [(1, "x7Qp2LmZ9vKd4RtYb8WnC3hJ")]),
            untrained_model,
        )
        .first()
        .secrets
        == []
    )


def test_report_matches_python_reference_and_flags_no_ordinary_words(
    spark, sample_folder
):
    texts = read_corpus_texts(sample_folder)
    rows = queries.secret_scan(spark, sample_folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_secret_spans(texts[row.doc_id], whole_match=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(span[0] == rule[0] for span in spans) for rule in PLAIN_RULES
        ]
        for start, end in re.findall(r"random:(\d+):(\d+)", row.spans):
            assert not texts[row.doc_id][int(start) : int(end)].isalpha()


def test_reported_assignment_spans_start_at_keyword(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ("password=not-a-real-value", "assign:0:25"),
        ('é🙂 "API_KEY" : "0a1b2c3d4e5f6071"', "assign:4:32,hex:16:32"),
        (
            "Secret=AKIAEXAMPLEEXAMPLE token:twelve-chars",
            "assign:0:25,access:7:25,assign:26:44",
        ),
        ("0a1b2c3d4e5f607apikey=twelve-chars", "hex:0:16,assign:15:34"),
        ("password = eleven-char", ""),
        ("token=secret: not-a-real-value", ""),
        (None, ""),
    ]
    create_documents_df(spark, enumerate(text for text, _ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    for row, (_, expected_spans) in zip(rows, cases, strict=True):
        assert (row.spans, row.base_sha256) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            expected_spans.count(kind) for kind, *_ in PLAIN_RULES
        ]
