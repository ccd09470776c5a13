"""Tests that SimHash fingerprints match a reference implementation and that the trie search matches brute force."""

import random
import string
from itertools import combinations, combinations_with_replacement

import pytest
from xxhash import xxh64_intdigest

from stakewatch.llm import queries
from stakewatch.llm.hamming_trie import compute_error_budgets, find_hamming_components
from stakewatch.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    connected_components,
    create_documents_df,
    generate_text,
    read_corpus_texts,
    with_extra_columns,
    split_words,
)
from tests.support.compare import assert_same_rows


def reference_simhash(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    return connected_components(
        fingerprints,
        ((a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance),
    )


def signed(value):
    return value - (value >> 63 << 64)


def test_every_error_distribution_fits_at_least_one_trie_budget():
    start_bits = [0, 12, 25, 38, 51]
    budgets = compute_error_budgets(start_bits)
    for error_bits in combinations_with_replacement(start_bits, 4):
        assert any(
            all(
                sum((bit - start_bit) % 64 < depth for bit in error_bits)
                <= budget[depth]
                for depth in range(65)
            )
            for start_bit, budget in zip(start_bits, budgets)
        )


@pytest.mark.parametrize(
    ("distance", "pair_rows"), [(4, 4096), (4, 150), (0, 4096), (7, 4096)]
)
def test_trie_search_matches_brute_force(spark, distance, pair_rows):
    rng = random.Random(distance)
    centroids = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    repeated_centroids = [*centroids * 15, *[centroids[-1]] * 600]
    values = {
        centroid ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 7)))
        for centroid in repeated_centroids
    }
    fingerprints = dict(enumerate(values))
    fingerprints_df = spark.createDataFrame(
        enumerate(map(signed, fingerprints.values())), ["node", "fingerprint"]
    )
    roots = dict(
        find_hamming_components(fingerprints_df, distance, pair_rows).collect()
    )
    assert {
        node: roots.get(node, node) for node in fingerprints
    } == cluster_by_hamming_distance(fingerprints, distance)


def test_assigns_groups_to_edge_case_and_duplicate_rows(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 900),
                generate_text(1, 901).upper(),
                generate_text(2, 900),
            ],
            start=-3,
        )
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = cluster_by_hamming_distance(fingerprints, 4)
    rows = [*texts.items(), (1, texts[1])]
    assert groups[9] == 8 and groups[-1] == -3
    docs = with_extra_columns(
        create_documents_df(spark, [*rows, (None, "")]),
        "fingerprint",
        "node",
        "component_id",
    )
    expected = [
        (doc_id, signed(fingerprints[doc_id]), groups[doc_id]) for doc_id, _ in rows
    ]
    assert_same_rows(find_near_duplicate_groups(docs), [*expected, (None, 0, None)])


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1, 50)),
        (3, generate_text(1, 50)),
        (3, generate_text(1, 50)),
        (4, generate_text(2, 50)),
        (None, "no id"),
    ]
    deduplicated = drop_near_duplicates(
        with_extra_columns(create_documents_df(spark, rows), "component_id")
    )
    assert_same_rows(
        deduplicated,
        [(3, generate_text(1, 50), "extra"), (4, generate_text(2, 50), "extra")],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_folder):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_corpus_texts(sample_folder).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in cluster_by_hamming_distance(fingerprints, 4).items()
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, sample_folder), expected)
