"""Tests that sequence packings are valid, preserve all tokens, and improve on best-fit decreasing where possible."""

import struct
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakewatch.llm import queries
from stakewatch.llm.grouping_search import Island
from stakewatch.llm.packing import (
    SearchConfig,
    tokenize_into_pieces,
    migrate,
    pack,
    build_sequences,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_corpus_texts,
    with_extra_columns,
)


def count_valid_sequences(rows, capacity):
    count = 0
    for _, pieces in groupby(
        sorted(rows, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
        count += 1
    return count


def expected_pieces(reference_tokenizer, text, capacity):
    token_ids = [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]
    return [
        (start // capacity, start, token_ids[start : start + capacity])
        for start in range(0, len(token_ids), capacity)
    ]


def make_triplet_lengths(num_bins):
    """Generate lengths that exactly fill ``num_bins`` bins of size 1,000, three per bin. Best fit packs these poorly."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return rng.permutation(np.concatenate([first, second, 1000 - first - second]))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40), st.integers(0, 99))
def test_evolution_and_crossover_produce_valid_packings(lengths, seed):
    island = Island(np.array(lengths), 30, np.random.default_rng(seed))
    population = island.evolve([np.arange(len(lengths))], size=4, generations=6)
    for packing in [*population, island.crossover(population[-1], population[0])]:
        bin_loads = np.bincount(packing, lengths)
        assert (
            len(packing) == len(lengths)
            and 0 < bin_loads.min() <= bin_loads.max() <= 30
        )


def test_island_search_uses_fewer_sequences_than_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(40)
    best_fit_count = (
        Island(lengths, 1000, np.random.default_rng(0))
        .best_fit(np.full(len(lengths), -1), lengths)
        .max()
        + 1
    )
    packed = pack(
        spark.createDataFrame(zip(lengths.tolist()), "length long"),
        1000,
        SearchConfig(generations=150),
    )
    assert 40 <= count_valid_sequences(packed.collect(), 1000) < best_fit_count


def test_best_packing_migrates_to_next_island_in_same_shard(spark):
    rows = [
        (shard, island, [1], [[shard, island], [9]])
        for shard in range(2)
        for island in range(3)
    ]
    islands = spark.createDataFrame(
        rows,
        "shard long, island int, lengths array<long>, population array<array<int>>",
    )
    for row in migrate(islands, 3).collect():
        assert row.population == [
            [row.shard, row.island],
            [9],
            [row.shard, (row.island - 1) % 3],
        ]


def test_repacks_underfilled_sequences_across_shards(spark):
    packed = pack(
        spark.range(400).selectExpr("10 AS length"),
        100,
        SearchConfig(shard_pieces=100, poolings=2),
    )
    assert count_valid_sequences(packed.collect(), 100) == 40


def test_edge_case_and_duplicate_rows_round_trip_through_packing(
    spark, tokenizer, library
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "no id"),
        (20, "a " * 499),
        (21, "a " * 500),
    ]
    packed = pack(
        tokenize_into_pieces(
            with_extra_columns(create_documents_df(spark, rows), "ids", "length"),
            tokenizer,
            500,
        ),
        500,
    )
    pieces = packed.collect()
    tokens_by_sequence = {
        row.sequence_id: row.ids for row in build_sequences(packed).collect()
    }
    count_valid_sequences(pieces, 500)
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            tokens_by_sequence[row.sequence_id][row.offset :][: row.length],
        )
        for row in pieces
    ]
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in expected_pieces(library, text, 500)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("lengths", [[], [None, 0, 11, 10]], ids=["empty", "unfit"])
def test_pieces_with_invalid_length_are_left_unassigned(spark, lengths):
    pieces = with_extra_columns(
        spark.createDataFrame(zip(lengths), "length int"), "item", "row", "offset"
    )
    actual = {
        row.length: (row.offset, row.sequence_id is None, row.item)
        for row in pack(pieces, 10).collect()
    }
    assert actual == {
        length: (0, False, "extra") if length == 10 else (None, True, "extra")
        for length in lengths
    }


def test_packs_sample_corpus_close_to_lower_bound(spark, library, sample_folder):
    rows = queries.best_fit_packing(spark, sample_folder).collect()
    assert (
        count_valid_sequences(rows, 4096) <= sum(row.length for row in rows) // 4096 + 2
    )
    assert sorted(row[:5] for row in rows) == [
        (
            doc_id,
            piece,
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for doc_id, text in sorted(read_corpus_texts(sample_folder).items())
        for piece, start, token_ids in expected_pieces(library, text, 4096)
    ]
