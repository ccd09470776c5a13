"""Tests that the pigeonhole similarity join finds exactly the same pairs as a brute-force comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stakewatch.llm import queries, queries_sql
from stakewatch.llm.embedding_dedup import JoinLayout, find_near_duplicate_vectors
from tests.llm.texts import connected_components, with_extra_columns
from tests.support.compare import assert_matches_sql, assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(dimensions):
    """Generate clusters with many cosine similarities near the threshold, one dense cluster, and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(40, dimensions))
    near_threshold = centroids[rng.integers(40, size=400)] + 0.23 * rng.normal(
        size=(400, dimensions)
    )
    dense_cluster = centroids[0] + 0.01 * rng.normal(size=(200, dimensions))
    vectors = np.vstack([near_threshold, dense_cluster]) * rng.uniform(
        0.1, 10, size=(600, 1)
    )
    return rng.permutation(np.vstack([vectors, vectors[::7], vectors[::14]])).astype(
        np.float32
    )


def as_table(vectors):
    return pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})


@pytest.mark.parametrize(
    ("dimensions", "layout"),
    [
        (64, JoinLayout(cell_rows=100, tile_rows=150)),
        (10, JoinLayout(block_dimensions=3, sample_rows=50, cell_rows=20)),
    ],
)
def test_link_counts_and_components_match_brute_force(spark, dimensions, layout):
    vectors = make_clustered_vectors(dimensions)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    result = find_near_duplicate_vectors(
        spark.createDataFrame(as_table(vectors)), layout=layout
    )
    assert_same_rows(
        result,
        [
            (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
            for vec_id, root in roots.items()
        ],
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    similar_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (22, None),
    ]
    unmatched_rows = [(23, [-1.0, -1.0]), (24, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    vectors = with_extra_columns(
        spark.createDataFrame(
            [*enumerate(invalid_vectors), *similar_rows, *unmatched_rows], SCHEMA
        ),
        "vector",
        "n_links",
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 23, 24]
    ]
    expected_cluster = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert_same_rows(
        find_near_duplicate_vectors(vectors),
        [*expected_singletons, *expected_cluster, (None, 0, None, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_report_matches_reference_sql(spark, tmp_path):
    pq.write_table(
        as_table(make_clustered_vectors(64)[:300]), tmp_path / "embeddings.parquet"
    )
    report = queries.embedding_near_dedup(spark, str(tmp_path))
    assert_matches_sql(report, queries_sql.EMBEDDING_NEAR_DEDUP_SQL, str(tmp_path))
