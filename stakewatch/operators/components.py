"""Connected components of a graph given as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It converges in about log n iterations regardless of graph diameter, and the
number of edges never grows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from stakewatch.functions.batches import coalesce_batches
from stakewatch.operators.joins import join_many_to_one
from stakewatch.scratch import iterations, materialize

EDGES_PER_MERGE = 250_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with the smallest node in its component as ``root``.

    Tasks first merge ``edges_per_merge`` edges at a time into stars, which saves iterations and needs no shuffle.
    """
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).where("node > root")
    with iterations(edges.sparkSession, "components") as checkpoint:
        stars = checkpoint(oriented)
        coalesced = stars.coalesce(stars.count() // edges_per_merge + 1)
        stars = checkpoint(
            coalesced.mapInArrow(
                lambda batches: _to_stars(batches, edges_per_merge), stars.schema
            )
        )
        while not _is_star_forest(stars):
            stars = checkpoint(_small_star(checkpoint(_large_star(stars))))
        return materialize(stars.union(stars.select("root", "root").distinct()))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of ``left[i]`` and ``right[i]`` with vectorized union-find and return the updated roots.

    ``roots`` maps each index to the smallest element of its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_stars(
    batches: Iterator[pa.RecordBatch], edges_per_merge: int
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, edges_per_merge):
        nodes = pa.concat_arrays(edges.columns).unique().sort()
        indices = np.arange(len(nodes))
        roots = union_sets(
            indices,
            *(pc.index_in(column, nodes).to_numpy() for column in edges.columns),
        )
        yield pa.record_batch([nodes, nodes.take(roots)], schema=edges.schema).filter(
            roots != indices
        )


def _with_min_neighbor(edges: DataFrame, key: str) -> DataFrame:
    """Add the minimum neighbor of each edge's ``key`` endpoint as ``lowest``, or null if no neighbor is smaller."""
    min_neighbors = edges.groupBy(col("node").alias(key)).agg(
        F.min("root").alias("lowest")
    )
    return join_many_to_one(edges, min_neighbors, [key], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return (
        _with_min_neighbor(edges, "root")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    edges_with_min = _with_min_neighbor(edges, "node")
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root, and every root only to itself."""
    pointers = edges.union(edges.select("root", "root"))
    return (
        pointers.groupBy("node")
        .agg(expr("min(root) < max(root) AS is_torn"))
        .where("is_torn")
        .isEmpty()
    )
