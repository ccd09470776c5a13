"""Find near-duplicate embeddings with an exact similarity join, using the pigeonhole principle over subspaces.

Each block of rotated coordinates is range-joined on its grid: a vector is assigned to a home cell and replicated to
the higher-numbered cells within the block's distance threshold. Candidate pairs are verified on the full vectors in
the task that finds them. A pair counts only in the first block that matches it, which deduplicates across blocks
without materializing pairs. Each task returns per-vector link counts and its local components as node-to-root edges.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    forall,
    inline,
    lit,
    size,
    when,
)

from stakewatch.llm.arrays import columns_to_numpy, build_list_array
from stakewatch.llm.columns import deterministic_rand
from stakewatch.llm.subspaces import Subspaces, normalize_vectors
from stakewatch.operators.components import connected_components, union_sets
from stakewatch.operators.joins import join_many_to_one, join_stored_table
from stakewatch.scratch import Store, intermediates, materialize

MIN_COSINE = 0.95
_SUBMATRIX_SIZE = 512
_SAMPLE_MARGIN = 100
_ASSIGNMENT_BATCH_SIZE = 512
_CELL_COLUMNS = ["block", "cell"]
_LINKS_SCHEMA = "node long, n_links long, root long"


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the similarity join. They do not affect the results.

    Grids are fitted on at most ``sample_rows`` vectors, targeting ``cell_rows`` vectors per cell. A cell with more
    than ``tile_rows`` rows, including replicas, is split into parts, and each task processes one pair of parts.
    """

    block_dimensions: int = 8
    sample_rows: int = 4096
    cell_rows: int = 8192
    tile_rows: int = 32_768


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Link all pairs of ``embedding`` vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors it links to), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether it has that smallest id).

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or has a null id.
    A null id also gets a null component and is not kept. Vectors of different dimensions never link. Rows with the
    same id are deduplicated to their smallest valid vector in sort order. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    spark = vectors.sparkSession
    valid_vector = when(
        col("vec_id").isNotNull() & _is_finite_nonzero("embedding"), col("embedding")
    )
    with intermediates(spark, "embeddings") as store:
        vectors_by_id = store(
            vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
                F.min(valid_vector).alias("vector")
            )
        )
        grouped = vectors_by_id.dropna().groupBy("vector")
        distinct_vectors = store(
            grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        link_dfs = [
            _similarity_join(
                distinct_vectors.where(size("vector") == dimensions),
                count,
                min_cosine,
                layout,
                store,
            )
            for dimensions, count in distinct_vectors.groupBy(size("vector"))
            .count()
            .where("count > 1")
            .collect()
        ]
        links = store(
            reduce(
                DataFrame.union,
                link_dfs,
                spark.createDataFrame([], _LINKS_SCHEMA).limit(0),
            )
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        roots = connected_components(links.select("node", "root"))
        nodes = distinct_vectors.join(degrees, "node", "left").join(
            roots, "node", "left"
        )
        return materialize(
            join_many_to_one(vectors_by_id, nodes, ["vector"], "left").selectExpr(
                "vec_id",
                "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
                "coalesce(root, node, vec_id) AS component_id",
                "coalesce(vec_id = component_id, false) AS kept",
            )
        )


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(
        vector_col, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector_col, lambda value: value != 0)


def _similarity_join(
    vectors: DataFrame, count: int, min_cosine: float, layout: JoinLayout, store: Store
) -> DataFrame:
    """Find the links among ``count`` distinct vectors of the same dimension."""
    oversampled = vectors.where(
        deterministic_rand("node") < (2 * layout.sample_rows + _SAMPLE_MARGIN) / count
    )
    sample = (
        oversampled.orderBy(deterministic_rand("node"))
        .limit(layout.sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    num_cells = -(-count // layout.cell_rows)
    subspaces = Subspaces.fit(
        _to_unit_matrix(sample.combine_chunks()),
        min_cosine,
        layout.block_dimensions,
        num_cells,
    )

    @arrow_udf("array<struct<block: long, cell: long, is_home: boolean>>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        starts = range(0, len(batch), _ASSIGNMENT_BATCH_SIZE)
        return pa.concat_arrays(
            [
                _assign_cells(subspaces, batch.slice(start, _ASSIGNMENT_BATCH_SIZE))
                for start in starts
            ]
        )

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(subspaces, min_cosine, tile)

    assignments = store(vectors.withColumn("places", assign_cells("vector"))).select(
        *vectors.columns, inline("places")
    )
    part_counts = store(
        assignments.groupBy(_CELL_COLUMNS).agg(
            ceil(F.count("*") / layout.tile_rows).alias("parts")
        )
    )
    tiles = (
        join_stored_table(assignments, part_counts, _CELL_COLUMNS)
        .selectExpr(
            "*",
            "pmod(xxhash64(node), parts) AS part",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr(
            *assignments.columns,
            "part",
            "least(part, other) AS low_part",
            "greatest(part, other) AS high_part",
        )
        .groupBy(*_CELL_COLUMNS, "low_part", "high_part")
    )
    return tiles.applyInArrow(find_links, _LINKS_SCHEMA)


def _to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    return normalize_vectors(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _assign_cells(subspaces: Subspaces, vectors: pa.ListArray) -> pa.ListArray:
    """Assign each vector to its home cell and the higher-numbered cells in range, for every block.

    Lower-numbered cells are skipped because their nearby vectors are replicated to this vector's home cell.
    """
    points = subspaces.points(_to_unit_matrix(vectors))
    assignments = []
    for block_id, block in enumerate(subspaces.blocks):
        rows, cells = block.cells_in_range(points)
        home_cells = block.home_cells(points)[rows]
        assignments.append(
            np.stack([rows, np.full_like(rows, block_id), cells, home_cells])[
                :, cells >= home_cells
            ]
        )
    assignments = np.hstack(assignments)
    rows, blocks, cells, home_cells = np.ascontiguousarray(
        assignments[:, np.argsort(assignments[0], kind="stable")]
    )
    cell_structs = pa.StructArray.from_arrays(
        [blocks, cells, cells == home_cells], ["block", "cell", "is_home"]
    )
    return build_list_array(cell_structs, np.bincount(rows))


def _find_tile_links(
    subspaces: Subspaces, min_cosine: float, tile: pa.Table
) -> pa.Table:
    """Range-join a tile's home vectors with all of its vectors, including replicas, and verify the candidate pairs."""
    *earlier_blocks, block = subspaces.blocks[: tile["block"][0].as_py() + 1]
    is_single_part = tile["low_part"][0] == tile["high_part"][0]
    tile = tile.sort_by([("is_home", "descending")])
    nodes, copy_counts, parts, is_home = columns_to_numpy(
        tile, "node", "copies", "part", "is_home"
    )
    unit_vectors = _to_unit_matrix(tile["vector"].combine_chunks())
    points = subspaces.points(unit_vectors)
    left_factors, right_factors = block.screening_factors(points)
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    for row_slice, col_slice in _split_into_submatrices(int(is_home.sum()), len(nodes)):
        margins = left_factors[row_slice] @ right_factors[col_slice].T
        rows = np.flatnonzero(margins.max(axis=1) > 0)
        left = rows + row_slice.start
        right = np.flatnonzero((margins[rows] > 0).any(axis=0)) + col_slice.start
        is_link = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
            left[:, None] < right
        )
        if not is_link.any():
            continue
        is_link &= block.in_range(points[left], points[right]) & (
            is_single_part | (parts[left, None] != parts[right])
        )
        for earlier_block in earlier_blocks:
            is_link &= ~earlier_block.in_range(points[left], points[right])
        n_links[left] += is_link @ copy_counts[right]
        n_links[right] += copy_counts[left] @ is_link
        left_matches, right_matches = np.nonzero(is_link)
        roots = union_sets(roots, left[left_matches], right[right_matches])

    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _split_into_submatrices(
    num_home_rows: int, num_rows: int
) -> list[tuple[slice, slice]]:
    """Return bounded (row, column) slices that pair each of the first ``num_home_rows`` rows with every later row."""
    return [
        (
            slice(row_start, min(row_start + _SUBMATRIX_SIZE, num_home_rows)),
            slice(col_start, col_start + _SUBMATRIX_SIZE),
        )
        for row_start in range(0, num_home_rows, _SUBMATRIX_SIZE)
        for col_start in range(row_start, num_rows, _SUBMATRIX_SIZE)
    ]
