"""Hamming-distance self-join of 64-bit fingerprints, using a dual-tree traversal of a binary trie.

The traversal visits pairs of nodes at equal depth. Taking different branches adds one bit error, and a pair is pruned
as soon as it exceeds the error budget. Spark traverses the upper levels, with one row per fingerprint per node pair,
until a pair is small enough to process in a single task.

Allowing the full budget at the root would prune almost nothing in the upper levels. Instead, the bits are split into
``max_distance + 1`` cyclic blocks: for any two matching fingerprints there is a starting block such that the first
j blocks contain fewer than j errors, for every j (the cycle lemma of Dvoretzky and Motzkin, 1947). Building one trie
per starting block, with a budget that grows by one per block, therefore finds every match.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

from stakewatch.llm.arrays import (
    columns_to_numpy,
    lengths_to_offsets,
    compute_run_lengths,
    sum_runs,
)
from stakewatch.llm.columns import hash_bucket, compute_num_buckets
from stakewatch.operators.components import connected_components, union_sets
from stakewatch.scratch import Store, intermediates

MAX_PAIR_ROWS = 4096
_BITS = 64
_LEVELS_PER_STEP = 4
_TASK_ROWS = 100_000
_FRONTIER_PAIRS = 100_000
# A node pair is identified by its trie, its depth, and the two nodes' key prefixes.
_NODE_PAIR_COLUMNS = ["trie", "depth", "low", "high"]


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int, pair_rows: int = MAX_PAIR_ROWS
) -> DataFrame:
    """Find the connected components of distinct fingerprints that differ in at most ``max_distance`` bits.

    Returns each ``node`` whose ``fingerprint`` has a match, with the smallest node of its component as ``root``.
    No task receives a pair of trie nodes covering more than ``pair_rows`` fingerprints. Tasks return star graphs
    (node-to-root edges), so a dense cluster is never materialized as all of its pairs.
    """
    if not 0 <= max_distance < _BITS or pair_rows < 2:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS - 1}, and pair_rows at least 2"
        )
    block_starts = [
        _BITS * block // (max_distance + 1) for block in range(max_distance + 1)
    ]
    budgets = compute_error_budgets(block_starts)

    def find_edges(rows: pa.Table) -> pa.Table:
        return _traverse_lower_levels(budgets, rows)

    with intermediates(fingerprints.sparkSession, "trie") as store:
        pairs = _traverse_upper_levels(
            _rotate_fingerprints(fingerprints, block_starts), budgets, pair_rows, store
        )
        tasks = pairs.withColumn(
            "task",
            hash_bucket(
                compute_num_buckets(pairs, pairs.count(), _TASK_ROWS),
                *_NODE_PAIR_COLUMNS,
            ),
        ).groupBy("task")
        return connected_components(
            tasks.applyInArrow(find_edges, "node long, root long")
        )


def compute_error_budgets(block_starts: list[int]) -> np.ndarray:
    """Return the error budget for each trie and depth from 0 to 64: the number of blocks started after the first."""
    block_offsets = [
        [(start - origin) % _BITS for start in block_starts if start != origin]
        for origin in block_starts
    ]
    return np.array(
        [
            np.searchsorted(sorted(offsets), np.arange(_BITS + 1))
            for offsets in block_offsets
        ]
    )


def _rotate_fingerprints(fingerprints: DataFrame, block_starts: list[int]) -> DataFrame:
    keys = [
        shiftleft("fingerprint", shift).bitwiseOR(
            shiftrightunsigned("fingerprint", -shift)
        )
        for shift in block_starts
    ]
    return fingerprints.select("node", posexplode(array(*keys)).alias("trie", "key"))


def _key_prefix(depth: int) -> Column:
    return shiftrightunsigned("key", _BITS - depth)


def _assign_node_pairs(df: DataFrame, depth: int, other_prefix: Column) -> DataFrame:
    """Assign each key to the node pair formed by its own prefix at ``depth`` and ``other_prefix``."""
    prefix = _key_prefix(depth)
    low = least(prefix, other_prefix).alias("low")
    high = greatest(prefix, other_prefix).alias("high")
    return df.select(
        "trie",
        lit(depth).alias("depth"),
        low,
        high,
        (prefix > other_prefix).alias("is_high"),
        "key",
        "node",
    )


def _traverse_upper_levels(
    keys: DataFrame, budgets: np.ndarray, pair_rows: int, store: Store
) -> DataFrame:
    depth = _BITS // len(budgets)
    pairs = _assign_node_pairs(keys, depth, _key_prefix(depth))
    finished = []
    while True:
        has_both_nodes = expr(
            "low = high OR (bool_or(is_high) AND NOT bool_and(is_high)) AS has_both_nodes"
        )
        sizes = pairs.groupBy(_NODE_PAIR_COLUMNS).agg(
            count("*").alias("size"), has_both_nodes
        )
        oversized = store(sizes.where(col("size") > pair_rows))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, pairs)
        finished.append(pairs.join(oversized, _NODE_PAIR_COLUMNS, "left_anti"))
        next_depth = min(depth + _LEVELS_PER_STEP, _BITS)
        pairs = store(
            _descend(
                pairs.join(
                    oversized.where("has_both_nodes"), _NODE_PAIR_COLUMNS, "left_semi"
                ),
                depth,
                next_depth,
                budgets,
            )
        )
        depth = next_depth


def _descend(
    pairs: DataFrame, depth: int, next_depth: int, budgets: np.ndarray
) -> DataFrame:
    """Pair each key's node at ``next_depth`` with the other node's descendants that are within the error budget."""
    first_descendant = shiftleft(expr("if(is_high, low, high)"), next_depth - depth)
    candidates = pairs.withColumn(
        "other",
        explode(
            sequence(
                first_descendant, first_descendant + ((1 << (next_depth - depth)) - 1)
            )
        ),
    )
    errors = bit_count(_key_prefix(next_depth).bitwiseXOR(col("other")))
    max_errors = lit(budgets[:, next_depth].tolist())[col("trie")]
    return _assign_node_pairs(
        candidates.where(errors <= max_errors), next_depth, col("other")
    )


def _traverse_lower_levels(budgets: np.ndarray, rows: pa.Table) -> pa.Table:
    """Traverse all node pairs of a task together. Sorting the keys makes each trie node a contiguous row range."""
    *pair_columns, is_high, keys, nodes = columns_to_numpy(
        rows, *_NODE_PAIR_COLUMNS, "is_high", "key", "node"
    )
    order = np.lexsort([keys.view(np.uint64), is_high, *pair_columns])
    tries, depths, lows, highs = (column[order] for column in pair_columns)
    sizes = compute_run_lengths(tries, depths, lows, highs)
    starts = lengths_to_offsets(sizes)[:-1]
    ends = lengths_to_offsets(sizes)[1:]
    low_ends = ends - sum_runs(is_high[order], sizes)
    high_starts = np.where(lows[starts] == highs[starts], starts, low_ends)
    frontier = np.stack([starts, low_ends, high_starts, ends, np.zeros_like(starts)])

    roots = _traverse_frontier(keys[order].view(np.uint64), tries, budgets, frontier)
    is_non_root = roots != np.arange(len(roots))
    return pa.table(
        {"node": nodes[order[is_non_root]], "root": nodes[order[roots[is_non_root]]]}
    )


def _traverse_frontier(
    keys: np.ndarray, tries: np.ndarray, budgets: np.ndarray, frontier: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    Each column of ``frontier`` holds two row ranges and their error count.
    """
    zero_prefix_sums = [
        lengths_to_offsets((keys >> bit) & 1 == 0).astype(np.int32)
        for bit in reversed(range(_BITS))
    ]
    roots = np.arange(len(keys))
    stack = [(0, frontier)]
    while stack:
        depth, pairs = stack.pop()
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])]
        pairs = pairs[:, pairs[4] <= budgets[tries[pairs[0]], depth]]
        # When both nodes hold a single key, compute the Hamming distance directly instead of descending.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        first = pairs[0, is_leaf_pair]
        second = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(keys[first] ^ keys[second]) <= budgets.max()
        roots = union_sets(roots, first[is_match], second[is_match])
        if not is_leaf_pair.all():
            children = _expand_child_pairs(
                pairs[:, ~is_leaf_pair], zero_prefix_sums[depth]
            )
            chunks = np.array_split(
                children, children.shape[1] // _FRONTIER_PAIRS + 1, axis=1
            )
            stack.extend((depth + 1, chunk) for chunk in chunks)
    return roots


def _expand_child_pairs(pairs: np.ndarray, zero_prefix_sums: np.ndarray) -> np.ndarray:
    def split_range(start: np.ndarray, end: np.ndarray) -> tuple[tuple, tuple]:
        split = start + zero_prefix_sums[end] - zero_prefix_sums[start]
        return (start, split), (split, end)

    (first_zero, first_one), (second_zero, second_one) = split_range(
        *pairs[0:2]
    ), split_range(*pairs[2:4])
    errors = pairs[4]
    return np.hstack(
        [
            np.stack([*first_zero, *second_zero, errors]),
            np.stack([*first_one, *second_one, errors]),
            np.stack([*first_zero, *second_one, errors + 1]),
            # Skip self-pairs, for which this is a symmetric duplicate of the pair above.
            np.stack([*first_one, *second_zero, errors + 1])[:, pairs[0] != pairs[2]],
        ]
    )
