"""Skew-aware joins that avoid sending all rows of a hot key to one task.

Spark's AQE skew join optimization does not cover these cases: it cannot split a full outer join, and it is
skipped when the join is followed by an aggregation on the join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stakewatch.operators.skew import GROUP_HASH, GroupSample, group_hash
from stakewatch.settings import MAX_BROADCAST_BYTES

_BYTES_PER_VALUE = 16


def join_many_to_one(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join to a lookup table that has at most one row per key.

    Hot keys use a broadcast join to avoid shuffling their rows. The broadcast has one row per hot key, and the
    number of hot keys is bounded. The remaining keys use a regular join.
    """
    keys = list(keys)
    hot_groups = GroupSample(df, keys).hot_groups()
    if not hot_groups:
        return df.join(lookup, keys, how)
    hot_joined = df.where(hot_groups.holds_row).join(
        broadcast(lookup.where(hot_groups.holds_row)), keys, how
    )
    return (
        df.where(~hot_groups.holds_row).join(lookup, keys, how).unionByName(hot_joined)
    )


def join_stored_table(
    df: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a flat, stored table if its estimated size allows; otherwise use ``join_many_to_one``."""
    if _can_broadcast(stored):
        return df.join(broadcast(stored), list(keys), how)
    return join_many_to_one(df, stored, keys, how)


def prune_to_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` to the keys in ``keys_df`` if their hashes can be broadcast. Unmatched rows may remain."""
    key_hashes = keys_df.select(group_hash(keys)).distinct()
    if not _can_broadcast(key_hashes):
        return df
    return (
        df.select("*", group_hash(keys))
        .join(broadcast(key_hashes), GROUP_HASH, "left_semi")
        .drop(GROUP_HASH)
    )


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a full outer join of two flat tables, either of which may have hot keys."""
    left, right, left_hot_parts = _join_hot_keys(left, right, list(keys))
    right, left, right_hot_parts = _join_hot_keys(right, left, list(keys))
    joined = left.join(right, list(keys), "full")
    for part in (*left_hot_parts, *right_hot_parts):
        joined = joined.unionByName(part, allowMissingColumns=True)
    return joined


def _join_hot_keys(
    df: DataFrame, other: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Return both inputs without the hot keys of ``df``, plus the outer join results for those keys."""
    hot_groups = GroupSample(df, keys).hot_groups()
    if not hot_groups:
        return df, other, []
    hot_df = df.where(hot_groups.holds_row)
    hot_other = other.where(hot_groups.holds_row)
    # Shuffle if the other side is too large to broadcast; AQE can split a skewed left join, unlike a full join.
    joined = hot_df.join(
        broadcast(hot_other) if _can_broadcast(hot_other) else hot_other, keys, "left"
    )
    # A key whose hash collides with a hot key's may have no rows in ``hot_df``.
    unmatched = hot_other.join(hot_df.select(*keys).distinct(), keys, "left_anti")
    return (
        df.where(~hot_groups.holds_row),
        other.where(~hot_groups.holds_row),
        [joined, unmatched],
    )


def _can_broadcast(df: DataFrame) -> bool:
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_size_sql = " + ".join([f"{_BYTES_PER_VALUE * len(df.columns)}L", *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[
        0
    ] <= MAX_BROADCAST_BYTES.of(df.sparkSession)
