"""Tests that skew-safe joins match plain joins, respect the broadcast size limit and distribute hot keys."""

import pytest
from pyspark.sql.functions import count

from stakewatch.operators.joins import (
    full_outer_join,
    join_many_to_one,
    join_stored_table,
    prune_to_keys,
)
from stakewatch.settings import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS, session_settings
from tests.support.compare import assert_same_rows
from tests.support.plans import largest_task_share, get_physical_plan


@pytest.fixture(autouse=True)
def nothing_counts_as_small(spark):
    settings = {
        MIN_SLICE_ROWS.key: "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def create_skewed_df(spark, hot_key, num_rows, value_column):
    """Create a DataFrame in which a third of the rows have ``hot_key`` and a few have a null key."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN '{hot_key}' WHEN id % 100 > 1 THEN string(id % 700) END AS key"
    return spark.range(num_rows, numPartitions=8).selectExpr(
        key_expr, f"id AS {value_column}"
    )


@pytest.fixture
def rows(spark):
    return create_skewed_df(spark, "7", 6000, "value")


@pytest.fixture
def labels(spark):
    return spark.range(5, 900).selectExpr(
        "string(nullif(id, 11)) AS key", "id * 2 AS label"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_one_join_avoids_hot_key_skew(rows, labels, how):
    plain_df = rows.join(labels, "key", how)
    skew_safe_df = join_many_to_one(rows, labels, ["key"], how)
    assert_same_rows(skew_safe_df, plain_df)
    assert largest_task_share(skew_safe_df) < 0.15 < 0.33 < largest_task_share(plain_df)


@pytest.mark.parametrize(("limit", "shuffles"), [(10**6, False), (10**3, True)])
def test_stored_table_is_broadcast_only_within_size_limit(
    spark, rows, labels, limit, shuffles
):
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: str(limit)}):
        joined_df = join_stored_table(rows, labels, ["key"], "left")
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == shuffles
    assert_same_rows(joined_df, rows.join(labels, "key", "left"))


def test_broadcast_size_estimate_includes_key_length(spark, rows):
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: "1000"}):
        joined_df = join_stored_table(
            rows, spark.range(2).selectExpr("repeat(string(id), 600) AS key"), ["key"]
        )
    assert "SortMergeJoin" in get_physical_plan(joined_df)


@pytest.mark.parametrize("limit", [10**6, 0])
@pytest.mark.parametrize("other_hot_key", ["8", "only on the right"])
def test_full_outer_join_handles_hot_keys_on_both_sides(
    spark, rows, other_hot_key, limit
):
    right_df = create_skewed_df(spark, other_hot_key, 600, "other")
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: str(limit)}):
        assert_same_rows(
            full_outer_join(rows, right_df, ["key"]), rows.join(right_df, "key", "full")
        )


def test_full_outer_join_avoids_hot_key_skew(rows, labels):
    assert largest_task_share(full_outer_join(rows, labels, ["key"])) < 0.15
    assert largest_task_share(full_outer_join(labels, rows, ["key"])) < 0.15


def test_prune_to_keys_filters_unless_keys_exceed_broadcast_limit(spark, rows):
    subset_df = rows.where("key IS NULL OR key = '5'")
    assert_same_rows(prune_to_keys(rows, subset_df, ["key"]), subset_df)
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: "1"}):
        assert (
            prune_to_keys(rows, subset_df, ["key"]).agg(count("*")).first()[0] == 6000
        )
