"""Tests that lockstep groups are exact for any ``crowd_size`` and that connected components handle long chains.

A bet signature (the ``mark`` column) identifies a combination of settlement time and stake.
"""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stakewatch.analytics.lockstep import generate_candidate_pairs, find_lockstep_groups
from stakewatch.operators.components import connected_components
from stakewatch.plans.reports_sql import LOCKSTEP_MEMBER_GROUPS
from stakewatch.scratch import materialize
from stakewatch.sources.archive import Archive
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import BASE_BUSINESS_TIME, make_bet, write_archive


@pytest.fixture(scope="module")
def mixed_folder(tmp_path_factory):
    """Write an archive in which members have a random mix of frequent and rare bet signatures."""
    rng, member_signatures = Random(11), []
    for member_id in range(150):
        signatures = rng.sample(range(9), rng.randint(0, 4)) + rng.sample(
            range(9, 90), rng.randint(0, 4)
        )
        member_signatures += [
            (f"member{member_id}", signature)
            for signature in signatures + signatures[:1]
        ]
    bets = [
        make_bet(
            seq,
            username,
            1 + signature % 2,
            settle_time=BASE_BUSINESS_TIME + timedelta(seconds=signature // 2),
        )
        for seq, (username, signature) in enumerate(member_signatures)
    ]
    return write_archive(tmp_path_factory.mktemp("lockstep"), bet_records=bets)


@pytest.mark.parametrize("crowd_size", [1, 4, 16, 1000])
def test_lockstep_groups_are_independent_of_crowd_size(spark, mixed_folder, crowd_size):
    groups_df = find_lockstep_groups(
        Archive(spark, mixed_folder).bets, crowd_size=crowd_size
    )
    assert_matches_sql(groups_df, LOCKSTEP_MEMBER_GROUPS, mixed_folder)


def test_large_group_is_counted_without_enumerating_pairs(spark):
    """All 60,000 members share three signatures, and each shares a fourth with exactly one other member."""
    bets_df = spark.range(60_000).selectExpr(
        "format_string('m%05d', id) AS username",
        "'BET_SETTLED' AS event_type",
        "TIMESTAMP_NTZ '2024-01-15 10:00:00' AS settle_time",
        "explode(array(1, 2, 3, 4 + id div 2)) AS valid_bet_amount",
    )
    summary_df = (
        find_lockstep_groups(bets_df)
        .groupBy("group_name", "group_size", "link_count")
        .count()
    )
    assert_same_rows(summary_df, [("m00000", 60_000, 59_999, 60_000)])


def test_frequent_signatures_do_not_cause_candidate_pair_explosion(spark):
    """Self-joining these 40,000 members on individual signatures would produce 7.8 million candidate pairs."""
    rng = Random(4)
    members_by_triple = defaultdict(list)
    neighbours = defaultdict(set)
    signatures_by_member = {
        f"m{member_id}": sorted(rng.sample(range(1, 2001), 6))
        for member_id in range(40_000)
    }
    for username, signatures in signatures_by_member.items():
        for triple in combinations(signatures, 3):
            members_by_triple[triple].append(username)
    for src, dst in (
        pair
        for usernames in members_by_triple.values()
        for pair in combinations(usernames, 2)
    ):
        neighbours[src].add(dst)
        neighbours[dst].add(src)

    members_df = spark.createDataFrame(
        pa.table(
            {
                "username": list(signatures_by_member),
                "marks": list(signatures_by_member.values()),
            }
        )
    )
    cohort_signatures_df = members_df.selectExpr(
        "username AS cohort", "explode(marks) AS mark", "120 AS holders"
    )
    assert generate_candidate_pairs(cohort_signatures_df, 3, materialize).count() < 1000
    literal_exprs = (
        "'BET_SETTLED' AS event_type",
        "TIMESTAMP_NTZ '2024-01-15 10:00:00' AS settle_time",
    )
    groups_df = find_lockstep_groups(
        members_df.selectExpr(
            "username", *literal_exprs, "explode(marks) AS valid_bet_amount"
        )
    )
    assert_same_rows(
        groups_df.select("username", "link_count"),
        [(name, len(linked)) for name, linked in neighbours.items()],
    )


def test_connected_components_merges_long_chains_across_partitions(spark):
    node_id_template = "(id {}) * 7919 % 3001"
    edges_df = (
        spark.range(3000)
        .where("id <> 999")
        .selectExpr(node_id_template.format(""), node_id_template.format("+ 1"))
    )
    components_df = connected_components(
        edges_df.toDF("one", "other").repartition(8), edges_per_merge=400
    )
    summary_df = (
        components_df.groupBy("root")
        .agg(count("*"), F.min("node") == col("root"))
        .drop("root")
    )
    assert_same_rows(summary_df, [(1000, True), (2001, True)])
