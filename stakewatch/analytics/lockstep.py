"""Detection of account groups that repeatedly settle equal stakes at the same timestamp.

A *feature* (the ``mark`` column) is a (settlement time, stake) pair, and two members are linked when they share
enough features. A self-join on every feature would blow up when a popular match settles, so only *rare* features
are joined directly. Members with identical *frequent* features form a cohort that is compared and counted as one.
Cohorts with few features are joined only on *signatures*, combinations of as many features as a link requires.
Those with too many combinations are joined on single features, using prefix filtering to skip their most frequent
ones. The result is exact: no link is missed.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    when,
)

from stakewatch.functions.horizons import DAY
from stakewatch.operators.components import connected_components
from stakewatch.operators.joins import join_many_to_one
from stakewatch.operators.ledger import SETTLED
from stakewatch.scratch import Store, intermediates, materialize

_MEMBER_PAIR_COLUMNS = ["one", "other"]
_COHORT_PAIR_COLUMNS = ["one_cohort", "other_cohort"]
_MAX_SIGNATURES = 10_000
_HOLDERS_PER_SALT = 512


def find_lockstep_groups(
    bets: DataFrame, min_shared: int = 3, crowd_size: int = 16
) -> DataFrame:
    """Return each linked member with their group name, group size and number of direct links.

    ``crowd_size`` is the maximum number of members sharing a rare feature. It affects performance, not the result.
    """
    with intermediates(bets.sparkSession, "lockstep") as store:
        features = _find_shared_features(bets, store)
        rare_pairs = _count_rare_feature_overlaps(
            features.where(col("holders") <= crowd_size)
        )
        frequent_features = features.where(col("holders") > crowd_size)
        if frequent_features.isEmpty():
            edges = store(
                _build_member_edges(rare_pairs.where(col("shared") >= min_shared))
            )
        else:
            edges = store(
                _build_edges_with_frequent_features(
                    rare_pairs, frequent_features, min_shared, store
                )
            )
        groups = connected_components(edges.select(*_MEMBER_PAIR_COLUMNS)).toDF(
            "username", "group_name"
        )
        degrees = materialize(
            edges.groupBy(col("one").alias("username")).agg(
                F.sum("links").alias("link_count")
            )
        )

    group_sizes = groups.groupBy("group_name").agg(count("*").alias("group_size"))
    members = join_many_to_one(groups, group_sizes, ["group_name"]).join(
        degrees, "username"
    )
    return members.select("username", "group_name", "group_size", "link_count")


def generate_candidate_pairs(
    cohort_features: DataFrame, min_shared: int, store: Store
) -> DataFrame:
    """Return a superset of the pairs of different cohorts sharing ``min_shared`` features, possibly with duplicates.

    ``cohort_features`` has one row per ``cohort`` and feature (``mark``), with the feature's member count
    (``holders``). A cohort is *short* if it has fewer signatures than the matches it would get from joining on single
    features. Pairs involving a *long* cohort use prefix filtering: each cohort skips its ``min_shared - 1`` most
    frequent features. If two cohorts share enough features, neither skips the rarest shared one.
    """
    by_cohort = Window.partitionBy("cohort")
    combinations = (
        " * ".join(f"(size - {i}D)" for i in range(min_shared))
        + f" / {math.factorial(min_shared)}"
    )
    features = store(
        cohort_features.withColumn(
            "rank", row_number().over(by_cohort.orderBy(desc("holders"), "mark"))
        )
        .withColumn("size", count("*").over(by_cohort))
        .withColumn(
            "meetings",
            F.sum(when(col("rank") >= min_shared, col("holders"))).over(by_cohort),
        )
        .where(col("size") >= min_shared)
        .selectExpr(
            "cohort",
            "rank",
            "xxhash64(mark) AS key",
            f"{combinations} > least(meetings, {_MAX_SIGNATURES}) AS is_long",
        )
    )
    signatures = store(_generate_signatures(features.where("NOT is_long"), min_shared))
    prefix_features = features.where(col("rank") >= min_shared)
    signature_pairs = _salted_join_cohorts(signatures, signatures).where("one < other")
    return signature_pairs.union(
        _salted_join_cohorts(prefix_features, prefix_features.where("is_long"))
    )


def _find_shared_features(bets: DataFrame, store: Store) -> DataFrame:
    """Return each member's distinct features that another member also has, with the member count as ``holders``."""
    is_eligible = expr(
        f"event_type = '{SETTLED}' AND username IS NOT NULL AND valid_bet_amount > 0"
    )
    settled = bets.where(is_eligible & DAY.counts(col("settle_time")))
    features = store(
        settled.selectExpr(
            "username", "struct(settle_time, valid_bet_amount) AS mark"
        ).distinct()
    )
    shared_features = (
        features.groupBy("mark").agg(count("*").alias("holders")).where("holders > 1")
    )
    return store(join_many_to_one(features, shared_features, ["mark"]))


def _count_rare_feature_overlaps(features: DataFrame) -> DataFrame:
    """Count the features ``shared`` by each ordered pair of different members."""
    left, right = (
        features.select("mark", col("username").alias(side))
        for side in _MEMBER_PAIR_COLUMNS
    )
    return _symmetrize_pairs(
        left.join(right, "mark")
        .where("one < other")
        .groupBy(*_MEMBER_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )


def _symmetrize_pairs(pair_counts: DataFrame) -> DataFrame:
    both_directions = (
        "array_distinct(array(struct(one, other), struct(other AS one, one AS other)))"
    )
    return pair_counts.selectExpr(f"inline({both_directions})", "shared")


def _build_member_edges(pairs: DataFrame) -> DataFrame:
    """Convert pairs to edges that each add 1 to the link count of the source member (``one``)."""
    return pairs.select(*_MEMBER_PAIR_COLUMNS, lit(1).cast("long").alias("links"))


def _build_edges_with_frequent_features(
    rare_pairs: DataFrame, frequent_features: DataFrame, min_shared: int, store: Store
) -> DataFrame:
    """Build edges with the same connected components as the full graph; ``links`` sums to each member's degree."""
    members = store(_assign_cohorts(frequent_features))
    for side in _MEMBER_PAIR_COLUMNS:
        cohorts = members.select(
            col("username").alias(side), col("cohort").alias(f"{side}_cohort")
        )
        rare_pairs = rare_pairs.join(cohorts, side, "left")
    rare_pairs = store(rare_pairs)
    representatives = members.where("username = cohort")
    cohort_features = join_many_to_one(
        frequent_features, representatives, ["username"]
    ).select("cohort", "mark", "holders")
    required_pairs = (
        rare_pairs.select(*_COHORT_PAIR_COLUMNS).dropna().toDF(*_MEMBER_PAIR_COLUMNS)
    )
    overlaps = store(
        _count_cohort_overlaps(
            store(cohort_features), required_pairs, min_shared, store
        )
    )

    # Member pairs that fall short on frequent features alone but reach min_shared once rare features are added.
    combined_pairs = (
        join_many_to_one(
            rare_pairs,
            overlaps.toDF(*_COHORT_PAIR_COLUMNS, "crowded"),
            _COHORT_PAIR_COLUMNS,
            "left",
        )
        .fillna({"crowded": 0})
        .where(f"crowded < {min_shared} AND crowded + shared >= {min_shared}")
    )

    # All members of two linked cohorts are linked, and a linked cohort is always linked to itself.
    linked_cohorts = overlaps.where(col("shared") >= min_shared)
    degrees = (
        linked_cohorts.join(
            representatives.select(col("cohort").alias("other"), "cohort_size"), "other"
        )
        .groupBy(col("one").alias("cohort"))
        .agg((F.sum("cohort_size") - 1).alias("links"))
    )
    star_edges = join_many_to_one(members, degrees, ["cohort"]).select(
        "username", "cohort", "links"
    )
    return (
        _build_member_edges(combined_pairs)
        .union(star_edges)
        .union(linked_cohorts.select(*_MEMBER_PAIR_COLUMNS, lit(0)))
    )


def _assign_cohorts(frequent_features: DataFrame) -> DataFrame:
    """Assign each member with frequent features a ``cohort`` (its smallest username) and the cohort's size."""
    # Fingerprint each feature set without collecting it, by summing three 60-bit chunks of each feature's digest.
    digest = "sha2(CAST(mark AS STRING), 256)"
    chunk_sums = [
        f"sum(CAST(conv(substr({digest}, {start}, 15), 16, 10) AS DECIMAL(20,0)))"
        for start in (1, 16, 31)
    ]
    fingerprints = frequent_features.groupBy("username").agg(
        expr(f"concat_ws('/', {', '.join(chunk_sums)})").alias("mark_set")
    )
    cohorts = fingerprints.groupBy("mark_set").agg(
        F.min("username").alias("cohort"), count("*").alias("cohort_size")
    )
    return join_many_to_one(fingerprints, cohorts, ["mark_set"]).drop("mark_set")


def _count_cohort_overlaps(
    cohort_features: DataFrame, required_pairs: DataFrame, min_shared: int, store: Store
) -> DataFrame:
    """Compute exact ``shared`` counts for ``required_pairs`` and all cohort pairs that reach ``min_shared``.

    Pairs are returned in both directions, and self-pairs are included. Each overlap is counted by semi-joining
    the smaller feature set against the larger one.
    """
    sizes = cohort_features.groupBy("cohort").count()
    candidates = generate_candidate_pairs(cohort_features, min_shared, store).union(
        sizes.select("cohort", "cohort")
    )
    pairs = candidates.withColumn("is_asked", lit(False)).union(
        required_pairs.withColumn("is_asked", lit(True))
    )
    canonical_pair = least(*_MEMBER_PAIR_COLUMNS).alias("one"), greatest(
        *_MEMBER_PAIR_COLUMNS
    ).alias("other")
    pairs = pairs.groupBy(*canonical_pair).agg(F.max("is_asked").alias("is_asked"))
    for side in _MEMBER_PAIR_COLUMNS:
        pairs = pairs.join(sizes.toDF(side, f"{side}_size"), side)
    smaller_first = "if(one_size <= other_size, struct(one, other), struct(other AS one, one AS other))"
    overlaps = (
        pairs.selectExpr(f"inline(array({smaller_first}))", "is_asked")
        .join(cohort_features.selectExpr("cohort AS one", "mark"), "one")
        .join(
            cohort_features.selectExpr("cohort AS other", "mark"),
            ["other", "mark"],
            "left_semi",
        )
        .groupBy(*_MEMBER_PAIR_COLUMNS, "is_asked")
        .agg(count("*").alias("shared"))
    )
    return _symmetrize_pairs(
        overlaps.where(col("is_asked") | (col("shared") >= min_shared))
    )


def _generate_signatures(features: DataFrame, length: int) -> DataFrame:
    """Hash each combination of ``length`` features per cohort into a ``key``. Collisions only add candidate pairs."""
    signatures = features.groupBy("cohort").agg(
        sort_array(collect_list("key")).alias("rest"), lit(0).alias("key")
    )
    for _ in range(length):
        signatures = signatures.selectExpr(
            "*", "posexplode(rest) AS (place, next)"
        ).selectExpr(
            "cohort",
            "slice(rest, place + 2, size(rest)) AS rest",
            "xxhash64(key, next) AS key",
        )
    return signatures.drop("rest")


def _salted_join_cohorts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair different cohorts that share a ``key``. To handle skew, ``left`` is salted and ``right`` is replicated."""
    salts = left.groupBy("key").agg(count("*").alias("hosts")).where("hosts > 1")
    salts = salts.select("key", ceil(col("hosts") / _HOLDERS_PER_SALT).alias("salts"))
    salted = left.join(salts, "key").selectExpr(
        "key", "pmod(xxhash64(cohort), salts) AS salt", "cohort AS one"
    )
    replicated = right.join(salts, "key").selectExpr(
        "key", "explode(sequence(0, salts - 1)) AS salt", "cohort AS other"
    )
    return (
        salted.join(replicated, ["key", "salt"])
        .where("one <> other")
        .select(*_MEMBER_PAIR_COLUMNS)
    )
