"""Tests for the threshold change log: fallback, missing thresholds, and logs too large to embed in a query plan."""

import pytest

from stakewatch.analytics.threshold_effects import compute_change_impact
from stakewatch.operators.ledger import build_ledger
from stakewatch.operators.thresholds import MissingThresholdError, Thresholds
from stakewatch.plans import alerts, alerts_sql
from stakewatch.schemas import BETS
from stakewatch.sources.archive import Archive
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import (
    at,
    make_bet,
    make_threshold_change,
    create_df,
    thresholds_of,
    write_archive,
)


def test_current_threshold_uses_latest_change_regardless_of_config_type(spark):
    assert thresholds_of(spark).current() == 2
    assert (
        thresholds_of(
            spark,
            [
                make_threshold_change(9, 1, 3),
                make_threshold_change(2, 5, 4),
                make_threshold_change(3, 5, 7, config_type=1),
            ],
        ).current()
        == 7
    )


def test_null_threshold_falls_back_to_stored_value(spark):
    thresholds = thresholds_of(
        spark,
        [
            make_threshold_change(1, 1, 5),
            make_threshold_change(2, 4, None),
            make_threshold_change(2, 4, None),
        ],
    )
    assert thresholds.current() == 2
    assert_same_rows(
        thresholds.history(), [(1, at(1), 0, 5, 5, at(4)), (2, at(4), 0, None, 2, None)]
    )


def test_stored_threshold_is_required_only_when_no_change_applies(spark):
    thresholds = thresholds_of(spark, [make_threshold_change(1, 5, 3)], stored=None)
    assert_same_rows(
        thresholds.attach(create_df(spark, [make_bet(5, "a")], BETS)).select(
            "reward_bet"
        ),
        [(3,)],
    )
    with pytest.raises(MissingThresholdError):
        thresholds.attach(create_df(spark, [make_bet(4, "a")], BETS))


@pytest.mark.parametrize("count", [0, 64, 65])
def test_asof_join_attaches_effective_change_for_each_lookup_strategy(spark, count):
    thresholds = thresholds_of(
        spark, [make_threshold_change(seq, 2 * seq, 3) for seq in range(1, count + 1)]
    )
    joined_df = thresholds.attach(
        create_df(spark, [make_bet(second, "a") for second in range(140)], BETS)
    )
    expected = [(second, min(second // 2, count) or None) for second in range(140)]
    assert_same_rows(joined_df.select("seq", "change_seq"), expected)


@pytest.mark.parametrize(
    "query",
    [
        alerts.member_breach_status,
        alerts.threshold_asof_join,
        alerts.daily_alerts,
        alerts.alert_table_load,
    ],
)
def test_queries_raise_when_threshold_is_missing(spark, tmp_path, query):
    with pytest.raises(MissingThresholdError, match="no alert threshold exists"):
        query(spark, write_archive(tmp_path, bet_records=[make_bet(1, "a", 1, 0, -1)]))


@pytest.mark.usefixtures("hostile_session")
def test_results_match_sql_when_change_log_is_too_large_to_embed(spark, awkward_folder):
    archive = Archive(spark, awkward_folder)
    thresholds = Thresholds(
        archive.read("risk_config_changes"), archive.read("risk_config"), max_embedded=3
    )
    joined_df = thresholds.attach(archive.bets.select("seq", "record_ts", "username"))
    assert_matches_sql(joined_df, alerts_sql.THRESHOLD_ASOF_JOIN, awkward_folder)
    impact_df = compute_change_impact(
        build_ledger(archive.bets), thresholds, changes_per_pass=8
    )
    assert_matches_sql(impact_df, alerts_sql.THRESHOLD_CHANGE_IMPACT, awkward_folder)
