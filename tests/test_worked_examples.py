"""Tests that check reports on a small event history against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from stakewatch.operators.ledger import CANCELED, CORRECTED
from stakewatch.plans import (
    alerts,
    quality,
    reads,
    reports,
    streams,
    totals,
    withdrawals,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    BASE_BUSINESS_TIME,
    at,
    make_bet,
    make_threshold_change,
    make_withdrawal,
    write_archive,
)

TODAY = date(2024, 1, 15)
YESTERDAY = date(2024, 1, 14)
JANUARY = date(2024, 1, 1)
NOON = BASE_BUSINESS_TIME.replace(hour=12)
MIDNIGHT = BASE_BUSINESS_TIME.replace(hour=0)
STORED_THRESHOLD = [{"config_type": 0, "reward_bet": 2}]


def make_request(request_id, seconds, route, username, from_beginning=None):
    fields = {"route": route, "username": username, "from_beginning": from_beginning}
    return {"request_id": request_id, "requested_at": at(seconds), **fields}


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write a small archive of events for two members and return its path.

    Ann's running lifetime payout/stake is 30/10, 30/20, 80/20, 80/40 and 80/30, with a withdrawal after 80/20.
    Bob has a 5/5 settlement dated yesterday, which is cancelled twice, and a 4/1 settlement at midnight, which is
    included in monthly totals but excluded from daily totals. The threshold changes from 2 to 3 at second 45.
    """
    settled_yesterday = {"settle_time": BASE_BUSINESS_TIME - timedelta(days=1)}
    bets = [
        make_bet(10, "ann", 10, 30, 20),
        make_bet(20, "ann", 10, 0, -10),
        make_bet(30, "ann", event_type=CORRECTED, settle_diff=50, settle_time=NOON),
        make_bet(50, "ann", 20, None, -20, settle_time=NOON),
        make_bet(60, "ann", 10, 0, -10, event_type=CANCELED),
        make_bet(15, "bob", 5, 5, 0, **settled_yesterday),
        *[make_bet(55, "bob", 5, 5, 0, event_type=CANCELED, **settled_yesterday)] * 2,
        make_bet(5, "bob", 1, 4, 3, record_ts=at(70), settle_time=MIDNIGHT),
        make_bet(80, None, 9, 9, 0),
    ]
    return write_archive(
        tmp_path_factory.mktemp("history"),
        bet_records=bets,
        withdrawals=[make_withdrawal(40, "ann"), make_withdrawal(65, "ann")],
        risk_config=STORED_THRESHOLD,
        risk_config_changes=[make_threshold_change(1, 45, 3)],
        read_requests=[
            make_request(1, 20, "member", "ann", True),
            make_request(2, 50, "member", "ann", False),
            make_request(3, 99, "monthly", "bob"),
            make_request(4, 9, "member", "ann", True),
            make_request(5, 99, "daily", None),
        ],
    )


ANN_RATIO = Decimal("2.66667")
EXPECTED_ROWS = {
    withdrawals.withdrawal_epochs: [
        ("ann", 1, 0, 10, False, 0, 10, 30, None),
        ("ann", 2, 0, 20, False, 0, 20, 30, None),
        ("ann", 3, 0, 30, False, 0, 20, 80, None),
        ("ann", 4, 1, 40, True, 1, 0, 0, BASE_BUSINESS_TIME),
        ("ann", 5, 0, 50, False, 1, 20, 0, BASE_BUSINESS_TIME),
        ("ann", 6, 0, 60, False, 1, 10, 0, BASE_BUSINESS_TIME),
        ("ann", 7, 1, 65, False, 1, 10, 0, BASE_BUSINESS_TIME),
        ("bob", 1, 0, 15, False, 0, 5, 5, None),
        ("bob", 2, 0, 55, False, 0, 0, 0, None),
        ("bob", 3, 0, 55, False, 0, -5, -5, None),
        ("bob", 4, 0, 5, False, 0, -4, -1, None),
    ],
    withdrawals.withdrawal_cycles: [
        ("ann", 1, at(40), BASE_BUSINESS_TIME, None, 3, 20, 80, 4)
    ],
    withdrawals.withdrawal_cut_audit: [("ann", BASE_BUSINESS_TIME, 10, 0, 20, 50)],
    alerts.breach_episodes: [
        ("ann", 1, at(10), at(20), 1, 3),
        ("ann", 2, at(30), at(50), 1, 4),
    ],
    alerts.withdrawals_after_alert: [
        (seq, "ann", at(seq), BASE_BUSINESS_TIME, 2, at(30), 4) for seq in (40, 65)
    ],
    alerts.alert_table_load: [
        ("lifetime", None, 2, 1),
        ("month", JANUARY, 2, 1),
        ("day", TODAY, 2, 1),
    ],
    alerts.threshold_change_impact: [(at(45), 2, 3, 2, 1, 1)],
    alerts.threshold_backtest: [
        (horizon, threshold, *counts)
        for horizon in ("lifetime", "month", "day")
        for threshold, counts in enumerate(
            [(7, 2), (4, 1), (2, 1), (1, 1), *[(0, 0)] * 6], start=1
        )
    ],
    reads.point_in_time_reads: [
        (1, "lifetime", "ann", True, 20, 30, 10, None),
        (2, "since_withdrawal", "ann", True, 20, 0, None, BASE_BUSINESS_TIME),
        (3, "month", "bob", True, -4, -1, 3, None),
        (4, "lifetime", "ann", False, None, None, None, None),
    ],
    reports.component_totals: [
        ("ann", 40, 30, -10, 50, -10, 0, 10),
        ("bob", 6, 9, 3, 0, -10, -10, 0),
    ],
    reports.member_risk_profile: [
        ("ann", *(30, 80, ANN_RATIO) * 3, 10, 0, 0, BASE_BUSINESS_TIME, 3, 0),
        ("bob", -4, -1, 0.25, -4, -1, 0.25, None, None, None, -4, -1, 0.25, None, 3, 0),
    ],
    reports.house_totals: [
        ("lifetime", None, 9, 2, 26, 79, 3, Decimal("3.03846")),
        ("month", JANUARY, 9, 2, 26, 79, 3, Decimal("3.03846")),
        ("day", TODAY, 5, 1, 30, 80, 0, ANN_RATIO),
        ("day", YESTERDAY, 3, 1, -5, -5, 0, 1),
    ],
    reports.rolling_week_ratio: [
        ("ann", TODAY, 1, 30, 80, 0, ANN_RATIO),
        ("bob", YESTERDAY, 1, -5, -5, 0, 1),
    ],
    totals.lifetime_totals_history: [
        ("ann", TODAY, None, 30, 80, 0),
        ("bob", TODAY, None, -4, -1, 3),
    ],
    quality.unmatched_cancellations: [(55, at(55), "bob", 5, 5, 0)],
    quality.win_loss_drift: [("ann", 30, 80, 0, 50, 50, 0)],
    quality.duplicate_delivery_impact: [("bob", 4, 1, 0, -5, -5, 0)],
    quality.feed_health_daily: [(TODAY, 10, 9, 1, 0, 0, 3, 2, 3)],
    quality.horizon_reconciliation: [
        ("ann", "valid_bet_amount", 30, 30, 30, 0, 0, 0),
        ("ann", "settle", 80, 80, 80, 0, 0, 0),
        ("ann", "win_loss", 0, 0, 0, 0, 0, 0),
        ("bob", "valid_bet_amount", -4, -4, -5, 0, 0, 1),
        ("bob", "settle", -1, -1, -5, 0, 0, 4),
        ("bob", "win_loss", 3, 3, 0, 0, 0, 3),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_report_matches_hand_calculated_rows(spark, history, query):
    assert_same_rows(query(spark, history), EXPECTED_ROWS[query])


def test_stream_resumes_from_backfill(spark, history):
    result_df = streams.backfill_then_stream(spark, history, cut=at(55))
    assert_same_rows(
        result_df, [("ann", 10, 0, BASE_BUSINESS_TIME, 2), ("bob", -4, -1, None, 3)]
    )


def test_ranks_top_ten_winners_and_breaks_ties_by_username(spark, tmp_path):
    gains = {
        "loser": -1,
        "even": 0,
        "Zed": 9,
        "abe": 9,
        **{f"m{number}": 1 for number in range(9)},
    }
    folder = write_archive(
        tmp_path,
        bet_records=[
            make_bet(1, name, 1, 1 + gain, gain) for name, gain in gains.items()
        ],
    )
    ranking = enumerate(["Zed", "abe", *(f"m{number}" for number in range(8))], start=1)
    assert_same_rows(
        reports.top_daily_winners(spark, folder).select("winner_rank", "username"),
        list(ranking),
    )


def test_overflowing_ratio_is_exact_or_null_but_never_understated(spark, tmp_path):
    bets = [
        make_bet(1, "a", "0.0001", 10**11, 0),
        make_bet(2, "a", Decimal(10**10) - Decimal("0.0001"), 0, 0),
    ]
    folder = write_archive(
        tmp_path,
        bet_records=bets,
        withdrawals=[make_withdrawal(3, "a")],
        risk_config=STORED_THRESHOLD,
    )
    assert_same_rows(
        totals.running_totals(spark, folder).select("payout_ratio"), [(10**15,), (10,)]
    )
    for query in (alerts.breach_episodes, alerts.withdrawals_after_alert):
        assert_same_rows(
            query(spark, folder).select("alert_count", "peak_ratio"), [(2, None)]
        )


def test_quantiles_outside_sketch_range_are_exact(spark, tmp_path):
    large_payout = 95 * 10**12
    payouts = [
        *range(-large_payout - 11, -large_payout),
        *range(6),
        large_payout,
        large_payout + 1,
        large_payout + 2,
    ]
    folder = write_archive(
        tmp_path,
        bet_records=[make_bet(1, str(payout), 1, payout, 0) for payout in payouts],
    )
    quantiles_df = reports.approx_ratio_quantiles(spark, folder).select(
        "percentile", "payout_ratio"
    )
    assert_same_rows(
        quantiles_df,
        [
            (50, -large_payout - 2),
            (90, large_payout),
            (95, large_payout + 1),
            (99, large_payout + 2),
        ],
    )
