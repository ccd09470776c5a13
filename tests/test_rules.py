"""Manually verified test cases for delta rules, period boundaries, rounding, resets and thresholds."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stakewatch.functions.clock import business_date_at
from stakewatch.functions.horizons import ALERTING_HORIZONS, DAY, MONTH, Horizon
from stakewatch.functions.ratio import in_breach, wide_payout_ratio
from stakewatch.operators.alerts import with_breach_status, find_alerts
from stakewatch.operators.ledger import (
    CANCELED,
    CORRECTED,
    build_ledger,
    rejection_reason,
)
from stakewatch.operators.since_withdrawal import since_withdrawal
from stakewatch.operators.totals import member_totals, period_totals
from stakewatch.operators.withdrawals import build_timeline
from stakewatch.schemas import BETS, INT, TOTALS, WITHDRAWALS, schema
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    BASE_BUSINESS_TIME,
    at,
    make_bet,
    make_threshold_change,
    create_df,
    thresholds_of,
    make_withdrawal,
)

TODAY = date(2024, 1, 15)
SCENARIO_BETS = [
    make_bet(1, "ann", 100, 150, 50),
    make_bet(2, "ann", event_type=CORRECTED, settle_diff=50),
    make_bet(3, "ann", event_type=CORRECTED),
    make_bet(4, "ann", 100, 0, -100),
    make_bet(5, "ann", 100, 0, -100, event_type=CANCELED),
    make_bet(6, "bob", 10, 10, 0, settle_time=datetime(2024, 1, 1)),
    make_bet(7, "bob", 20, 10, -10, settle_time=datetime(2024, 1, 15)),
    make_bet(
        8, "bob", 40, 10, -30, settle_time=datetime(2024, 1, 15, 23, 59, 59, 999999)
    ),
    make_bet(9, "bob", 80, None, -80, settle_time=None),
    make_bet(10, "bob", 160, 10, -150, settle_time=datetime(2024, 1, 14, 12)),
    make_bet(11, "bob", 320, 10, -310, settle_time=datetime(2024, 2, 1)),
    make_bet(12, "cat", 5, 5, 0, event_type="OTHER"),
    make_bet(13, "dan", 10, 30, 20, event_type=CANCELED),
    make_bet(14, "eve", 200000, 399999, 199999),
    make_bet(15, "fay", 10000000, "19999949.9999", "9999949.9999"),
    make_bet(16, "gus", 100, 50, -50),
    make_bet(
        18, "gus", 30, 10, -20, settle_time=BASE_BUSINESS_TIME - timedelta(hours=1)
    ),
    make_bet(21, "gus", 100, 50, -50, event_type=CANCELED),
    make_bet(25, "ivy", 7, 7, 0, record_ts=at(24)),
    make_bet(26, None, 1, 9, 8),
]
SCENARIO_WITHDRAWALS = [
    make_withdrawal(17, "gus"),
    make_withdrawal(19, "gus", BASE_BUSINESS_TIME - timedelta(minutes=30)),
    make_withdrawal(20, "gus"),
    make_withdrawal(22, "gus", None),
    make_withdrawal(23, "hal"),
    make_withdrawal(24, "ivy"),
]


@pytest.fixture(scope="module")
def entries(spark):
    return build_ledger(create_df(spark, SCENARIO_BETS, BETS))


def totals_since_withdrawal(spark, bets, withdrawals=()):
    return since_withdrawal(
        build_timeline(
            create_df(spark, bets, BETS),
            create_df(spark, list(withdrawals), WITHDRAWALS),
        )
    )


def test_lifetime_totals(entries):
    expected = [
        ("ann", 100, 200, 50),
        ("bob", 630, 50, -580),
        ("cat", 0, 0, 0),
        ("dan", -10, -30, -20),
        ("eve", 200000, 399999, 199999),
        ("fay", 10000000, Decimal("19999949.9999"), Decimal("9999949.9999")),
        ("gus", 30, 10, -20),
        ("ivy", 7, 7, 0),
    ]
    assert_same_rows(member_totals(entries), expected)


@pytest.mark.parametrize(
    ("horizon", "expected"),
    [
        (MONTH.at(TODAY), (date(2024, 1, 1), 220, 30, -190)),
        (DAY.at(TODAY), (TODAY, 40, 10, -30)),
        (DAY.at(date(2024, 1, 14)), (date(2024, 1, 14), 160, 10, -150)),
        (
            Horizon("month", TODAY, include_start=True),
            (date(2024, 1, 1), 230, 40, -190),
        ),
        (Horizon("day", TODAY, include_start=True), (TODAY, 60, 20, -40)),
    ],
)
def test_period_boundaries(entries, horizon, expected):
    assert_same_rows(
        period_totals(entries, horizon).where("username = 'bob'"), [("bob", *expected)]
    )


def test_rejects_unknown_horizon():
    with pytest.raises(ValueError, match="unknown horizon"):
        Horizon("week")


def test_business_date_rolls_over_at_1700_utc():
    assert business_date_at(datetime(2024, 1, 14, 16, 59, 59)) == date(2024, 1, 14)
    assert business_date_at(datetime(2024, 1, 14, 17, tzinfo=UTC)) == TODAY
    assert (
        business_date_at(
            datetime(2024, 1, 14, 12, tzinfo=timezone(timedelta(hours=-5)))
        )
        == TODAY
    )


def test_resets_follow_arrival_order_and_ignore_stale_withdrawals(spark):
    totals_df = totals_since_withdrawal(spark, SCENARIO_BETS, SCENARIO_WITHDRAWALS)
    assert_same_rows(
        totals_df.where(col("username").isin("ann", "gus", "hal", "ivy")),
        [
            ("ann", 100, 200, None),
            ("gus", -70, -40, BASE_BUSINESS_TIME),
            ("hal", 0, 0, BASE_BUSINESS_TIME),
            ("ivy", 0, 0, BASE_BUSINESS_TIME),
        ],
    )


def test_totals_exclude_only_first_occurrence_of_bet_that_triggers_reset(spark):
    unique_bet, duplicate_bet = (
        make_bet(2, name, 10, 4, last_withdraw=BASE_BUSINESS_TIME)
        for name in ("once", "thrice")
    )
    totals_df = totals_since_withdrawal(
        spark,
        [
            make_bet(1, "once", 99, 99),
            unique_bet,
            duplicate_bet,
            duplicate_bet,
            duplicate_bet,
        ],
    )
    assert_same_rows(
        totals_df,
        [("once", 0, 0, BASE_BUSINESS_TIME), ("thrice", 20, 8, BASE_BUSINESS_TIME)],
    )


@pytest.mark.parametrize(
    ("changes", "alerting"),
    [
        ([], [2, 3, 5, 13, 14]),
        (
            [
                make_threshold_change(1, 3, 3),
                make_threshold_change(2, 5, None, None),
                make_threshold_change(3, 13, 4, 1),
            ],
            [2, 5],
        ),
    ],
)
def test_alerts_fire_on_every_event_in_breach(spark, entries, changes, alerting):
    alerts_df = find_alerts(entries, ALERTING_HORIZONS, thresholds_of(spark, changes))
    expected = [
        (horizon.name, seq) for horizon in ALERTING_HORIZONS for seq in alerting
    ]
    assert_same_rows(alerts_df.select("horizon", "seq"), expected)


def test_rejected_bet_gets_first_matching_reason(spark):
    bets = [
        make_bet(1, None),
        make_bet(2, "a", event_type=CANCELED),
        make_bet(3, "a", 1, event_type=CANCELED),
        make_bet(4, "a", 1),
        make_bet(5, "", -1, None, 1),
        make_bet(6, "a", event_type="BET_SETTLED "),
    ]
    reasons = [
        row[0]
        for row in create_df(spark, bets, BETS)
        .orderBy("seq")
        .select(rejection_reason())
        .collect()
    ]
    assert reasons == [
        "null_username",
        "null_valid_bet_amount",
        "null_settle",
        "null_win_loss",
        None,
        None,
    ]


@st.composite
def totals_near_a_tie(draw):
    """Generate a stake and payout, in units of 0.0001, whose ratio is at or near a rounding tie."""
    stake = draw(st.integers(1, 10 ** draw(st.integers(1, 20))))
    tie_numerator = 2 * draw(st.integers(0, 10 ** draw(st.integers(0, 12)))) + 1
    payout = stake * tie_numerator // 200_000 + draw(st.integers(-1, 1))
    return stake * draw(st.sampled_from([1, -1])), payout * draw(
        st.sampled_from([1, -1])
    )


total_strategy = st.integers(1 - 10**28, 10**28 - 1)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        totals_near_a_tie() | st.tuples(total_strategy, total_strategy),
        min_size=50,
        max_size=100,
    )
)
def test_payout_ratio_avoids_double_rounding(spark, pairs):
    amounts = [
        (Decimal(f"{stake}e-4"), Decimal(f"{payout}e-4")) for stake, payout in pairs
    ]
    totals_df = create_df(
        spark,
        [{"valid_bet_amount": stake, "settle": payout} for stake, payout in amounts],
        TOTALS,
    )
    assert_same_rows(
        totals_df.select("valid_bet_amount", "settle", wide_payout_ratio()),
        [
            (stake, payout, brute_force.payout_ratio(payout, stake))
            for stake, payout in amounts
        ],
    )


@st.composite
def totals_near_a_threshold(draw):
    """Generate a threshold and totals whose ratio is at or near the boundary for rounding up to that threshold."""
    threshold = draw(st.integers(-3, 12) | st.integers(-(2**31), 2**31 - 1))
    stake = draw(st.integers(-(10**12), 10**12)) * draw(st.sampled_from([1, 200_000]))
    payout = stake * (threshold * 200_000 - 1) // 200_000 + draw(st.integers(-1, 1))
    return {
        "valid_bet_amount": Decimal(f"{stake}e-4"),
        "settle": Decimal(f"{payout}e-4"),
        "reward_bet": threshold,
    }


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(totals_near_a_threshold(), min_size=50, max_size=100))
def test_division_free_breach_check_matches_rounded_ratio(spark, rows):
    totals_df = create_df(spark, rows, schema(TOTALS, reward_bet=INT)).drop("win_loss")
    cases = [tuple(row.values()) for row in rows]
    assert_same_rows(
        totals_df.select("*", in_breach("reward_bet")),
        [
            (
                stake,
                payout,
                threshold,
                stake != 0 and brute_force.payout_ratio(payout, stake) >= threshold,
            )
            for stake, payout, threshold in cases
        ],
    )


def test_breach_is_detected_when_ratio_overflows_to_null(spark):
    totals_df = create_df(
        spark,
        [{"valid_bet_amount": Decimal("0.0001"), "settle": Decimal(10**13)}],
        TOTALS,
    )
    assert_same_rows(
        with_breach_status(totals_df, 2).select("payout_ratio", "in_breach"),
        [(None, True)],
    )
