"""Tests for streaming jobs across micro-batches, restarts and crashes."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from stakewatch.functions.horizons import DAY, LIFETIME
from stakewatch.operators.cooldown import find_candidate_blocks, select_notices
from stakewatch.streaming.alerts import AlertJob, NoticeJob
from stakewatch.streaming.pairing import PairingJob
from stakewatch.streaming.running import MissingCheckpointError, wait_for
from stakewatch.streaming.since_withdrawal import SinceWithdrawalJob
from stakewatch.streaming.totals import DeduplicatedTotalsJob, TotalsJob
from stakewatch.streaming.windows import DailyCloseJob, SessionJob, SlidingBreachJob
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    BASE_BUSINESS_TIME,
    FileStreamSource,
    at,
    make_bet,
    delete_last_commit,
    thresholds_of,
    make_withdrawal,
)

HOUR, TODAY = 3600, date(2024, 1, 15)


@pytest.fixture
def bets(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "bet_records")


@pytest.fixture
def withdrawals(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "withdrawals")


def simulate_crash(warehouse):
    (checkpoint,) = Path(warehouse.path).glob("*/checkpoint")
    delete_last_commit(checkpoint)


def get_state_row_count(query):
    wait_for(query)
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_late_event_updates_its_settlement_day_after_crash(warehouse, bets):
    job = TotalsJob(warehouse, [DAY])
    tomorrow = BASE_BUSINESS_TIME + timedelta(days=1)
    wait_for(
        job.start(
            bets.send(
                make_bet(1, "a", 1, 1, 0),
                make_bet(2, "a", 2, 2, 0, settle_time=tomorrow),
            )
        )
    )
    simulate_crash(warehouse)
    wait_for(job.start(bets.send(make_bet(10**7, "a", 4, 4, 0))))
    assert_same_rows(
        job.totals.read(),
        [("day", "a", TODAY, 5, 5, 0), ("day", "a", tomorrow.date(), 2, 2, 0)],
    )


def test_job_can_switch_between_catch_up_and_processing_time_triggers(warehouse, bets):
    job = TotalsJob(warehouse, [LIFETIME])
    wait_for(job.start(bets.send(make_bet(1, "a", 1, 1, 0))))
    query = job.start(bets.send(make_bet(2, "a", 2, 2, 0)), "100 milliseconds")
    query.processAllAvailable()
    query.stop()
    wait_for(job.start(bets.send(make_bet(3, "a", 4, 4, 0))))
    assert_same_rows(job.totals.read(), [("lifetime", "a", None, 7, 7, 0)])


def test_deduplicates_redelivered_event_after_restart(warehouse, bets):
    job = DeduplicatedTotalsJob(warehouse)
    bet = make_bet(1, "a", 1, 3, 2)
    wait_for(job.start(bets.send(bet, bet)))
    wait_for(job.start(bets.send(bet, {**bet, "seq": 2})))
    assert_same_rows(job.totals.read(), [("a", 2, 2, 6, 4)])


def test_mid_batch_breach_alerts_exactly_once_after_crash(spark, warehouse, bets):
    job = AlertJob(warehouse, [LIFETIME])
    load_thresholds = partial(thresholds_of, spark)
    wait_for(
        job.start(
            bets.send(
                make_bet(3, "a", 90, 0, -90),
                make_bet(1, "a", 5, 5, 0),
                make_bet(2, "a", 5, 25, 20),
            ),
            load_thresholds,
        )
    )
    simulate_crash(warehouse)
    wait_for(job.start(bets.send(make_bet(4, "a", 0, 170, 170)), load_thresholds))
    assert_same_rows(
        job.alerts.read().select("seq", "valid_bet_amount", "settle"),
        [(2, 10, 30), (4, 100, 200)],
    )
    assert_same_rows(job.totals.read(), [("lifetime", "a", None, 100, 200, 100)])


def test_alert_job_raises_without_threshold_and_resumes_once_set(
    spark, warehouse, bets
):
    job = AlertJob(warehouse, [LIFETIME])
    with pytest.raises(StreamingQueryException, match="no alert threshold exists"):
        wait_for(
            job.start(
                bets.send(make_bet(1, "a", 1, 5, 4)),
                partial(thresholds_of, spark, stored=None),
            )
        )
    wait_for(job.start(bets.stream, partial(thresholds_of, spark)))
    assert_same_rows(job.alerts.read().select("seq", "settle"), [(1, 5)])


def test_cooldown_starts_at_last_notice_and_survives_crash(spark, warehouse, bets):
    def send_winning_bets(*seconds):
        return bets.send(*(make_bet(second, "a", 1, 5, 4) for second in seconds))

    job = NoticeJob(warehouse)
    load_thresholds = partial(thresholds_of, spark)
    wait_for(job.start(send_winning_bets(100, 200), load_thresholds))
    simulate_crash(warehouse)
    wait_for(
        job.start(
            send_winning_bets(HOUR + 99, HOUR + 100, 2 * HOUR + 99, 2 * HOUR + 500),
            load_thresholds,
        )
    )
    assert_same_rows(
        job.notices.read().select("seq"), [(100,), (HOUR + 100,), (2 * HOUR + 500,)]
    )


def test_late_withdrawal_corrects_published_totals_and_preserves_later_bets(
    warehouse, bets, withdrawals
):
    job = SinceWithdrawalJob(warehouse)
    wait_for(
        job.start(
            bets.send(make_bet(1, "a", 10, 1), make_bet(9 * HOUR, "a", 20, 2)),
            withdrawals.stream,
        )
    )
    assert_same_rows(job.totals(), [("a", 30, 3, None, 2)])
    simulate_crash(warehouse)
    wait_for(job.start(bets.stream, withdrawals.send(make_withdrawal(5, "a"))))
    assert_same_rows(job.totals(), [("a", 20, 2, BASE_BUSINESS_TIME, 3)])


def test_since_withdrawal_totals_are_independent_of_batch_order(
    awkward, warehouse, bets, withdrawals
):
    job = SinceWithdrawalJob(warehouse)
    rng = Random(5)
    tables = [
        rng.sample(awkward[name], len(awkward[name]))
        for name in ("bet_records", "withdrawals")
    ]
    for batch_index in range(4):
        wait_for(
            job.start(
                bets.send(*tables[0][batch_index::4]),
                withdrawals.send(*tables[1][batch_index::4]),
            )
        )
    assert_same_rows(
        job.totals().drop("streamed_rows"), brute_force.since_withdrawal(*tables)
    )


def test_evicts_closed_sessions_from_state_and_extends_open_sessions(warehouse, bets):
    def send_bets(*seconds):
        return bets.send(*(make_bet(second, "a", 1, 1, 0) for second in seconds))

    job = SessionJob(warehouse)
    assert get_state_row_count(job.start(send_bets(0, 1800, 3601, 3 * HOUR))) == 1
    assert job.sessions().count() == 3
    wait_for(job.start(send_bets(3 * HOUR + 1800)))
    assert_same_rows(
        job.sessions().select("session_start", "session_end", "event_count"),
        [
            (at(0), at(1800), 2),
            (at(3601), at(3601), 1),
            (at(3 * HOUR), at(3 * HOUR + 1800), 2),
        ],
    )


def test_breach_is_evaluated_on_complete_window_totals(warehouse, bets):
    job = SlidingBreachJob(warehouse, threshold=2)
    wait_for(job.start(bets.send(make_bet(0, "a", 10, 50, 40))))
    assert job.breaches().count() == 4
    assert (
        get_state_row_count(
            job.start(
                bets.send(
                    make_bet(900, "a", 90, 0, -90), make_bet(9 * HOUR, "a", 1, 0, -1)
                )
            )
        )
        == 4
    )
    assert_same_rows(job.breaches(), [("a", at(-2700), 1, 10, 50, 5)])


def test_daily_close_uses_arrival_time_and_is_immutable(warehouse, bets):
    job = DailyCloseJob(warehouse)
    close_time = datetime(2024, 1, 17, 17)
    next_year = BASE_BUSINESS_TIME.replace(year=2025)
    wait_for(
        job.start(
            bets.send(
                make_bet(1, "a", 1, 1, 0),
                make_bet(2, "a", 7, 7, 0, settle_time=next_year),
            )
        )
    )
    assert job.closed_days().isEmpty()
    on_time_bet = make_bet(
        3, "a", 2, 2, 0, record_ts=close_time - timedelta(microseconds=1)
    )
    late_bets = [
        make_bet(4, "a", 4, 4, 0, record_ts=close_time),
        make_bet(5, "a", 8, 8, 0, record_ts=close_time + timedelta(hours=1)),
    ]
    assert get_state_row_count(job.start(bets.send(on_time_bet, *late_bets))) == 1
    assert_same_rows(job.closed_days(), [("a", TODAY, 2, 3, 3, 0)])
    assert_same_rows(
        job.days(), [("a", TODAY, 2, 3, 3, 0), ("a", next_year.date(), 1, 7, 7, 0)]
    )
    assert_same_rows(
        job.late_events().select("seq", "period_start", "settle"),
        [(4, TODAY, 4), (5, TODAY, 8)],
    )


def test_pairing_buffers_rows_for_matching_then_evicts_them(
    warehouse, bets, withdrawals
):
    job = PairingJob(warehouse)
    wait_for(
        job.start(
            bets.send(make_bet(1, "a"), make_bet(2, "a"), make_bet(4 * HOUR, "a")),
            withdrawals.stream,
        )
    )
    simulate_crash(warehouse)
    withdrawal_stream = withdrawals.send(
        make_withdrawal(2, "a"), make_withdrawal(5 * HOUR, "b")
    )
    wait_for(job.start(bets.send(make_bet(5 * HOUR, "a")), withdrawal_stream))
    assert_same_rows(
        job.waiting().select("username", "seq"), [("a", 5 * HOUR), ("b", 5 * HOUR)]
    )
    assert_same_rows(
        job.pairs().select("bet_seq", "withdrawal_seq"),
        [(1, None), (2, 2), (4 * HOUR, None), (5 * HOUR, None), (None, 5 * HOUR)],
    )


def test_pairing_still_emits_late_rows(warehouse, bets, withdrawals):
    job = PairingJob(warehouse)
    wait_for(
        job.start(
            bets.send(make_bet(9 * HOUR, "a")),
            withdrawals.send(make_withdrawal(9 * HOUR, "a")),
        )
    )
    wait_for(job.start(bets.send(make_bet(1, "a")), withdrawals.stream))
    assert_same_rows(
        job.pairs().select("bet_seq", "withdrawal_seq"),
        [(9 * HOUR, 9 * HOUR), (1, None)],
    )


def test_pairing_writes_buffered_rows_only_once(spark, warehouse, bets, withdrawals):
    job = PairingJob(warehouse)
    for start_seq in (0, 100, 200):
        wait_for(
            job.start(
                bets.send(
                    *(make_bet(seq, "a") for seq in range(start_seq, start_seq + 100))
                ),
                withdrawals.stream,
            )
        )
    written_df = spark.read.parquet(
        f"{warehouse.path}/pairing_job/waiting", recursiveFileLookup=True
    )
    assert written_df.count() == job.waiting().count() == 300


def test_windows_include_events_before_unix_epoch(warehouse, bets):
    timestamps = [datetime(1, 1, 2, 3), datetime(1969, 6, 1, 3), at(0)]
    stream = bets.send(
        *(make_bet(1, "a", 1, 5, 4, record_ts=ts, settle_time=ts) for ts in timestamps)
    )
    session_job = SessionJob(warehouse)
    breach_job = SlidingBreachJob(warehouse, 2)
    daily_job = DailyCloseJob(warehouse)
    wait_for(*(job.start(stream) for job in (session_job, breach_job, daily_job)))
    assert_same_rows(
        session_job.sessions().select("session_start"), list(zip(timestamps))
    )
    assert_same_rows(
        daily_job.days().selectExpr("string(period_start)"),
        [(ts.date().isoformat(),) for ts in timestamps],
    )
    window_starts = [
        (ts - timedelta(minutes=minutes),)
        for ts in timestamps
        for minutes in (0, 15, 30, 45)
    ]
    assert_same_rows(breach_job.breaches().select("window_start"), window_starts)


def test_every_event_is_sessionized_or_recorded_as_late(warehouse, bets, caplog):
    job = SessionJob(warehouse)
    watermark = 9 * HOUR - 600
    wait_for(job.start(bets.send(make_bet(9 * HOUR, "a", 1, 1, 0))))
    isolated_bets = [
        make_bet(1, "a", 2, 2, 0),
        make_bet(watermark - 1800, "b", 4, 4, 0),
        make_bet(watermark - 1799, "c", 8, 8, 0),
    ]
    same_session_bets = [
        make_bet(watermark - 3000, "d", 16, 16, 0),
        make_bet(watermark - 1500, "d", 32, 32, 0),
    ]
    wait_for(job.start(bets.send(*isolated_bets, *same_session_bets)))
    simulate_crash(warehouse)
    wait_for(job.start(bets.stream))
    assert_same_rows(
        job.late_events().select("username", "settle"), [("a", 2), ("b", 4)]
    )
    assert_same_rows(
        job.sessions().select("username", "settle"), [("a", 1), ("c", 8), ("d", 48)]
    )
    assert "session_job set aside rows" in caplog.text


def test_event_is_recorded_as_late_only_for_closed_sliding_windows(warehouse, bets):
    job = SlidingBreachJob(warehouse, threshold=2)
    wait_for(job.start(bets.send(make_bet(26 * 60, "a", 1, 0, -1))))
    wait_for(job.start(bets.send(make_bet(14 * 60, "b", 1, 5, 4))))
    assert_same_rows(
        job.late_events().select("username", "window_start", "settle"),
        [("b", at(-2700), 5)],
    )
    assert_same_rows(
        job.breaches().select("window_start"), [(at(-1800),), (at(-900),), (at(0),)]
    )


def test_event_delivered_after_daily_close_is_late_despite_on_time_timestamp(
    warehouse, bets
):
    job = DailyCloseJob(warehouse)
    close_time = datetime(2024, 1, 17, 17)
    minute = timedelta(minutes=1)
    watermark_advancing_bet = make_bet(
        2, "a", 2, 2, 0, record_ts=close_time + 11 * minute, settle_time=close_time
    )
    wait_for(job.start(bets.send(make_bet(1, "a", 1, 1, 0), watermark_advancing_bet)))
    wait_for(
        job.start(bets.send(make_bet(3, "a", 4, 4, 0, record_ts=close_time - minute)))
    )
    simulate_crash(warehouse)
    wait_for(job.start(bets.stream))
    assert_same_rows(
        job.days().select("period_start", "settle"),
        [(TODAY, 1), (close_time.date(), 2)],
    )
    assert_same_rows(
        job.late_events().select("seq", "period_start", "settle"), [(3, TODAY, 4)]
    )


def test_notices_for_skewed_key_are_exact_after_candidate_pruning(spark):
    rng = np.random.default_rng(0)
    offsets_by_user = {
        "bot": rng.integers(1, 400, 200_000).cumsum(),
        "casual": rng.integers(1, 10**5, 2000).cumsum(),
    }
    expected = []
    for username, offsets_ms in offsets_by_user.items():
        cooldown_end_ms = 1000 * HOUR if username == "bot" else 0
        for offset_ms in offsets_ms.tolist():
            if offset_ms >= cooldown_end_ms:
                expected.append((username, offset_ms))
                cooldown_end_ms = offset_ms + 1000 * HOUR

    members_df = spark.createDataFrame(
        pa.table(
            {
                "username": list(offsets_by_user),
                "millis": list(offsets_by_user.values()),
            }
        )
    )
    start = "TIMESTAMP_NTZ '2024-01-15 03:00:00'"
    alerts_df = members_df.selectExpr("username", "explode(millis) AS seq").selectExpr(
        "*",
        f"{start} + seq * INTERVAL '0.001' SECOND AS record_ts",
        "5.0 AS payout_ratio",
        "2 AS reward_bet",
    )
    cooldown_args = (
        alerts_df,
        spark.sql(f"SELECT 'bot' AS username, {start} AS record_ts"),
        timedelta(hours=1),
    )
    assert_same_rows(select_notices(*cooldown_args).select("username", "seq"), expected)
    assert (
        find_candidate_blocks(*cooldown_args)
        .where("username = 'bot'")
        .selectExpr("sum(size(times))")
        .first()[0]
        < 8000
    )


def test_alerts_are_exact_after_micro_batch_cache_eviction(spark, warehouse, bets):
    def clear_cache_and_load_thresholds():
        spark.catalog.clearCache()
        return thresholds_of(spark)

    job = AlertJob(warehouse, [LIFETIME])
    for seq in (1, 2):
        wait_for(
            job.start(
                bets.send(make_bet(seq, "a", 1, 5, 4)), clear_cache_and_load_thresholds
            )
        )
    assert_same_rows(job.alerts.read().select("seq", "settle"), [(1, 5), (2, 10)])
    assert_same_rows(job.totals.read(), [("lifetime", "a", None, 2, 10, 8)])


@pytest.mark.parametrize(
    "lost", ["totals_job/checkpoint", "session_job/checkpoint", "alert_job"]
)
def test_start_raises_when_output_exists_without_checkpoint(
    spark, tmp_path, warehouse, bets, lost
):
    start_job = {
        "totals_job/checkpoint": TotalsJob(warehouse, [LIFETIME]).start,
        "session_job/checkpoint": SessionJob(warehouse).start,
        "alert_job": partial(
            AlertJob(warehouse, [LIFETIME]).start,
            load_thresholds=partial(thresholds_of, spark),
        ),
    }[lost]
    wait_for(start_job(bets.send(make_bet(1, "a", 1, 5, 4))))
    Path(warehouse.path, lost).rename(tmp_path / "elsewhere")
    with pytest.raises(MissingCheckpointError, match="use a new warehouse"):
        start_job(bets.stream)


def test_start_does_not_modify_session_config(spark, warehouse, bets):
    original_conf = dict(spark.conf.getAll)
    wait_for(TotalsJob(warehouse, [LIFETIME]).start(bets.stream))
    assert dict(spark.conf.getAll) == original_conf
