"""End-to-end service tests, checked against a reference that decodes and aggregates messages one at a time."""

import json
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from stakewatch.functions.clock import business_date_at
from stakewatch.operators.thresholds import MissingThresholdError
from stakewatch.plans import service as plans
from stakewatch.plans.common import HANDOVER_AT
from stakewatch.schemas import BETS, WITHDRAWALS
from stakewatch.settings import BATCH_BYTES_PER_CORE, session_settings
from stakewatch.sources.messages import (
    BET_TOPIC,
    CONFIG_TOPIC,
    DECODERS,
    STORE_MESSAGES,
    WITHDRAWAL_TOPIC,
)
from stakewatch.streaming import intake
from stakewatch.streaming.alerts import NoticeJob, ThresholdUsageJob
from stakewatch.streaming.pairing import PairingJob
from stakewatch.streaming.restore import RestoreError
from stakewatch.streaming.running import get_last_committed_batch_id
from stakewatch.streaming.service import OPTIONAL_JOBS, THRESHOLD_JOB, RiskService
from stakewatch.streaming.totals import DeduplicatedTotalsJob
from stakewatch.streaming.windows import DailyCloseJob, SessionJob, SlidingBreachJob
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    BASE_BUSINESS_TIME,
    FileStreamSource,
    at,
    delete_last_commit,
    create_df,
    make_message,
    read_rows,
)

TODAY = date(2024, 1, 15)
PERIODS = {"lifetime": None, "month": date(2024, 1, 1), "day": TODAY}


def read_decoded_messages(folder, topic, until=datetime.max):
    return brute_force.decode(
        topic, [row for row in read_rows(folder, topic) if row["record_ts"] < until]
    )[0]


def expected_totals(folder, horizon, until=datetime.max):
    """Return the expected rows of username, period_start, the three totals and alert_count."""
    totals = brute_force.totals_and_alert_counts(
        *(
            read_decoded_messages(folder, topic, until)
            for topic in (BET_TOPIC, CONFIG_TOPIC)
        )
    )
    return [
        (*key[1:], *values)
        for key, values in totals.items()
        if (key[0], key[2]) == (horizon, PERIODS[horizon])
    ]


def expected_since_withdrawal(folder, until=datetime.max):
    return brute_force.since_withdrawal(
        read_decoded_messages(folder, BET_TOPIC, until),
        read_decoded_messages(folder, WITHDRAWAL_TOPIC, until),
    )


def expected_horizons(folder, until=datetime.max):
    """Return the expected rows of horizon, username, period_start, the three totals, last_withdraw and alert_count."""
    rows = [
        (horizon, *row[:-1], None, row[-1])
        for horizon in PERIODS
        for row in expected_totals(folder, horizon, until)
    ]
    for username, stake, payout, last_withdraw in expected_since_withdrawal(
        folder, until
    ):
        rows.append(
            (
                "since_withdrawal",
                username,
                None,
                stake,
                payout,
                None,
                last_withdraw,
                None,
            )
        )
    return rows


def make_settlement_message(seq, username, stake, payout, **fields):
    amounts = {"validBetAmount": stake, "settle": payout, "winLoss": payout - stake}
    payload = {
        "eventType": "BET_SETTLED",
        **amounts,
        "settleTime": BASE_BUSINESS_TIME.isoformat(),
        **fields,
    }
    return make_message(seq, json.dumps(payload), username)


@pytest.fixture
def topics(spark, tmp_path):
    return {topic: FileStreamSource(spark, tmp_path, topic) for topic in DECODERS}


@pytest.fixture
def streams(topics):
    return {topic: source.stream for topic, source in topics.items()}


@pytest.fixture
def risk_config(awkward_folder):
    return f"{awkward_folder}/risk_config.parquet"


@pytest.mark.parametrize(
    ("query", "topic", "schema"),
    [
        (plans.ingest_bets, BET_TOPIC, BETS),
        (plans.ingest_withdrawals, WITHDRAWAL_TOPIC, WITHDRAWALS),
    ],
)
def test_ingest_keeps_every_well_formed_message(
    spark, sample_folder, query, topic, schema
):
    ingested_df = query(spark, sample_folder)
    assert ingested_df.schema == schema
    assert_same_rows(
        ingested_df,
        [tuple(row.values()) for row in read_decoded_messages(sample_folder, topic)],
    )


def test_listener_stores_one_validity_interval_per_distinct_change(
    spark, awkward_folder
):
    changes = {
        tuple(row.values())
        for row in read_decoded_messages(awkward_folder, CONFIG_TOPIC)
    }
    sorted_changes = sorted(changes, key=lambda change: (change[1], change[0]))
    end_times = [change[1] for change in sorted_changes[1:]] + [None]
    expected = [
        (*change, 2 if change[3] is None else change[3], end)
        for change, end in zip(sorted_changes, end_times)
    ]
    assert_same_rows(plans.threshold_listener_job(spark, awkward_folder), expected)


def test_lifetime_job_matches_reference(spark, awkward_folder):
    expected = [
        (username, *values)
        for username, _, *values in expected_totals(awkward_folder, "lifetime")
    ]
    assert_same_rows(plans.lifetime_risk_job(spark, awkward_folder), expected)


@pytest.mark.parametrize(
    ("query", "horizon"),
    [(plans.monthly_risk_job, "month"), (plans.daily_risk_job, "day")],
)
def test_monthly_and_daily_jobs_match_reference(spark, awkward_folder, query, horizon):
    assert_same_rows(
        query(spark, awkward_folder), expected_totals(awkward_folder, horizon)
    )


def test_since_withdrawal_job_matches_reference(spark, awkward_folder):
    assert_same_rows(
        plans.since_withdrawal_job(spark, awkward_folder),
        expected_since_withdrawal(awkward_folder),
    )


def test_all_horizons_match_reference(spark, sample_folder):
    assert_same_rows(
        plans.risk_service_all_horizons(spark, sample_folder),
        expected_horizons(sample_folder),
    )


def test_read_requests_are_served_from_service_tables(spark, awkward, awkward_folder):
    since_withdrawal_rows = expected_since_withdrawal(awkward_folder)
    totals_by_key = {
        ("since_withdrawal", username): (stake, payout, None, last_withdraw)
        for username, stake, payout, last_withdraw in since_withdrawal_rows
    }
    totals_by_key |= {
        (horizon, row[0]): (*row[2:5], None)
        for horizon in PERIODS
        for row in expected_totals(awkward_folder, horizon)
    }
    horizons = {("member", True): "lifetime", ("member", False): "since_withdrawal"}
    expected = [
        (None, "day", row[0], *row[2:5], None)
        for row in expected_totals(awkward_folder, "day")
    ]
    for request_id, _, route, username, from_beginning in map(
        dict.values, awkward["read_requests"]
    ):
        key = (
            "month" if route == "monthly" else horizons.get((route, from_beginning)),
            username,
        )
        if key in totals_by_key:
            expected.append((request_id, *key, *totals_by_key[key]))
    assert_same_rows(plans.service_read_requests(spark, awkward_folder), expected)


def test_daily_snapshot_reads_from_daily_job_table(spark, awkward_folder):
    expected = [row[:-1] for row in expected_totals(awkward_folder, "day")]
    assert_same_rows(plans.service_daily_snapshot(spark, awkward_folder), expected)


def test_export_includes_all_horizons_at_full_precision(spark, awkward_folder):
    export_df = plans.service_totals_export(spark, awkward_folder)
    totals_df = export_df.select(
        "horizon", "msg_key", "period_start", *brute_force.MEASURES, "last_withdraw"
    )
    assert_same_rows(
        totals_df,
        [(*row[:5], row[5] or 0, row[6]) for row in expected_horizons(awkward_folder)],
    )
    for row in export_df.collect():
        fields = json.loads(row.msg_value, parse_float=Decimal)
        last_withdraw = fields.pop("lastWithdraw", None)
        assert fields == {
            "validBetAmount": row.valid_bet_amount,
            "settle": row.settle,
            "winLoss": row.win_loss,
        }
        assert (
            last_withdraw and datetime.fromisoformat(last_withdraw)
        ) == row.last_withdraw


def test_restored_service_has_same_totals_and_only_post_handover_alerts(
    spark, sample_folder
):
    prior_alert_counts = {
        row[:2]: row[-1] for row in expected_horizons(sample_folder, HANDOVER_AT)
    }
    expected = [
        (
            *row[:-1],
            row[:2] in prior_alert_counts,
            row[-1] and row[-1] - prior_alert_counts.get(row[:2], 0),
        )
        for row in expected_horizons(sample_folder)
    ]
    assert_same_rows(plans.service_restore(spark, sample_folder), expected)


def test_restore_is_idempotent_and_retryable_after_failure(
    spark, warehouse, risk_config, topics, streams
):
    def make_export_df(*overrides):
        valid_row = {
            "horizon": "lifetime",
            "msg_key": "a",
            "msg_value": '{"validBetAmount":10,"settle":90,"winLoss":80}',
        }
        return create_df(
            spark,
            [valid_row | override for override in ({}, *overrides)],
            STORE_MESSAGES,
        )

    service = RiskService(warehouse, risk_config, TODAY)
    # These invalid messages are synthetic test data.
    invalid_overrides = {
        "not_object": {"msg_key": "b", "msg_value": '{"settle":'},
        "bad_field": {"msg_key": "b", "msg_value": '{"settle":1}'},
        "wrong_period": {"horizon": "day"},
        "conflicting_messages": {
            "msg_value": '{"validBetAmount":1,"settle":1,"winLoss":0}'
        },
    }
    for reason, invalid_override in invalid_overrides.items():
        with pytest.raises(RestoreError, match=reason):
            service.restore(make_export_df(invalid_override))
    with pytest.raises(RestoreError, match="did not finish"):
        service.start_job("lifetime")

    service.restore(make_export_df({}))
    assert_same_rows(
        service.totals_with_alert_counts("lifetime"), [("a", 10, 90, 80, 0)]
    )
    for seq in (1, 2):
        topics[BET_TOPIC].send(make_settlement_message(seq, "a", 20, 0))
        service.catch_up(streams, ["lifetime"])
        service.restore(make_export_df())
    assert_same_rows(
        service.totals_with_alert_counts("lifetime"), [("a", 50, 90, 40, 1)]
    )


def test_backlog_split_across_micro_batches_produces_same_alerts(
    spark, warehouse, risk_config, topics, streams
):
    service = RiskService(warehouse, risk_config)
    rng = Random(8)
    messages = [
        make_settlement_message(seq, rng.choice("abc"), 10, rng.choice([0, 40]))
        for seq in range(300)
    ]
    topics[BET_TOPIC].send(*rng.sample(messages, len(messages)))
    topics[CONFIG_TOPIC].send(make_message(400, '{"rewardBet":5}'))
    multi_file_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, {**multi_file_conf, BATCH_BYTES_PER_CORE.key: "1"}):
        service.catch_up(streams, ["lifetime"])
    assert get_last_committed_batch_id(warehouse / "lifetime_job") == 2
    totals = brute_force.totals_and_alert_counts(
        brute_force.decode(BET_TOPIC, messages)[0]
    )
    expected = [
        (key[1], *values) for key, values in totals.items() if key[0] == "lifetime"
    ]
    assert_same_rows(service.totals_with_alert_counts("lifetime"), expected)
    assert [
        f"/{CONFIG_TOPIC}/" in path
        for path in service.intake.read(CONFIG_TOPIC).inputFiles()
    ] == [True]
    with pytest.raises(RestoreError, match="already run"):
        service.restore(create_df(spark, [], STORE_MESSAGES))


def test_resumed_job_does_not_list_processed_batch_groups(
    warehouse, risk_config, topics, streams, monkeypatch
):
    monkeypatch.setattr(intake, "BATCHES_PER_GROUP", 1)
    service = RiskService(warehouse, risk_config)
    for seq in range(3):
        if seq == 2:
            # This duplicate file would be counted if the first batch group were listed again.
            (first_file,) = Path(warehouse.path, "intake", BET_TOPIC).glob(
                "*/batch_id=0/*.parquet"
            )
            shutil.copy(first_file, first_file.with_name("part-stray.parquet"))
        topics[BET_TOPIC].send(make_settlement_message(seq, "a", 1, 0))
        service.catch_up(streams, ["since_withdrawal"])
    assert_same_rows(service.totals("since_withdrawal"), [("a", 3, 0, None)])


def test_alerts_are_filtered_by_period_or_arrival_date(
    warehouse, risk_config, topics, streams
):
    service = RiskService(warehouse, risk_config)
    next_day_seq = 86_400
    for seq in (1, next_day_seq):
        topics[BET_TOPIC].send(
            make_settlement_message(seq, "a", 1, 9, settleTime="2020-05-05T12:00:00")
        )
        service.catch_up(streams, ["day"])
    assert service.alerts().isEmpty()
    assert (
        service.alerts(on=date(2020, 5, 5)).count()
        == service.alerts(all_periods=True).count()
        == 2
    )
    next_day_alerts_df = service.alerts(all_periods=True, raised_on=date(2024, 1, 16))
    assert_same_rows(next_day_alerts_df.select("seq"), [(next_day_seq,)])
    assert all("batch_id=1" in path for path in next_day_alerts_df.inputFiles())


def test_audit_finds_no_discrepancies_after_catch_up(spark, awkward_folder):
    rows_by_horizon = {
        horizon: expected_totals(awkward_folder, horizon) for horizon in PERIODS
    }
    rows_by_horizon["since_withdrawal"] = expected_since_withdrawal(awkward_folder)
    expected = [
        (horizon, len(rows), 0, 0, 0) for horizon, rows in rows_by_horizon.items()
    ]
    assert_same_rows(plans.service_totals_audit(spark, awkward_folder), expected)


def test_audit_detects_lagging_job(warehouse, risk_config, topics, streams):
    service = RiskService(warehouse, risk_config, TODAY)
    topics[BET_TOPIC].send(
        make_settlement_message(1, "a", 1, 1), make_settlement_message(2, "b", 1, 1)
    )
    service.catch_up(streams, ["lifetime"])
    topics[BET_TOPIC].send(
        make_settlement_message(3, "b", 1, 1), make_settlement_message(4, "c", 1, 1)
    )
    service.catch_up(streams, [])
    unstarted_job_rows = [
        (horizon, 0, 0, 3, 0) for horizon in ("month", "day", "since_withdrawal")
    ]
    assert_same_rows(service.audit(), [("lifetime", 1, 1, 1, 0), *unstarted_job_rows])


def test_optional_jobs_read_from_shared_intake(warehouse, risk_config, topics, streams):
    winning_bet = make_settlement_message(1, "a", 10, 50)
    topics[BET_TOPIC].send(winning_bet, winning_bet)
    RiskService(warehouse, risk_config).catch_up(streams, OPTIONAL_JOBS)
    assert_same_rows(
        DeduplicatedTotalsJob(warehouse).totals.read(), [("a", 1, 10, 50, 40)]
    )
    assert_same_rows(DailyCloseJob(warehouse).days(), [("a", TODAY, 2, 20, 100, 80)])
    assert_same_rows(ThresholdUsageJob(warehouse).usage(), [(None, 2, 2, 2)])
    assert (
        NoticeJob(warehouse).notices.read().count()
        == SessionJob(warehouse).sessions().count()
        == 1
    )
    assert PairingJob(warehouse).pairs().count() == 2
    assert SlidingBreachJob(warehouse, threshold=2).breaches().count() == 4


def test_listener_without_stored_threshold_raises_until_first_change(
    warehouse, topics, streams
):
    service = RiskService(warehouse)
    service.catch_up(streams, [THRESHOLD_JOB])
    with pytest.raises(MissingThresholdError):
        service.listener.current()
    for seq, threshold in ((9, 4), (3, 7)):
        topics[CONFIG_TOPIC].send(
            make_message(seq, json.dumps({"rewardBet": threshold}))
        )
        service.catch_up(streams, [THRESHOLD_JOB])
        assert service.listener.current() == 4
    assert_same_rows(
        service.listener.history.read().select("seq", "valid_to"),
        [(3, at(9)), (9, None)],
    )


def test_running_service_applies_threshold_changes_and_supports_single_job_restart(
    warehouse, risk_config, topics, streams
):
    service = RiskService(warehouse, risk_config, TODAY)
    queries = service.start(
        streams, "100 milliseconds", ["lifetime", "day", THRESHOLD_JOB]
    )

    def process_all_available():
        for query in queries.values():
            query.processAllAvailable()

    try:
        assert service.listener.current() == 2
        topics[BET_TOPIC].send(make_settlement_message(1, "a", 10, 30))
        process_all_available()
        queries.pop("day").stop()
        topics[CONFIG_TOPIC].send(make_message(2, '{"rewardBet":5}'))
        process_all_available()
        topics[BET_TOPIC].send(
            make_settlement_message(3, "a", 10, 30),
            make_settlement_message(4, "a", 0, 40),
        )
        process_all_available()
        assert service.listener.current() == 5
        assert_same_rows(service.totals("lifetime"), [("a", 20, 100, 80)])
        assert_same_rows(service.totals("day"), [("a", TODAY, 10, 30, 20)])
        queries["day"] = service.start_job("day", "100 milliseconds")
        process_all_available()
    finally:
        for query in queries.values():
            query.stop()
    expected = [
        (horizon, *alert)
        for horizon in ("lifetime", "day")
        for alert in ((1, 2), (4, 5))
    ]
    assert_same_rows(service.alerts().select("horizon", "seq", "reward_bet"), expected)


def test_job_can_start_before_first_intake_run(warehouse, risk_config, topics, streams):
    service = RiskService(warehouse, risk_config)
    query = service.start_job("lifetime", "100 milliseconds")
    try:
        query.processAllAvailable()
        topics[BET_TOPIC].send(make_settlement_message(1, "a", 10, 30))
        service.catch_up(streams, [])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        service.totals_with_alert_counts("lifetime"), [("a", 10, 30, 20, 1)]
    )


def test_invalid_messages_are_quarantined_exactly_once_after_crash(
    warehouse, risk_config, topics, streams
):
    service = RiskService(warehouse, risk_config, TODAY)
    jobs = ["lifetime", "since_withdrawal"]
    # The truncated payload is synthetic test data.
    messages = [
        make_message(1, '{"settle":', "a"),
        make_settlement_message(2, "a", 5, 5, winLoss=None),
        make_settlement_message(3, "a", 1, 1),
    ]
    topics[BET_TOPIC].send(*messages)
    topics[WITHDRAWAL_TOPIC].send(make_message(4, "{}"))
    service.catch_up(streams, jobs)
    delete_last_commit(Path(warehouse.path, "intake", "checkpoint"))
    service.catch_up(streams, jobs)
    assert_same_rows(
        service.intake.quarantine().select("status", "reason", "msg_value"),
        [
            ("malformed", "not_object", messages[0]["msg_value"]),
            ("incomplete", "null_win_loss", messages[1]["msg_value"]),
            ("incomplete", "null_username", b"{}"),
        ],
    )
    assert_same_rows(service.totals("lifetime"), [("a", 1, 1, 0)])
    assert_same_rows(service.totals("since_withdrawal"), [("a", 6, 6, None)])


def test_daily_totals_default_to_today_and_accept_explicit_date(
    warehouse, risk_config, topics, streams
):
    today = business_date_at()
    service = RiskService(warehouse, risk_config)
    topics[BET_TOPIC].send(
        make_settlement_message(1, "a", 1, 1),
        make_settlement_message(2, "a", 2, 2, settleTime=f"{today}T12:00:00"),
    )
    service.catch_up(streams, ["day"])
    assert_same_rows(service.totals("day"), [("a", today, 2, 2, 0)])
    assert_same_rows(
        RiskService(warehouse).totals("day", on=TODAY), [("a", TODAY, 1, 1, 0)]
    )


def test_changing_as_of_date_includes_previously_ingested_messages(
    warehouse, risk_config, topics, streams
):
    tomorrow = date(2024, 1, 16)
    topics[BET_TOPIC].send(
        make_settlement_message(1, "a", 1, 1),
        make_settlement_message(2, "a", 2, 2, settleTime=f"{tomorrow}T00:00:01"),
    )
    for as_of, amount in ((TODAY, 1), (tomorrow, 2)):
        service = RiskService(warehouse, risk_config, as_of)
        service.catch_up(streams, ["day"])
        assert_same_rows(service.totals("day"), [("a", as_of, amount, amount, 0)])


def test_rejects_unknown_table_name(warehouse, risk_config):
    with pytest.raises(
        ValueError, match="expected one of lifetime, month, day, since_withdrawal"
    ):
        RiskService(warehouse, risk_config).totals("week")
