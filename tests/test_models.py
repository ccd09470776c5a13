"""Tests that the models are accurate on held-out data, do not leak future data, and can be reloaded."""

from datetime import date, datetime
from random import Random

import numpy as np

from stakewatch.models import breach_forecast
from stakewatch.models.anomalies import compute_anomaly_scores, compute_member_signals
from stakewatch.models.segments import FEATURES, assign_segments, fit_segments
from stakewatch.operators.ledger import CANCELED, CORRECTED, build_ledger
from stakewatch.plans import models
from stakewatch.plans.common import read_ledger
from stakewatch.schemas import BETS, WITHDRAWALS
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    make_bet,
    create_df,
    read_rows,
    get_sample_archive,
    make_withdrawal,
    write_archive,
)

FEBRUARY = date(2024, 2, 1)
FEBRUARY_BEGINS = datetime(2024, 1, 31, 17)


def area_under_curve(scores, labels):
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def test_forecast_holdout_auc_is_at_least_lifetime_ratio_baseline(spark, warehouse):
    folder = get_sample_archive("sf0.1")
    bets = read_rows(folder, "bet_records")
    history = brute_force.totals_and_alert_counts(
        [row for row in bets if row["record_ts"] < FEBRUARY_BEGINS]
    )
    ratios = {
        key[1]: brute_force.payout_ratio(sums[1], sums[0]) or 0
        for key, sums in history.items()
        if key[0] == "lifetime"
    }
    breached = {
        username
        for (horizon, username, start), (
            stake,
            payout,
            *_,
        ) in brute_force.totals_and_alert_counts(bets).items()
        if (horizon, start) == ("month", FEBRUARY)
        and stake
        and brute_force.payout_ratio(payout, stake) >= 2
    }

    result_df = models.next_month_breach_model(spark, folder, warehouse=warehouse.path)
    assert_same_rows(
        result_df.drop("probability"),
        [(username, username in breached) for username in ratios],
    )
    usernames, probabilities, labels = zip(*result_df.collect())
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert area_under_curve(probabilities, labels) >= area_under_curve(
        list(map(ratios.get, usernames)), labels
    )

    activity_df = breach_forecast.monthly_activity(read_ledger(spark, folder))
    rescored_df = breach_forecast.score(
        breach_forecast.load_model(warehouse), activity_df, FEBRUARY
    )
    assert_same_rows(rescored_df.drop("period_start"), result_df.drop("breached"))


def test_future_events_do_not_leak_into_forecast(spark, sample_folder, tmp_path):
    history = [
        row
        for row in read_rows(sample_folder, "bet_records")
        if row["record_ts"] < FEBRUARY_BEGINS
    ]
    with_future_df = models.next_month_breach_model(spark, sample_folder)
    history_folder = write_archive(
        tmp_path,
        bet_records=history[::-1],
        risk_config=read_rows(sample_folder, "risk_config"),
    )
    without_future_df = models.next_month_breach_model(spark, history_folder)
    assert_same_rows(
        without_future_df.drop("breached"), with_future_df.drop("breached")
    )


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample_folder, warehouse
):
    result_df = models.member_segments(spark, sample_folder, warehouse=warehouse.path)
    members_pdf = result_df.toPandas()
    scaled_features = members_pdf[FEATURES] / members_pdf[FEATURES].std(ddof=0)
    centroids = scaled_features.groupby(members_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == members_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[members_pdf.index, members_pdf.segment].sum()
        <= 0.6 * scaled_features.size
    )
    assert_same_rows(
        assign_segments(read_ledger(spark, sample_folder), warehouse), result_df
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, warehouse):
    bets = [
        make_bet(1, "a", 1, 1, 0),
        make_bet(2, "b", 1, 1, 0),
        make_bet(3, "c", 9, 0, -9),
    ]
    assignments_df = fit_segments(build_ledger(create_df(spark, bets, BETS)), warehouse)
    segments = dict(assignments_df.select("username", "segment").collect())
    assert segments["a"] == segments["b"] != segments["c"]


def test_injected_anomalies_get_highest_scores(spark):
    rng, bets = Random(2), []
    for username in [f"member{i}" for i in range(200)] + [
        "canceller",
        "corrected",
        "drainer",
    ]:
        payouts = [rng.choice([0, 19]) for _ in range(30)]
        bets += [make_bet(0, username, 10, payout, payout - 10) for payout in payouts]
        bets += [make_bet(0, username, 10, 0, -10, event_type=CANCELED)] * rng.randint(
            0, 2
        )
    bets += [make_bet(0, "canceller", 10, 10, 0, event_type=CANCELED)] * 20
    bets += [make_bet(0, "corrected", event_type=CORRECTED, settle_diff=200)]
    withdrawals_df = create_df(
        spark,
        [make_withdrawal(seq, "drainer") for seq in range(25)]
        + [make_withdrawal(99, "saver")],
        WITHDRAWALS,
    )

    scores_df = compute_anomaly_scores(
        build_ledger(create_df(spark, bets, BETS)), withdrawals_df
    )
    assert scores_df.where("anomaly_score >= 0").count() == 204
    assert_same_rows(
        scores_df.orderBy("anomaly_score", ascending=False)
        .limit(3)
        .select("username", "top_signal"),
        [
            ("canceller", "cancellation_rate"),
            ("corrected", "correction_gain"),
            ("drainer", "withdrawal_rate"),
        ],
    )


def test_single_correction_in_small_sample_scores_below_repeated_corrections(spark):
    bets = [make_bet(0, f"casual{i}", 10, 10, 0) for i in range(100)]
    bets += [make_bet(0, f"regular{i}", 10, 10, 0) for i in range(100)] * 30
    bets += [make_bet(0, "casual0", event_type=CORRECTED, settle_diff=20)]
    bets += [make_bet(0, "regular0", event_type=CORRECTED, settle_diff=20)] * 10
    scores_df = compute_anomaly_scores(
        build_ledger(create_df(spark, bets, BETS)), create_df(spark, [], WITHDRAWALS)
    )
    score_by_member = dict(scores_df.select("username", "anomaly_score").collect())
    assert (
        score_by_member["casual1"]
        < score_by_member["casual0"]
        < score_by_member["regular0"]
    )


def test_payout_ratio_signal_reflects_cancelled_losses(spark):
    bets = [
        make_bet(0, "a", 10, 20, 10),
        make_bet(0, "a", 10, 0, -10),
        make_bet(0, "a", 10, 0, -10, event_type=CANCELED),
    ] * 10
    signals_df = compute_member_signals(
        build_ledger(create_df(spark, bets, BETS)), create_df(spark, [], WITHDRAWALS)
    )
    assert np.isclose(np.expm1(signals_df.first().payout_ratio), 2.0)


def test_training_window_is_configurable(spark, warehouse):
    bets_df = create_df(
        spark, [make_bet(1, "a", 1, 0, -1, record_ts=datetime(2021, 1, 15))], BETS
    )
    activity_df = breach_forecast.monthly_activity(build_ledger(bets_df))
    assert (
        breach_forecast.build_training_set(
            activity_df, FEBRUARY, 2, months_back=30
        ).count()
        == 30
    )
    fitted_models = [
        breach_forecast.train_model(activity_df, FEBRUARY, 2, warehouse, months_back)
        for months_back in (1, 30)
    ]
    short_window_prob, long_window_prob = (
        breach_forecast.score(model, activity_df, FEBRUARY).first().probability
        for model in fitted_models
    )
    assert long_window_prob < short_window_prob
