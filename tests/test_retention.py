"""Tests that superseded folders can be deleted without changing table contents or breaking jobs."""

import shutil
from collections import Counter

from stakewatch.cli import main
from stakewatch.jobs.incremental import IncrementalTotals
from stakewatch.jobs.retention import find_superseded_folders
from stakewatch.schemas import BETS
from stakewatch.streaming.pairing import PairingJob
from stakewatch.streaming.running import wait_for
from stakewatch.streaming.since_withdrawal import SinceWithdrawalJob
from tests.support.compare import assert_same_rows
from tests.support.rows import FileStreamSource, make_bet, create_df, make_withdrawal

SECONDS_PER_HOUR = 3600


def remove_superseded_folders(warehouse):
    """Delete superseded folders and return their paths relative to the warehouse."""
    paths = [path.removeprefix("file:") for path in find_superseded_folders(warehouse)]
    assert all(path.startswith(f"{warehouse.path}/") for path in paths)
    for path in paths:
        shutil.rmtree(path)
    return [path.removeprefix(f"{warehouse.path}/") for path in paths]


def test_old_totals_generations_can_be_deleted(spark, warehouse, capsys):
    totals = IncrementalTotals(warehouse)
    batch_df = create_df(spark, [make_bet(1, "a", 1, 3, 2)], BETS)
    totals.merge(create_df(spark, [make_bet(2, "only_at_first", 5, 5, 0)], BETS), 64)
    for load_id in (320, 640):
        totals.merge(batch_df, load_id)
    assert main(["superseded", "--warehouse", warehouse.path], spark) == 0
    assert capsys.readouterr().out.split() == find_superseded_folders(warehouse)
    assert remove_superseded_folders(warehouse) == [
        "lifetime_totals/build=0/generation=2"
    ]
    totals.merge(batch_df, 641)
    assert_same_rows(
        totals.table.read().select("username", "settle"),
        [("a", 9), ("only_at_first", 5)],
    )


def test_hourly_partitions_processed_by_both_streams_can_be_deleted(
    spark, tmp_path, warehouse
):
    jobs = (PairingJob(warehouse), SinceWithdrawalJob(warehouse))
    seqs = [hour * SECONDS_PER_HOUR for hour in range(4)]
    bet_source = FileStreamSource(spark, tmp_path, "bet_records")
    withdrawal_source = FileStreamSource(spark, tmp_path, "withdrawals")
    deleted_paths = []
    for seq in seqs:
        streams = bet_source.send(make_bet(seq, "a", 1, 0)), withdrawal_source.send(
            make_withdrawal(seq, "a")
        )
        wait_for(*(job.start(*streams) for job in jobs))
        deleted_paths += remove_superseded_folders(warehouse)
    deletions_by_table = Counter(path.rpartition("/")[0] for path in deleted_paths)
    assert deletions_by_table == {
        "pairing_job/progress": 2,
        "pairing_job/waiting": 1,
        "since_withdrawal_job/journal": 2,
    }
    assert_same_rows(
        jobs[0].pairs().select("bet_seq", "withdrawal_seq"), list(zip(seqs, seqs))
    )
    assert_same_rows(
        jobs[1].totals().select("username", "valid_bet_amount"), [("a", 3)]
    )


def test_old_lifetime_totals_builds_can_be_deleted(spark, warehouse):
    totals = IncrementalTotals(warehouse)
    for stake in (1, 2, 3):
        totals.rebuild(create_df(spark, [make_bet(1, "a", stake, 0, -stake)], BETS))
    assert remove_superseded_folders(warehouse) == ["lifetime_totals/build=0"]
    assert_same_rows(totals.read(), [("a", 3, 0, -3)])
