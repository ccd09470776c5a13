"""Tests that a streaming job receives the full archive, whether read in place or replayed in arrival order."""

from pathlib import Path

import pytest
from pyspark.sql.functions import isnotnull

from stakewatch.plans import streams, streams_sql
from stakewatch.settings import MIN_DELIVERIES, session_settings
from stakewatch.sources.archive import Archive
from stakewatch.sources.replay import replay
from tests.support.compare import assert_matches_sql, assert_same_rows


def read_record_timestamps(source, table_name):
    return sorted(row.record_ts for row in source.read(table_name).collect())


@pytest.mark.parametrize("deliveries", [1, 10])
def test_replayed_data_is_complete_up_to_latest_delivered_timestamp(
    spark, awkward, awkward_folder, deliveries
):
    table_names = ("bet_records", "withdrawals")
    all_timestamps = sorted(
        row["record_ts"] for name in table_names for row in awkward[name]
    )
    with session_settings(spark, {MIN_DELIVERIES.key: str(deliveries)}):
        snapshots = [
            sorted(
                ts
                for name in table_names
                for ts in read_record_timestamps(source, name)
            )
            for source in replay(Archive(spark, awkward_folder), *table_names)
        ]
    assert len(snapshots) == deliveries and snapshots[-1] == all_timestamps
    assert all(
        timestamps == [ts for ts in all_timestamps if ts <= timestamps[-1]]
        for timestamps in snapshots
    )


def test_lagging_table_is_delayed_by_one_delivery(spark, awkward, awkward_folder):
    deliveries = replay(
        Archive(spark, awkward_folder),
        "bet_records",
        "withdrawals",
        lagging="withdrawals",
    )
    row_counts = [
        (source.read("bet_records").count(), source.read("withdrawals").count())
        for source in deliveries
    ]
    bet_counts, withdrawal_counts = zip(*row_counts)
    assert (
        0
        < bet_counts[0]
        < bet_counts[1]
        == bet_counts[2]
        == len(awkward["bet_records"])
    )
    assert (
        0
        == withdrawal_counts[0]
        < withdrawal_counts[1]
        < withdrawal_counts[2]
        == len(awkward["withdrawals"])
    )


def test_replay_removes_staged_copy_and_preserves_archive(spark, awkward_folder):
    original_paths = set(Path(awkward_folder).iterdir())
    *_, source = replay(Archive(spark, awkward_folder), "withdrawals")
    assert (
        not Path(source.paths["withdrawals"]).exists()
        and set(Path(awkward_folder).iterdir()) == original_paths
    )


def test_supports_partitioned_source_tables(spark, awkward_folder, tmp_path):
    bets_df = Archive(spark, awkward_folder).bets.selectExpr(
        "*", "month(record_ts) AS month"
    )
    bets_df.write.parquet(str(tmp_path / "bet_records.parquet"), partitionBy="month")
    folder = str(tmp_path)
    assert_matches_sql(
        streams.stream_period_totals(spark, folder),
        streams_sql.PERIOD_TOTALS,
        awkward_folder,
    )
    for min_deliveries in "12":
        with session_settings(spark, {MIN_DELIVERIES.key: min_deliveries}):
            sessions_df = streams.stream_betting_sessions(spark, folder)
        assert_matches_sql(sessions_df, streams_sql.BETTING_SESSIONS, awkward_folder)


def test_single_delivery_reads_table_in_place(spark, awkward_folder):
    archive = Archive(spark, awkward_folder)
    has_username = isnotnull("username")
    with session_settings(spark, {MIN_DELIVERIES.key: "1"}):
        (source,) = replay(archive, "bet_records", only={"bet_records": has_username})
    assert source.read("bet_records").inputFiles() == archive.bets.inputFiles()
    assert_same_rows(source.read("bet_records"), archive.bets.where(has_username))
