"""Tests that batch jobs are idempotent and modify only the data they target."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stakewatch.functions.horizons import DAY, LIFETIME
from stakewatch.jobs.incremental import IncrementalTotals
from stakewatch.jobs.restatement import restate_days
from stakewatch.jobs.totals_store import TotalsStore
from stakewatch.jobs.validation import validate_and_split_bets
from stakewatch.operators.reads import look_up_totals
from stakewatch.plans import alerts, totals, withdrawals
from stakewatch.schemas import BETS, SchemaMismatchError
from stakewatch.sinks.tables import Table
from stakewatch.sources.archive import Archive
from tests.support.compare import assert_same_rows, collect_row_counts
from tests.support.rows import BASE_BUSINESS_TIME, at, make_bet, create_df

TODAY = date(2024, 1, 15)
YESTERDAY = date(2024, 1, 14)
DAY_BEFORE = BASE_BUSINESS_TIME - timedelta(days=1)


def bets(spark, *rows):
    return create_df(spark, list(rows), BETS)


def list_partition_files(store, day):
    return set(Path(store.daily.folder.path, f"period_start={day}").glob("*.parquet"))


@pytest.fixture
def store(spark, warehouse):
    store = TotalsStore(warehouse)
    store.rebuild(
        DAY,
        bets(
            spark,
            make_bet(1, "a", 1, 1, 0, settle_time=DAY_BEFORE),
            make_bet(2, "a", 2, 2, 0),
        ),
    )
    return store


@pytest.mark.parametrize(
    "query",
    [
        totals.lifetime_totals,
        totals.daily_totals,
        totals.lifetime_totals_history,
        totals.totals_upsert,
        totals.totals_json_export,
        withdrawals.since_withdrawal_totals,
        alerts.alert_table_load,
    ],
)
def test_rerun_in_same_warehouse_is_idempotent(spark, awkward_folder, warehouse, query):
    first_result = collect_row_counts(
        query(spark, awkward_folder, warehouse=warehouse.path)
    )
    assert (
        first_result
        and collect_row_counts(query(spark, awkward_folder, warehouse=warehouse.path))
        == first_result
    )


def test_nightly_run_overwrites_only_previous_day_partition(spark, store):
    files_before = list_partition_files(store, TODAY)
    bets_df = bets(
        spark,
        make_bet(3, "b", 5, 5, 0, settle_time=DAY_BEFORE),
        make_bet(4, "b", 9, 9, 0),
    )
    store.publish_previous_day(bets_df, run_at=datetime(2024, 1, 14, 17))
    assert_same_rows(
        store.read(DAY), [("b", YESTERDAY, 5, 5, 0), ("a", TODAY, 2, 2, 0)]
    )
    assert list_partition_files(store, TODAY) == files_before


def test_restatement_is_idempotent_and_preserves_other_partitions(
    spark, warehouse, store
):
    files_before = list_partition_files(store, TODAY)
    late_df = bets(
        spark,
        make_bet(3, "a", 10, 0, -10, settle_time=DAY_BEFORE),
        make_bet(4, "b", 4, 4, 0, settle_time=DAY_BEFORE),
    )
    expected = [
        ("a", YESTERDAY, 1, 1, 1, 0, 11, 1, -10),
        ("b", YESTERDAY, 1, None, None, None, 4, 4, 0),
    ]
    for _ in range(2):
        assert_same_rows(restate_days(warehouse, late_df, TODAY, run_id=1), expected)
    restate_days(
        warehouse,
        bets(spark, make_bet(5, "b", 1, 0, -1, settle_time=DAY_BEFORE)),
        TODAY,
        run_id=2,
    )
    restate_days(warehouse, late_df, TODAY, run_id=1)
    assert_same_rows(
        store.read(DAY),
        [
            ("a", YESTERDAY, 11, 1, -10),
            ("b", YESTERDAY, 5, 4, -1),
            ("a", TODAY, 2, 2, 0),
        ],
    )
    assert list_partition_files(store, TODAY) == files_before


def test_retry_completes_interrupted_restatement(spark, warehouse, store, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    late_df = bets(spark, make_bet(3, "a", 10, 0, -10))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", raise_storage_error)
        restate_days(warehouse, late_df, TODAY, run_id=1)
    restate_days(warehouse, late_df, TODAY, run_id=1)
    assert_same_rows(store.read(DAY.at(TODAY)), [("a", TODAY, 12, 2, -10)])


def test_next_restatement_recovers_from_partial_partition_overwrite(
    spark, warehouse, store, monkeypatch
):
    def truncate_partition_and_fail(table, _):
        table.replace_partition(TODAY, store.read(DAY).limit(0))
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", truncate_partition_and_fail)
        restate_days(
            warehouse, bets(spark, make_bet(3, "b", 10, 0, -10)), TODAY, run_id=1
        )
    restate_days(warehouse, bets(spark, make_bet(4, "b", 1, 0, -1)), TODAY, run_id=2)
    assert_same_rows(
        store.read(DAY.at(TODAY)), [("a", TODAY, 2, 2, 0), ("b", TODAY, 11, 0, -11)]
    )


def test_repeated_or_interrupted_load_is_applied_exactly_once(spark, warehouse):
    incremental = IncrementalTotals(warehouse)
    second_batch_df = bets(
        spark, make_bet(3, "both", 1, 1, 0), make_bet(4, "new", 2, 2, 0)
    )
    incremental.merge(
        bets(spark, make_bet(1, "old", 5, 5, 0), make_bet(2, "both", 5, 5, 0)), 1
    )
    incremental.merge(second_batch_df, 2)
    next(Path(warehouse.path).rglob("batch_id=2/_SUCCESS")).unlink()
    incremental.merge(second_batch_df, 2)
    incremental.merge(second_batch_df, 2)
    expected = [
        ("old", 5, 5, 0, at(1), "unchanged"),
        ("both", 6, 6, 0, at(3), "updated"),
        ("new", 2, 2, 0, at(4), "inserted"),
    ]
    assert_same_rows(incremental.after_load(2), expected)


def test_rebuilds_merges_and_lookups_share_one_lifetime_table(spark, warehouse):
    store = TotalsStore(warehouse)
    first_bet = make_bet(1, "a", 100, 0, -100)
    second_bet = make_bet(2, "a", 5, 0, -5)
    store.rebuild(LIFETIME, bets(spark, first_bet))
    IncrementalTotals(warehouse).merge(bets(spark, second_bet), 1)
    assert_same_rows(
        IncrementalTotals(warehouse).after_load(1),
        [("a", 105, 0, -105, at(2), "updated")],
    )
    assert_same_rows(look_up_totals(store.read(LIFETIME), "a"), [("a", 105, 0, -105)])
    store.rebuild(LIFETIME, bets(spark, first_bet, second_bet))
    IncrementalTotals(warehouse).merge(bets(spark, second_bet), 1)
    assert_same_rows(store.read(LIFETIME), [("a", 105, 0, -105)])


def test_union_of_accepted_and_rejected_bets_equals_input(
    spark, awkward_folder, warehouse
):
    bets_df = Archive(spark, awkward_folder).bets
    accepted_df, rejected_df = validate_and_split_bets(warehouse, bets_df)
    assert_same_rows(accepted_df.union(rejected_df.drop("reason")), bets_df)


def test_validation_raises_on_schema_mismatch(spark, warehouse):
    invalid_df = (
        bets(spark).drop("win_loss").withColumn("settle", col("settle").cast("double"))
    )
    with pytest.raises(
        SchemaMismatchError,
        match="settle should be .* but is double; win_loss .* is missing",
    ):
        validate_and_split_bets(warehouse, invalid_df)


def test_lookup_matches_exact_username(spark, warehouse):
    totals_df = TotalsStore(warehouse).rebuild(
        LIFETIME,
        bets(spark, make_bet(1, "", 1, 1, 0), make_bet(2, "a", event_type=None)),
    )
    assert_same_rows(look_up_totals(totals_df, ""), [("", 1, 1, 0)])
    assert_same_rows(look_up_totals(totals_df, "a"), [("a", 0, 0, 0)])
    assert look_up_totals(totals_df, "A").isEmpty()
