"""End-to-end tests of CLI arguments, printed output and written files."""

import json
import shutil
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from stakewatch.cli import main
from stakewatch.plans.catalog import QUERIES
from stakewatch.schemas import BETS
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import make_bet, write_archive, write_rows


@pytest.fixture
def command(spark, capsys):
    """Return a CLI runner that passes keyword arguments as options, asserts success and parses the printed rows."""

    def run(*args, **options):
        flags = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", str(value))
        ]
        assert main([*args, *flags], spark) == 0
        return [
            json.loads(line, parse_float=Decimal)
            for line in capsys.readouterr().out.splitlines()
        ]

    return run


@pytest.fixture
def archive(tmp_path):
    return write_archive(
        tmp_path / "archive",
        bet_records=[
            make_bet(1, "ann", 10, "2.5", "-7.5"),
            make_bet(2, "bob", 1, 9, 8),
        ],
    )


def test_serve_processes_backlog_and_results_are_queryable(
    command, awkward, awkward_folder, tmp_path, warehouse, caplog
):
    source_dirs = {}
    for option, topic in (
        ("bets", "bet"),
        ("withdrawals", "withdrawal"),
        ("changes", "config"),
    ):
        source_dirs[option] = tmp_path / option
        source_dirs[option].mkdir()
        shutil.copy(f"{awkward_folder}/{topic}_messages.parquet", source_dirs[option])
    command = partial(command, warehouse=warehouse.path)
    risk_config = f"{awkward_folder}/risk_config.parquet"
    command("serve", risk_config=risk_config, **source_dirs)
    assert "lifetime_job batch 0" in caplog.text and "notice_job" not in caplog.text
    command("job", "notices", risk_config=risk_config)
    assert "notice_job batch 0" in caplog.text

    bets, changes = (
        brute_force.decode(topic, awkward[topic])[0]
        for topic in ("bet_messages", "config_messages")
    )
    expected = brute_force.totals_and_alert_counts(bets, changes)
    (row,) = command("lookup", "month", member="", on="2024-02-10")
    assert tuple(row.values()) == (
        "",
        "2024-02-01",
        *expected["month", "", date(2024, 2, 1)][:3],
    )
    assert len(command("alerts", "--all-periods", show=10**6)) == sum(
        values[3] for values in expected.values()
    )
    audit_rows = command("audit", on="2024-01-15")
    assert len(audit_rows) == 4 and all(
        row["matching_members"] and not row["differing_members"] for row in audit_rows
    )

    assert {row["horizon"] for row in command("export", show=10**6)} == {
        "lifetime",
        "since_withdrawal",
    }
    command(
        "restore", export=f"{warehouse.path}/store_export", warehouse=tmp_path / "new"
    )
    original, restored = (
        command("lookup", "lifetime", member="", warehouse=path)
        for path in (warehouse.path, tmp_path / "new")
    )
    assert original == restored != []


def test_run_persists_table_and_writes_full_result(
    spark, command, archive, tmp_path, warehouse
):
    options = {
        "archive": archive,
        "warehouse": warehouse.path,
        "output": tmp_path / "result",
    }
    assert (
        command(
            "run", "previous_day_totals", run_at="2024-01-16T00:30+07:00", **options
        )
        == []
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select("username"),
        [("ann",), ("bob",)],
    )
    (row,) = command(
        "lookup",
        "day",
        "--batch",
        warehouse=warehouse.path,
        on="2024-01-15",
        member="ann",
    )
    assert row["settle"] == Decimal("2.5")


def test_preview_logs_truncation_notice(command, archive, caplog):
    assert len(command("run", "signed_deltas", archive=archive, show=1)) == 1
    assert "showing 1 rows only" in caplog.text


def test_merge_load_and_restate_are_idempotent(command, archive, tmp_path, warehouse):
    write_rows(tmp_path / "late.parquet", [make_bet(3, "ann", 5, 0, -5)], BETS)
    command = partial(command, warehouse=warehouse.path)
    command("run", "daily_totals", archive=archive)
    command("merge-load", bets=f"{archive}/bet_records.parquet", load_id=1)
    for _ in range(2):
        merged = command("merge-load", bets=tmp_path / "late.parquet", load_id=2)
        assert {row["username"]: row["valid_bet_amount"] for row in merged} == {
            "ann": 15,
            "bob": 1,
        }
        (restated,) = command(
            "restate", bets=tmp_path / "late.parquet", through="2024-01-15", run_id=1
        )
        assert (restated["old_valid_bet_amount"], restated["valid_bet_amount"]) == (
            10,
            15,
        )


def test_missing_threshold_logs_error_and_exits_nonzero(spark, archive, caplog):
    assert main(["run", "lifetime_alerts", "--archive", archive], spark) == 1
    assert "no alert threshold exists" in caplog.text


def test_every_query_has_help_text(capsys):
    for name, query in QUERIES.items():
        with pytest.raises(SystemExit, match="0"):
            main(["run", name, "--help"])
        assert query.__doc__.split()[0] in capsys.readouterr().out
