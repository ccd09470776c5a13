"""Restate published daily totals to include late-arriving events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from stakewatch.functions.horizons import DAY
from stakewatch.jobs.totals_store import TotalsStore
from stakewatch.operators.ledger import MEASURES, build_ledger
from stakewatch.operators.totals import horizon_totals
from stakewatch.schemas import DATE, LONG, TEXT, TOTAL, TOTALS, schema
from stakewatch.scratch import cached
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import AppendTable, Table

_OLD_COLUMN_NAMES = {measure: f"old_{measure}" for measure in MEASURES}
_RESTATED_DAYS_SCHEMA = schema(
    schema(
        username=TEXT,
        period_start=DATE,
        late_events=LONG,
        **dict.fromkeys(_OLD_COLUMN_NAMES.values(), TOTAL),
    ),
    TOTALS,
)


def restate_days(
    warehouse: Folder, late_bets: DataFrame, published_through: date, run_id: int
) -> DataFrame:
    """Merge ``late_bets`` into the daily totals up to ``published_through`` and return the changed rows.

    The full new contents of each affected partition go to a write-ahead journal under ``run_id`` before being
    copied into the table. Reruns are therefore idempotent, and an interrupted run, even one that failed
    mid-copy, is completed by the next run. Partitions without late events are not rewritten.
    """
    daily_table = TotalsStore(warehouse).daily
    journal = AppendTable(warehouse / "daily_restatements", _RESTATED_DAYS_SCHEMA)
    _apply_recorded_runs(journal, daily_table)
    if not journal.has(run_id):
        late_totals = horizon_totals(
            build_ledger(late_bets), [DAY], count("*").alias("late_events")
        )
        with cached(
            late_totals.where(col("period_start") <= published_through)
        ) as late_totals:
            journal.append(
                _compute_restated_days(daily_table.read(), late_totals), run_id
            )
        _apply_recorded_runs(journal, daily_table)
    return journal.read_batches([run_id]).where("late_events > 0")


def _compute_restated_days(
    published_totals: DataFrame, late_totals: DataFrame
) -> DataFrame:
    # Only one value per day is collected. Filtering on these literals enables partition pruning.
    affected_days = [
        row.period_start
        for row in late_totals.select("period_start").distinct().collect()
    ]
    old_totals = published_totals.where(
        col("period_start").isin(affected_days)
    ).withColumnsRenamed(_OLD_COLUMN_NAMES)
    restated_cols = {
        name: expr(f"coalesce({name}, 0) + coalesce({old_name}, 0)").cast(TOTAL)
        for name, old_name in _OLD_COLUMN_NAMES.items()
    }
    return late_totals.join(
        old_totals, ["username", "period_start"], "full"
    ).withColumns(restated_cols)


def _apply_recorded_runs(journal: AppendTable, daily_table: Table) -> None:
    for run_id in journal.batch_ids():
        applied_marker = journal.folder / f"_applied/{run_id}"
        if not applied_marker.exists():
            daily_table.replace_partitions(journal.read_batches([run_id]))
            applied_marker.create()
