"""Totals tables published by batch jobs and used to serve lookups."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stakewatch import schemas
from stakewatch.functions.clock import business_date_at
from stakewatch.functions.horizons import DAY, LIFETIME, MONTH, Horizon
from stakewatch.jobs.incremental import IncrementalTotals
from stakewatch.operators.ledger import build_ledger
from stakewatch.operators.since_withdrawal import since_withdrawal
from stakewatch.operators.totals import period_totals, totals_by_arrival_date
from stakewatch.operators.withdrawals import build_timeline
from stakewatch.schemas import DATE, TEXT, schema
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import Table

_HISTORY_SCHEMA = schema(
    schema(username=TEXT, valid_from=DATE, valid_to=DATE), schemas.TOTALS
)
# Sorting files by member lets lookups skip most row groups.
_MEMBER_LAYOUT = {"sort_by": ("username",)}
_PERIOD_LAYOUT = {"partition_by": "period_start", **_MEMBER_LAYOUT}


class TotalsStore:
    """One Parquet table per horizon in a warehouse folder, plus an effective-dated history of lifetime totals."""

    def __init__(self, warehouse: Folder) -> None:
        self.lifetime = IncrementalTotals(warehouse)
        self.monthly = Table(
            warehouse / "monthly_totals", schemas.PERIOD_TOTALS, **_PERIOD_LAYOUT
        )
        self.daily = Table(
            warehouse / "daily_totals", schemas.PERIOD_TOTALS, **_PERIOD_LAYOUT
        )
        self.since_withdrawal = Table(
            warehouse / "since_withdrawal_totals",
            schemas.SINCE_WITHDRAWAL_TOTALS,
            **_MEMBER_LAYOUT
        )
        self.history = Table(
            warehouse / "lifetime_totals_history", _HISTORY_SCHEMA, **_MEMBER_LAYOUT
        )
        self._by_horizon = {
            LIFETIME.name: self.lifetime,
            MONTH.name: self.monthly,
            DAY.name: self.daily,
        }

    def rebuild(self, horizon: Horizon, bets: DataFrame) -> DataFrame:
        """Recompute and return a horizon's totals for its ``as_of`` period, or for all periods if unset."""
        table = self._by_horizon[horizon.name]
        if table is self.lifetime:
            table.rebuild(bets)
        elif horizon.only_period is None:
            table.replace(period_totals(build_ledger(bets), horizon))
        else:
            table.replace_partition(
                horizon.only_period, period_totals(build_ledger(bets), horizon)
            )
        return self.read(horizon)

    def publish_previous_day(
        self, bets: DataFrame, run_at: datetime | None = None
    ) -> DataFrame:
        """Recompute and return totals for the business day before ``run_at`` (default: now). Runs nightly."""
        return self.rebuild(DAY.at(business_date_at(run_at) - timedelta(days=1)), bets)

    def rebuild_since_withdrawal(
        self, bets: DataFrame, withdrawals: DataFrame
    ) -> DataFrame:
        """Recompute and return every member's totals since their last withdrawal."""
        self.since_withdrawal.replace(
            since_withdrawal(build_timeline(bets, withdrawals))
        )
        return self.since_withdrawal.read()

    def rebuild_history(self, bets: DataFrame) -> DataFrame:
        """Recompute and return the lifetime totals as of the end of each business day."""
        self.history.replace(totals_by_arrival_date(build_ledger(bets)))
        return self.history.read()

    def read(self, horizon: Horizon) -> DataFrame:
        """Read a horizon's stored totals for its ``as_of`` period, or for all periods if unset."""
        totals = self._by_horizon[horizon.name].read()
        if horizon.only_period is None:
            return totals
        return totals.where(col("period_start") == horizon.only_period)
