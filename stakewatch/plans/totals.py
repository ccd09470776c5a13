"""Plans for the ledger and the totals derived from it."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stakewatch.functions.clock import (
    arrived_before,
    business_day_start,
    to_business_time,
)
from stakewatch.functions.horizons import DAY, LIFETIME, MONTH
from stakewatch.functions.ratio import wide_payout_ratio
from stakewatch.jobs.incremental import IncrementalTotals
from stakewatch.jobs.publishing import export_totals
from stakewatch.jobs.restatement import restate_days
from stakewatch.jobs.totals_store import TotalsStore
from stakewatch.operators.ledger import DELTAS, MEASURES
from stakewatch.operators.totals import member_totals, with_running_totals
from stakewatch.plans.common import (
    HISTORY_END,
    NIGHTLY_RUN_AT,
    REPORTING_DATE,
    open_warehouse,
    read_ledger,
)
from stakewatch.schemas import FULL_RATIO
from stakewatch.sources.archive import Archive


def signed_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signed stake, payout and win/loss deltas for each valid bet event."""
    return read_ledger(spark, folder).select(
        "seq", "record_ts", "username", "settle_time", *DELTAS
    )


def event_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business day and month in which each bet arrived, and whether it settled within them."""
    arrival_time = to_business_time(col("record_ts"))
    settle_time = col("settle_time")
    return Archive(spark, folder).bets.select(
        "seq",
        DAY.period_start(arrival_time).alias("business_date"),
        DAY.first_instant(arrival_time).alias("day_start"),
        DAY.last_instant(arrival_time).alias("day_end"),
        MONTH.first_instant(arrival_time).alias("month_start"),
        MONTH.last_instant(arrival_time).alias("month_end"),
        DAY.counts_in_period_of(settle_time, arrival_time).alias("in_day"),
        MONTH.counts_in_period_of(settle_time, arrival_time).alias("in_month"),
    )


def lifetime_totals(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild every member's lifetime stake, payout and win/loss."""
    return TotalsStore(open_warehouse(spark, warehouse)).rebuild(
        LIFETIME, Archive(spark, folder).bets
    )


def monthly_totals(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild every member's totals for every calendar month."""
    return TotalsStore(open_warehouse(spark, warehouse)).rebuild(
        MONTH, Archive(spark, folder).bets
    )


def daily_totals(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild every member's totals for every calendar day."""
    return TotalsStore(open_warehouse(spark, warehouse)).rebuild(
        DAY, Archive(spark, folder).bets
    )


def previous_day_totals(
    spark: SparkSession,
    folder: str,
    *,
    run_at: datetime = NIGHTLY_RUN_AT,
    warehouse: str | None = None
) -> DataFrame:
    """Run the nightly job that overwrites the previous business day in the daily totals."""
    store = TotalsStore(open_warehouse(spark, warehouse))
    return store.publish_previous_day(Archive(spark, folder).bets, run_at)


def lifetime_totals_history(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history of each member's lifetime totals, for end-of-day audits."""
    return TotalsStore(open_warehouse(spark, warehouse)).rebuild_history(
        Archive(spark, folder).bets
    )


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each member's lifetime totals and payout ratio after every event, as used by the alert rule."""
    running_df = with_running_totals(read_ledger(spark, folder))
    ratio = wide_payout_ratio().cast(FULL_RATIO)
    return running_df.select(
        "username",
        "event_no",
        "seq",
        "record_ts",
        *MEASURES,
        ratio.alias("payout_ratio")
    )


def totals_upsert(
    spark: SparkSession,
    folder: str,
    *,
    cut: datetime = HISTORY_END,
    warehouse: str | None = None
) -> DataFrame:
    """Load lifetime totals up to ``cut``, upsert the remaining bets, and return each row with its merge action."""
    bets = Archive(spark, folder).bets
    totals = IncrementalTotals(open_warehouse(spark, warehouse))
    totals.merge(bets.where(arrived_before(cut)), load_id=1)
    totals.merge(bets.where(~arrived_before(cut)), load_id=2)
    return totals.after_load(2)


def late_day_restatement(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish daily totals as known at the end of ``as_of``, then merge late events and return the restated rows."""
    bets = Archive(spark, folder).bets
    warehouse = open_warehouse(spark)
    is_on_time = arrived_before(business_day_start(as_of + timedelta(days=1)))
    TotalsStore(warehouse).rebuild(
        DAY, bets.where(is_on_time & (col("settle_time").cast("date") <= as_of))
    )
    return restate_days(
        warehouse, bets.where(~is_on_time), published_through=as_of, run_id=1
    )


def totals_json_export(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Export the lifetime totals as keyed JSON messages and read them back."""
    return export_totals(
        open_warehouse(spark, warehouse), member_totals(read_ledger(spark, folder))
    )
