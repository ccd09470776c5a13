"""Tests that each built-in query returns the same columns, types and rows as its DuckDB reference SQL."""

import pytest

from stakewatch.plans import (
    alerts,
    alerts_sql,
    quality,
    quality_sql,
    reads,
    reads_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    totals,
    totals_sql,
    withdrawals,
    withdrawals_sql,
)
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    streams.stream_lifetime_totals: totals_sql.LIFETIME_TOTALS,
    streams.stream_period_totals: streams_sql.PERIOD_TOTALS,
    streams.stream_deduplicated_totals: streams_sql.DEDUPLICATED_TOTALS,
    streams.stream_alerts: streams_sql.ALL_ALERTS,
    streams.stream_alert_cooldown: streams_sql.COOLDOWN_NOTICES,
    streams.stream_threshold_reload: streams_sql.THRESHOLD_USAGE,
    streams.backfill_then_stream: streams_sql.SINCE_WITHDRAWAL_WITH_STREAMED_ROWS,
    streams.stream_since_withdrawal_lagging: withdrawals_sql.SINCE_WITHDRAWAL_TOTALS,
    streams.stream_bet_withdrawal_join: withdrawals_sql.BET_WITHDRAWAL_OUTER_JOIN,
    streams.stream_daily_close: streams_sql.ON_TIME_DAILY_TOTALS,
    streams.stream_events_after_close: streams_sql.LATE_EVENTS,
    streams.stream_sliding_breaches: streams_sql.SLIDING_BREACHES,
    streams.stream_betting_sessions: streams_sql.BETTING_SESSIONS,
    totals.signed_deltas: totals_sql.SIGNED_DELTAS,
    totals.event_periods: totals_sql.EVENT_PERIODS,
    totals.lifetime_totals: totals_sql.LIFETIME_TOTALS,
    totals.monthly_totals: totals_sql.MONTHLY_TOTALS,
    totals.daily_totals: totals_sql.DAILY_TOTALS,
    totals.previous_day_totals: totals_sql.PREVIOUS_DAY_TOTALS,
    totals.lifetime_totals_history: totals_sql.LIFETIME_TOTALS_HISTORY,
    totals.running_totals: totals_sql.RUNNING_TOTALS,
    totals.totals_upsert: totals_sql.TOTALS_UPSERT,
    totals.late_day_restatement: totals_sql.LATE_DAY_RESTATEMENT,
    totals.totals_json_export: totals_sql.TOTALS_JSON_EXPORT,
    withdrawals.since_withdrawal_totals: withdrawals_sql.SINCE_WITHDRAWAL_TOTALS,
    withdrawals.member_timeline: withdrawals_sql.MEMBER_TIMELINE,
    withdrawals.withdrawal_epochs: withdrawals_sql.WITHDRAWAL_EPOCHS,
    withdrawals.withdrawal_cycles: withdrawals_sql.WITHDRAWAL_CYCLES,
    withdrawals.withdrawal_cut_audit: withdrawals_sql.WITHDRAWAL_CUT_AUDIT,
    withdrawals.bet_withdrawal_outer_join: withdrawals_sql.BET_WITHDRAWAL_OUTER_JOIN,
    alerts.member_breach_status: alerts_sql.MEMBER_BREACH_STATUS,
    alerts.threshold_asof_join: alerts_sql.THRESHOLD_ASOF_JOIN,
    alerts.lifetime_alerts: alerts_sql.LIFETIME_ALERTS,
    alerts.monthly_alerts: alerts_sql.MONTHLY_ALERTS,
    alerts.daily_alerts: alerts_sql.DAILY_ALERTS,
    alerts.alert_table_load: alerts_sql.ALERTS_PER_PERIOD,
    alerts.breach_episodes: alerts_sql.BREACH_EPISODES,
    alerts.withdrawals_after_alert: alerts_sql.WITHDRAWALS_AFTER_ALERT,
    alerts.threshold_backtest: alerts_sql.THRESHOLD_BACKTEST,
    alerts.threshold_change_impact: alerts_sql.THRESHOLD_CHANGE_IMPACT,
    reads.lookup_lifetime: reads_sql.LOOKUP_LIFETIME,
    reads.lookup_since_withdrawal: reads_sql.LOOKUP_SINCE_WITHDRAWAL,
    reads.lookup_monthly: reads_sql.LOOKUP_MONTHLY,
    reads.daily_snapshot: reads_sql.DAILY_SNAPSHOT,
    reads.point_in_time_reads: reads_sql.POINT_IN_TIME_READS,
    reports.component_totals: reports_sql.COMPONENT_TOTALS,
    reports.member_risk_profile: reports_sql.MEMBER_RISK_PROFILE,
    reports.house_totals: reports_sql.HOUSE_TOTALS,
    reports.top_daily_winners: reports_sql.TOP_DAILY_WINNERS,
    reports.rolling_week_ratio: reports_sql.ROLLING_WEEK_RATIO,
    reports.lockstep_member_groups: reports_sql.LOCKSTEP_MEMBER_GROUPS,
    quality.bet_rejects: quality_sql.BET_REJECTS,
    quality.feed_health_daily: quality_sql.FEED_HEALTH_DAILY,
    quality.duplicate_delivery_impact: quality_sql.DUPLICATE_DELIVERY_IMPACT,
    quality.horizon_reconciliation: quality_sql.HORIZON_RECONCILIATION,
    quality.win_loss_drift: quality_sql.WIN_LOSS_DRIFT,
    quality.unmatched_cancellations: quality_sql.UNMATCHED_CANCELLATIONS,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_folder, query):
    assert_matches_sql(query(spark, sample_folder), SQL_BY_QUERY[query], sample_folder)


@parametrize_queries
@pytest.mark.usefixtures("hostile_session")
def test_matches_sql_on_edge_cases_with_split_groups(spark, awkward_folder, query):
    assert_matches_sql(
        query(spark, awkward_folder), SQL_BY_QUERY[query], awkward_folder
    )
