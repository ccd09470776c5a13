"""DuckDB reference SQL for the read queries."""

from stakewatch.plans.common_sql import COMMON_CTES

LOOKUP_LIFETIME = f"""{COMMON_CTES}
SELECT request_id, username, valid_bet_amount, settle, win_loss
FROM read_requests JOIN totals USING (username)
WHERE route = 'member' AND from_beginning AND horizon = 'lifetime'
"""

LOOKUP_SINCE_WITHDRAWAL = f"""{COMMON_CTES}
SELECT request_id, username, valid_bet_amount, settle, last_withdraw
FROM read_requests JOIN since USING (username)
WHERE route = 'member' AND NOT from_beginning
"""

LOOKUP_MONTHLY = f"""{COMMON_CTES}
SELECT request_id, username, period_start, valid_bet_amount, settle, win_loss
FROM read_requests JOIN totals USING (username)
WHERE route = 'monthly' AND horizon = 'month' AND period_start = DATE '2024-01-01'
"""

DAILY_SNAPSHOT = f"""{COMMON_CTES}
SELECT * EXCLUDE (horizon) FROM totals WHERE horizon = 'day' AND period_start = DATE '2024-01-15'
"""

POINT_IN_TIME_READS = f"""{COMMON_CTES},
asked AS (
    SELECT request_id, username, requested_at,
        CASE WHEN route = 'monthly' THEN 'month' WHEN from_beginning THEN 'lifetime'
            ELSE 'since_withdrawal' END AS horizon,
        CASE WHEN route = 'monthly' THEN strftime(requested_at + INTERVAL 7 HOUR, '%Y-%m') ELSE '' END AS period
    FROM read_requests WHERE route = 'monthly' OR (route = 'member' AND from_beginning IS NOT NULL)
),
states AS (
    SELECT * FROM (
        SELECT horizon, username, coalesce(strftime(period_start, '%Y-%m'), '') AS period, record_ts, event_no,
            valid_bet_amount, settle, win_loss, NULL AS last_withdraw
        FROM running WHERE horizon <> 'day'
        UNION ALL
        SELECT 'since_withdrawal', username, '', record_ts, event_no, valid_bet_amount, settle, NULL, last_withdraw
        FROM epochs
    )
    QUALIFY event_no = max(event_no) OVER (PARTITION BY horizon, username, period, record_ts)
)
SELECT a.request_id, a.horizon, a.username, s.event_no IS NOT NULL AS found, s.valid_bet_amount, s.settle,
    s.win_loss, s.last_withdraw
FROM asked a ASOF LEFT JOIN states s
    ON a.horizon = s.horizon AND a.username = s.username AND a.period = s.period AND a.requested_at >= s.record_ts
"""
