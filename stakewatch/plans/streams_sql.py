"""DuckDB reference SQL for the final results of streaming queries that have no batch equivalent."""

from stakewatch.plans.common_sql import COMMON_CTES, ratio_sql, totals

PERIOD_TOTALS = f"{COMMON_CTES} SELECT * FROM totals WHERE horizon <> 'lifetime'"

DEDUPLICATED_TOTALS = f"""{COMMON_CTES}
SELECT username, count(*) AS message_count, {totals()} FROM (SELECT DISTINCT * FROM ledger) GROUP BY username
"""

ALL_ALERTS = f"{COMMON_CTES} SELECT * FROM alerts"

COOLDOWN_NOTICES = f"""{COMMON_CTES},
raised AS MATERIALIZED (SELECT * FROM tested WHERE horizon = 'lifetime' AND breached),
notices AS (
    SELECT username, min(event_no) AS event_no, min(record_ts) AS sent_at FROM raised GROUP BY username
    UNION ALL
    SELECT r.username, min(r.event_no), min(r.record_ts)
    FROM notices n JOIN raised r ON r.username = n.username AND r.record_ts >= n.sent_at + INTERVAL 1 HOUR
    GROUP BY r.username
)
SELECT username, seq, record_ts, payout_ratio, reward_bet FROM raised JOIN notices USING (username, event_no)
"""

THRESHOLD_USAGE = f"""{COMMON_CTES}
SELECT change_seq, reward_bet, count(*) AS event_count, count(*) FILTER (breached) AS alert_count
FROM tested WHERE horizon = 'lifetime' GROUP BY ALL
"""

SINCE_WITHDRAWAL_WITH_STREAMED_ROWS = f"""{COMMON_CTES}
SELECT s.*, count(*) FILTER (t.record_ts >= TIMESTAMP '2024-02-01') AS streamed_rows
FROM since s JOIN timeline t USING (username) GROUP BY ALL
"""

ON_TIME_DAILY_TOTALS = f"""{COMMON_CTES}
SELECT username, period_start, count(*) AS event_count, {totals()}
FROM entries WHERE horizon = 'day' AND record_ts + INTERVAL 7 HOUR < period_start + 3 GROUP BY ALL
"""

LATE_EVENTS = f"""{COMMON_CTES}
SELECT seq, record_ts, username, period_start, event_type, settle_time,
    CAST(delta_valid_bet_amount AS DECIMAL(28,4)) AS valid_bet_amount, CAST(delta_settle AS DECIMAL(28,4)) AS settle,
    CAST(delta_win_loss AS DECIMAL(28,4)) AS win_loss
FROM entries WHERE horizon = 'day' AND record_ts + INTERVAL 7 HOUR >= period_start + 3
"""

SLIDING_BREACHES = f"""{COMMON_CTES},
windows AS (
    SELECT username, time_bucket(INTERVAL 15 MINUTE, record_ts) - to_minutes(back) AS window_start,
        count(*) AS event_count, {totals()}
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ledger) GROUP BY ALL
)
SELECT username, window_start, event_count, valid_bet_amount, settle, {ratio_sql()} AS payout_ratio
FROM windows WHERE payout_ratio >= (SELECT reward_bet FROM stored)
"""

BETTING_SESSIONS = f"""{COMMON_CTES},
pauses AS (
    SELECT *, record_ts > lag(record_ts) OVER (PARTITION BY username ORDER BY record_ts) + INTERVAL 30 MINUTE AS paused
    FROM ledger
),
sessions AS (
    SELECT username, min(record_ts) AS session_start, max(record_ts) AS session_end, count(*) AS event_count,
        {totals()}
    FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY username ORDER BY record_ts) AS number FROM pauses)
    GROUP BY username, number
)
SELECT *, {ratio_sql()} AS payout_ratio FROM sessions
"""
