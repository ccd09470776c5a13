"""DuckDB reference SQL for the totals queries."""

from stakewatch.plans.common_sql import COMMON_CTES, totals

SIGNED_DELTAS = f"""{COMMON_CTES}
SELECT seq, record_ts, username, settle_time, delta_valid_bet_amount, delta_settle, delta_win_loss FROM ledger
"""

EVENT_PERIODS = """
SELECT * EXCLUDE (settle_time),
    coalesce(settle_time > day_start AND settle_time <= day_end, false) AS in_day,
    coalesce(settle_time > month_start AND settle_time <= month_end, false) AS in_month
FROM (
    SELECT seq, settle_time, business_date,
        CAST(business_date AS TIMESTAMP) AS day_start,
        business_date + TIME '23:59:59.999999' AS day_end,
        CAST(date_trunc('month', business_date) AS TIMESTAMP) AS month_start,
        last_day(business_date) + TIME '23:59:59.999999' AS month_end
    FROM (SELECT *, CAST(record_ts + INTERVAL 7 HOUR AS DATE) AS business_date FROM bet_records)
)
"""

LIFETIME_TOTALS = f"{COMMON_CTES} SELECT * EXCLUDE (horizon, period_start) FROM totals WHERE horizon = 'lifetime'"

MONTHLY_TOTALS = (
    f"{COMMON_CTES} SELECT * EXCLUDE (horizon) FROM totals WHERE horizon = 'month'"
)

DAILY_TOTALS = (
    f"{COMMON_CTES} SELECT * EXCLUDE (horizon) FROM totals WHERE horizon = 'day'"
)

PREVIOUS_DAY_TOTALS = f"{DAILY_TOTALS} AND period_start = DATE '2024-01-14'"

LIFETIME_TOTALS_HISTORY = f"""{COMMON_CTES},
days AS (
    SELECT DISTINCT username, valid_from, {totals("OVER (PARTITION BY username ORDER BY valid_from)")}
    FROM (SELECT *, CAST(record_ts + INTERVAL 7 HOUR AS DATE) AS valid_from FROM ledger)
)
SELECT username, valid_from, lead(valid_from) OVER (PARTITION BY username ORDER BY valid_from) AS valid_to,
    valid_bet_amount, settle, win_loss
FROM days
"""

RUNNING_TOTALS = f"""{COMMON_CTES}
SELECT * EXCLUDE (horizon, period_start, payout_ratio, full_ratio), full_ratio AS payout_ratio
FROM running WHERE horizon = 'lifetime'
"""

TOTALS_UPSERT = f"""{COMMON_CTES}
SELECT username, {totals()}, max(record_ts) AS last_record_ts,
    CASE WHEN min(record_ts) >= TIMESTAMP '2024-02-01' THEN 'inserted'
        WHEN max(record_ts) < TIMESTAMP '2024-02-01' THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM ledger GROUP BY username
"""

LATE_DAY_RESTATEMENT = f"""{COMMON_CTES},
days AS (
    SELECT *, record_ts >= TIMESTAMP '2024-01-15 17:00:00' AS is_late
    FROM entries WHERE horizon = 'day' AND period_start <= DATE '2024-01-15'
),
published AS (SELECT username, period_start, {totals(prefix="old_")} FROM days WHERE NOT is_late GROUP BY ALL),
restated AS (SELECT username, period_start, count(*) FILTER (is_late) AS late_events, {totals()} FROM days GROUP BY ALL)
SELECT username, period_start, late_events, old_valid_bet_amount, old_settle, old_win_loss,
    valid_bet_amount, settle, win_loss
FROM restated LEFT JOIN published USING (username, period_start)
WHERE late_events > 0
"""

TOTALS_JSON_EXPORT = f"""{COMMON_CTES}
SELECT username AS msg_key,
    concat('{{"validBetAmount":', valid_bet_amount, ',"settle":', settle, ',"winLoss":', win_loss, '}}') AS msg_value,
    valid_bet_amount, settle, win_loss
FROM totals WHERE horizon = 'lifetime'
"""
