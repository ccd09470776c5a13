"""DuckDB reference SQL for the validation and audit queries."""

from stakewatch.plans.common_sql import COMMON_CTES, total, totals

BET_REJECTS = """
SELECT * FROM (
    SELECT seq, record_ts, username, event_type,
        CASE WHEN username IS NULL THEN 'null_username'
            WHEN event_type IN ('BET_SETTLED', 'BET_CANCELED') AND valid_bet_amount IS NULL
                THEN 'null_valid_bet_amount'
            WHEN event_type = 'BET_CANCELED' AND settle IS NULL THEN 'null_settle'
            WHEN event_type IN ('BET_SETTLED', 'BET_CANCELED') AND win_loss IS NULL THEN 'null_win_loss'
        END AS reason
    FROM bet_records
)
WHERE reason IS NOT NULL
"""

FEED_HEALTH_DAILY = """
SELECT arrival_date, count(*) AS row_count, count(DISTINCT seq) AS message_count,
    count(*) FILTER (username IS NULL) AS null_username_rows,
    count(*) FILTER (event_type IS NULL OR event_type NOT IN ('BET_SETTLED', 'BET_UPDATE_SETTLE', 'BET_CANCELED'))
        AS other_type_rows,
    count(*) FILTER (settle_time IS NULL) AS untimed_rows,
    count(*) FILTER (CAST(settle_time AS DATE) < arrival_date) AS late_rows,
    count(*) FILTER (settle_time > record_ts + INTERVAL 7 HOUR) AS future_rows,
    count(*) FILTER (username IS NOT NULL AND latest_so_far > record_ts) AS out_of_order_rows
FROM (
    SELECT *, CAST(record_ts + INTERVAL 7 HOUR AS DATE) AS arrival_date,
        max(record_ts) OVER (PARTITION BY username ORDER BY seq) AS latest_so_far
    FROM bet_records
)
GROUP BY arrival_date
"""

DUPLICATE_DELIVERY_IMPACT = f"""{COMMON_CTES}
SELECT username, count(*) AS row_count, count(*) - count(DISTINCT seq) AS redelivered_rows,
    count(DISTINCT seq) - count(*) FILTER (copy_no = 1) AS lookalike_messages,
    {totals("FILTER (copy_no > 1)", "excess_")}
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY username, event_type, valid_bet_amount, settle, win_loss, settle_diff, settle_time,
            last_withdraw
    ) AS copy_no
    FROM ledger
)
GROUP BY username HAVING max(copy_no) > 1
"""

HORIZON_RECONCILIATION = f"""{COMMON_CTES},
amounts AS (
    SELECT username, settle_time AS t, date_trunc('month', settle_time) AS month, date_trunc('day', settle_time) AS day,
        unnest(['valid_bet_amount', 'settle', 'win_loss']) AS measure,
        unnest([delta_valid_bet_amount, delta_settle, delta_win_loss]) AS amount
    FROM ledger
)
SELECT username, measure, {total("amount")} AS lifetime_total,
    {total("amount", "FILTER (t > month)")} AS months_total,
    {total("amount", "FILTER (t > day)")} AS days_total,
    {total("amount", "FILTER (t IS NULL)")} AS untimed,
    {total("amount", "FILTER (t = month)")} AS at_month_start,
    {total("amount", "FILTER (t = day AND t <> month)")} AS at_other_midnight
FROM amounts GROUP BY username, measure
"""

WIN_LOSS_DRIFT = f"""{COMMON_CTES}
SELECT username, valid_bet_amount, settle, win_loss,
    CAST(settle - valid_bet_amount - win_loss AS DECIMAL(28,4)) AS drift, correction_drift,
    CAST(drift - correction_drift AS DECIMAL(28,4)) AS other_drift
FROM (
    SELECT username, {totals()},
        {total("settle_diff", "FILTER (event_type = 'BET_UPDATE_SETTLE')")} AS correction_drift
    FROM ledger GROUP BY username
)
WHERE correction_drift <> 0 OR other_drift <> 0
"""

# A recursive CTE iterates over each member's events with identical amounts, tracking the unmatched settlement count.
UNMATCHED_CANCELLATIONS = f"""{COMMON_CTES},
moves AS (
    SELECT seq, record_ts, username, valid_bet_amount, coalesce(settle, 0) AS settle, win_loss,
        event_type = 'BET_CANCELED' AS cancels
    FROM ledger WHERE event_type IN ('BET_SETTLED', 'BET_CANCELED')
),
queued AS (
    SELECT *, dense_rank() OVER (ORDER BY username, valid_bet_amount, settle, win_loss) AS queue,
        row_number() OVER (alike ORDER BY record_ts, seq) AS place
    FROM moves
    WINDOW alike AS (PARTITION BY username, valid_bet_amount, settle, win_loss)
),
walk AS (
    SELECT DISTINCT queue, CAST(0 AS BIGINT) AS place, 0 AS unused, false AS unmatched FROM queued WHERE cancels
    UNION ALL
    SELECT q.queue, q.place, CASE WHEN cancels THEN greatest(unused - 1, 0) ELSE unused + 1 END,
        cancels AND unused = 0
    FROM walk w JOIN queued q ON q.queue = w.queue AND q.place = w.place + 1
)
SELECT seq, record_ts, username, valid_bet_amount, settle, win_loss
FROM queued JOIN walk USING (queue, place) WHERE unmatched
"""
