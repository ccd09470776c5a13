"""DuckDB reference SQL for the threshold and alert queries."""

from stakewatch.plans.common_sql import COMMON_CTES, narrow_ratio_sql, ratio_sql, totals

MEMBER_BREACH_STATUS = f"""{COMMON_CTES}
SELECT *, coalesce(payout_ratio >= reward_bet, false) AS in_breach
FROM (
    SELECT username, valid_bet_amount, settle, win_loss, {ratio_sql()} AS payout_ratio,
        (SELECT reward_bet FROM latest) AS reward_bet
    FROM totals WHERE horizon = 'lifetime'
)
"""

THRESHOLD_ASOF_JOIN = f"""{COMMON_CTES}
SELECT b.seq, b.record_ts, b.username, s.seq AS change_seq,
    coalesce(s.reward_bet, (SELECT reward_bet FROM stored)) AS reward_bet
FROM bet_records b ASOF LEFT JOIN switches s ON b.record_ts >= s.record_ts
"""

LIFETIME_ALERTS = f"{COMMON_CTES} SELECT * FROM alerts WHERE horizon = 'lifetime'"

MONTHLY_ALERTS = f"{COMMON_CTES} SELECT * FROM alerts WHERE horizon = 'month'"

DAILY_ALERTS = f"{COMMON_CTES} SELECT * FROM alerts WHERE horizon = 'day'"

ALERTS_PER_PERIOD = f"""{COMMON_CTES}
SELECT horizon, period_start, count(*) AS alert_count, count(DISTINCT username) AS member_count
FROM alerts GROUP BY ALL
"""

BREACH_EPISODES = f"""{COMMON_CTES},
runs AS (
    SELECT *, sum(CAST(NOT breached AS INTEGER)) OVER so_far AS run, lead(record_ts) OVER so_far AS next_ts
    FROM tested WHERE horizon = 'lifetime'
    WINDOW so_far AS (PARTITION BY username ORDER BY event_no)
)
SELECT username, row_number() OVER (PARTITION BY username ORDER BY run) AS episode_no,
    min(record_ts) AS started_at, last(next_ts ORDER BY event_no) AS ended_at, count(*) AS alert_count,
    {narrow_ratio_sql("max(full_ratio)")} AS peak_ratio
FROM runs WHERE breached GROUP BY username, run
"""

WITHDRAWALS_AFTER_ALERT = f"""{COMMON_CTES}
SELECT w.seq, w.username, w.record_ts, w.finished_time, count(*) AS alert_count,
    max(a.record_ts) AS last_alert_at, {narrow_ratio_sql("max(a.full_ratio)")} AS peak_ratio
FROM (SELECT DISTINCT * FROM withdrawals) w
JOIN tested a ON a.breached AND a.horizon = 'day' AND a.username = w.username
    AND a.record_ts BETWEEN w.record_ts - INTERVAL 24 HOUR AND w.record_ts
GROUP BY ALL
"""

THRESHOLD_BACKTEST = f"""{COMMON_CTES},
candidates AS (
    SELECT horizon, CAST(unnest(range(1, 11)) AS INTEGER) AS reward_bet
    FROM (VALUES ('lifetime'), ('month'), ('day')) AS horizons(horizon)
)
SELECT c.horizon, c.reward_bet, count(r.seq) AS alert_count, count(DISTINCT r.username) AS member_count
FROM candidates c LEFT JOIN running r ON r.horizon = c.horizon AND r.full_ratio >= c.reward_bet
GROUP BY ALL
"""

THRESHOLD_CHANGE_IMPACT = f"""{COMMON_CTES},
changes AS (
    SELECT record_ts AS changed_at,
        coalesce(lag(reward_bet) OVER (ORDER BY record_ts), (SELECT reward_bet FROM stored)) AS old_reward_bet,
        reward_bet AS new_reward_bet
    FROM switches
),
standings AS (
    SELECT changed_at, username, {ratio_sql()} AS payout_ratio
    FROM (SELECT changed_at, username, {totals()} FROM changes JOIN ledger ON record_ts < changed_at GROUP BY ALL)
)
SELECT changed_at, old_reward_bet, new_reward_bet, count(username) AS member_count,
    count(*) FILTER (payout_ratio >= old_reward_bet) AS old_breaches,
    count(*) FILTER (payout_ratio >= new_reward_bet) AS new_breaches
FROM changes LEFT JOIN standings USING (changed_at) GROUP BY ALL
"""
