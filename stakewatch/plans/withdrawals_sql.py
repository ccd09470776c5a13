"""DuckDB reference SQL for the withdrawal queries."""

from stakewatch.plans.common_sql import COMMON_CTES, ratio_sql, total

SINCE_WITHDRAWAL_TOTALS = f"{COMMON_CTES} SELECT * FROM since"

MEMBER_TIMELINE = f"""{COMMON_CTES}
SELECT username, event_no, kind, seq, record_ts, reset_ts, delta_valid_bet_amount, delta_settle FROM timeline
"""

WITHDRAWAL_EPOCHS = f"""{COMMON_CTES}
SELECT username, event_no, kind, seq, is_reset, epoch, valid_bet_amount, settle, last_withdraw FROM epochs
"""

WITHDRAWAL_CYCLES = f"""{COMMON_CTES},
resets AS (
    SELECT username, epoch AS cycle_no, record_ts, reset_ts,
        lag(reset_ts) OVER (PARTITION BY username ORDER BY epoch) AS previous_reset_ts
    FROM epochs WHERE is_reset
),
cycles AS (
    SELECT r.*, count(e.seq) AS event_count, {total("e.delta_valid_bet_amount")} AS valid_bet_amount,
        {total("e.delta_settle")} AS settle
    FROM resets r
    LEFT JOIN (SELECT * FROM epochs WHERE kind = 0 AND NOT is_reset) e
        ON e.username = r.username AND e.epoch = r.cycle_no - 1
    GROUP BY ALL
)
SELECT *, {ratio_sql()} AS payout_ratio FROM cycles
"""

_SETTLED_LATER = (
    "FILTER (e.kind = 0 AND NOT e.is_reset AND e.settle_time > s.last_withdraw)"
)

WITHDRAWAL_CUT_AUDIT = f"""{COMMON_CTES}
SELECT * FROM (
    SELECT s.username, s.last_withdraw, s.valid_bet_amount, s.settle,
        {total("e.delta_valid_bet_amount", _SETTLED_LATER)} AS by_time_valid_bet_amount,
        {total("e.delta_settle", _SETTLED_LATER)} AS by_time_settle
    FROM since s JOIN marked e USING (username)
    WHERE s.last_withdraw IS NOT NULL
    GROUP BY ALL
)
WHERE valid_bet_amount <> by_time_valid_bet_amount OR settle <> by_time_settle
"""

BET_WITHDRAWAL_OUTER_JOIN = """
SELECT username, record_ts, b.seq AS bet_seq, w.seq AS withdrawal_seq,
    CASE WHEN w.seq IS NULL THEN event_type END AS event_type,
    CASE WHEN w.seq IS NULL THEN valid_bet_amount END AS valid_bet_amount,
    CASE WHEN w.seq IS NULL THEN settle END AS settle,
    CASE WHEN w.seq IS NULL THEN settle_diff END AS settle_diff,
    CASE WHEN w.seq IS NULL THEN last_withdraw ELSE finished_time END AS last_withdraw
FROM (SELECT * FROM bet_records WHERE username IS NOT NULL) b
FULL JOIN (SELECT * FROM withdrawals WHERE username IS NOT NULL) w USING (username, record_ts)
"""
