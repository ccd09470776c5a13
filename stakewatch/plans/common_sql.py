"""DuckDB SQL fragments for shared business rules. They favour readability over performance."""


def full_ratio_sql(payout: str = "settle", stake: str = "valid_bet_amount") -> str:
    """Build the payout ratio SQL, rounding once with integer arithmetic because DuckDB divides decimals as doubles."""
    numerator, denominator = (
        f"CAST(abs(CAST({value} AS DECIMAL(28,4))) * 10000 AS HUGEINT)"
        for value in (payout, stake)
    )
    scaled_ratio = f"sign({payout}) * sign({stake}) * (({numerator} * 200000 + {denominator}) // nullif({denominator} * 2, 0))"
    return f"CAST(CAST({scaled_ratio} AS DECIMAL(33,0)) * 0.00001 AS DECIMAL(33,5))"


def narrow_ratio_sql(ratio_expr: str) -> str:
    """Build SQL that casts a ratio to reporting precision, yielding null if it exceeds 14 integer digits."""
    return f"TRY_CAST({ratio_expr} AS DECIMAL(19,5))"


def ratio_sql(payout: str = "settle", stake: str = "valid_bet_amount") -> str:
    """Build the payout ratio SQL at reporting precision."""
    return narrow_ratio_sql(full_ratio_sql(payout, stake))


def total(amount: str, clause: str = "") -> str:
    """Build a decimal sum expression that defaults to 0. ``clause`` is an optional filter or window clause."""
    return f"CAST(coalesce(sum({amount}) {clause}, 0) AS DECIMAL(28,4))"


def totals(clause: str = "", prefix: str = "") -> str:
    """Build the sum expressions for the three ledger measures."""
    measures = ("valid_bet_amount", "settle", "win_loss")
    return ", ".join(
        f"{total(f'delta_{name}', clause)} AS {prefix}{name}" for name in measures
    )


# Shared CTEs prepended to each query, which references only the ones it needs.
COMMON_CTES = f"""
WITH RECURSIVE
effects AS (
    SELECT *,
        CASE event_type WHEN 'BET_SETTLED' THEN valid_bet_amount WHEN 'BET_CANCELED' THEN -valid_bet_amount
            ELSE 0 END AS delta_valid_bet_amount,
        CASE event_type WHEN 'BET_SETTLED' THEN coalesce(settle, 0) WHEN 'BET_CANCELED' THEN -settle
            WHEN 'BET_UPDATE_SETTLE' THEN coalesce(settle_diff, 0) ELSE 0 END AS delta_settle,
        CASE event_type WHEN 'BET_SETTLED' THEN win_loss WHEN 'BET_CANCELED' THEN -win_loss
            ELSE 0 END AS delta_win_loss
    FROM bet_records
    WHERE username IS NOT NULL
),
ledger AS (
    SELECT * FROM effects
    WHERE delta_valid_bet_amount IS NOT NULL AND delta_settle IS NOT NULL AND delta_win_loss IS NOT NULL
),
entries AS (
    SELECT 'lifetime' AS horizon, CAST(NULL AS DATE) AS period_start, * FROM ledger
    UNION ALL
    SELECT 'month', CAST(date_trunc('month', settle_time) AS DATE), * FROM ledger
    WHERE settle_time > date_trunc('month', settle_time)
    UNION ALL
    SELECT 'day', CAST(settle_time AS DATE), * FROM ledger WHERE settle_time > date_trunc('day', settle_time)
),
totals AS (
    SELECT horizon, username, period_start, {totals()} FROM entries GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY horizon, username, period_start ORDER BY record_ts, seq) AS event_no
    FROM entries
),
running AS (
    SELECT *, {ratio_sql()} AS payout_ratio, {full_ratio_sql()} AS full_ratio
    FROM (
        SELECT horizon, username, period_start, event_no, seq, record_ts, {totals("OVER so_far")}
        FROM numbered WINDOW so_far AS (PARTITION BY horizon, username, period_start ORDER BY event_no)
    )
),
stored AS (SELECT max(reward_bet) AS reward_bet FROM risk_config WHERE config_type = 0),
switches AS (
    SELECT record_ts, seq, coalesce(reward_bet, (SELECT reward_bet FROM stored)) AS reward_bet
    FROM risk_config_changes
    QUALIFY row_number() OVER (PARTITION BY record_ts ORDER BY seq DESC) = 1
),
latest AS (
    SELECT coalesce(arg_max(reward_bet, record_ts), (SELECT reward_bet FROM stored)) AS reward_bet FROM switches
),
tested AS (
    SELECT *, coalesce(full_ratio >= reward_bet, false) AS breached
    FROM (
        SELECT r.*, s.seq AS change_seq, coalesce(s.reward_bet, (SELECT reward_bet FROM stored)) AS reward_bet
        FROM running r ASOF LEFT JOIN switches s ON r.record_ts >= s.record_ts
    )
),
alerts AS (
    SELECT horizon, username, period_start, seq, record_ts, valid_bet_amount, settle, payout_ratio, reward_bet
    FROM tested WHERE breached
),
timeline AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY record_ts, kind, seq) AS event_no
    FROM (
        SELECT username, 0 AS kind, seq, record_ts, last_withdraw AS reset_ts, delta_valid_bet_amount,
            delta_settle, settle_time
        FROM effects WHERE delta_valid_bet_amount IS NOT NULL AND delta_settle IS NOT NULL
        UNION ALL
        SELECT username, 1, seq, record_ts, finished_time, 0, 0, NULL FROM withdrawals WHERE username IS NOT NULL
    )
),
marked AS (
    SELECT *, max(reset_ts) OVER (PARTITION BY username ORDER BY event_no) AS last_withdraw,
        coalesce(reset_ts > max(reset_ts) OVER earlier, reset_ts IS NOT NULL) AS is_reset
    FROM timeline
    WINDOW earlier AS (PARTITION BY username ORDER BY event_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
epochs AS (
    SELECT *,
        {total("delta_valid_bet_amount", "FILTER (NOT is_reset) OVER so_far")} AS valid_bet_amount,
        {total("delta_settle", "FILTER (NOT is_reset) OVER so_far")} AS settle
    FROM (SELECT *, sum(is_reset::INT) OVER (PARTITION BY username ORDER BY event_no)::BIGINT AS epoch FROM marked)
    WINDOW so_far AS (PARTITION BY username, epoch ORDER BY event_no)
),
since AS (
    SELECT username, valid_bet_amount, settle, last_withdraw FROM epochs
    QUALIFY event_no = max(event_no) OVER (PARTITION BY username)
)"""
