"""DuckDB reference SQL for the exact (non-approximate) reports."""

from stakewatch.plans.common_sql import COMMON_CTES, ratio_sql, total, totals

COMPONENT_TOTALS = f"""{COMMON_CTES}
SELECT username, {totals("FILTER (event_type = 'BET_SETTLED')", "settled_")},
    {total("delta_settle", "FILTER (event_type = 'BET_UPDATE_SETTLE')")} AS corrected_settle,
    {totals("FILTER (event_type = 'BET_CANCELED')", "canceled_")}
FROM ledger GROUP BY username
"""


def _prefixed_totals_sql(prefix: str) -> str:
    return f"username, valid_bet_amount AS {prefix}_stake, settle AS {prefix}_payout, {ratio_sql()} AS {prefix}_ratio"


MEMBER_RISK_PROFILE = f"""{COMMON_CTES},
sides AS (
    SELECT *, (SELECT reward_bet FROM latest) AS reward_bet
    FROM (SELECT {_prefixed_totals_sql("lifetime")} FROM totals WHERE horizon = 'lifetime')
    FULL JOIN (SELECT {_prefixed_totals_sql("month")} FROM totals WHERE horizon = 'month' AND period_start = DATE '2024-01-01')
        USING (username)
    FULL JOIN (SELECT {_prefixed_totals_sql("day")} FROM totals WHERE horizon = 'day' AND period_start = DATE '2024-01-15')
        USING (username)
    FULL JOIN (SELECT {_prefixed_totals_sql("since")}, last_withdraw FROM since) USING (username)
)
SELECT *,
    CAST(coalesce(lifetime_ratio >= reward_bet, false) AS INTEGER)
        + CAST(coalesce(month_ratio >= reward_bet, false) AS INTEGER)
        + CAST(coalesce(day_ratio >= reward_bet, false) AS INTEGER) AS breach_count
FROM sides
"""

HOUSE_TOTALS = f"""{COMMON_CTES}
SELECT *, {ratio_sql()} AS payout_ratio
FROM (
    SELECT horizon, period_start, count(*) AS event_count, count(DISTINCT username) AS member_count, {totals()}
    FROM entries GROUP BY ALL
)
"""

TOP_DAILY_WINNERS = f"""{COMMON_CTES}
SELECT period_start,
    CAST(row_number() OVER (PARTITION BY period_start ORDER BY win_loss DESC, username) AS INTEGER) AS winner_rank,
    username, valid_bet_amount, settle, win_loss, {ratio_sql()} AS payout_ratio
FROM totals WHERE horizon = 'day' AND win_loss > 0
QUALIFY winner_rank <= 10
"""

ROLLING_WEEK_RATIO = f"""{COMMON_CTES}
SELECT *, {ratio_sql()} AS payout_ratio
FROM (
    SELECT d.username, d.period_start AS end_date, CAST(count(*) AS INTEGER) AS active_days,
        {total("w.valid_bet_amount")} AS valid_bet_amount, {total("w.settle")} AS settle,
        {total("w.win_loss")} AS win_loss
    FROM totals d JOIN totals w
        ON w.username = d.username AND w.period_start BETWEEN d.period_start - 6 AND d.period_start
    WHERE d.horizon = 'day' AND w.horizon = 'day'
    GROUP BY d.username, d.period_start
)
"""

LOCKSTEP_MEMBER_GROUPS = """
WITH RECURSIVE
marks AS (
    SELECT DISTINCT username, settle_time, valid_bet_amount FROM bet_records
    WHERE event_type = 'BET_SETTLED' AND valid_bet_amount > 0 AND settle_time > date_trunc('day', settle_time)
),
links AS (
    SELECT a.username, b.username AS partner
    FROM marks a JOIN marks b USING (settle_time, valid_bet_amount)
    WHERE a.username <> b.username GROUP BY ALL HAVING count(*) >= 3
),
reachable AS (
    SELECT username, partner FROM links
    UNION
    SELECT r.username, l.partner FROM reachable r JOIN links l ON l.username = r.partner
)
SELECT * FROM (SELECT username, min(partner) AS group_name, count(*) AS group_size FROM reachable GROUP BY ALL)
JOIN (SELECT username, count(*) AS link_count FROM links GROUP BY ALL) USING (username)
"""
