"""Join bets with withdrawals on member and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from stakewatch.operators.joins import full_outer_join
from stakewatch.schemas import AMOUNT, LONG, TEXT, TIME, schema

PAIRS = schema(
    username=TEXT,
    record_ts=TIME,
    bet_seq=LONG,
    withdrawal_seq=LONG,
    event_type=TEXT,
    valid_bet_amount=AMOUNT,
    settle=AMOUNT,
    settle_diff=AMOUNT,
    last_withdraw=TIME,
)
_JOIN_KEYS = ("username", "record_ts")
_BET_PAYLOAD_COLUMNS = ("event_type", "valid_bet_amount", "settle", "settle_diff")


def pair_with_withdrawals(bets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return the full outer join of bets and withdrawals, excluding rows with a null username.

    Unmatched bets pass through. Any row with a withdrawal becomes a reset marker: its bet payload is set to null
    and ``last_withdraw`` is set to the withdrawal's finish time.
    """
    has_username = isnotnull("username")
    joined = full_outer_join(
        bets.where(has_username).selectExpr(
            *_JOIN_KEYS, "seq AS bet_seq", *_BET_PAYLOAD_COLUMNS, "last_withdraw"
        ),
        withdrawals.where(has_username).selectExpr(
            *_JOIN_KEYS, "seq AS withdrawal_seq", "finished_time"
        ),
        _JOIN_KEYS,
    )
    is_unmatched_bet = isnull("withdrawal_seq")
    payload = {
        column: when(is_unmatched_bet, col(column)) for column in _BET_PAYLOAD_COLUMNS
    }
    reset_time = when(is_unmatched_bet, col("last_withdraw")).otherwise(
        col("finished_time")
    )
    return joined.withColumns({**payload, "last_withdraw": reset_time}).select(
        *PAIRS.names
    )
