"""Generate a small synthetic archive with many edge cases.

The data is skewed: one member has over a third of the bets and one row is duplicated hundreds of times. Timestamps
include ties, period boundaries and New York's DST gap on 2024-03-10. Every nullable column contains nulls.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from stakewatch.operators.ledger import CANCELED, CORRECTED, SETTLED

_USERNAMES = ["bot"] * 6 + [
    "",
    "ann",
    "Ann",
    "ann ",
    "é",
    "é",
    'o"neil',
    "～",
    "\U0001f3b2",
    None,
]
_EVENT_TYPES = (
    [SETTLED] * 8
    + [CANCELED] * 5
    + [CORRECTED] * 2
    + ["BET_PLACED", "bet_settled", "", None]
)
_BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 17),
    datetime(2024, 1, 14, 17),
    datetime(2024, 1, 15, 17),
    datetime(2024, 1, 17, 17),
    datetime(2024, 1, 31, 17),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29, 17),
    datetime(2024, 3, 10, 2, 30),
]
_ONE_MICROSECOND = timedelta(microseconds=1)
_JSON_NAMES = {
    "event_type": "eventType",
    "valid_bet_amount": "validBetAmount",
    "win_loss": "winLoss",
    "settle_diff": "settleDiff",
    "settle_time": "settleTime",
    "last_withdraw": "lastWithdraw",
    "finished_time": "finishedTime",
    "config_type": "configType",
    "reward_bet": "rewardBet",
}
# Synthetic payloads that simulate corrupt messages.
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[{}]",
    b'{"settle":',
    b"\xff",
    b'{"settle":true,"username":1,"rewardBet":""}',
]


def generate_edge_case_tables(seed: int = 7, size: int = 900) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, keyed by table name."""
    rng = Random(seed)
    bets = _shuffle_with_duplicates(rng, [_random_bet(rng, seq) for seq in range(size)])
    duplicate_bet = {
        **_random_bet(rng, size),
        "username": "bot",
        "event_type": SETTLED,
        "last_withdraw": datetime(2024, 3, 12),
    }
    duplicate_bet.update(
        valid_bet_amount=Decimal(1),
        settle=Decimal(40),
        win_loss=Decimal(39),
        record_ts=_BASE_TIMESTAMPS[-2],
    )
    bets += [duplicate_bet] * (size // 3)
    withdrawals = _shuffle_with_duplicates(
        rng, [_random_withdrawal(rng, seq) for seq in range(size // 6)]
    )
    changes = _shuffle_with_duplicates(
        rng, [_random_threshold_change(rng, seq) for seq in range(24)]
    )
    return {
        "bet_records": bets,
        "withdrawals": withdrawals,
        "risk_config": [
            {"config_type": 1, "reward_bet": 9},
            {"config_type": 0, "reward_bet": 2},
        ],
        "risk_config_changes": changes,
        "read_requests": [
            _random_request(rng, request_id) for request_id in range(size // 3)
        ],
        "bet_messages": [_encode_message(row, key_column="username") for row in bets],
        "withdrawal_messages": [_encode_message(row) for row in withdrawals],
        "config_messages": [_encode_message(row) for row in changes],
    }


def _random_utc_time(rng: Random) -> datetime:
    offset = timedelta(minutes=rng.choice([0, 0, 15, 30, 60, 90, -30, -60, 200]))
    return (
        rng.choice(_BASE_TIMESTAMPS)
        + offset
        + rng.choice([0, 0, 0, 1, -1]) * _ONE_MICROSECOND
    )


def _random_business_time(rng: Random) -> datetime:
    return _random_utc_time(rng) + timedelta(hours=rng.choice([7, 7, 0]))


def _value_or_null(
    rng: Random, value: object, non_null_probability: float = 0.95
) -> object:
    return value if rng.random() < non_null_probability else None


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 8)


def _random_bet(rng: Random, seq: int) -> dict:
    stake = Decimal(rng.choice(["10", "10", "10", "10", "0", "-10", "3.3333"]))
    payout = Decimal(rng.choice(["0", "20", "20", "45.5"]))
    record_ts = _random_utc_time(rng)
    settle_time = rng.choice(
        [record_ts + timedelta(hours=7)] * 8
        + [_random_business_time(rng)] * 8
        + [datetime(1970, 1, 1)]
    )
    return {
        "seq": 2**33 + seq,
        "record_ts": record_ts,
        "username": rng.choice(_USERNAMES),
        "event_type": rng.choice(_EVENT_TYPES),
        "valid_bet_amount": _value_or_null(rng, stake),
        "settle": _value_or_null(rng, payout),
        "win_loss": _value_or_null(rng, payout - stake),
        "settle_diff": _value_or_null(rng, Decimal(rng.randint(-30, 30)), 0.6),
        "settle_time": _value_or_null(rng, settle_time),
        "last_withdraw": _value_or_null(rng, record_ts + timedelta(hours=7), 0.05),
    }


def _random_withdrawal(rng: Random, seq: int) -> dict:
    record_ts = _random_utc_time(rng)
    finished_time = _value_or_null(
        rng, record_ts + timedelta(hours=rng.choice([7, 7, 7, -400])), 0.9
    )
    username = rng.choice([*_USERNAMES, "saver"])
    return {
        "seq": 2**33 + seq,
        "record_ts": record_ts,
        "username": username,
        "finished_time": finished_time,
    }


def _random_threshold_change(rng: Random, seq: int) -> dict:
    return {
        "seq": seq,
        "record_ts": max(_random_utc_time(rng), _BASE_TIMESTAMPS[1]),
        "config_type": rng.choice([0, 0, 1, None]),
        "reward_bet": rng.choice([1, 2, 3, 3, 4, 5, 0, -1, None]),
    }


def _random_request(rng: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": _random_utc_time(rng),
        "route": rng.choice(["member"] * 4 + ["monthly", "monthly", "daily", "Member"]),
        "username": rng.choice([*_USERNAMES, "saver", "nobody"]),
        "from_beginning": rng.choice([True, True, False, False, None]),
    }


def _encode_message(row: dict, key_column: str | None = None) -> dict:
    payload = {
        _JSON_NAMES.get(name, name): (
            value.isoformat() if isinstance(value, datetime) else value
        )
        for name, value in row.items()
        if name not in ("seq", "record_ts", key_column)
    }
    value = json.dumps(payload, default=float).encode()
    if row["seq"] % 11 == 0:
        value = _MALFORMED_PAYLOADS[row["seq"] % len(_MALFORMED_PAYLOADS)]
    key = row.get(key_column)
    return {
        "seq": row["seq"],
        "record_ts": row["record_ts"],
        "msg_key": None if key is None else key.encode(),
        "msg_value": value,
    }
