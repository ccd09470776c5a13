"""Row-by-row Python reference implementation of the business rules, used to verify the Spark jobs."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

MEASURES = ("valid_bet_amount", "settle", "win_loss")
_SIGNS = {"BET_SETTLED": 1, "BET_CANCELED": -1}
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_TIME = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?", re.ASCII
)


def payout_ratio(payout: Decimal, stake: Decimal) -> Decimal | None:
    """Return payout / stake rounded half away from zero to five decimal places, or None for a zero stake."""
    if not stake:
        return None
    exact_ratio = Fraction(payout) / Fraction(stake)
    unscaled_value = math.floor(abs(exact_ratio) * 100_000 + Fraction(1, 2))
    return Decimal(f"{-unscaled_value if exact_ratio < 0 else unscaled_value}e-5")


def measure_deltas(
    bet: dict, measures: tuple[str, ...] = MEASURES
) -> list[Decimal] | None:
    """Return the bet's signed delta for each measure, or None if the bet is invalid."""
    amounts = (
        {**bet, "settle": bet["settle"] or 0}
        if bet["event_type"] == "BET_SETTLED"
        else bet
    )
    sign = _SIGNS.get(bet["event_type"])
    if bet["username"] is None or (
        sign and any(amounts[name] is None for name in measures)
    ):
        return None
    if sign:
        return [sign * amounts[name] for name in measures]
    correction = (
        bet["settle_diff"] or 0 if bet["event_type"] == "BET_UPDATE_SETTLE" else 0
    )
    return [correction if name == "settle" else 0 for name in measures]


def settlement_periods(settle_time: datetime | None) -> list[tuple[str, date | None]]:
    """Return the (horizon, period_start) pairs that a settlement contributes to."""
    periods = [("lifetime", None)]
    if settle_time:
        midnight = datetime(settle_time.year, settle_time.month, settle_time.day)
        period_starts = {"month": midnight.replace(day=1), "day": midnight}
        periods += [
            (horizon, start.date())
            for horizon, start in period_starts.items()
            if settle_time > start
        ]
    return periods


def totals_and_alert_counts(
    bets: list[dict], changes: list[dict] = (), stored: int = 2
) -> dict[tuple, tuple]:
    """Compute the three measure totals and the alert count for each (horizon, username, period_start)."""
    totals, alert_counts, changes = (
        defaultdict(lambda: [0, 0, 0]),
        Counter(),
        sorted(changes, key=_arrival_sort_key),
    )
    for bet in sorted(bets, key=_arrival_sort_key):
        if (deltas := measure_deltas(bet)) is None:
            continue
        threshold_history = [None] + [
            change["reward_bet"]
            for change in changes
            if change["record_ts"] <= bet["record_ts"]
        ]
        threshold = stored if threshold_history[-1] is None else threshold_history[-1]
        for horizon, period_start in settlement_periods(bet["settle_time"]):
            key = (horizon, bet["username"], period_start)
            stake, payout, _ = totals[key] = [
                total + delta for total, delta in zip(totals[key], deltas)
            ]
            alert_counts[key] += (
                bool(stake) and payout_ratio(payout, stake) >= threshold
            )
    return {key: (*values, alert_counts[key]) for key, values in totals.items()}


def daily_ratios(
    bets: list[dict], positive_stake_only: bool
) -> dict[date, list[Decimal]]:
    """Return the payout ratios per member and day, grouped by month and sorted ascending."""
    ratios_by_month = defaultdict(list)
    for (horizon, _, day), (stake, payout, *_) in totals_and_alert_counts(bets).items():
        if horizon == "day" and (stake > 0 if positive_stake_only else stake):
            ratios_by_month[day.replace(day=1)].append(payout_ratio(payout, stake))
    return {month: sorted(ratios) for month, ratios in ratios_by_month.items()}


def since_withdrawal(bets: list[dict], withdrawals: list[dict]) -> list[tuple]:
    """Return each member's stake and payout since their latest withdrawal, along with its timestamp."""
    events = [
        (row, 0, row["last_withdraw"], measure_deltas(row, MEASURES[:2]))
        for row in bets
    ]
    events += [
        (row, 1, row["finished_time"], [0, 0])
        for row in withdrawals
        if row["username"] is not None
    ]
    deltas_by_member = defaultdict(list)
    latest_withdrawals = {}
    for row, _, withdrawal_time, deltas in sorted(
        events, key=lambda event: (event[0]["record_ts"], event[1], event[0]["seq"])
    ):
        if deltas is None:
            continue
        member = row["username"]
        deltas_by_member[member].append(deltas)
        if withdrawal_time and withdrawal_time > latest_withdrawals.get(
            member, datetime.min
        ):
            deltas_by_member[member], latest_withdrawals[member] = [
                [0, 0]
            ], withdrawal_time
    return [
        (member, *map(sum, zip(*deltas)), latest_withdrawals.get(member))
        for member, deltas in deltas_by_member.items()
    ]


def decode(
    topic: str, messages: list[dict]
) -> tuple[list[dict], list[tuple[dict, str]]]:
    """Decode a topic's messages, returning the valid rows and a (message, reason) pair per malformed message."""
    rows, malformed = [], []
    for message in messages:
        result = _decode_message(topic, message)
        if isinstance(result, str):
            malformed.append((message, result))
        else:
            rows.append(
                {"seq": message["seq"], "record_ts": message["record_ts"], **result}
            )
    return rows, malformed


class _NumberLiteral(str):
    """The raw text of an unquoted JSON number."""


def _arrival_sort_key(row: dict) -> tuple:
    return row["record_ts"], row["seq"]


def _require(condition: object) -> None:
    if not condition:
        raise ValueError


def _parse_text(value: object) -> str:
    _require(type(value) is str)
    return value


def _parse_amount(value: object) -> Decimal:
    _require(
        isinstance(value, str) and _NUMBER.fullmatch(value) and abs(float(value)) < 1e15
    )
    with localcontext(prec=1000):
        amount = Decimal(value if float(value) else 0).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
    _require(abs(amount) < 10**14)
    return amount


def _parse_timestamp(value: object) -> datetime:
    _require(match := _TIME.fullmatch(_parse_text(value)))
    *parts, fraction = match.groups("")
    return datetime(*map(int, parts), int(fraction.ljust(6, "0")[:6]))


def _parse_integer(value: object) -> int:
    _require(isinstance(value, _NumberLiteral) and -(2**31) <= int(value) < 2**31)
    return int(value)


_FIELD_PARSERS = {
    "bet_messages": {
        "eventType": _parse_text,
        **dict.fromkeys(
            ["validBetAmount", "settle", "winLoss", "settleDiff"], _parse_amount
        ),
        **dict.fromkeys(["settleTime", "lastWithdraw"], _parse_timestamp),
    },
    "withdrawal_messages": {"username": _parse_text, "finishedTime": _parse_timestamp},
    "config_messages": {"configType": _parse_integer, "rewardBet": _parse_integer},
}


def _decode_message(topic: str, message: dict) -> dict | str:
    key = message["msg_key"]
    value = message["msg_value"]
    if value is None and topic == "config_messages":
        value = b"{}"
    if not value:
        return "no_value"
    try:
        payload = json.loads(
            value.decode(),
            parse_int=_NumberLiteral,
            parse_float=_NumberLiteral,
            parse_constant=int,
        )
        _require(isinstance(payload, dict))
    except ValueError:
        return "not_object"
    try:
        row = (
            {"username": None if key is None else key.decode()}
            if topic == "bet_messages"
            else {}
        )
        for name, parse in _FIELD_PARSERS[topic].items():
            column = re.sub("[A-Z]", r"_\g<0>", name).lower()
            row[column] = None if payload.get(name) is None else parse(payload[name])
    except ValueError:
        return "bad_field"
    return row
