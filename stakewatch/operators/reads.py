"""Answer read requests from stored totals or from point-in-time totals as of each request."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from stakewatch.functions.clock import to_business_time
from stakewatch.functions.horizons import DAY, LIFETIME, MONTH, SINCE_WITHDRAWAL
from stakewatch.operators.history import History
from stakewatch.operators.joins import join_stored_table, prune_to_keys
from stakewatch.operators.ledger import (
    DELTAS,
    MEASURES,
    PERIOD_KEYS,
    explode_horizons,
    build_ledger,
)
from stakewatch.operators.totals import running_sums
from stakewatch.operators.withdrawals import (
    BET,
    RESET_MEASURES,
    TIMELINE_ORDER,
    WITHDRAWAL,
    build_timeline,
    with_epochs,
)

# Requests sort after bets and withdrawals with the same timestamp, so responses include those events.
_REQUEST_KIND = WITHDRAWAL + 1


def requested_horizon() -> Column:
    """Return the horizon of a single-member request, or null for any other request."""
    route = col("route")
    from_beginning = col("from_beginning")
    return (
        when(route == "monthly", MONTH.name)
        .when((route == "member") & from_beginning, LIFETIME.name)
        .when((route == "member") & ~from_beginning, SINCE_WITHDRAWAL)
    )


def filter_requests_by_horizon(requests: DataFrame, horizon: str) -> DataFrame:
    """Return the ID and username of each request for ``horizon``."""
    return requests.where(requested_horizon() == horizon).select(
        "request_id", "username"
    )


def look_up_totals(totals: DataFrame, members: str | DataFrame) -> DataFrame:
    """Look up totals for one username, or for each row of a DataFrame with a ``username`` column.

    ``totals`` must have one row per member. Unknown members are omitted rather than returned with zero totals.
    """
    if isinstance(members, str):
        return totals.where(col("username") == members)
    joined = join_stored_table(
        members.where(isnotnull("username")), totals, ["username"]
    )
    return joined.select(*members.columns, *totals.drop("username").columns)


def answer_from_totals(
    requests: DataFrame, get_totals: Callable[[str], DataFrame]
) -> DataFrame:
    """Answer each request for a single known member using the totals ``get_totals`` returns for its horizon.

    The ``daily`` route requests the day's totals for all members. That snapshot is returned once, with a null
    ``request_id``, regardless of how many requests use the route.
    """
    responses = [
        look_up_totals(
            get_totals(horizon), filter_requests_by_horizon(requests, horizon)
        ).withColumn("horizon", lit(horizon))
        for horizon in (LIFETIME.name, MONTH.name, SINCE_WITHDRAWAL)
    ]
    if not requests.where("route = 'daily'").isEmpty():
        responses.append(get_totals(DAY.name).withColumn("horizon", lit(DAY.name)))
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), responses
    )
    return combined.select(
        "request_id", "horizon", "username", *MEASURES, "last_withdraw"
    )


def answer_as_of_request(
    requests: DataFrame, bets: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Compute point-in-time totals for each single-member request from the events that had arrived by then.

    This as-of join unions requests with events and reads the running totals at each request row, so the cost
    scales with requests + events rather than requests * events.
    """
    request_rows = requests.select(
        "request_id",
        "username",
        requested_horizon().alias("horizon"),
        col("requested_at").alias("record_ts"),
        lit(_REQUEST_KIND).alias("kind"),
        col("request_id").alias("seq"),
    )
    calendar = _answer_calendar_requests(
        request_rows.where(col("horizon") != SINCE_WITHDRAWAL), bets
    )
    since_withdrawal = _answer_since_withdrawal_requests(
        request_rows.where(col("horizon") == SINCE_WITHDRAWAL), bets, withdrawals
    )
    responses = calendar.unionByName(since_withdrawal, allowMissingColumns=True)
    found = isnotnull("valid_bet_amount").alias("found")
    return responses.select(
        "request_id", "horizon", "username", found, *MEASURES, "last_withdraw"
    )


def _answer_calendar_requests(requests: DataFrame, bets: DataFrame) -> DataFrame:
    month = when(
        col("horizon") == MONTH.name,
        MONTH.period_start(to_business_time(col("record_ts"))),
    )
    requests = requests.withColumn("period_start", month)
    entries = explode_horizons(build_ledger(bets), [LIFETIME, MONTH]).withColumn(
        "kind", lit(BET)
    )
    timeline = _union_requests_with_events(
        requests, entries.select(*PERIOD_KEYS, *TIMELINE_ORDER, *DELTAS), PERIOD_KEYS
    )
    running_totals = (
        History.of(timeline, PERIOD_KEYS, TIMELINE_ORDER)
        .accumulate(**running_sums())
        .rows
    )
    return running_totals.where(col("kind") == _REQUEST_KIND).select(
        "request_id", "horizon", "username", *MEASURES
    )


def _answer_since_withdrawal_requests(
    requests: DataFrame, bets: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    running_totals = with_epochs(
        _union_requests_with_events(
            requests, build_timeline(bets, withdrawals), ["username"]
        )
    )
    responses = running_totals.where(col("kind") == _REQUEST_KIND)
    return responses.select(
        "request_id", "horizon", "username", *RESET_MEASURES, "last_withdraw"
    )


def _union_requests_with_events(
    requests: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return prune_to_keys(events, requests, keys).unionByName(
        requests, allowMissingColumns=True
    )
