"""Backtesting of candidate thresholds and impact analysis of actual threshold changes."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lead,
    least,
    lit,
)

from stakewatch.functions.horizons import ALERTING_HORIZONS
from stakewatch.functions.once import filter_without_pushdown
from stakewatch.functions.ratio import in_breach, wide_payout_ratio
from stakewatch.functions.search import rows_literal, count_elapsed_times
from stakewatch.operators.ledger import PERIOD_KEYS, RATIO_MEASURES, explode_horizons
from stakewatch.operators.thresholds import Thresholds
from stakewatch.operators.totals import sum_deltas, with_running_totals
from stakewatch.schemas import INT, TIME, TOTAL, schema

_THRESHOLD_TRANSITIONS_SCHEMA = schema(
    changed_at=TIME, old_reward_bet=INT, new_reward_bet=INT
)


def backtest_thresholds(
    entries: DataFrame, candidates: Sequence[int] = range(1, 11)
) -> DataFrame:
    """Count the alerts and alerted members that each constant threshold would have produced on each horizon."""
    thresholds = lit(list(candidates))
    totals = with_running_totals(
        explode_horizons(entries, ALERTING_HORIZONS), PERIOD_KEYS, RATIO_MEASURES
    )
    # An event's level is the highest integer threshold that it breaches.
    level = (
        least(floor(wide_payout_ratio()), lit(max(candidates)))
        .try_cast(INT)
        .alias("level")
    )
    levels = (
        filter_without_pushdown(totals, in_breach(min(candidates)))
        .groupBy("horizon", "username", level)
        .count()
    )
    breaches = levels.withColumn(
        "reward_bet", explode(F.filter(thresholds, lambda value: value <= col("level")))
    )
    # Ensure that horizon and threshold combinations with no breaches still get a row.
    zero_counts = (
        entries.sparkSession.range(1, numPartitions=1)
        .select(
            explode(lit([horizon.name for horizon in ALERTING_HORIZONS])).alias(
                "horizon"
            )
        )
        .select(
            "horizon", explode(thresholds).alias("reward_bet"), lit(0).alias("count")
        )
    )
    return (
        breaches.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("horizon", "reward_bet")
        .agg(
            F.sum("count").alias("alert_count"),
            count_distinct("username").alias("member_count"),
        )
    )


def compute_change_impact(
    entries: DataFrame, thresholds: Thresholds, changes_per_pass: int = 1024
) -> DataFrame:
    """Count the members in breach of the old and of the new threshold at each change timestamp.

    Members are only re-evaluated at their next event, so these breaches do not raise alerts by themselves. A
    long change log is processed in batches of ``changes_per_pass`` timestamps.
    """
    batch_results = [
        _compute_transition_impact(entries, batch)
        for batch in batched(_iter_threshold_transitions(thresholds), changes_per_pass)
    ]
    return reduce(
        DataFrame.unionByName,
        batch_results or [_compute_transition_impact(entries, ())],
    )


def _iter_threshold_transitions(thresholds: Thresholds) -> Iterator[Row]:
    old_value = None
    for changed_at, changes in groupby(thresholds.in_order(), attrgetter("record_ts")):
        new_value = max(changes, key=attrgetter("seq")).reward_bet
        yield Row(
            changed_at=changed_at,
            old_reward_bet=thresholds.effective(old_value),
            new_reward_bet=thresholds.effective(new_value),
        )
        old_value = new_value


def _compute_transition_impact(
    entries: DataFrame, transitions: Sequence[Row]
) -> DataFrame:
    change_log = rows_literal(transitions, _THRESHOLD_TRANSITIONS_SCHEMA)
    elapsed_count = count_elapsed_times(
        [transition.changed_at for transition in transitions]
    ).alias("passed")
    # A member has at most one row per transition here, so a plain window is safe from skew.
    window = Window.partitionBy("username").orderBy("passed")
    member_ratios = (
        entries.groupBy("username", elapsed_count)
        .agg(*sum_deltas(RATIO_MEASURES))
        .select(
            "passed",
            lead("passed", 1, len(transitions)).over(window).alias("holds_until"),
            *(
                F.sum(name).over(window).cast(TOTAL).alias(name)
                for name in RATIO_MEASURES
            ),
        )
        .withColumn("ratio", wide_payout_ratio())
        .select(
            "ratio",
            "passed",
            inline(
                F.slice(change_log, expr("passed + 1"), expr("holds_until - passed"))
            ),
        )
    )
    all_transitions = entries.sparkSession.range(1, numPartitions=1).select(
        inline(change_log)
    )
    return (
        member_ratios.unionByName(all_transitions, allowMissingColumns=True)
        .groupBy(*_THRESHOLD_TRANSITIONS_SCHEMA.names)
        .agg(
            count("passed").alias("member_count"),
            count_if(expr("ratio >= old_reward_bet")).alias("old_breaches"),
            count_if(expr("ratio >= new_reward_bet")).alias("new_breaches"),
        )
    )
