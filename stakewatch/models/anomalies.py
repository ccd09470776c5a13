"""Member anomaly scoring against peer groups with similar activity levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from stakewatch.operators.ledger import CANCELED, CORRECTED, SETTLED

# Pseudo-count added to rate denominators so that a single event cannot produce an extreme rate.
_PRIOR_EVENTS = 5
_EVIDENCE_WEIGHT_EXPR = f"settlements / (settlements + {_PRIOR_EVENTS})"
_SIGNAL_EXPRS = {
    "payout_ratio": "log1p(greatest(coalesce(try_divide(paid, net_stake), 0), 0))",
    "win_rate": f"wins / (settlements + {_PRIOR_EVENTS})",
    "correction_rate": f"corrections / (event_count + {_PRIOR_EVENTS})",
    "correction_gain": f"asinh(coalesce(try_divide(corrected, staked), 0) * {_EVIDENCE_WEIGHT_EXPR})",
    "cancellation_rate": f"cancellations / (event_count + {_PRIOR_EVENTS})",
    "withdrawal_rate": f"withdrawal_count / (event_count + {_PRIOR_EVENTS})",
}
# Bucket members by event count: 0, 1-3, 4-15, 16-63, 64-255, or 256+.
_PEER_GROUP_EXPR = "if(event_count = 0, 0, least(int(log2(event_count) / 2) + 1, 5))"
_MIN_SPREAD = 0.01
# Z-score of the 95th percentile in a normal distribution.
_DEVIATIONS_TO_P95 = 1.645


def compute_anomaly_scores(entries: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return one row per member with a robust z-score per signal, the overall score and the top signal.

    Each signal is standardized using the peer group's median and median-to-p95 spread, which are robust to
    outliers. Only positive z-scores contribute to ``anomaly_score``, since losing more or cancelling less
    than the peer group is not a risk.
    """
    member_signals = compute_member_signals(entries, withdrawals)
    peer_stats = member_signals.groupBy("peer_group").agg(
        *(
            percentile_approx(name, [0.5, 0.95]).alias(f"{name}_norm")
            for name in _SIGNAL_EXPRS
        )
    )
    # Safe to broadcast: there are at most six peer groups.
    scored = member_signals.join(broadcast(peer_stats), "peer_group").select(
        "username",
        "peer_group",
        "event_count",
        "withdrawal_count",
        *map(_z_score, _SIGNAL_EXPRS),
    )
    sum_of_squares = " + ".join(
        f"pow(greatest({name}_z, 0), 2)" for name in _SIGNAL_EXPRS
    )
    top = greatest(
        *(expr(f"struct({name}_z AS z, '{name}' AS name)") for name in _SIGNAL_EXPRS)
    )
    return scored.withColumns(
        {
            "anomaly_score": expr(f"sqrt({sum_of_squares})"),
            "top_signal": when(top["z"] > 0, top["name"]),
        }
    )


def compute_member_signals(entries: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Compute each member's aggregates, peer group and signals. ``payout_ratio`` is ln(1 + net payout / net stake)."""
    withdrawal_keys = (
        withdrawals.where(isnotnull("username")).select("username", "seq").distinct()
    )
    events = entries.unionByName(
        withdrawal_keys.withColumn("is_withdrawal", lit(True)), allowMissingColumns=True
    )
    agg_exprs = {
        "event_count": "count_if(is_withdrawal IS NULL)",
        "withdrawal_count": "count(is_withdrawal)",
        "settlements": f"count_if(event_type = '{SETTLED}')",
        "wins": f"count_if(event_type = '{SETTLED}' AND win_loss > 0)",
        "corrections": f"count_if(event_type = '{CORRECTED}')",
        "cancellations": f"count_if(event_type = '{CANCELED}')",
        "staked": f"double(sum(abs(delta_valid_bet_amount)) FILTER (WHERE event_type = '{SETTLED}'))",
        "net_stake": "double(sum(delta_valid_bet_amount))",
        "paid": "double(sum(delta_settle))",
        "corrected": f"double(sum(delta_settle) FILTER (WHERE event_type = '{CORRECTED}'))",
    }
    members = events.groupBy("username").agg(
        *(expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
    return members.withColumns(
        {
            name: expr(sql)
            for name, sql in {**_SIGNAL_EXPRS, "peer_group": _PEER_GROUP_EXPR}.items()
        }
    )


def _z_score(signal: str) -> Column:
    median = col(f"{signal}_norm")[0]
    p95 = col(f"{signal}_norm")[1]
    # Floor the spread so that, even for rare signals, a single event changes a rate's z-score by at most 2.
    half_event_rate = 0.5 / (col("event_count") + _PRIOR_EVENTS)
    spread = greatest(
        (p95 - median) / _DEVIATIONS_TO_P95, half_event_rate, lit(_MIN_SPREAD)
    )
    return ((col(signal) - median) / spread).alias(f"{signal}_z")
