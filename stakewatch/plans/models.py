"""Models fitted on the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakewatch.models import breach_forecast
from stakewatch.models.anomalies import compute_anomaly_scores
from stakewatch.models.segments import fit_segments
from stakewatch.operators.thresholds import stored_threshold
from stakewatch.plans.common import FORECAST_MONTH, open_warehouse, read_ledger
from stakewatch.sources.archive import Archive


def next_month_breach_model(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = FORECAST_MONTH,
    months_back: int = breach_forecast.TRAINING_MONTHS,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict which members will end the ``as_of`` month in breach, and include the actual outcomes.

    The model is trained on the preceding ``months_back`` months.
    """
    threshold = stored_threshold(Archive(spark, folder).read("risk_config"))
    activity = breach_forecast.monthly_activity(read_ledger(spark, folder))
    month = as_of.replace(day=1)
    model = breach_forecast.train_model(
        activity, month, threshold, open_warehouse(spark, warehouse), months_back
    )
    scores = breach_forecast.score(model, activity, month)
    return breach_forecast.add_breach_labels(scores, activity, threshold).select(
        "username", "probability", "breached"
    )


def member_segments(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Segment members by activity, turnover and payout ratio into five peer groups for risk analysis."""
    return fit_segments(read_ledger(spark, folder), open_warehouse(spark, warehouse))


def member_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score anomalies in each member's ratio, corrections, cancellations and withdrawals relative to their peers."""
    return compute_anomaly_scores(
        read_ledger(spark, folder), Archive(spark, folder).withdrawals
    )
