"""Forecast which members will end a month in breach, using only data that arrived before the month began."""

import logging
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when

from stakewatch.functions.clock import to_business_time
from stakewatch.functions.horizons import MONTH
from stakewatch.functions.ratio import in_breach
from stakewatch.operators.ledger import RATIO_MEASURES
from stakewatch.operators.totals import sum_deltas
from stakewatch.schemas import TOTAL
from stakewatch.scratch import materialize, scratch_folder
from stakewatch.sinks.folders import Folder

TRAINING_MONTHS = 12
_MAX_ITERATIONS = 50
_MODEL_FOLDER = "breach_model"
_LOG = logging.getLogger(__name__)
# The ratio is noisy for members with few events, so it is also weighted by confidence.
_FEATURES = {
    "ratio_level": "level",
    "trusted_level": "level * confidence",
    "trusted_excess": "greatest(level, 0) * confidence",
    "history_confidence": "confidence",
    "recent_activity": "log1p(recent_events)",
}


def monthly_activity(entries: DataFrame) -> DataFrame:
    """Aggregate event counts and totals by member, arrival month and settlement month. This is the only bet scan."""
    settle_time = col("settle_time")
    grouped = entries.groupBy(
        "username",
        MONTH.period_start(to_business_time(col("record_ts"))).alias("arrival_month"),
        when(MONTH.counts(settle_time), MONTH.period_start(settle_time)).alias(
            "settle_month"
        ),
    )
    return materialize(
        grouped.agg(count("*").alias("events"), *sum_deltas(RATIO_MEASURES))
    )


def build_monthly_features(activity: DataFrame, months: list[date]) -> DataFrame:
    """Build point-in-time features per member and month, using only events that arrived before that month."""
    return (
        activity.withColumn("period_start", explode(lit(months)))
        .where("arrival_month < period_start")
        .groupBy("username", "period_start")
        .agg(
            expr(
                "try_divide(double(sum(settle)), double(sum(valid_bet_amount))) AS ratio"
            ),
            expr("sum(events) / (sum(events) + 20) AS confidence"),
            expr(
                "sum(if(add_months(arrival_month, 1) = period_start, events, 0)) AS recent_events"
            ),
        )
        .withColumn(
            "level", expr("ln((1 + least(greatest(coalesce(ratio, 0), 0), 5)) / 2)")
        )
        .selectExpr(
            "username",
            "period_start",
            *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
        )
    )


def add_breach_labels(
    members: DataFrame, activity: DataFrame, threshold: int
) -> DataFrame:
    """Add the ``breached`` label for the month ``period_start``, defaulting to false for inactive members."""
    labels = (
        activity.groupBy("username", col("settle_month").alias("period_start"))
        .agg(*(F.sum(measure).cast(TOTAL).alias(measure) for measure in RATIO_MEASURES))
        .select("username", "period_start", in_breach(threshold).alias("breached"))
    )
    return members.join(labels, ["username", "period_start"], "left").fillna(
        {"breached": False}
    )


def build_training_set(
    activity: DataFrame, month: date, threshold: int, months_back: int = TRAINING_MONTHS
) -> DataFrame:
    """Build features and labels for the months before ``month``, excluding later arrivals to prevent leakage."""
    months = [month]
    for _ in range(months_back):
        months.append((months[-1] - timedelta(days=1)).replace(day=1))
    history = activity.where(col("arrival_month") < month)
    return add_breach_labels(
        build_monthly_features(history, months[1:]), history, threshold
    )


def train_model(
    activity: DataFrame,
    month: date,
    threshold: int,
    warehouse: Folder,
    months_back: int = TRAINING_MONTHS,
) -> PipelineModel:
    """Fit a logistic regression for the month that starts on ``month``, and save it in the warehouse.

    The training set has one row per known member for each of the previous ``months_back`` months. As in scoring,
    features cover the member's full history up to that month.
    """
    spark = activity.sparkSession
    training_set = build_training_set(activity, month, threshold, months_back)
    examples = training_set.selectExpr(*_FEATURES, "double(breached) AS label")
    # Add one all-zero example per class so the fit is well defined when history is short or has a single class.
    dummy_examples = spark.range(2, numPartitions=1).selectExpr(
        *["0D"] * len(_FEATURES), "double(id)"
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=_MAX_ITERATIONS),
    ]
    with scratch_folder(spark, "training") as scratch:
        model = Pipeline(stages=stages).fit(
            materialize(examples.union(dummy_examples), scratch / "examples")
        )
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        _LOG.warning(
            "the breach forecast did not converge within %d iterations", _MAX_ITERATIONS
        )
    model.write().overwrite().save((warehouse / _MODEL_FOLDER).path)
    return model


def load_model(warehouse: Folder) -> PipelineModel:
    """Load the model most recently saved by ``train_model``."""
    return PipelineModel.load((warehouse / _MODEL_FOLDER).path)


def score(model: PipelineModel, activity: DataFrame, month: date) -> DataFrame:
    """Predict the ``probability`` of ending ``month`` in breach for each member known at its start."""
    # Round off floating-point noise caused by summation order during training.
    probability = F.round(vector_to_array(col("probability"))[1], 7).alias(
        "probability"
    )
    return model.transform(build_monthly_features(activity, [month])).select(
        "username", "period_start", probability
    )
