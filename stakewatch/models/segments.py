"""K-means segmentation of members by activity, turnover and payout ratio."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from stakewatch.operators.totals import sum_deltas
from stakewatch.scratch import materialize
from stakewatch.sinks.folders import Folder

FEATURES = ["log_events", "log_stake", "capped_ratio"]
_MODEL_FOLDER = "segment_model"
_RATIO_CAP = 5
_MAX_ITERATIONS = 100
_LOG = logging.getLogger(__name__)


def build_segment_features(entries: DataFrame) -> DataFrame:
    """Build clustering features for each member with a positive lifetime stake."""
    member_totals = entries.groupBy("username").agg(
        count("*").alias("events"), *sum_deltas()
    )
    return member_totals.where("valid_bet_amount > 0").selectExpr(
        "username",
        "ln(events) AS log_events",
        "ln(valid_bet_amount) AS log_stake",
        f"least(greatest(double(settle) / double(valid_bet_amount), 0), {_RATIO_CAP}) AS capped_ratio",
    )


def fit_segments(
    entries: DataFrame, warehouse: Folder, num_segments: int = 5
) -> DataFrame:
    """Fit k-means on the scaled features, save the model, and return every member with their ``segment``."""
    features = materialize(build_segment_features(entries))
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct members than segments.
        KMeans(
            k=num_segments,
            predictionCol="segment",
            seed=1,
            maxIter=_MAX_ITERATIONS,
            tol=5e-3,
            solver="row",
        ),
    ]
    model = Pipeline(stages=stages).fit(features)
    if model.stages[-1].summary.numIter >= _MAX_ITERATIONS:
        _LOG.warning(
            "the segments did not settle within %d iterations", _MAX_ITERATIONS
        )
    model.write().overwrite().save((warehouse / _MODEL_FOLDER).path)
    return _predict_segments(model, features)


def assign_segments(entries: DataFrame, warehouse: Folder) -> DataFrame:
    """Assign new and existing members to segments using the saved model."""
    return _predict_segments(
        PipelineModel.load((warehouse / _MODEL_FOLDER).path),
        build_segment_features(entries),
    )


def _predict_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).select("username", *FEATURES, "segment")
