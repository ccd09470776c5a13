"""Helpers for inspecting Spark physical plans and partition skew."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from stakewatch.settings import session_settings


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``, without truncating metadata."""
    explain_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with session_settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    # Hashing every column keeps the optimizer from pruning the work that is being measured.
    hashed_df = df.select(
        spark_partition_id().alias("task"), F.hash(*df.columns).alias("content")
    )
    partition_sizes = [
        row[1]
        for row in hashed_df.groupBy("task").agg(count("*"), F.max("content")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
