"""Spark tuning settings for the library. They affect how work is partitioned and batched, never the results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_CLUSTER_PARTITIONS = 200


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum rows per slice when splitting a skewed member key. Below this, the overhead outweighs the benefit.
MIN_SLICE_ROWS = Setting("spark.stakewatch.minSliceRows", 16_000)
# Maximum measured size of a per-member table for a broadcast join. Larger tables use a shuffle join.
MAX_BROADCAST_BYTES = Setting("spark.stakewatch.maxBroadcastBytes", 64 << 20)
# Maximum on-disk bytes per core in a micro-batch. A backlog is processed in batches of this size.
BATCH_BYTES_PER_CORE = Setting("spark.stakewatch.batchBytesPerCore", 128 << 20)
# Minimum number of batches used to replay an archive to a streaming job.
MIN_DELIVERIES = Setting("spark.stakewatch.replay.minDeliveries", 1)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE does not apply: the configured value, or one per core.

    On a cluster, the fallback is never below Spark's default, since some executors may not have started yet.
    """
    if configured := spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)


def batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return the reader options that limit the micro-batch size of a file stream."""
    return {
        "maxBytesPerTrigger": str(
            spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE.of(spark)
        )
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
