"""Streaming sources for landing directories and Kafka topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stakewatch.functions.clock import instant_to_utc
from stakewatch.schemas import MESSAGES
from stakewatch.settings import batch_limit_options

_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 1 << 16
_BATCH_RECORDS_PER_CORE = 2_000_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files recursively from ``path``. ``options`` are passed to Spark's file source."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(recursiveFileLookup="true", **options).load(path)


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a topic's raw messages from the earliest offset. Requires Spark's Kafka connector on the classpath."""
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    defaults["maxOffsetsPerTrigger"] = str(
        spark.sparkContext.defaultParallelism * _BATCH_RECORDS_PER_CORE
    )
    return from_kafka_records(
        spark.readStream.format("kafka").options(**{**defaults, **options}).load()
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Offsets are only unique within a partition, so ``seq`` combines the offset and the partition.
    """
    return records_df.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("seq"),
        instant_to_utc(col("timestamp")).alias("record_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def read_message_stream(
    spark: SparkSession, location: str, **options: str
) -> DataFrame:
    """Stream raw messages from ``kafka://servers/topic`` or a folder of Parquet files, in bounded micro-batches."""
    if not location.startswith(_KAFKA_SCHEME):
        limit_options = (
            {} if "maxFilesPerTrigger" in options else batch_limit_options(spark)
        )
        return read_file_stream(spark, location, MESSAGES, **(limit_options | options))
    bootstrap_servers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not bootstrap_servers or not topic:
        raise ValueError(f"expected kafka://servers/topic, got {location!r}")
    return read_kafka_stream(spark, bootstrap_servers, topic, **options)
