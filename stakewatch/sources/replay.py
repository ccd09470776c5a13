"""Replay archived tables to a streaming job in their original arrival order.

Archive files are unordered, but alerts, sessions and watermarks depend on ordering. A replay stages the tables
once, partitioned at shared time boundaries, then moves one batch at a time into the job's input directories.
Tables that fit in a single micro-batch skip staging and are streamed directly from the archive.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from stakewatch.functions.search import count_elapsed_times
from stakewatch.scratch import scratch_folder
from stakewatch.settings import MIN_DELIVERIES
from stakewatch.sinks.folders import Folder
from stakewatch.sources.archive import TABLE_SCHEMAS, Archive
from stakewatch.sources.feeds import read_file_stream

_ROWS_PER_CORE_AND_DELIVERY = 5_000_000
_MIN_ROWS_PER_FILE = 10_000
_MAX_DELIVERIES = 240
# Above this batch count, rebalance before writing so that each task does not write a small file for every batch.
_MAX_UNGATHERED_DELIVERIES = 8


@dataclass(frozen=True)
class Inbox:
    """The input path and row filter for each replayed table."""

    spark: SparkSession
    paths: Mapping[str, str]
    conditions: Mapping[str, Column]

    def stream(self, name: str) -> DataFrame:
        """Stream the table's replayed batches."""
        return read_file_stream(
            self.spark, self.paths[name], TABLE_SCHEMAS[name]
        ).where(self.conditions[name])

    def read(self, name: str) -> DataFrame:
        """Read the rows replayed so far for the table."""
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        return reader.parquet(self.paths[name], recursiveFileLookup=True).where(
            self.conditions[name]
        )


def replay(
    archive: Archive,
    *table_names: str,
    only: Mapping[str, Column] | None = None,
    lagging: str | None = None,
    at_least: int = 1,
) -> Iterator[Inbox]:
    """Replay the given tables in time-aligned batches, yielding after each batch so the job can process it.

    The first table determines the batch boundaries. Batches are roughly equal in size; ``at_least`` sets the
    minimum batch count, which increases for larger inputs. ``only`` maps table names to row filters. The table
    named by ``lagging`` is delayed by one batch.
    """
    spark = archive.spark
    filters = dict.fromkeys(table_names, lit(True)) | dict(only or {})
    tables = {name: archive.read(name).where(filters[name]) for name in table_names}
    num_rows = tables[table_names[0]].count()
    required_batches = math.ceil(
        num_rows / (_ROWS_PER_CORE_AND_DELIVERY * spark.sparkContext.defaultParallelism)
    )
    num_batches = (
        min(max(required_batches, at_least, MIN_DELIVERIES.of(spark)), _MAX_DELIVERIES)
        if num_rows
        else 1
    )
    if num_batches == 1 and not lagging:
        yield Inbox(
            spark, {name: archive.pattern_of(name) for name in table_names}, filters
        )
        return
    schedule = _Schedule.for_table(tables[table_names[0]], num_rows, num_batches)
    with scratch_folder(spark, "replay") as scratch_dir:
        staging_dir = scratch_dir / "waiting"
        input_dir = scratch_dir / "inbox"
        for name, df in tables.items():
            schedule.write_pieces(df, staging_dir / name)
            (input_dir / name).create()
        for batch_index in range(
            schedule.deliveries + 1 if lagging else schedule.deliveries
        ):
            for name in table_names:
                partition_path = f"{name}/delivery={batch_index - 1 if name == lagging else batch_index}"
                if (staging_dir / partition_path).exists():
                    (staging_dir / partition_path).move_to(input_dir / partition_path)
            yield Inbox(
                spark, {name: (input_dir / name).path for name in table_names}, filters
            )


@dataclass(frozen=True)
class _Schedule:
    """The start time of each batch after the first, and a per-file row limit that spreads a batch across cores."""

    cuts: list[datetime]
    rows_per_file: int

    @classmethod
    def for_table(cls, df: DataFrame, num_rows: int, num_batches: int) -> "_Schedule":
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        percentiles_sql = ", ".join(
            f"{step / _MAX_DELIVERIES}D" for step in range(_MAX_DELIVERIES)
        )
        (quantiles,) = df.selectExpr(
            f"percentile_approx(record_ts, array({percentiles_sql}), 1000)"
        ).first()
        boundaries = [
            quantiles[batch_index * _MAX_DELIVERIES // num_batches]
            for batch_index in range(1, num_batches)
        ]
        return cls(
            boundaries,
            max(_MIN_ROWS_PER_FILE, math.ceil(num_rows / (num_batches * num_cores))),
        )

    @property
    def deliveries(self) -> int:
        return len(self.cuts) + 1

    def write_pieces(self, df: DataFrame, output_dir: Folder) -> None:
        batched_df = df.withColumn("delivery", count_elapsed_times(self.cuts))
        if self.deliveries > _MAX_UNGATHERED_DELIVERIES:
            batched_df = batched_df.hint("rebalance", "delivery")
        batched_df.write.option("maxRecordsPerFile", self.rows_per_file).parquet(
            output_dir.path, partitionBy="delivery"
        )
