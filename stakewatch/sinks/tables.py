"""Parquet tables with idempotent overwrite, append and upsert writes that are safe to retry after a failure."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, pmod, xxhash64
from pyspark.sql.types import StructType

from stakewatch.schemas import INT, LONG, empty_dataframe, schema
from stakewatch.settings import shuffle_partitions
from stakewatch.sinks.folders import Folder

_BATCH_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}
_BUCKET_COUNTS = [1 << power for power in range(11)]


@dataclass(frozen=True)
class Table:
    """A plain Parquet table that batch jobs overwrite, in full or by partition.

    Writes to a partitioned table are range-partitioned by ``(partition_by, sort_by)``, which produces few files
    per partition while still splitting very large partitions across tasks.
    """

    folder: Folder
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._overwrite(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others untouched."""
        self._overwrite(df, "dynamic")

    def replace_partition(self, partition_value: object, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, even if ``df`` is empty."""
        columns = [name for name in self.schema.names if name != self.partition_by]
        partition_dir = self.folder / f"{self.partition_by}={partition_value}"
        df.select(*columns).write.mode("overwrite").parquet(partition_dir.path)

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return (
            self.folder.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.schema.names)
        )

    def _overwrite(self, df: DataFrame, partition_mode: str) -> None:
        df = df.select(*self.schema.names)
        partition_columns = [self.partition_by] if self.partition_by else []
        sort_columns = [*partition_columns, *self.sort_by]
        if partition_columns and self.sort_by:
            df = df.repartitionByRange(
                shuffle_partitions(self.folder.spark), *sort_columns
            )
        if self.sort_by:
            df = df.sortWithinPartitions(*sort_columns)
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", partition_mode
        )
        writer.partitionBy(*partition_columns).parquet(self.folder.path)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one subdirectory per batch ID.

    A batch is committed once Spark writes its ``_SUCCESS`` marker. Uncommitted batches are invisible to readers
    and are overwritten on retry. Committed batches are never rewritten.
    """

    folder: Folder
    schema: StructType
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch is already committed."""
        if not self.has(batch_id):
            writer = df.select(*self.schema.names).write.options(**_BATCH_OPTIONS)
            writer.mode("overwrite").partitionBy(*self.partition_by).parquet(
                self.path_of(batch_id)
            )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return (self.folder / f"batch_id={batch_id}/_SUCCESS").exists()

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        committed_ids = self.folder.numbered("batch_id", holding="_SUCCESS")
        return [
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally only those with IDs less than ``before``."""
        return self.read_batches(self.batch_ids(before))

    def read_newest(self) -> DataFrame:
        """Read the latest committed batch, or return an empty DataFrame if there is none."""
        return self.read_batches(self.batch_ids()[-1:])

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches."""
        return self.read_numbered(batch_ids).drop("batch_id")

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the ``batch_id`` column."""
        spark = self.folder.spark
        read_schema = schema(self.schema, batch_id=LONG)
        if not batch_ids:
            return empty_dataframe(spark, read_schema)
        return (
            spark.read.schema(read_schema)
            .option("basePath", self.folder.path)
            .parquet(*map(self.path_of, batch_ids))
        )

    def path_of(self, batch_id: int) -> str:
        """Return the path of the batch directory."""
        return (self.folder / f"batch_id={batch_id}").path


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated in ascending batch ID order.

    Each batch stores only changed rows, and reads select the latest row per key. Batches are grouped into
    generations, each starting with a full snapshot that includes the unchanged rows. A read therefore merges
    at most ``generation_length`` batches, and older generations can be expired independently.

    If the table is ``bucketed``, the snapshot is hash-partitioned by key into roughly one bucket per
    shuffle partition, so lookups of a few keys can prune the other buckets.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    generation_length: int = 32
    bucketed: bool = False

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key, unless batch ``batch_id`` is already committed."""
        generation = self._generation(batch_id // self.generation_length)
        if generation.has(batch_id):
            return
        latest_generation, batch_ids = self._newest_generation()
        if batch_ids and batch_id < batch_ids[-1]:
            raise ValueError(
                f"batch {batch_id} comes too late: {self.folder.path} is at batch {batch_ids[-1]}"
            )
        is_new_generation = not batch_ids or latest_generation != generation
        if batch_ids and is_new_generation:
            updates_df = df.select(
                *self.schema.names, lit(batch_id).cast(LONG).alias("batch_id")
            )
            df = self._newest_rows(
                updates_df.unionByName(
                    latest_generation.read_numbered(batch_ids).drop("bucket")
                )
            )
        if self.bucketed:
            df = (
                self._spread(df)
                if is_new_generation
                else df.withColumn("bucket", self._bucket(1))
            )
        # Sorting by key lets point lookups skip nearly every Parquet page.
        generation.append(
            df.sortWithinPartitions(*generation.partition_by, *self.keys), batch_id
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._generation(batch_id // self.generation_length).has(batch_id)

    def last_batch_id(self) -> int | None:
        """Return the latest committed batch ID, if any."""
        return max(self._newest_generation()[1], default=None)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state just before batch ``before``.

        If ``matching`` is given, read only the keys it contains. Other keys are filtered out before the merge.
        """
        generation, batch_ids = self._newest_generation(before)
        df = generation.read_numbered(batch_ids)
        if matching is not None and batch_ids:
            keys_df = matching.select(*self.keys).distinct()
            if self.bucketed:
                df = df.where(self._in_buckets_of(matching))
            df = df.join(
                keys_df,
                [df[key].eqNullSafe(keys_df[key]) for key in self.keys],
                "left_semi",
            )
        return (self._newest_rows(df) if len(batch_ids) > 1 else df).select(
            *self.schema.names
        )

    def _generation(self, generation_id: int) -> AppendTable:
        generation_dir = self.folder / f"generation={generation_id}"
        if self.bucketed:
            return AppendTable(
                generation_dir, schema(self.schema, bucket=INT), ("bucket",)
            )
        return AppendTable(generation_dir, self.schema)

    def _newest_generation(
        self, before: int | None = None
    ) -> tuple[AppendTable, list[int]]:
        for generation in map(
            self._generation, reversed(self.folder.numbered("generation"))
        ):
            if batch_ids := generation.batch_ids(before):
                return generation, batch_ids
        return self._generation(0), []

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *(max_by(name, "batch_id").alias(name) for name in value_columns)
        )

    def _bucket(self, num_buckets: int) -> Column:
        """Return each row's bucket ID. IDs start at ``num_buckets``, a power of two, so they also encode the count."""
        return pmod(xxhash64(*self.keys), lit(num_buckets)).cast(INT) + num_buckets

    def _spread(self, df: DataFrame) -> DataFrame:
        num_buckets = max(
            count
            for count in _BUCKET_COUNTS
            if count <= shuffle_partitions(self.folder.spark)
        )
        return df.withColumn("bucket", self._bucket(num_buckets)).repartition(
            num_buckets, "bucket"
        )

    def _in_buckets_of(self, df: DataFrame) -> str:
        finest_buckets = [
            bucket
            for (bucket,) in df.select(self._bucket(_BUCKET_COUNTS[-1]))
            .distinct()
            .collect()
        ]
        buckets = sorted(
            {
                count + bucket % count
                for bucket in finest_buckets
                for count in _BUCKET_COUNTS
            }
        )
        return f"bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
