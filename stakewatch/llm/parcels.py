"""Group large numbers of small records by shuffling them as packed binary blocks instead of individual rows.

A *block* is a row holding records destined for the same buckets, with one binary column per numeric field, which
Spark treats as opaque bytes. A task writes at most ``fan_out`` blocks at a time, to avoid producing tiny blocks. If
there are more buckets than that, blocks are first shuffled by bucket range and then repartitioned within each range.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stakewatch.functions.batches import coalesce_batches
from stakewatch.llm.arrays import (
    join_to_buffer,
    lengths_to_offsets,
    compute_run_lengths,
)
from stakewatch.llm.columns import hash_bucket

RECORDS_PER_BATCH = 800_000
_BUCKET_FIELD = {"bucket": "int32"}

Batches = Iterator[pa.RecordBatch]


def packed_block_schema(fields: dict[str, str]) -> str:
    """Return the block schema for records with these fields and Arrow types. Columns are named ``<field>_<type>``."""
    return ", ".join(
        [
            "address int",
            *(
                f"{name}_{dtype} binary"
                for name, dtype in (fields | _BUCKET_FIELD).items()
            ),
        ]
    )


@dataclass(frozen=True)
class BucketPartitioner:
    """Hash-partitions records into the given number of ``buckets``."""

    buckets: int
    fan_out: int = 4096

    def pack(self, records: pa.RecordBatch, hashes: np.ndarray) -> pa.RecordBatch:
        """Pack records into blocks, assigning records with equal ``hashes`` to the same bucket."""
        buckets = pa.array((hashes % self.buckets).astype(np.int32))
        return _pack(records.append_column("bucket", buckets), self._widest_range())

    def apply(
        self, blocks: DataFrame, process: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Call ``process`` once for each bucket, with its records in batches of bounded size."""
        width = self._widest_range()
        while width > 1:
            blocks = _split_bucket_ranges(blocks, width, width // self.fan_out)
            width //= self.fan_out

        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from process(_unpack(batches))

        return blocks.groupBy("address").applyInArrow(process_bucket, schema)

    def _widest_range(self) -> int:
        width = 1
        while width * self.fan_out < self.buckets:
            width *= self.fan_out
        return width


def _split_bucket_ranges(blocks: DataFrame, width: int, next_width: int) -> DataFrame:
    """Repartition blocks from ranges of ``width`` buckets into ranges of ``next_width`` buckets.

    Salting keeps each group to about one bucket's worth of records.
    """

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _unpack(batches):
            yield _pack(records, next_width)

    salted = blocks.withColumn("salt", hash_bucket(width, *blocks.columns))
    return salted.groupBy("address", "salt").applyInArrow(repack, blocks.schema)


def _pack(records: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Pack records into one block per range of ``width`` buckets.

    When ``width`` is 1 the address identifies the bucket, so the per-record bucket ids are omitted.
    """
    addresses = records["bucket"].to_numpy() // width
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    offsets = lengths_to_offsets(compute_run_lengths(addresses[order])).astype(np.int32)

    def serialize_field(field: pa.Field) -> pa.Array:
        if field.name == "bucket" and width == 1:
            return pa.nulls(len(offsets) - 1, pa.binary())
        values = records[field.name].to_numpy()[order]
        buffers = [
            None,
            pa.py_buffer(offsets * field.type.byte_width),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    binary_columns = {
        f"{field.name}_{field.type}": serialize_field(field) for field in records.schema
    }
    return pa.record_batch(
        {"address": addresses[order[offsets[:-1]]], **binary_columns}
    )


def _unpack(batches: Batches) -> Batches:
    def deserialize_field(
        blocks: pa.RecordBatch, column: str
    ) -> tuple[str, np.ndarray]:
        name, _, dtype = column.rpartition("_")
        return name, np.frombuffer(join_to_buffer(blocks[column]), dtype)

    def deserialize_records(blocks: pa.RecordBatch) -> pa.RecordBatch:
        columns = [
            column
            for column in blocks.column_names
            if column not in ("address", "salt")
        ]
        return pa.record_batch(
            dict(
                deserialize_field(blocks, column)
                for column in columns
                if not blocks[column].null_count
            )
        )

    return coalesce_batches(map(deserialize_records, batches), RECORDS_PER_BATCH)
