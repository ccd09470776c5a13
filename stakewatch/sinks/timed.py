"""An append-only table that supports time-range reads without listing files in unrelated partitions."""

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stakewatch.functions.clock import arrived_before
from stakewatch.schemas import empty_dataframe
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import AppendTable

RELEASED = "_released"
_HOURS = re.compile(r"/hours=(-?\d+)_(-?\d+)$")


@dataclass(frozen=True)
class TimePartitionedTable:
    """A table of write-once batches, partitioned by the range of ``record_ts`` hours each batch spans."""

    folder: Folder
    schema: StructType

    def append(
        self, df: DataFrame, batch_id: int, min_ts: datetime, max_ts: datetime
    ) -> None:
        """Write ``df``, spanning ``min_ts`` to ``max_ts``, as batch ``batch_id`` unless it is already committed."""
        self._shelf(_to_epoch_hour(min_ts), _to_epoch_hour(max_ts)).append(df, batch_id)

    def read(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read rows from ``since`` (inclusive) to ``until`` (exclusive) in batches with IDs less than ``before``."""
        min_hour = _to_epoch_hour(since or datetime.min)
        max_hour = _to_epoch_hour(
            until - timedelta.resolution if until else datetime.max
        )
        hour_ranges = map(_parse_hour_range, self.folder.find("hours=*"))
        partitions = [
            self._shelf(start, end)
            for start, end in hour_ranges
            if start <= max_hour and end >= min_hour
        ]
        paths = [
            partition.path_of(batch_id)
            for partition in partitions
            for batch_id in partition.batch_ids(before)
        ]
        if not paths:
            return empty_dataframe(self.folder.spark, self.schema)
        df = self.folder.spark.read.schema(self.schema).parquet(*paths)
        df = df.where(~arrived_before(since)) if since else df
        return df.where(arrived_before(until)) if until else df

    def release(self, until: datetime) -> None:
        """Mark rows before ``until`` as eligible for cleanup, so that ``released_folders`` lists their partitions."""
        (self.folder / f"{RELEASED}/hour={_to_epoch_hour(until)}").create()

    def _shelf(self, start_hour: int, end_hour: int) -> AppendTable:
        return AppendTable(self.folder / f"hours={start_hour}_{end_hour}", self.schema)


def released_folders(table_dir: Folder) -> list[str]:
    """Return the partition paths of a time-partitioned table whose rows are all eligible for cleanup."""
    cutoff_hours = (table_dir / RELEASED).numbered("hour")
    return [
        path
        for path in table_dir.find("hours=*")
        if cutoff_hours and _parse_hour_range(path)[1] < cutoff_hours[-1]
    ]


def _parse_hour_range(path: str) -> tuple[int, int]:
    start_hour, end_hour = _HOURS.search(path).groups()
    return int(start_hour), int(end_hour)


def _to_epoch_hour(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(hours=1)
