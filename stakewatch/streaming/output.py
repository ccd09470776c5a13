"""Output sink for windowed aggregations, with access to finalized windows, open windows and late events."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from stakewatch.schemas import LONG, schema
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import AppendTable
from stakewatch.streaming.running import (
    advance_state_only,
    get_checkpoint_folder,
    get_last_committed_batch_id,
    start_query,
)


@dataclass(frozen=True)
class WindowOutput:
    """Stores windows closed by the watermark and their late events, using the ``windows`` and ``events`` schemas.

    Spark's aggregation drops late events without identifying them. To capture them, all events are also routed
    around the aggregation, and those whose window has closed are written atomically with the windows, exactly once.
    """

    folder: Folder
    windows: StructType
    events: StructType

    def start(
        self, windows: DataFrame, events: DataFrame, interval: str | None
    ) -> StreamingQuery:
        """Start or resume the query. ``events`` must have a ``closes`` column with each event's window close time."""
        combined_df = windows.select(*self.windows.names).unionByName(
            events.select(*self.events.names, unix_micros("closes").alias("closes")),
            allowMissingColumns=True,
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._table.has(batch_id):
                advance_state_only(batch_df)
            else:
                with_watermark_df = batch_df.withColumn(
                    "watermark", lit(self._watermark_for(batch_id)).cast(LONG)
                )
                self._table.append(
                    with_watermark_df.where("closes IS NULL OR closes <= watermark"),
                    batch_id,
                )

        return start_query(
            combined_df.writeStream.foreachBatch(append_batch), self.folder, interval
        )

    def closed(self, before: int | None = None) -> DataFrame:
        """Return the finalized windows, optionally only those written before micro-batch ``before``."""
        return (
            self._table.read(before).where("closes IS NULL").select(*self.windows.names)
        )

    def behind(self) -> DataFrame:
        """Return the late events, with their ``batch_id`` and that batch's ``watermark`` in microseconds."""
        late_df = self._table.read_numbered(self._table.batch_ids()).where(
            "closes IS NOT NULL"
        )
        return late_df.select(*self.events.names, "batch_id", "watermark")

    def with_open_groups(
        self, finalize: Callable[[DataFrame], DataFrame], **columns: Sequence[str]
    ) -> DataFrame:
        """Return the union of closed and open windows, applying ``finalize`` to the open ones.

        The result is consistent as of one micro-batch, even while the query runs. Reading the state store instead
        of advancing the watermark keeps the query resumable. State fields are named only after their aggregate
        function, so ``columns`` maps each function to its output names in table column order, for example
        ``count=["events"], sum=["stake", "payout"]``.
        """
        batch_id = get_last_committed_batch_id(self.folder)
        if batch_id is None:
            return self.closed(before=0)
        open_windows_df = finalize(self._open_groups(batch_id, columns)).select(
            *self.windows.names
        )
        return self.closed(before=batch_id + 1).unionByName(open_windows_df)

    def _open_groups(
        self, batch_id: int, columns: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        state_df = self.folder.spark.read.load(
            get_checkpoint_folder(self.folder).path, "statestore", batchId=batch_id
        )
        unused_names = {function: list(names) for function, names in columns.items()}
        renamed_fields = [
            StructField(
                (
                    unused_names[field.name].pop(0)
                    if field.name in unused_names
                    else f"_{index}"
                ),
                field.dataType,
            )
            for index, field in enumerate(state_df.schema["value"].dataType)
        ]
        groups_df = state_df.select(
            "key", col("value").cast(StructType(renamed_fields)).alias("value")
        )
        return groups_df.select(
            "key.*", *(f"value.{name}" for names in columns.values() for name in names)
        )

    def _watermark_for(self, batch_id: int) -> int:
        """Return the previous micro-batch's watermark in microseconds, which Spark uses to drop late rows."""
        if batch_id == 0:
            return 0
        metadata = (
            (get_checkpoint_folder(self.folder) / f"offsets/{batch_id - 1}")
            .read_text()
            .splitlines()[1]
        )
        return json.loads(metadata)["batchWatermarkMs"] * 1000

    @property
    def _table(self) -> AppendTable:
        fields = {field.name: field.dataType for field in (*self.windows, *self.events)}
        return AppendTable(
            self.folder / "rows", schema(**fields, closes=LONG, watermark=LONG)
        )
