"""Streaming aggregations for totals that are independent of arrival order."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from stakewatch.functions.horizons import Horizon
from stakewatch.operators.ledger import DELTAS, PERIOD_KEYS, build_ledger
from stakewatch.operators.totals import horizon_totals, sum_deltas
from stakewatch.schemas import HORIZON_TOTALS, LONG, TEXT, TOTALS, schema
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import UpsertTable
from stakewatch.streaming.running import start_upserts

_DEDUPLICATED_TOTALS = schema(schema(username=TEXT, message_count=LONG), TOTALS)


class TotalsJob:
    """Totals per horizon, member and period. There is no watermark: a late event updates its own period."""

    def __init__(
        self, warehouse: Folder, horizons: Sequence[Horizon], name: str = "totals_job"
    ) -> None:
        self.folder = warehouse / name
        self._horizons = horizons
        self.totals = UpsertTable(self.folder / "totals", HORIZON_TOTALS, PERIOD_KEYS)

    def start(self, bets: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of bets, which may arrive out of order."""
        totals = horizon_totals(build_ledger(bets), self._horizons)
        return start_upserts(totals, self.totals, self.folder, interval)


class DeduplicatedTotalsJob:
    """Lifetime totals of bets deduplicated by ``seq``. Duplicates can arrive at any time, so state is never evicted."""

    def __init__(
        self, warehouse: Folder, name: str = "deduplicated_totals_job"
    ) -> None:
        self.folder = warehouse / name
        self.totals = UpsertTable(
            self.folder / "totals", _DEDUPLICATED_TOTALS, ["username"]
        )

    def start(self, bets: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of bets, which may arrive out of order."""
        deduplicated_df = _deduplicate_within_batches(
            build_ledger(bets).select("seq", "username", *DELTAS)
        ).dropDuplicates(["seq"])
        totals = deduplicated_df.groupBy("username").agg(
            count("*").alias("message_count"), *sum_deltas()
        )
        return start_upserts(totals, self.totals, self.folder, interval)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq`` in each Arrow batch.

    Streaming ``dropDuplicates`` shuffles every row, so a burst of redeliveries would be skewed onto one task.
    """

    def deduplicate_by_seq(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["seq"].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate_by_seq, df.schema)
