"""Incrementally update lifetime totals without reprocessing history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from stakewatch.operators.ledger import MEASURES, build_ledger
from stakewatch.operators.totals import sum_deltas
from stakewatch.schemas import LIFETIME_TOTALS, LONG, TIME, TOTAL, schema
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import UpsertTable

_LOADED_TOTALS_SCHEMA = schema(
    LIFETIME_TOTALS, last_record_ts=TIME, first_load_id=LONG, last_load_id=LONG
)
_NO_LOAD_ID = -1


class IncrementalTotals:
    """Stored lifetime totals, updated by full rebuilds or by numbered incremental loads applied exactly once.

    A rebuild writes a new table, which becomes active only once it is complete.
    """

    def __init__(self, warehouse: Folder) -> None:
        self._folder = warehouse / "lifetime_totals"

    @property
    def table(self) -> UpsertTable:
        """The active table: the latest build with a committed batch, or build 0 if there is none."""
        builds = map(self._build, reversed(self._folder.numbered("build")))
        return next(
            (table for table in builds if table.last_batch_id() is not None),
            self._build(0),
        )

    def read(self) -> DataFrame:
        """Return the lifetime totals for each member."""
        return self.table.read().select(*LIFETIME_TOTALS.names)

    def rebuild(self, bets: DataFrame) -> None:
        """Recompute the totals from ``bets``. Earlier loads are assumed to be included and stay marked as applied."""
        last_load_id = self.table.last_batch_id()
        default_load_ids = dict.fromkeys(
            ("first_load_id", "last_load_id"), lit(_NO_LOAD_ID).cast(LONG)
        )
        table = self._build(max(self._folder.numbered("build"), default=-1) + 1)
        table.upsert(
            _aggregate_member_totals(bets).withColumns(default_load_ids),
            _NO_LOAD_ID if last_load_id is None else last_load_id,
        )

    def merge(self, bets: DataFrame, load_id: int) -> None:
        """Merge a load of bets into the totals.

        Load IDs must be non-negative and increasing. Committed loads are skipped and interrupted ones are rerun.
        """
        if self.table.has(load_id):
            return
        load_totals = _aggregate_member_totals(bets)
        load_id_col = lit(load_id).cast(LONG)
        joined_df = load_totals.alias("load").join(
            self.table.read().alias("stored"), "username", "left"
        )
        merged_df = joined_df.select(
            "username",
            *(
                expr(f"load.{name} + coalesce(stored.{name}, 0)")
                .cast(TOTAL)
                .alias(name)
                for name in MEASURES
            ),
            greatest("load.last_record_ts", "stored.last_record_ts").alias(
                "last_record_ts"
            ),
            coalesce("first_load_id", load_id_col).alias("first_load_id"),
            load_id_col.alias("last_load_id"),
        )
        self.table.upsert(merged_df, load_id)

    def after_load(self, load_id: int) -> DataFrame:
        """Return the totals just after a load, marking each row as ``inserted``, ``updated`` or ``unchanged``."""
        merge_action = (
            when(col("first_load_id") == load_id, "inserted")
            .when(col("last_load_id") == load_id, "updated")
            .otherwise("unchanged")
        )
        snapshot = self.table.read(before=load_id + 1)
        return snapshot.select(
            *LIFETIME_TOTALS.names, "last_record_ts", merge_action.alias("merge_action")
        )

    def _build(self, build_id: int) -> UpsertTable:
        return UpsertTable(
            self._folder / f"build={build_id}", _LOADED_TOTALS_SCHEMA, ["username"]
        )


def _aggregate_member_totals(bets: DataFrame) -> DataFrame:
    return (
        build_ledger(bets)
        .groupBy("username")
        .agg(*sum_deltas(), F.max("record_ts").alias("last_record_ts"))
    )
