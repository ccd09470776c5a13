"""Initial totals restored from another service's export, without access to the underlying bets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dayofmonth, isnull, when

from stakewatch.functions.horizons import DAY, LIFETIME, MONTH, SINCE_WITHDRAWAL
from stakewatch.schemas import HORIZON_TOTALS, TIME, require_schema, schema
from stakewatch.scratch import cached
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import AppendTable
from stakewatch.sources.feeds import read_file_stream
from stakewatch.sources.messages import STORE_MESSAGES, decode_totals

_RESTORE_BATCH_ID = 0


class RestoreError(RuntimeError):
    """Raised when totals cannot be restored or a previous restore is incomplete."""


class RestoredTotals:
    """A validated copy of an export. It is immutable and written atomically, so a restore applies exactly once."""

    def __init__(self, warehouse: Folder) -> None:
        self._table = AppendTable(
            warehouse / "restored_totals", schema(HORIZON_TOTALS, last_withdraw=TIME)
        )

    def is_complete(self) -> bool:
        """Return whether a restore has completed."""
        return self._table.has(_RESTORE_BATCH_ID)

    def require_settled(self) -> None:
        """Raise if a restore failed or was interrupted, since continuing would start every member from zero."""
        if self._table.folder.exists() and not self.is_complete():
            raise RestoreError(
                f"the restore into {self._table.folder.path} did not finish; run it again"
            )

    def load(self, messages: DataFrame) -> None:
        """Deduplicate, validate and store the messages of an export."""
        self._table.folder.create()
        with cached(
            decode_totals(require_schema(messages, STORE_MESSAGES).distinct())
        ) as decoded_df:
            grouped_by_key = decoded_df.groupBy("horizon", "period_start", "msg_key")
            reason = coalesce(
                F.min(_rejection_reason()), when(count("*") > 1, "conflicting_messages")
            ).alias("problem")
            if error := grouped_by_key.agg(reason).dropna(subset="problem").first():
                raise RestoreError(
                    f"unreadable {error.horizon} store message for {error.msg_key!r}: {error.problem}"
                )
            self._table.append(
                decoded_df.withColumnRenamed("msg_key", "username"), _RESTORE_BATCH_ID
            )

    def read(self) -> DataFrame:
        """Return the restored totals for all horizons, or an empty DataFrame if nothing was restored."""
        return self._table.read()

    def stream(self) -> DataFrame:
        """Return the restored totals as a stream that delivers all rows in its first micro-batch."""
        return read_file_stream(
            self._table.folder.spark,
            self._table.path_of(_RESTORE_BATCH_ID),
            self._table.schema,
        )


def _rejection_reason() -> Column:
    horizon = col("horizon")
    period = col("period_start")
    is_valid_period = (
        when(horizon.isin(LIFETIME.name, SINCE_WITHDRAWAL), period.isNull())
        .when(horizon == MONTH.name, dayofmonth(period).eqNullSafe(1))
        .when(horizon == DAY.name, period.isNotNull())
    )
    return (
        when(is_valid_period.isNull(), "unknown_horizon")
        .when(~is_valid_period, "wrong_period")
        .when(isnull("msg_key"), "no_key")
        .otherwise(col("reason"))
    )
