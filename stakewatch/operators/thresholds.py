"""Point-in-time lookups of the alert threshold.

A change takes effect at its ``record_ts``, regardless of its configuration type. Timestamp ties are
resolved by the highest ``seq``. Before the first change, and after a change that clears the threshold,
the stored member configuration applies.
"""

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, desc, expr, get, isnull, lit, struct

from stakewatch.functions.search import rows_literal, count_elapsed_times
from stakewatch.operators.history import History, running_max
from stakewatch.operators.ledger import ARRIVAL_ORDER
from stakewatch.schemas import CONFIG_CHANGES

MEMBER_CONFIG_TYPE = 0
MAX_EMBEDDED_CHANGES = 4096


class MissingThresholdError(LookupError):
    """Raised when neither the change log nor the stored configuration provides a required threshold."""

    def __init__(self) -> None:
        super().__init__(
            "no alert threshold exists: no change sets one and the stored configuration has no row "
            f"with config_type {MEMBER_CONFIG_TYPE}"
        )


def find_stored_threshold(risk_config: DataFrame) -> int | None:
    """Return the threshold from the stored member configuration, or None if it is missing."""
    row = risk_config.where(col("config_type") == MEMBER_CONFIG_TYPE).first()
    return row.reward_bet if row else None


def stored_threshold(risk_config: DataFrame) -> int:
    """Return the stored threshold, ignoring changes. Raise ``MissingThresholdError`` if it is missing."""
    return _require_threshold(find_stored_threshold(risk_config))


class Thresholds:
    """A threshold change log with the stored configuration as a fallback."""

    def __init__(
        self,
        changes: DataFrame,
        risk_config: DataFrame,
        max_embedded: int = MAX_EMBEDDED_CHANGES,
    ) -> None:
        self._changes = changes.select(*CONFIG_CHANGES.names)
        self._max_embedded = max_embedded
        self._stored = find_stored_threshold(risk_config)

    def effective(self, reward_bet: int | None) -> int:
        """Return ``reward_bet``, falling back to the stored threshold if it is None."""
        return _require_threshold(self._stored if reward_bet is None else reward_bet)

    def current(self) -> int:
        """Return the threshold in effect after the latest change."""
        latest_change = self._changes.orderBy(*map(desc, ARRIVAL_ORDER)).first()
        return self.effective(latest_change.reward_bet if latest_change else None)

    def in_order(self) -> Iterator[Row]:
        """Iterate over the changes in arrival order without loading a large log into memory."""
        if self._short_log is not None:
            return iter(self._short_log)
        return self._changes.distinct().orderBy(*ARRIVAL_ORDER).toLocalIterator()

    def attach(self, events: DataFrame) -> DataFrame:
        """Add the ``reward_bet`` in effect as of each event's ``record_ts``, and the matching ``change_seq``.

        A small log is searched within each task to avoid a join. A large log is unioned with the events.
        """
        matched = (
            self._merge_with_log(events)
            if self._short_log is None
            else self._search_log(events)
        )
        columns = {
            "change_seq": col("change.seq"),
            "reward_bet": col("change.reward_bet"),
        }
        return self._fall_back(
            matched.withColumns(columns).drop("change"), "reward_bet"
        )

    def history(self) -> DataFrame:
        """Return one row per distinct change with its effective threshold and the next change's timestamp."""
        changes = self._changes.distinct().withColumn(
            "effective_reward_bet", col("reward_bet")
        )
        reverse_ts_key = expr(
            "struct(TIMESTAMP_NTZ '1970-01-01' - record_ts AS earliness, record_ts)"
        )
        newest_first = History.of(changes, [], ARRIVAL_ORDER).reversed()
        intervals = newest_first.accumulate(
            valid_to=running_max(reverse_ts_key, before=True)
        ).rows
        return self._fall_back(
            intervals.withColumn("valid_to", col("valid_to.record_ts")),
            "effective_reward_bet",
        )

    @cached_property
    def _short_log(self) -> list[Row] | None:
        first_changes = self._changes.orderBy(*ARRIVAL_ORDER).take(
            self._max_embedded + 1
        )
        return first_changes if len(first_changes) <= self._max_embedded else None

    def _search_log(self, events: DataFrame) -> DataFrame:
        change_log = rows_literal(self._short_log, CONFIG_CHANGES)
        applied_count = count_elapsed_times(
            [change.record_ts for change in self._short_log]
        )
        return events.withColumn("change", get(change_log, applied_count - 1))

    def _merge_with_log(self, events: DataFrame) -> DataFrame:
        change = struct(*ARRIVAL_ORDER, "reward_bet").alias("change")
        changes = self._changes.select(*ARRIVAL_ORDER, lit(0).alias("is_event"), change)
        merged = events.withColumn("is_event", lit(1)).unionByName(
            changes, allowMissingColumns=True
        )
        history = History.of(merged, [], ["record_ts", "is_event", "seq"])
        return (
            history.accumulate(change=running_max("change"))
            .rows.where("is_event = 1")
            .drop("is_event")
        )

    def _fall_back(self, df: DataFrame, column: str) -> DataFrame:
        if self._stored is not None:
            return df.withColumn(column, coalesce(column, lit(self._stored)))
        if not df.where(isnull(column)).isEmpty():
            raise MissingThresholdError
        return df


def _require_threshold(threshold: int | None) -> int:
    if threshold is None:
        raise MissingThresholdError
    return threshold
