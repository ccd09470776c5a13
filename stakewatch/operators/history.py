"""Skew-tolerant running sums and maxima over ordered groups.

A window partitioned by member sends all of a member's events to one task, and one bot can account for a third
of the data. ``History`` materializes such hot groups once, range-partitioned into slices at sampled boundaries.
Each slice evaluates its own window in parallel and then merges in the aggregates of the preceding slices, which
take one small row per slice. All other groups use a regular window. After sampling, the input is therefore
scanned at most twice, regardless of the number of aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
)

from stakewatch.functions.search import count_at_or_below, rows_literal
from stakewatch.operators.skew import TIE_BREAK, GroupSample, HotGroups, group_hash
from stakewatch.scratch import Store, cached, materialize
from stakewatch.settings import shuffle_partitions

_SLICE = "_slice"
_SLICE_KEY = "_slice_key"
_BUNDLES_PER_SLICE = 32


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of ``value`` within a group. Excludes the current row if ``before`` is true."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    before: bool


def running_sum(value: Column | str, *, before: bool = False) -> RunningAggregate:
    """Define a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right), before
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Define a running count of all rows, or only of those that match ``condition``."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def running_max(value: Column | str, *, before: bool = False) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest, before)


@dataclass(frozen=True)
class History:
    """Rows grouped by ``keys`` and ordered by ``order``, ready for running aggregates::

        History.of(entries, ["username"], ["record_ts", "seq"]).accumulate(paid=running_sum("delta_settle")).rows

    ``whole_rows`` holds the groups that fit in a single task. ``sliced_rows`` holds the hot groups, if any.
    """

    whole_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced_rows: DataFrame | None = None
    descending: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        store: Store = materialize,
    ) -> "History":
        """Group and order ``df``, sampling it once to find the hot groups that need splitting.

        Keys may be null. Order columns must be non-null numbers or timestamps. Tied rows are processed one at a
        time in arbitrary order. The rows of split groups are persisted with ``store``.
        """
        sample = GroupSample(df, keys, order)
        with cached(sample.rows):
            hot_groups = sample.hot_groups()
            if not hot_groups:
                return cls(df, keys, order)
            bounds = sample.cuts(hot_groups)
        hot_df = df.where(hot_groups.holds_row)
        needs_tie_break = len({bound[:-1] for bound in bounds}) < len(bounds)
        if needs_tie_break:
            sliced = _slice_with_tie_break(hot_df, hot_groups, order, bounds, store)
        else:
            sliced = store(
                hot_df.withColumn(_SLICE, _slice_number(df, keys, order, bounds))
            )
        return cls(df.where(~hot_groups.holds_row), keys, order, sliced)

    @property
    def is_split(self) -> bool:
        """Whether any group was split into slices."""
        return self.sliced_rows is not None

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups, including any added columns."""
        return (
            self.whole_rows.unionByName(self.sliced_rows.drop(_SLICE))
            if self.is_split
            else self.whole_rows
        )

    def accumulate(self, **measures: RunningAggregate) -> "History":
        """Add one column per running aggregate. For unsplit groups, subsequent calls reuse the shuffle and sort."""
        unsplit = self._running(self.whole_rows, self.keys, measures)
        if not self.is_split:
            return replace(self, whole_rows=unsplit)
        within_slices = self._running(self.sliced_rows, [*self.keys, _SLICE], measures)
        return replace(
            self,
            whole_rows=unsplit,
            sliced_rows=self._add_earlier_slices(within_slices, measures),
        )

    def with_columns(self, **columns: Column) -> "History":
        """Add non-aggregate columns."""
        return self._map(lambda df: df.withColumns(columns))

    def where(self, condition: Column | str) -> "History":
        """Filter rows by ``condition``. Subsequent aggregates see only the matching rows."""
        return self._map(lambda df: df.where(condition))

    def reversed(self) -> "History":
        """Reverse the sort order for subsequent aggregates."""
        return replace(self, descending=not self.descending)

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> "History":
        sliced = transform(self.sliced_rows) if self.is_split else None
        return replace(self, whole_rows=transform(self.whole_rows), sliced_rows=sliced)

    def _running(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        measures: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = self._window(partition_by, self.order)
        return df.withColumns(
            {
                name: measure.aggregate(measure.value).over(
                    _cumulative_window(window, measure.before)
                )
                for name, measure in measures.items()
            }
        )

    def _window(self, partition_by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = desc if self.descending else asc
        return Window.partitionBy(*partition_by).orderBy(*map(direction, order))

    def _add_earlier_slices(
        self, df: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        slice_aggs = self.sliced_rows.groupBy(*self.keys, _SLICE).agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        preceding_window = _cumulative_window(
            self._window(self.keys, [_SLICE]), before=True
        )
        slice_key = struct(*self.keys, _SLICE)
        prefix_aggs = slice_aggs.select(
            slice_key.alias(_SLICE_KEY),
            *(
                measure.aggregate(name).over(preceding_window).alias(f"_{name}")
                for name, measure in measures.items()
            ),
        )
        dtypes = dict(df.dtypes)
        merged_columns = {
            name: measure.merge(col(f"_{name}"), col(name)).cast(dtypes[name])
            for name, measure in measures.items()
        }
        # Safe to broadcast: one row per slice, and skew.MAX_SLICES caps the slice count regardless of data size.
        joined = df.withColumn(_SLICE_KEY, slice_key).join(
            broadcast(prefix_aggs), _SLICE_KEY, "left"
        )
        return joined.withColumns(merged_columns).select(*df.columns)


def _cumulative_window(window: WindowSpec, before: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow
    )


def _slice_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bounds: Sequence[Row]
) -> Column:
    sort_key = [group_hash(keys), *order]
    return count_at_or_below(
        rows_literal(bounds, df.select(*sort_key).schema),
        len(bounds),
        struct(*sort_key),
    )


def _slice_with_tie_break(
    df: DataFrame,
    hot_groups: HotGroups,
    order: Sequence[str],
    bounds: Sequence[Row],
    store: Store,
) -> DataFrame:
    """Assign slices when ``order`` has too many ties to split on, e.g. when a message is heavily duplicated.

    Duplicates are counted map-side, shuffled as bundles (a row plus a count), and then exploded back into rows.
    Each bundle's tie-breaker is derived from its content and its offset among the duplicates, so it is
    deterministic across retries.
    """
    bundle_size = max(1, hot_groups.slice_rows // _BUNDLES_PER_SLICE)
    hash_fraction = pmod(F.hash(*df.columns), lit(1 << 30)) / (1 << 30)
    bundles = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_first", expr(f"explode(sequence(0L, _copies - 1, {bundle_size}L))")
        )
        .withColumn(TIE_BREAK, (col("_first") + hash_fraction) / col("_copies"))
    )
    slice_number = _slice_number(
        bundles, hot_groups.keys, [*order, TIE_BREAK], bounds
    ).alias(_SLICE)
    return (
        store(
            bundles.select(
                *df.columns,
                slice_number,
                expr(f"least({bundle_size}, _copies - _first) AS _copies"),
            )
        )
        # Set the partition count explicitly; AQE would otherwise coalesce partitions because the bundles are small.
        .repartition(shuffle_partitions(df.sparkSession), *hot_groups.keys, _SLICE)
        .withColumn("_copies", expr("explode(sequence(1L, _copies))"))
        .drop("_copies")
    )
