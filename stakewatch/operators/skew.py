"""Detect skewed groups that are too large for one task and compute their split points.

Sampling only affects how work is partitioned, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, rand

from stakewatch.settings import MIN_SLICE_ROWS, shuffle_partitions

GROUP_HASH = "_group_hash"
TIE_BREAK = "_tie_break"
MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 4


def group_hash(keys: Sequence[str]) -> Column:
    """Hash a row's grouping keys. Collisions are harmless: colliding groups are just split together."""
    return expr(_hash_sql(keys)).alias(GROUP_HASH)


@dataclass(frozen=True)
class HotGroups:
    """Skewed groups that are larger than two slices. There are at most ``MAX_SLICES / 2`` of them."""

    keys: Sequence[str]
    hashes: Sequence[int]
    slice_rows: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def holds_row(self) -> Column:
        """A predicate that matches rows in a hot group."""
        return self.holds_hash(_hash_sql(self.keys))

    def holds_hash(self, hash_expr: str) -> Column:
        """Check whether a group hash belongs to a hot group."""
        return expr(
            f"{hash_expr} IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )


class GroupSample:
    """A small sample of a DataFrame, projected to the group hash and the ``order`` columns that sort each group."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> None:
        self._keys, self._order = keys, order
        self._min_slice_rows = MIN_SLICE_ROWS.of(df.sparkSession)
        self._stride = min(_SAMPLES_PER_SLICE, self._min_slice_rows)
        self._fraction = self._stride / self._min_slice_rows
        self.rows = df.sample(fraction=self._fraction, seed=0).select(
            group_hash(keys), *order
        )

    def hot_groups(self) -> HotGroups:
        """Find the groups large enough to split. A slice is a quarter of the average shuffle partition size."""
        num_slices = min(
            MAX_SLICES,
            _SLICES_PER_PARTITION * shuffle_partitions(self.rows.sparkSession),
        )
        sizes = self.rows.rollup(GROUP_HASH).agg(
            (count("*") / self._fraction).alias("size")
        )
        largest = (
            sizes.where(f"size > {2 * self._min_slice_rows}")
            .orderBy(desc("size"))
            .take(num_slices // 2 + 1)
        )
        total_rows = largest[0].size if largest else 0
        slice_rows = max(self._min_slice_rows, int(total_rows / num_slices))
        hashes = [
            value
            for value, size in largest
            if value is not None and size > 2 * slice_rows
        ]
        return HotGroups(self._keys, hashes, slice_rows)

    def cuts(self, hot_groups: HotGroups) -> list[Row]:
        """Return split points for the hot groups in ascending order, about one slice apart.

        Each split point has a group hash, the order columns and a uniform random ``TIE_BREAK`` between 0 and 1.
        """
        # Downsample to a fixed number of rows per slice so that the sort does not grow with the input size.
        downsampled = self.rows.where(hot_groups.holds_hash(GROUP_HASH)).sample(
            fraction=self._min_slice_rows / hot_groups.slice_rows, seed=1
        )
        row_number = F.row_number().over(
            Window.partitionBy(GROUP_HASH).orderBy(*self._order, TIE_BREAK)
        )
        numbered = downsampled.withColumn(TIE_BREAK, rand()).withColumn(
            "_place", row_number
        )
        return sorted(
            numbered.where(f"_place % {self._stride} = 0").drop("_place").collect()
        )


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"
