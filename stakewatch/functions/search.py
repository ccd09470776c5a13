"""Binary search over small sorted lists embedded in the query plan as literals."""

import json
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, Row
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    lit,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from stakewatch.functions.once import evaluate_once
from stakewatch.schemas import TIME, schema

# A larger tree of comparisons would make the generated method too long for the JVM to compile.
_MAX_COMPILED_TIMES = 64


def rows_literal(rows: Sequence[Row], schema: StructType) -> Column:
    """Build an array-of-structs literal, sent to the JVM as one JSON string that Catalyst constant-folds."""
    rows_json = json.dumps([row.asDict() for row in rows], default=_as_text)
    return from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})


def count_elapsed_times(sorted_times: Sequence[datetime]) -> Column:
    """Count the timestamps in ``sorted_times`` (ascending) that are at or before a row's ``record_ts``.

    Short lists compile to a balanced tree of comparisons, which supports whole-stage code generation.
    """

    def build_tree(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if(record_ts < TIMESTAMP_NTZ '{sorted_times[mid]}', {build_tree(low, mid)}, {build_tree(mid + 1, high)})"

    if len(sorted_times) <= _MAX_COMPILED_TIMES:
        return expr(build_tree(0, len(sorted_times))).cast("int")
    times_array = rows_literal(
        [Row(time=timestamp) for timestamp in sorted_times], schema(time=TIME)
    )["time"]
    return count_at_or_below(times_array, len(sorted_times), col("record_ts"))


def count_at_or_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements at or below ``value`` by binary search of an ascending array of size ``length``."""
    if length == 0:
        return lit(0)
    strides = lit([1 << bit for bit in reversed(range(length.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance_index(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return when(
                try_element_at(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        return aggregate(strides, lit(0), advance_index)

    return evaluate_once(value, binary_search)


def _as_text(value: date | Decimal) -> str:
    return value.isoformat() if isinstance(value, date) else str(value)
