"""Helpers for comparing Spark DataFrames with each other and with DuckDB query results."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(query: str, archive_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query against an archive and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(archive_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of row tuples."""
    return Counter(map(tuple, df.collect()))


def assert_same_rows(actual: DataFrame, expected: DataFrame | list[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts = collect_row_counts(actual)
    expected_counts = (
        collect_row_counts(expected)
        if isinstance(expected, DataFrame)
        else Counter(expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
        )


def assert_matches_sql(actual: DataFrame, query: str, archive_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(query, archive_dir)
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_same_rows(actual, expected_rows)
