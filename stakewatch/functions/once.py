"""Helpers that prevent Catalyst from inlining and re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row regardless of how often ``func`` references it."""
    return transform(array(expr), func)[0]


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator, which blocks pushdown of later filters on that column."""
    return df.select("*", explode(array(expr)).alias(name))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, which would recompute the expensive columns in ``condition``."""
    return (
        with_column_once(df, "_is_kept", condition).where("_is_kept").drop("_is_kept")
    )
