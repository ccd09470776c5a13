"""Column expressions and partition sizing helpers shared by the operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrow_udf,
    call_function,
    coalesce,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
    sequence,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from stakewatch.functions.once import evaluate_once
from stakewatch.llm.arrays import CHUNK_BYTES, Kernel, chunk_texts


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, leaving the words unchanged. Null text yields an empty array."""
    normalized = null_to_empty(text)
    # Splitting on a single literal character avoids the regex engine, which nearly halves the run time.
    for whitespace in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    return array_remove(split(normalized, " "), "")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    The stride doubles at each step, so the cost is O(n log n); appending to an array in a fold would be quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(acc[index - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return evaluate_once(values, scan)


def map_texts(
    text: Column | str, kernel: Kernel, return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``kernel`` to whole texts in chunks of about ``chunk_bytes``, treating null as an empty string."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    return apply_in_chunks(null_to_empty(text))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def compute_num_buckets(df: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return the number of buckets of ``bucket_size`` needed to hold ``total_size``, with at least one per core."""
    return max(
        -(-total_size // bucket_size), df.sparkSession.sparkContext.defaultParallelism
    )


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Assign each row to one of ``num_buckets`` buckets by hashing its keys."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def deterministic_rand(*keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the keys, for reproducible sampling."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
