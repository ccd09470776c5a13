"""Threshold-scaled sketches of documents, in built-in functions only.

A sketch retains every shingle hash in the lowest ``1 / scale`` of the hash range (Broder, "On the Resemblance and
Containment of Documents", 1997; Irber et al., 2022). It grows with its document, and the same shingle is retained
in every document or in none. So a paragraph can be compared with a book, and sketches merge by union.

A text too short to retain a hash keeps its smallest one instead, so that such texts do not all look alike.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from stakewatch.functions.once import evaluate_once, with_column_once
from stakewatch.llm.columns import extract_words
from stakewatch.operators.joins import join_many_to_one

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class Sketcher:
    """Makes sketches: ascending arrays of distinct hashes. Only sketches of equal settings can be compared."""

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.scale < 1:
            raise ValueError("shingle_words and scale must be at least 1")

    def sketch(self, text: Column | str) -> Column:
        """The sketch of a whole text. Fewer words than a shingle are one shingle; a null or blank text has none."""
        return evaluate_once(
            evaluate_once(
                transform(extract_words(text), _hash_word), self._shingle_hashes
            ),
            self._retain,
        )

    def merge(self, first: Column, second: Column) -> Column:
        """The sketch of the shingles of two texts together."""
        return evaluate_once(concat(first, second), self._retain)

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_from(_: Column, first: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*(get(words, first + at) for at in range(self.shingle_words))),
                1,
            )

        return transform(
            F.slice(words, 1, greatest(size(words) - self.shingle_words + 1, lit(1))),
            hash_from,
        )

    def _retain(self, hashes: Column) -> Column:
        threshold = greatest(lit(_MAX_HASH // self.scale), array_min(hashes))
        retained = evaluate_once(
            threshold, lambda limit: F.filter(hashes, lambda value: value <= limit)
        )
        return sort_array(array_distinct(retained))


def with_sketch(
    docs: DataFrame,
    text: str = "text",
    name: str = "sketch",
    sketcher: Sketcher = Sketcher(),
) -> DataFrame:
    """Add the sketch of the column ``text`` as ``name``. Nothing is shuffled.

    A null, empty or blank text has an empty sketch, and equal texts have equal sketches. Every row is sketched on
    its own, repeated rows too. Other columns pass through; one that is already called ``name`` is replaced.
    """
    return with_column_once(docs.drop(name), name, sketcher.sketch(text))


def sketch_to_hex(sketch: Column | str) -> Column:
    """A sketch as one string, with 16 hexadecimal digits for each hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def resemblance(first: Column | str, second: Column | str) -> Column:
    """The estimated share of two texts' shingles that both have; 1 if neither has any."""
    return _ratio_or_one(
        size(array_intersect(first, second)), size(array_union(first, second))
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of one text's shingles that the other has, whatever their sizes; 1 if it has none."""
    return _ratio_or_one(size(array_intersect(part, whole)), size(part))


def compute_corpus_containment(sketched: DataFrame, corpus: DataFrame) -> DataFrame:
    """Each ``doc_id`` with the ``containment`` of its ``sketch`` in the merged sketches of a corpus.

    The merged sketch stays a table of hashes, so the corpus can be of any size. Rows that share an id count together.
    """
    merged = (
        corpus.select(explode("sketch").alias("hash"))
        .distinct()
        .withColumn("is_shared", lit(True))
    )
    hashes = join_many_to_one(
        sketched.select("doc_id", explode_outer("sketch").alias("hash")),
        merged,
        ["hash"],
        "left",
    )
    return hashes.groupBy("doc_id").agg(
        _ratio_or_one(count("is_shared"), count("hash")).alias("containment")
    )


def _hash_word(word: Column) -> Column:
    return xxhash64(word)


def _ratio_or_one(part: Column, total: Column) -> Column:
    return coalesce(try_divide(part, total), lit(1.0))
