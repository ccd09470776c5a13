"""Pack tokenized documents into fixed-length training sequences, minimizing their number with a genetic algorithm.

Pieces are hash-partitioned into shards of bounded size. Each shard is optimized by several islands, which evolve in
separate tasks; between epochs, each island's best packing migrates to the next island in a ring topology. Underfilled
sequences are then pooled across shards and repacked.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    first,
    flatten,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from stakewatch.llm.arrays import (
    get_list_lengths,
    build_list_array,
    lengths_to_offsets,
    release_memory,
    get_run_indices,
    chunk_texts,
)
from stakewatch.llm.columns import hash_bucket
from stakewatch.llm.grouping_search import Island
from stakewatch.llm.tokenizer import WordTokenizer
from stakewatch.scratch import intermediates, materialize
from stakewatch.settings import shuffle_partitions

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
_TARGET_FILL_RATIO = 0.99
# Each distinct word is encoded once per chunk, so large chunks save work. Token ids are materialized in small parts.
_CHUNK_BYTES = 24 << 20
_PART_BYTES = 1 << 20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_ISLANDS_SCHEMA = "shard long, island int, lengths array<long>, population array<array<int>>, cost array<double>"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Every shard gets the same budget, so total cost scales linearly with the corpus."""

    shard_pieces: int = 2048
    islands: int = 3
    population: int = 4
    epochs: int = 2
    generations: int = 24
    poolings: int = 1

    def __post_init__(self) -> None:
        if min(self.shard_pieces, self.islands, self.epochs) < 1 or self.population < 2:
            raise ValueError(
                "a search needs a piece, an island, an epoch and a population of two"
            )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append the separator, and split the result only where it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit integers) and, if ``with_ids`` is set, the ``ids``. A null or empty text
    yields only the separator. Every row produces its own pieces, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES)
        ):
            parts = [rows[part] for part in chunk_texts(rows["text"], _PART_BYTES)]
            for part, ids in zip(
                parts, tokenizer.encode_texts(*(part["text"] for part in parts))
            ):
                pieces = _build_piece_batch(part["doc_id"], ids, capacity, separator_id)
                yield pieces if with_ids else pieces.drop_columns("ids")
        release_memory()

    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, schema
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, so that no sequence exceeds ``capacity``.

    Offsets start at 0 and leave no gaps. Only ``length`` is read, and duplicate rows are separate pieces. A length
    that is null, below 1 or above ``capacity`` gets null for both outputs. Other columns pass through; existing
    columns with the output names are replaced.
    """
    rows = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        rows.select(
            monotonically_increasing_id().alias("item"), struct("*").alias("row")
        )
    )
    pending = indexed.selectExpr(
        "item", "CAST(row.length AS long) AS length", "item AS sequence_id"
    )
    pending = pending.where(col("length").between(1, capacity))
    finalized = []
    with intermediates(pieces.sparkSession, "packing") as store:
        for _ in range(search.poolings + 1):
            packed = store(_repack(pending, capacity, search))
            meets_fill_target = col("fill") >= _TARGET_FILL_RATIO * capacity
            finalized.append(packed.where(meets_fill_target))
            pending = packed.where(~meets_fill_target)
        assignments = materialize(
            reduce(DataFrame.union, finalized, pending).select(
                "item", "sequence_id", "offset"
            )
        )
    return indexed.join(assignments, "item", "left").select(
        "row.*", "sequence_id", "offset"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces into one training row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def migrate(islands: DataFrame, num_islands: int) -> DataFrame:
    """Append the first packing in each island's ``population`` to that of the next island in its shard's ring."""
    transfers = array(
        expr("struct(island, false AS is_migrant, population)"),
        expr(
            f"struct((island + 1) % {num_islands} AS island, true AS is_migrant, slice(population, 1, 1) AS population)"
        ),
    )
    merged_population = flatten(
        sort_array(collect_list(struct("is_migrant", "population"))).population
    )
    shuffled = _spread(islands.select("shard", "lengths", inline(transfers)))
    return shuffled.groupBy("shard", "island").agg(
        first("lengths").alias("lengths"), merged_population.alias("population")
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, separator_id: int
) -> pa.RecordBatch:
    token_counts = get_list_lengths(encoded)
    ids = np.insert(
        encoded.flatten().to_numpy(), lengths_to_offsets(token_counts)[1:], separator_id
    ).astype("<i4", copy=False)
    row_indices, piece_indices = get_run_indices(token_counts // capacity + 1)
    starts = piece_indices * capacity
    lengths = np.minimum(token_counts[row_indices] + 1 - starts, capacity)
    checksums = [
        zlib.crc32(piece) for piece in np.split(ids, lengths_to_offsets(lengths)[1:-1])
    ]
    metadata = {
        "doc_id": doc_ids.take(row_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": lengths,
    }
    return pa.record_batch(
        {**metadata, "ids_crc32": checksums, "ids": build_list_array(ids, lengths)}
    )


def _repack(items: DataFrame, capacity: int, search: SearchConfig) -> DataFrame:
    """Repack each shard, seeding the search with its current packing so that the result is never worse."""
    shard = hash_bucket(items.count() // search.shard_pieces + 1, "sequence_id").alias(
        "shard"
    )
    members = sort_array(collect_list(struct("item", "length", "sequence_id"))).alias(
        "members"
    )
    shards = items.groupBy(shard).agg(members)
    islands = _spread(
        shards.selectExpr(
            "shard",
            f"explode(sequence(0, {search.islands - 1})) AS island",
            "members.length AS lengths",
            "array(members.sequence_id) AS population",
        )
    )
    for epoch in range(search.epochs):
        epoch_input = migrate(islands, search.islands) if epoch else islands
        islands = epoch_input.mapInArrow(
            partial(_evolve, capacity, search, epoch), _ISLANDS_SCHEMA
        )

    best_packings = islands.groupBy("shard").agg(
        expr("min_by(population[0], struct(cost, island)) AS bin")
    )
    assignments = shards.join(best_packings, "shard").selectExpr(
        "shard", "inline(arrays_zip(members, bin))"
    )
    running_window = Window.partitionBy("shard", "bin").orderBy("item")
    bin_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return assignments.select("shard", "bin", "members.item", "members.length").select(
        "item",
        "length",
        F.min("item").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(running_window) - col("length")).alias("offset"),
        F.sum("length").over(bin_window).alias("fill"),
    )


def _spread(islands: DataFrame) -> DataFrame:
    """Repartition explicitly so Spark does not coalesce the small but compute-heavy island rows into a few tasks."""
    return islands.repartition(
        shuffle_partitions(islands.sparkSession), "shard", "island"
    )


def _evolve(
    capacity: int, search: SearchConfig, epoch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        # Seed by shard, island and epoch so that a retried task produces the same packings.
        rng = np.random.default_rng(
            [row["shard"][0].as_py(), row["island"][0].as_py(), epoch]
        )
        island = Island(row["lengths"].flatten().to_numpy(), capacity, rng)
        initial_population = [
            np.unique(bins.values, return_inverse=True)[1]
            for bins in row["population"].flatten()
        ]
        population = island.evolve(
            initial_population, search.population, search.generations
        )
        packings = build_list_array(
            np.concatenate(population).astype(np.int32),
            [len(packing) for packing in population],
        )
        cost = pa.array([island.cost(population[0])], pa.list_(pa.float64()))
        passthrough_columns = {
            name: row[name] for name in ("shard", "island", "lengths")
        }
        yield pa.record_batch(
            {
                **passthrough_columns,
                "population": build_list_array(packings, [len(packings)]),
                "cost": cost,
            }
        )
