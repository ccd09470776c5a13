"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a lookup table of pieces.

Each distinct word is encoded once. To map the ids back to documents, the documents are hashed into blocks, and the
word table is joined to each block's distinct words instead of to every occurrence. A word therefore enters the join
once per block regardless of its frequency, and its ids are then copied to each of its positions in the block.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode

from stakewatch.llm.arrays import (
    chunk_by_size,
    concatenate_runs,
    get_list_lengths,
    build_list_array,
    release_memory,
    sum_runs,
    split_words,
)
from stakewatch.llm.columns import (
    hash_bucket,
    compute_num_buckets,
    map_texts,
    count_text_bytes,
    extract_words,
)
from stakewatch.llm.tokenizer import WordTokenizer

BLOCK_BYTES = 8 << 20
# Spark config for an encode/decode round trip. Each batch is held in memory several times, as ids and as decoded text.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
_WORDS_PER_TASK = 200_000
_CHUNK_IDS = 500_000


def build_word_table(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return each distinct ``word`` in ``text`` with its token ``ids``. Materialize the result to reuse it."""
    words = docs.select(explode(extract_words("text")).alias("word")).distinct()
    return words.withColumn(
        "ids", map_texts("word", tokenizer.encode_words, "array<int>")
    )


def encode(
    docs: DataFrame, word_table: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with the token ``ids`` of its full ``text``, using a table from ``build_word_table``.

    Null, empty or blank text yields no ids. Each input row produces one output row, including duplicates and rows
    with a null ``doc_id``. Other columns are ignored. The job fails if a word is missing from the table.
    """
    block_id = hash_bucket(
        compute_num_buckets(docs, count_text_bytes(docs), block_bytes), "doc_id"
    )
    # Both branches derive the block from ``doc_id`` after this shuffle, so Spark can reuse the exchange.
    partitioned = docs.select(col("doc_id").cast("long"), "text").repartition(block_id)
    block_words = (
        partitioned.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(_extract_block_words, "block long, word string")
    )
    # A shuffle hash join avoids sorting both sides. Each task builds its hash map from a bounded part of the table.
    num_partitions = compute_num_buckets(
        word_table, word_table.count(), _WORDS_PER_TASK
    )
    word_ids = block_words.repartition(num_partitions, "word").join(
        word_table.repartition(num_partitions, "word").hint("shuffle_hash"), "word"
    )
    cogrouped = (
        partitioned.withColumn("block", block_id)
        .groupBy("block")
        .cogroup(word_ids.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        _lookup_ids_by_position, "doc_id long, ids array<int>"
    )


def build_piece_table(tokenizer: WordTokenizer) -> pa.RecordBatch:
    """Build a lookup table from each vocabulary ``id`` to its ``piece``."""
    vocabulary = tokenizer.vocabulary()
    return pa.record_batch(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )


def decode(encoded: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Replace ``ids`` with a ``decoded`` column of space-separated pieces, including special tokens.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids are skipped. Other columns
    pass through; an existing ``decoded`` column is overwritten.

    The piece table is bounded by the vocabulary size, so it is broadcast. Each task hash-joins the ids of many
    rows to it as one Arrow column, which avoids both a shuffle and exploding tokens into rows.
    """
    piece_table = encoded.sparkSession.sparkContext.broadcast(
        build_piece_table(tokenizer)
    )

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _join_pieces(ids[chunk], piece_table.value)
                for chunk in chunk_by_size(get_list_lengths(ids), _CHUNK_IDS)
            ]
        )

    return encoded.withColumn(
        "decoded", decode_ids(col("ids").cast("array<int>"))
    ).drop("ids")


def _extract_block_words(texts: pa.Table) -> pa.Table:
    words = split_words(texts["text"].combine_chunks()).flatten().unique()
    return pa.table({"block": pa.repeat(texts["block"][0], len(words)), "word": words})


def _lookup_ids_by_position(texts: pa.Table, known: pa.Table) -> pa.Table:
    words = split_words(texts["text"].combine_chunks())
    word_indices = pc.index_in(words.flatten(), known["word"].combine_chunks())
    if word_indices.null_count:
        raise ValueError("the word table does not cover the documents")
    ids = concatenate_runs(
        known["ids"].combine_chunks().take(word_indices), get_list_lengths(words)
    )
    del words, word_indices
    release_memory()
    return pa.table({"doc_id": texts["doc_id"], "ids": ids})


def _join_pieces(ids: pa.ListArray, piece_table: pa.RecordBatch) -> pa.Array:
    piece_indices = pc.index_in(ids.flatten(), piece_table["id"])
    match_counts = sum_runs(
        piece_indices.is_valid().to_numpy(zero_copy_only=False), get_list_lengths(ids)
    )
    return pc.binary_join(
        build_list_array(
            piece_table["piece"].take(piece_indices.drop_null()), match_counts
        ),
        " ",
    )
