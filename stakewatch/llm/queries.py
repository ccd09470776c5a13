"""Predefined reports over a corpus folder. Each takes ``(spark, folder)`` and processes an entire table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
)

from stakewatch.llm import bpe
from stakewatch.llm.columns import null_to_empty
from stakewatch.llm.corpus import read_table_splits, read_table
from stakewatch.llm.digests import ids_sha256, sha256, words_sha256
from stakewatch.llm.embedding_dedup import find_near_duplicate_vectors
from stakewatch.llm.language_id import identify_language, train_language_models
from stakewatch.llm.packing import tokenize_into_pieces, pack
from stakewatch.llm.secret_model import RandomnessModel, generate_labelled_samples
from stakewatch.llm.secret_scan import RANDOM_TOKEN_RULE, RULES, scan_secrets
from stakewatch.llm.simhash import find_near_duplicate_groups
from stakewatch.llm.substring_dedup import remove_duplicate_substrings
from stakewatch.llm.token_counts import count_tokens
from stakewatch.llm.tokenizer import WordTokenizer
from stakewatch.scratch import intermediates, materialize
from stakewatch.settings import session_settings


def token_counts(
    spark: SparkSession,
    folder: str,
    limit: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether its token count exceeds ``limit``."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), WordTokenizer(spark, tokenizer_file)
    )
    n_bytes = octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def bpe_round_trip(
    spark: SparkSession,
    folder: str,
    portions: int = 4,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the ids and the decoded text.

    One word table is built for the whole corpus. The files are then encoded sequentially in ``portions`` splits,
    which reduces the peak temporary disk space that the joins need.
    """
    tokenizer = WordTokenizer(spark, tokenizer_file)

    def round_trip(docs: DataFrame, word_table: DataFrame) -> DataFrame:
        summary_columns = {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": ids_sha256("ids"),
        }
        decoded = bpe.decode(
            bpe.encode(docs, word_table).withColumns(summary_columns), tokenizer
        )
        return decoded.select(
            "doc_id", *summary_columns, sha256("decoded").alias("decoded_sha256")
        )

    with intermediates(spark, "words") as store, session_settings(
        spark, bpe.SMALL_BATCH_CONF
    ):
        word_table = store(
            bpe.build_word_table(read_table(spark, folder, "documents"), tokenizer)
        )
        splits = read_table_splits(spark, folder, "documents", portions)
        return reduce(
            DataFrame.union,
            [materialize(round_trip(docs, word_table)) for docs in splits],
        )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier 20-word passage, and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", words_sha256("text").alias("kept_sha256")
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.95, its component, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset after packing into 4,096-token training sequences."""
    docs = read_table(spark, folder, "documents")
    return pack(
        tokenize_into_pieces(docs, WordTokenizer(spark, tokenizer_file), with_ids=False)
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the rule-based matches.

    A span covers the whole match, so an assignment starts at its keyword. Spans are sorted by that start, then by kind.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_sort_entry(span: Column) -> Column:
        rank = array_position(lit([*kinds, RANDOM_TOKEN_RULE.kind]), span.kind)
        return struct(
            span.match_start,
            rank,
            concat_ws(":", span.kind, span.match_start, span.end).alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sort_entry)).label, ",")

    docs = read_table(spark, folder, "documents")
    kinds = [rule.kind for rule in RULES]
    return scan_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha256(format_spans(filter_by_kind(*kinds))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(RANDOM_TOKEN_RULE.kind)).cast("long").alias("n_random"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    models = train_language_models(docs.where("NOT held_out"))
    return identify_language(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal, and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
