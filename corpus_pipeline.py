"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema; extra input columns are ignored. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stakewatch.llm.corpus import DOCUMENT_COLUMNS, read_table
from stakewatch.llm.language_id import identify_language, train_language_models
from stakewatch.llm.packing import tokenize_into_pieces, pack
from stakewatch.llm.secret_model import RandomnessModel, generate_labelled_samples
from stakewatch.llm.secret_scan import redact, scan_secrets
from stakewatch.llm.simhash import drop_near_duplicates
from stakewatch.llm.substring_dedup import remove_duplicate_substrings
from stakewatch.llm.tokenizer import WordTokenizer
from stakewatch.scratch import iterations, materialize

# Text that even the best-scoring model cannot compress is treated as an unknown language.
MAX_BITS_PER_BYTE = 8.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the documents' own labels and filter out documents that match none of them.

    Null texts and texts without letters are dropped, and the result is empty if no document is labelled.
    Unlabelled documents are scored like any other. Retained rows, including duplicates, are unchanged.
    """
    scored_docs = identify_language(docs, train_language_models(docs))
    return scored_docs.where(col("bits_per_byte") < MAX_BITS_PER_BYTE).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Near-duplicates have SimHash fingerprints (over four-word shingles) within a Hamming distance of four. Texts
    without words form one cluster. Identical rows are deduplicated, and rows with a null id are dropped.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents that become empty as a result.

    Null texts, empty texts and rows with a null id are unchanged. Duplicate rows get the same removals.
    """
    deduplicated = remove_duplicate_substrings(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_char_counts(
        deduplicated.where("n_removed = 0 OR n_removed < n_words")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped; null and secret-free texts are unchanged."""
    scanned = scan_secrets(docs, RandomnessModel.fit(generate_labelled_samples(docs)))
    return _recompute_char_counts(
        scanned.withColumn("text", redact(col("text"), col("secrets")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks into sequences. Null or empty text yields only the separator token."""
    return pack(tokenize_into_pieces(docs, WordTokenizer(spark), with_ids=False))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with iterations(spark, "pipeline") as checkpoint:
        for _, stage in PIPELINE_STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(PIPELINE_STAGES[-1][1](spark, docs, sf_dir))


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
