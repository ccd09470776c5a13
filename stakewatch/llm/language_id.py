"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Texts are lowercased, and each run of non-letters is replaced with one space. Otherwise all-caps text or a table would
be assigned to whichever language happened to have such documents in its training set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, octet_length

from stakewatch.llm.arrays import columns_to_numpy, lengths_to_offsets, chunk_texts
from stakewatch.llm.columns import deterministic_rand, map_texts
from stakewatch.llm.ppm import MAX_ORDER, ContextTree
from stakewatch.operators.joins import join_stored_table
from stakewatch.scratch import Store, intermediates

UNDETERMINED = "und"
ORDER = 4
TRAINING_BYTES = 2 << 20
MAX_GRAMS = 8_000_000
_CHUNK_BYTES = 3 << 20
_LETTER_PATTERN = r"\p{L}"
_RESULT_FIELDS = {"lang_pred": "string", "score": "double", "bits_per_byte": "double"}


@dataclass(frozen=True)
class LanguageModels:
    """One PPM context tree per language, all of the same ``order``."""

    trees: dict[str, ContextTree]
    order: int

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text, returning the fields that ``identify_language`` adds."""
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if has_letters.any():
            grams, lengths = _extract_grams(texts.filter(has_letters), self.order)
            bits = self._code_lengths(grams, lengths)
            predictions[has_letters] = np.array(list(self.trees), object)[
                bits.argmin(axis=0)
            ]
            scores[has_letters] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            bits_per_byte[has_letters] = bits.min(axis=0) / lengths
        fields = [
            pa.array(predictions, pa.string()),
            scores,
            pa.array(bits_per_byte, mask=~has_letters),
        ]
        return pa.StructArray.from_arrays(fields, list(_RESULT_FIELDS))

    def _code_lengths(self, grams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's code length in bits, one row per language. Each tree scores a distinct n-gram once."""
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        return np.stack(
            [
                np.add.reduceat(tree.code_lengths(unique_grams)[indices], starts)
                for tree in self.trees.values()
            ]
        )


def train_language_models(
    labelled_docs: DataFrame,
    order: int = ORDER,
    training_bytes: int = TRAINING_BYTES,
    max_grams: int = MAX_GRAMS,
) -> LanguageModels:
    """Train one model per ``lang`` on its deduplicated ``text``. Rows with no label or no letters are ignored.

    Each model is trained on a deterministic random sample of whole texts, up to and including the text that reaches
    ``training_bytes``. The models are shipped to every task, so training fails if they exceed ``max_grams`` entries.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    with intermediates(labelled_docs.sparkSession, "languages") as store:
        sample = _sample_training_data(labelled_docs, training_bytes, store)
        partial_counts = sample.mapInArrow(
            partial(_count_grams, order), "lang string, gram long, n long"
        )
        counts = store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        if counts.count() > max_grams:
            raise ValueError(
                "the language models exceed max_grams; lower order or training_bytes"
            )
        table = counts.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    counts_by_language = {
        lang: columns_to_numpy(table.filter(pc.field("lang") == lang), "gram", "n")
        for lang in languages
    }
    return LanguageModels(
        {
            lang: ContextTree(*columns, order)
            for lang, columns in counts_by_language.items()
        },
        order,
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from the full ``text`` alone, without a shuffle.

    ``score`` is the posterior probability of ``lang_pred`` under a uniform prior; ties go to the first language by
    name. ``bits_per_byte`` measures the absolute fit of that language's model. Null texts and texts without letters
    get ``und`` with score 0 and null bits, as do all texts if no model was trained. Rows are classified
    independently. Other columns pass through; existing columns with the output names are replaced.
    """
    result_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESULT_FIELDS.items()
    )
    return docs.drop(*_RESULT_FIELDS).select(
        "*", inline(array(map_texts("text", models.judge, result_schema, _CHUNK_BYTES)))
    )


def _sample_training_data(
    labelled_docs: DataFrame, training_bytes: int, store: Store
) -> DataFrame:
    """Downsample each language to a small multiple of ``training_bytes`` before shuffling, then sort and truncate."""
    texts = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    ).select(
        col("lang").cast("string"),
        "text",
        octet_length("text").alias("size"),
        deterministic_rand("text").alias("draw"),
    )
    threshold = greatest(F.min("draw"), 2 * training_bytes / F.sum("size")).alias(
        "cut_off"
    )
    thresholds = store(texts.groupBy("lang").agg(threshold))
    sampled = (
        join_stored_table(texts, thresholds, ["lang"])
        .where("draw <= cut_off")
        .distinct()
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - col("size")
    return (
        sampled.withColumn("before", preceding_bytes)
        .where(col("before") < training_bytes)
        .select("lang", "text")
    )


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES)
    ):
        for lang in rows["lang"].unique():
            grams, _ = _extract_grams(
                rows["text"].filter(pc.equal(rows["lang"], lang)), order
            )
            unique_grams, counts = np.unique(grams, return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(unique_grams)),
                    "gram": unique_grams,
                    "n": counts,
                }
            )


def _extract_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the normalized texts, and the byte lengths of those texts.

    Each text is left-padded with spaces to provide its initial context.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " "
    ).cast(pa.binary())
    lengths = pc.binary_length(normalized).to_numpy()
    padding = b" " * 7
    buffer = padding + padding.join(normalized.to_pylist())
    byte_windows = np.ndarray(len(buffer) - len(padding), ">i8", buffer, strides=(1,))
    run_lengths = np.column_stack(
        [lengths, np.full_like(lengths, len(padding))]
    ).ravel()[:-1]
    is_text = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return (byte_windows & ((1 << 8 * (order + 1)) - 1))[is_text], lengths
