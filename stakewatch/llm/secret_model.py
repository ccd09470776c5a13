"""Distinguish random strings from ordinary identifiers with two character Markov models, using only Spark built-ins.

Each model gives the probability of a character given the previous one. A token's score is the log-likelihood ratio
of the two models, in bits. Only the transition counts, bounded by the alphabet size, are collected to the driver.
"""

import json
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    from_json,
    initcap,
    inline,
    instr,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    sha1,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from stakewatch.functions.once import evaluate_once
from stakewatch.llm.columns import deterministic_rand

TRAINING_DOCUMENTS = 2000
# Token character classes. Characters outside the alphabet map to its last character.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-/",
    "+=",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_INDEX = np.repeat(
    np.arange(len(_CHAR_CLASSES)), [len(members) for members in _CHAR_CLASSES]
)
# Interpolation weight of the class-level probabilities. This smoothing keeps a bigram unseen in the corpus
# from making a foreign word look random.
_CLASS_WEIGHT = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (random vs. ordinary) of each character bigram, in bits."""

    evidence: np.ndarray

    @classmethod
    def fit(cls, samples_df: DataFrame) -> "RandomnessModel":
        """Train on ``token`` and ``is_random`` columns, skipping nulls. If either label is absent, all scores are 0."""
        bigrams_df = (
            samples_df.select("token", "is_random")
            .dropna()
            .select("is_random", explode(_transition_indices("token")))
        )
        counts = np.zeros((2, len(_ALPHABET) ** 2))
        for is_random, bigram, count in (
            bigrams_df.groupBy(*bigrams_df.columns).count().collect()
        ):
            counts[int(is_random), bigram] = count
        ordinary_counts, random_counts = counts.reshape(2, len(_ALPHABET), -1)
        if not (ordinary_counts.any() and random_counts.any()):
            return cls(np.zeros_like(random_counts))
        return cls(
            np.log2(
                _compute_transition_probabilities(random_counts)
                / _compute_transition_probabilities(ordinary_counts)
            )
        )

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio. A positive score favours the random model over the ordinary one."""
        log_ratios = from_json(
            lit(json.dumps(self.evidence.round(3).ravel().tolist())), "array<double>"
        )
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, bigram: acc + log_ratios[bigram],
        )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """Generate training rows for an unlabelled corpus from a deterministic sample of at most ``max_documents`` texts.

    Ordinary tokens are corpus words joined in common identifier styles. Random tokens are digests of the same
    words, encoded in the alphabets used for API keys.
    """
    sampled_df = (
        docs.select("text")
        .where(deterministic_rand("text") < 2 * max_documents / max(docs.count(), 1))
        .dropna()
        .distinct()
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    texts_df = (
        sampled_df.orderBy(deterministic_rand("text"))
        .limit(max_documents)
        .repartition(num_partitions)
    )
    phrase_pattern = r"(?<!\S)[A-Za-z]{1,30} [A-Za-z]{1,30} [A-Za-z]{1,30}(?![^\s.,])"
    phrases_df = texts_df.select(
        explode(regexp_extract_all("text", lit(phrase_pattern), 0)).alias("phrase")
    )
    phrase = col("phrase")
    labelled_tokens = [
        struct(
            _choose_style(styles, phrase).alias("token"),
            lit(is_random).alias("is_random"),
        )
        for styles, is_random in (
            (_identifier_styles(phrase), False),
            (_key_styles(phrase), True),
        )
    ]
    return phrases_df.select(inline(array(*labelled_tokens)))


def _identifier_styles(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    lower = F.lower(phrase)
    upper = F.upper(phrase)
    capitalized = initcap(phrase)
    suffix = pmod(crc32(phrase), lit(2100)).cast("string")
    plain = [join_words(lower, separator) for separator in ("", "_", "-", "/")]
    cased = [
        join_words(capitalized, ""),
        join_words(capitalized, "-"),
        join_words(upper, ""),
        join_words(upper, "_"),
    ]
    numbered = [
        concat(join_words(capitalized, ""), suffix),
        concat_ws("_", join_words(lower, "_"), suffix),
    ]
    wrapped = [
        concat(lit(separator * 2), join_words(lower, separator), lit(separator * 2))
        for separator in "-_"
    ]
    return plain + cased + numbered + wrapped


def _key_styles(phrase: Column) -> list[Column]:
    hex_digest = sha1(phrase)
    base64 = F.base64(unhex(hex_digest))
    base62 = translate(base64, "+/=", "")
    url_safe = translate(base64, "+/=", "-_")
    short_hex = substring(hex_digest, 1, 16)
    return [
        base64,
        url_safe,
        base62,
        F.upper(base62),
        F.lower(base62),
        short_hex,
        F.upper(short_hex),
    ]


def _choose_style(styles: list[Column], phrase: Column) -> Column:
    style_index = pmod(F.hash(phrase), lit(len(styles)))
    return coalesce(*(when(style_index == i, style) for i, style in enumerate(styles)))


def _transition_indices(token: Column | str) -> Column:
    """Map each character bigram of a token to its index in the flattened transition matrix."""
    alphabet_size = len(_ALPHABET)

    def encode_bigrams(codes: Column) -> Column:
        return transform(
            F.slice(codes, 2, size(codes)),
            lambda code, i: codes[i] * alphabet_size + code,
        )

    def encode_character(character: Column) -> Column:
        return pmod(instr(lit(_ALPHABET), character) - 1, lit(alphabet_size))

    return evaluate_once(transform(split(token, ""), encode_character), encode_bigrams)


def _compute_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute character transition probabilities, smoothed towards the class-level probabilities."""
    membership = np.eye(len(_CHAR_CLASSES))[_CHAR_CLASS_INDEX]
    class_counts = membership.T @ counts @ membership + 1
    member_probs = (
        class_counts / class_counts.sum(axis=1, keepdims=True) / membership.sum(axis=0)
    )
    class_probs = member_probs[np.ix_(_CHAR_CLASS_INDEX, _CHAR_CLASS_INDEX)]
    char_probs = (counts + len(_ALPHABET) * class_probs) / (
        counts.sum(axis=1, keepdims=True) + len(_ALPHABET)
    )
    return _CLASS_WEIGHT * class_probs + (1 - _CLASS_WEIGHT) * char_probs
