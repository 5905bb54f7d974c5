"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and a logistic classifier is trained on character n-grams for
each bit. Codewords are far apart in Hamming distance, so a few bit errors are tolerated. Decoding
is loss-weighted (Escalera, Pujol and Radeva, IEEE TPAMI 32(1), 2010): each bit's loss is weighted
by its classifier's training accuracy on the candidate language.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.llm.expressions import text_or_empty, with_struct_fields
from trailkeep.llm.hashing import ngram_hashes, mix_bits
from trailkeep.llm.tasks import broadcast, as_nondeterministic, release_memory, text_udf

UNDETERMINED = "und"

_LONGEST_NGRAM = 3
_FEATURE_BITS = 16
_NGRAM = np.min_scalar_type(2**_FEATURE_BITS - 1)
_PHRASE_WORDS = 4
_EPOCHS = 4
_LEARNING_RATE = 2.0

_NOT_LETTERS = (string.digits + string.punctuation + string.whitespace).encode()
_BLANK_OUT = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))

# Sparse feature vector of a text: hashed n-gram indices and their weights.
Features = tuple[np.ndarray, np.ndarray]
# Like Features, but with counts instead of weights, which takes about half the memory.
Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language identification model with one classifier per codeword bit.

    ``codewords`` (+1/-1) and ``reliability`` each have one row per language.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    reliability: np.ndarray
    classifiers: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit log-odds into per-language probabilities."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Codewords differ in about half their bits, so twice the loss gap is a mean log-odds.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()

    def predict(self, text: str) -> tuple[str, float, float]:
        """Return the most likely language, its probability and its margin over the runner-up."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        ngrams, weights = ngram_features(text)
        probabilities = self.decode(weights @ self.classifiers[ngrams])
        runner_up, best = sorted([0.0, *probabilities.tolist()])[-2:]
        return self.languages[probabilities.argmax()], best, best - runner_up


def fit_language_model(
    labelled_df: DataFrame, sample_rows: int = 6000
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_rows`` distinct, untruncated texts.

    The sample is stratified equally by language and is independent of row order. Rows with a null
    language or no letters are ignored; if none remain, the model has no languages. Only the
    sample's n-gram counts are collected to the driver, which holds a single copy and releases the
    memory after training.
    """
    model = _fit_from_sample(_sample_features(labelled_df, sample_rows))
    release_memory()
    return model


def _fit_from_sample(sample: pa.Table) -> LanguageModel:
    order = pc.sort_indices(sample, [("lang", "ascending"), ("rank", "ascending")])
    languages = sorted(set(sample["lang"].to_pylist()))
    labels = np.searchsorted(languages, sample["lang"].take(order).to_pylist())
    # Build zero-copy views in sorted order; sorting the table itself would copy it.
    examples = [
        _deserialize_counts(
            sample["ngrams"][row].as_buffer(), sample["counts"][row].as_buffer()
        )
        for row in order.to_pylist()
    ]
    codewords = make_codewords(len(languages))
    classifiers = _fit_bits(examples, codewords[labels])
    correct = np.ones(codewords.shape)
    for label, (ngrams, counts) in zip(labels, examples):
        correct[label] += (
            codewords[label] * (_weights(counts) @ classifiers[ngrams]) > 0
        )
    return LanguageModel(
        languages, codewords, correct / correct.sum(1, keepdims=True), classifiers
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and ``ambiguous``.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_margin``.
    Ties are broken alphabetically. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0 and is flagged as ambiguous. Only the ``text``
    column is read, and it is never truncated.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict_language(text: str) -> tuple[str, float, bool]:
        language, score, margin = broadcast_model.value.predict(text)
        return language, score, score == 0 or margin < min_margin

    predict_udf = text_udf(
        predict_language, "lang_pred string, score double, ambiguous boolean"
    )
    return with_struct_fields(docs, as_nondeterministic(predict_udf)(text_or_empty()))


def ngram_features(text: str) -> Features:
    """Extract lowercase character n-grams, weighted by the square root of relative frequency."""
    ngrams, counts = _ngram_counts(text)
    return ngrams, _weights(counts)


def _weights(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / int(counts.sum()), dtype=np.float32)


def _ngram_counts(text: str) -> Counts:
    normalized = f" {text.lower().encode().translate(_BLANK_OUT).decode()} "
    chars = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    mask = chars != ord(" ")
    mask[1:] |= mask[:-1]
    mask[0] = True
    hashes = np.concatenate(
        ngram_hashes(mix_bits(chars[mask].astype(np.uint64)), _LONGEST_NGRAM)
    )
    feature_indices = (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)
    return np.unique(feature_indices, return_counts=True)


def make_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language.

    Uses an exhaustive code for up to six languages, otherwise the best of 100 random codes.
    """
    if num_languages <= 6:
        splits = np.arange(1, (1 << num_languages) // 2)
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1

    def max_correlation(code: np.ndarray) -> int:
        return (code @ code.T)[np.triu_indices(num_languages, 1)].max()

    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 * 2 - 1, num_bits)
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)), key=max_correlation
    )


def _sample_features(labelled_df: DataFrame, sample_rows: int) -> pa.Table:
    df = labelled_df.select("lang", "text", F.xxhash64("text").alias("hash"))
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = (
        df.groupBy("lang").agg(F.approx_count_distinct("hash")).take(sample_rows + 1)
    )
    if len(counts) > sample_rows:
        raise ValueError("sample_rows must be at least the number of languages")
    quota = sample_rows // max(len(counts), 1)
    fractions = F.map_from_arrays(
        F.lit([language for language, _ in counts]).cast("array<string>"),
        F.lit([(1.2 * quota + 20) / max(count, 1) for _, count in counts]).cast(
            "array<double>"
        ),
    )
    # Downsample by hash first so the window sorts little more than each language's quota.
    downsampled = df.filter(
        F.col("hash") / 2.0**64 + 0.5 < fractions[F.col("lang")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    examples_udf = text_udf(_examples, "array<struct<ngrams binary, counts binary>>")
    sample = downsampled.withColumn("rank", rank).filter(F.col("rank") <= quota)
    return sample.select("lang", "rank", F.inline(examples_udf("text"))).toArrow()


def _examples(text: str) -> list[tuple[bytes, bytes]]:
    """Build examples from the full text and, to cover short inputs, a phrase from its middle."""
    words = text.split()
    phrase = " ".join(words[len(words) // 2 :][:_PHRASE_WORDS])
    return [
        _serialize_counts(*_ngram_counts(part))
        for part in (text, phrase)
        if any(map(str.isalpha, part))
    ]


def _serialize_counts(ngrams: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Serialize n-gram indices and counts using the smallest unsigned integer types that fit."""
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    return ngrams.astype(_NGRAM).tobytes(), downcast_counts.tobytes()


def _deserialize_counts(ngrams: pa.Buffer, counts: pa.Buffer) -> Counts:
    feature_indices = np.frombuffer(ngrams, _NGRAM)
    return feature_indices, np.frombuffer(
        counts, f"u{len(counts) // len(feature_indices)}"
    )


def _fit_bits(examples: Sequence[Counts], bits: np.ndarray) -> np.ndarray:
    """Fit an independent logistic regression per bit with SGD, one weight column for each."""
    classifiers = np.zeros((1 << _FEATURE_BITS, bits.shape[1]), np.float32)
    rng = np.random.default_rng(0)
    for epoch in range(1, _EPOCHS + 1):
        for index in rng.permutation(len(examples)):
            ngrams, counts = examples[index]
            weights = _weights(counts)
            coefficients = classifiers[ngrams]
            errors = (bits[index] - np.tanh(weights @ coefficients / 2)) / 2
            classifiers[ngrams] = coefficients + np.outer(
                weights, _LEARNING_RATE / epoch * errors
            )
    return classifiers
