"""Language identification using error-correcting output codes.

Each language has a +1/-1 codeword (Dietterich and Bakiri, 1995), and one logistic classifier
over hashed byte n-grams predicts each bit. Decoding is loss-weighted (Escalera, Pujol and Radeva,
2008): a text's distance to a codeword is the classifiers' loss under that codeword, with each bit
weighted by how reliably it was predicted for that language. The nearest codeword is the prediction,
which is flagged as ambiguous if the margin to the second nearest is small.

Training uses a bounded sample. Prediction is a single pass over the full texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.llm.arrays import unpack
from seismart.llm.frames import document_id, document_text
from seismart.llm.training import balanced_sample, minimize, sigmoid

UNDETERMINED = "und"
SAMPLE_SIZE = 6000
HASH_BITS = 12
# A text is ambiguous if its two nearest codewords differ by less than this in mean loss per bit.
MIN_MARGIN = 0.25

_LETTER = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_WEIGHTS_SCHEMA = (
    "languages array<string>, reliability array<double>, classifiers array<float>"
)
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def ngram_profile(text: str, hash_bits: int) -> np.ndarray:
    """Return a unit vector of the square roots of hashed byte n-gram relative frequencies, for n from 1 to 4."""
    words = text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    ngrams = [np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][length:])
    buckets = (np.concatenate(ngrams) * np.uint32(0x9E3779B1)) >> (32 - hash_bits)
    return np.sqrt(
        np.bincount(buckets, minlength=1 << hash_bits).astype(np.float32) / len(buckets)
    )


def build_codebook(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for few languages, otherwise the best random code."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    num_bits = int(np.ceil(10 * np.log2(num_languages)))
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 * 2 - 1, num_bits)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


@dataclass(frozen=True)
class LanguageModel:
    """Codewords and decoding weights by language and bit, and classifier weights by n-gram bucket and bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    classifiers: np.ndarray
    hash_bits: int

    def distances(self, logits: np.ndarray) -> np.ndarray:
        """Compute the weighted logistic loss of each row of logits under each language's codeword."""
        positive_loss = np.logaddexp(0, -logits)
        negative_loss = np.logaddexp(0, logits)
        is_positive = self.codewords > 0
        return (
            positive_loss @ (self.reliability * is_positive).T
            + negative_loss @ (self.reliability * ~is_positive).T
        )

    def predict(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        """Return the predicted language, score and ambiguity flag for each text. Texts must be non-null."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        ambiguous = np.ones(len(texts), bool)
        valid_indexes = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER).to_numpy(False)
        )
        if len(valid_indexes) and self.languages:
            profiles = (
                ngram_profile(texts[row].as_py(), self.hash_bits)
                for row in valid_indexes
            )
            distances = self.distances(
                np.array([profile @ self.classifiers for profile in profiles], float)
            )
            margins = np.sort(distances, axis=1) - distances.min(axis=1, keepdims=True)
            predictions[valid_indexes] = np.array(self.languages, object)[
                distances.argmin(axis=1)
            ]
            # Two codewords differ in about half their bits, so twice the margin estimates their log odds.
            scores[valid_indexes] = 1 / np.exp(-2 * margins).sum(axis=1)
            ambiguous[valid_indexes] = (margins[:, 1:] < min_margin).any(axis=1)
        columns = [
            pa.array(predictions, pa.string()),
            pa.array(scores.round(6)),
            pa.array(ambiguous),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def _fit(hash_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on the sampled labels and n-gram profiles, and yield one row with the languages and fitted weights."""
    label_names, profiles = [], []
    for batch in batches:
        values, sizes = unpack(batch["profile"], "<f2")
        label_names += batch["label"].filter(sizes > 0).to_pylist()
        profiles += list(values.reshape(-1, 1 << hash_bits))
    languages, labels = np.unique(np.array(label_names, object), return_inverse=True)
    codewords = build_codebook(len(languages))
    target_bits = codewords[labels] > 0
    classifiers = np.zeros((1 << hash_bits, codewords.shape[1]), np.float32)

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        inputs = np.array([profiles[row] for row in batch], np.float32)
        return [
            inputs.T @ (sigmoid(inputs @ classifiers) - target_bits[batch]) / len(batch)
            + 1e-5 * classifiers
        ]

    reliability = np.ones(codewords.shape)
    if len(languages) > 1:
        minimize([classifiers], compute_gradients, len(labels), steps=300, rate=0.1)
        logits = np.array(
            [profile.astype(np.float32) @ classifiers for profile in profiles]
        )
        np.add.at(reliability, labels, (logits > 0) == target_bits)
        reliability /= reliability.sum(axis=1, keepdims=True)
    columns = [
        pa.array([languages.tolist()], pa.list_(pa.string())),
        [reliability.ravel()],
        [classifiers.ravel()],
    ]
    yield pa.record_batch(columns, ["languages", "reliability", "classifiers"])


def train_language_model(
    documents: DataFrame, sample_size: int = SAMPLE_SIZE, hash_bits: int = HASH_BITS
) -> LanguageModel:
    """Train on at most ``sample_size`` distinct, untruncated texts, balanced across the values of ``lang``.

    Rows with a null language or no letters are ignored. The training task holds one profile
    of ``2 ** hash_bits`` values per sampled text, regardless of text length.
    """

    def compute_profiles(texts: pa.Array) -> pa.Array:
        profiles = [
            ngram_profile(text.as_py(), hash_bits).astype("<f2").tobytes()
            for text in texts
        ]
        return pc.if_else(
            pc.match_substring_regex(texts, _LETTER),
            pa.array(profiles, pa.binary()),
            b"",
        )

    labelled = documents.select(
        F.col("lang").cast("string").alias("label"), "text"
    ).dropna()
    sample = balanced_sample(
        labelled,
        "text",
        F.arrow_udf(compute_profiles, "binary")("text").alias("profile"),
        sample_size,
    )
    fitted = (
        sample.coalesce(1)
        .mapInArrow(partial(_fit, hash_bits), _WEIGHTS_SCHEMA)
        .toArrow()
    )
    languages, reliability, classifiers = (
        pc.list_flatten(column).to_numpy() for column in fitted.columns
    )
    codewords = build_codebook(len(languages))
    classifiers = classifiers.reshape(1 << hash_bits, codewords.shape[1])
    return LanguageModel(
        tuple(languages),
        codewords,
        reliability.reshape(codewords.shape),
        classifiers,
        hash_bits,
    )


def _predict_language(model: LanguageModel, min_margin: float) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts, min_margin)

    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(document_text())


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return (doc_id, lang_pred, score, ambiguous) for every row, based only on its full text.

    The score is the prediction confidence, from 0 to 1. Texts that are null or have no letters get ``und``,
    a score of 0 and the ambiguous flag, as do all texts if the model has no languages. Ties resolve to the
    language that sorts first. Duplicate rows are preserved, and empty input returns no rows.
    """
    predictions = documents.select(
        document_id(), _predict_language(model, min_margin).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` flags as ambiguous, preserving all columns."""
    return documents.where(~_predict_language(model, min_margin)["ambiguous"])
