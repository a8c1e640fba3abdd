"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a short vector of latent factors. A text's score sums the weights of its
terms and the pairwise inner products of their factors, computed in linear time. This lets the
model learn that an insult and the mention of a group are harmless apart but toxic together.

Terms are lowercase words and their stems. Each term is hashed to a row of a fixed-size table, and
regularisation shrinks terms with little evidence. Training uses a bounded sample of the labelled
documents. Scoring is a single pass over full texts, without a shuffle. A text gets the maximum score
over its sliding windows, so harmless text around a toxic passage does not dilute the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.llm.arrays import (
    hash_words,
    mask_disallowed_bytes,
    sizes_to_offsets,
    pack,
    concat_ranges,
    run_starts,
    split_words,
    rebatch_by_text_size,
    unpack,
)
from seismart.llm.frames import document_id, document_text
from seismart.llm.training import balanced_sample, sigmoid

SAMPLE_SIZE = 20_000
TABLE_ROWS = 1 << 18
FACTORS = 8

_WORD_BYTES = bytes(byte for byte in range(256) if byte >= 128 or chr(byte).isalnum())
_STEM_LENGTH = 6
# Terms are downweighted in texts much longer than this many words, where rare words occur by chance.
_PIVOT_WORDS = 200
# Any passage no longer than the stride is fully contained in at least one window.
_WINDOW_WORDS = _PIVOT_WORDS
_STRIDE_WORDS = _PIVOT_WORDS // 2
_WINDOW_BATCH_SIZE = 128
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.005, 5.0
# Each weight also has an L1 penalty of this value / (1 + G) ** 4, where G is the term's G statistic with the label.
# With a uniform penalty, the many rare words would overfit the training examples.
_CHANCE_PENALTY = 3000
# Training runs full epochs until it has taken at least this many steps.
_MIN_STEPS, _BATCH_SIZE = 300, 128
_WEIGHT_RATE, _FACTOR_RATE = 1.0, 0.2


def _word_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed (word, stem) indexes and each text's word count. The stem is -1 if it equals the word."""
    words, word_indexes, text_indexes = split_words(
        mask_disallowed_bytes(pc.utf8_lower(texts), _WORD_BYTES)
    )
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH)
    terms = np.column_stack(
        [hash_words(tokens) % TABLE_ROWS for tokens in (words, stems)]
    ).astype(np.int32)
    terms[pc.equal(words, stems).to_numpy(False), 1] = -1
    return terms.take(word_indexes, 0), np.bincount(text_indexes, minlength=len(texts))


def _term_values(
    terms: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (passage, term, value) for each distinct term of consecutive passages with word counts ``lengths``."""
    keys = np.repeat(np.arange(len(lengths)) << 32, 2 * lengths) | terms.ravel()
    keys, counts = np.unique(keys[keys >= 0], return_counts=True)
    length_norm = (1 + lengths / _PIVOT_WORDS) ** -0.5
    return (
        keys >> 32,
        keys.astype(np.int32),
        ((2 - 1 / counts) * length_norm[keys >> 32]).astype(np.float32),
    )


def _windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, word offset, word count) for sliding windows over consecutive texts.

    The last window of each text is aligned to the end of that text.
    """
    last_starts = np.maximum(lengths - _WINDOW_WORDS, 0)
    counts = 1 + -(-last_starts // _STRIDE_WORDS)
    text_indexes = np.repeat(np.arange(len(lengths)), counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * _STRIDE_WORDS,
        last_starts[text_indexes],
    )
    return (
        text_indexes,
        sizes_to_offsets(lengths)[text_indexes] + starts,
        np.minimum(lengths, _WINDOW_WORDS)[text_indexes],
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a global bias, plus a weight and a latent factor vector per hashed term."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Return each row's score and, for each sparse entry, the summed factors of the other entries in its row."""
        entry_factors = self.factors.take(columns, 0) * values[:, None]
        starts = run_starts(rows)
        row_sums = np.zeros((num_rows, self.rank), entry_factors.dtype)
        row_sums[rows[starts]] = np.add.reduceat(entry_factors, starts)
        other_factors = row_sums.take(rows, 0) - entry_factors
        contributions = self.weights[columns] * values + 0.5 * np.einsum(
            "ij,ij->i", entry_factors, other_factors
        )
        return (
            sigmoid(self.bias + np.bincount(rows, contributions, num_rows)),
            other_factors,
        )

    @property
    def rank(self) -> int:
        """The number of latent factors per term."""
        return self.factors.shape[1]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window score for each text. Texts must be non-null."""
        terms, lengths = _word_terms(texts)
        text_indexes, starts, sizes = _windows(lengths)
        scores = np.zeros(len(texts))
        for offset in range(0, len(text_indexes), _WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
            entries = _term_values(
                terms.take(concat_ranges(starts[batch], sizes[batch]), 0), sizes[batch]
            )
            np.maximum.at(
                scores,
                text_indexes[batch],
                self.forward(*entries, len(sizes[batch]))[0],
            )
        return scores


def _g_statistic(
    doc_freq: np.ndarray, toxic_freq: np.ndarray, total: int, num_toxic: int
) -> np.ndarray:
    """Compute each term's G statistic from its document frequency in all examples and in toxic examples."""

    def sum_xlogx(*counts: np.ndarray | int) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    joint = sum_xlogx(
        toxic_freq,
        doc_freq - toxic_freq,
        num_toxic - toxic_freq,
        total - doc_freq - num_toxic + toxic_freq,
        total,
    )
    return 2 * (
        joint - sum_xlogx(doc_freq, total - doc_freq, num_toxic, total - num_toxic)
    )


class _SparseAdaGrad:
    """AdaGrad that updates only the given rows of a table, so the cost per step is independent of table size."""

    def __init__(self, table: np.ndarray, rate: float) -> None:
        self._table = table
        self._rate = rate
        self._squares = np.zeros(len(table))

    def step(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        l2: ArrayLike = 0,
        l1: ArrayLike = 0,
    ) -> None:
        """Apply a gradient step, then proximal L1 and L2 shrinkage, which cannot overshoot zero for any penalty."""
        self._squares[rows] += np.einsum("ij,ij->i", gradients, gradients)
        step_sizes = self._rate / (np.sqrt(self._squares[rows]) + 1e-8)
        updated = self._table.take(rows, 0) - step_sizes[:, None] * gradients
        l1_threshold = (step_sizes * l1)[:, None]
        if l1_threshold.any():
            updated -= updated.clip(-l1_threshold, l1_threshold)
        self._table[rows] = updated / (1 + step_sizes * l2)[:, None]


def _iter_minibatches(
    num_examples: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    batches_per_epoch = -(-num_examples // _BATCH_SIZE)
    for _ in range(0, _MIN_STEPS, batches_per_epoch):
        yield from np.array_split(rng.permutation(num_examples), batches_per_epoch)


def _fit(examples: pa.Table, rank: int) -> FactorizationMachine:
    """Minimise the regularised logistic loss with balanced class weights."""
    model = FactorizationMachine(
        np.zeros(1), np.zeros(TABLE_ROWS), np.zeros((TABLE_ROWS, rank), np.float32)
    )
    labels = examples["label"].to_numpy()
    if len(labels) == 0:
        return model
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
    (columns, sizes), (values, _) = unpack(examples["terms"], np.int32), unpack(
        examples["values"], np.float32
    )
    starts = sizes_to_offsets(sizes)
    doc_freq, toxic_freq = (
        np.bincount(ids, minlength=TABLE_ROWS)
        for ids in (columns, columns[np.repeat(labels > 0, sizes)])
    )
    l1_penalties = (
        _CHANCE_PENALTY
        / (1 + _g_statistic(doc_freq, toxic_freq, len(labels), labels.sum())) ** 4
    )
    # A term may matter only in interactions, which its G statistic misses. Evidence for those grows with its frequency.
    factor_penalties = _FACTOR_PENALTY * len(labels) / np.maximum(doc_freq, 1)

    rng = np.random.default_rng(0)
    model.factors[doc_freq > 0] = rng.normal(
        0, 0.02, (np.count_nonzero(doc_freq), rank)
    )
    bias_optimizer, weight_optimizer = (
        _SparseAdaGrad(table[:, None], _WEIGHT_RATE)
        for table in (model.bias, model.weights)
    )
    factor_optimizer = _SparseAdaGrad(model.factors, _FACTOR_RATE)
    for batch in _iter_minibatches(len(labels), rng):
        entries = concat_ranges(starts[batch], sizes[batch])
        rows = np.repeat(np.arange(len(batch)), sizes[batch])
        scores, other_factors = model.forward(
            rows, columns[entries], values[entries], len(batch)
        )
        errors = sample_weights[batch] * (scores - labels[batch])
        entry_gradients = errors[rows] * values[entries]
        terms, inverse, batch_freq = np.unique(
            columns[entries], return_inverse=True, return_counts=True
        )
        gradients = np.column_stack(
            [np.bincount(inverse, entry_gradients * x) for x in (1, *other_factors.T)]
        )
        # Spread each term's penalty across the examples that contain it.
        penalty_scale = batch_freq / doc_freq[terms]
        bias_optimizer.step(np.arange(1), errors.sum().reshape(1, 1))
        weight_optimizer.step(
            terms,
            gradients[:, :1],
            penalty_scale * _WEIGHT_PENALTY,
            penalty_scale * l1_penalties[terms],
        )
        factor_optimizer.step(
            terms, gradients[:, 1:], penalty_scale * factor_penalties[terms]
        )
    return model


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        rows, terms, values = _term_values(*_word_terms(batch["text"]))
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        with_terms = batch.drop_columns("text").append_column(
            "terms", pack(terms, offsets)
        )
        yield with_terms.append_column("values", pack(values, offsets))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    rank: int = FACTORS,
) -> FactorizationMachine:
    """Fit on at most ``sample_size`` full texts, half of them toxic if ``labels`` (doc_id, toxic) has enough.

    Null ids and labels are ignored, and a document with multiple labels is toxic if any label is toxic.
    With ``rank`` 0 the model is linear.
    """
    label = F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("label")
    labels = labels.select(document_id(), "toxic").dropna().groupBy("doc_id").agg(label)
    sample = balanced_sample(labels, "doc_id", F.col("doc_id"), sample_size)
    texts = documents.select(document_id(), document_text()).join(
        F.broadcast(sample), "doc_id"
    )
    examples = texts.select(
        "label", F.xxhash64("doc_id", "text").alias("draw"), "text"
    ).mapInArrow(_extract_terms, "label int, draw long, terms binary, values binary")
    return _fit(examples.distinct().orderBy("draw").limit(sample_size).toArrow(), rank)


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return (doc_id, score) for every row. The score, from 0 to 1, is the maximum over all windows of the full text.

    Null and empty texts score the same as a text with no known terms, which is 0.5 if the model was trained
    without labels. Identical texts get identical scores, duplicate rows are kept, and empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.score(batch["text"]).round(8),
                }
            )

    return documents.select(document_id(), document_text()).mapInArrow(
        score_batches, "doc_id long, score double"
    )
