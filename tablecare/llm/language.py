"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded sample with
follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose elastic-net penalty leaves most weights exactly zero.
A fifth of the sample is held out to calibrate the probabilities with temperature scaling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrays import (
    HASH_MULTIPLIER,
    to_struct_array,
    offsets_to_parent_indices,
    sums,
)
from tablecare.llm.learning import (
    SampleLimit,
    SparseRows,
    draw_sample,
    fit_temperature,
    softmax,
)
from tablecare.llm.texts import (
    SPACE,
    select_id_and_text,
    normalize_code_points,
    add_library_to_worker_path,
    map_texts,
    text_slices,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_CALIBRATION_STRIDE = 5

# Each character produces several n-grams, so slices are smaller than for word-level processing.
_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate terms ``alpha`` and ``beta``, L1 and L2 penalties, and epoch count."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        examples: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        num_classes: int,
    ) -> np.ndarray:
        """Train on (feature indices, values) examples and return a weight matrix with one row per feature."""
        linear_terms, grad_sq_sums = (
            np.zeros((2**_FEATURE_BITS, num_classes), np.float32) for _ in range(2)
        )
        for _ in range(self.epochs):
            for (features, values), label in zip(examples, labels):
                old_sq_sums = grad_sq_sums[features]
                weights = self._weights(linear_terms[features], old_sq_sums)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors.astype(np.float32))
                grad_sq_sums[features] = new_sq_sums = old_sq_sums + gradient**2
                linear_terms[features] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        return self._weights(linear_terms, grad_sq_sums)

    def _weights(
        self, linear_terms: np.ndarray, grad_sq_sums: np.ndarray
    ) -> np.ndarray:
        return (np.clip(linear_terms, -self.l1, self.l1) - linear_terms) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends only on the number of hashed features and ``languages``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its calibrated probability, ``score``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model had no training data.
        Ties are broken alphabetically by language.
        """
        return map_texts(
            self._predict,
            text,
            "struct<lang_pred: string, score: double>",
            _SLICE_BYTES,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs = softmax(
                _tf_idf(texts, self.idf).times(self.weights)[has_letter]
                / self.temperature
            )
            predictions[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            score=scores,
        )


def fit_language_model(
    docs: DataFrame,
    limit: SampleLimit = SampleLimit(rows=4_000, text_bytes=12 * 2**20),
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, skipping documents with a null id or ``lang``.

    ``limit`` bounds the training sample collected to the driver and is split equally across languages.
    """
    labelled = docs.dropna(subset=["doc_id", "lang"])
    sample = draw_sample(labelled, labelled, "lang", limit)
    idf = (
        np.log(
            (1 + sample.class_rows.sum()) / (1 + _document_frequencies(labelled))
        ).astype(np.float32)
        + 1
    )
    if not sample.classes:
        return LanguageModel([], idf, np.zeros((len(idf), 0), np.float32), 1.0)

    texts, labels = sample.collect()
    matrices = (
        _tf_idf(texts[chunk], idf) for chunk in text_slices(texts, _SLICE_BYTES)
    )
    examples = [
        matrix.row(index)
        for matrix in matrices
        for index in range(len(matrix.offsets) - 1)
    ]
    is_holdout = np.arange(1, len(examples) + 1) % _CALIBRATION_STRIDE == 0
    weights = ftrl.fit(
        [examples[index] for index in np.flatnonzero(~is_holdout)],
        labels[~is_holdout],
        len(sample.classes),
    )
    logits = np.array([values @ weights[features] for features, values in examples])
    temperature = fit_temperature(logits[is_holdout], labels[is_holdout])
    return LanguageModel(sample.classes, idf, np.asfortranarray(weights), temperature)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    add_library_to_worker_path(docs.sparkSession)
    partition_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(_count_documents, "feature bigint, documents bigint")
    )
    totals = (
        partition_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), 2**_FEATURE_BITS
    )


def _count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_counts = np.zeros(2**_FEATURE_BITS, np.int64)
    for batch in batches:
        for chunk in text_slices(batch["text"], _SLICE_BYTES):
            np.add.at(doc_counts, _ngram_counts(batch["text"][chunk]).columns, 1)
    seen_features = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {"feature": seen_features, "documents": doc_counts[seen_features]}
    )


def _ngram_counts(texts: pa.Array) -> SparseRows:
    """Count hashed n-grams per text, collapsing each run of whitespace and punctuation into one space."""
    code_points, offsets = normalize_code_points(texts)
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = (code_points[1:] != SPACE) | (code_points[:-1] != SPACE)
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    text_indices = offsets_to_parent_indices(offsets).astype(np.uint32)[keep_mask]

    rows = []
    features = []
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for shift in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (hashes[:-1] + code_points[shift:]) * HASH_MULTIPLIER
        in_same_text = text_indices[shift:] == text_indices[: len(hashes)]
        rows.append(text_indices[shift:][in_same_text])
        features.append(
            (hashes >> (64 - _FEATURE_BITS)).astype(np.uint32)[in_same_text]
        )
    return SparseRows.count(
        np.concatenate(rows), np.concatenate(features), len(texts), _FEATURE_BITS
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequency."""
    counts = _ngram_counts(texts)
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(sums(values**2, counts.offsets))
    return SparseRows(
        counts.columns,
        values / np.repeat(norms, np.diff(counts.offsets)),
        counts.offsets,
    )
