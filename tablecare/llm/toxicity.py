"""Toxicity scoring with a bag of subword embeddings and a linear softmax classifier (Joulin et al., 2017).

A word's embedding is the mean of the embeddings of its hashed subwords: its character n-grams and the word itself.
An unseen misspelling therefore shares most of its features with the correct word. A text's embedding is the mean of
its word embeddings, which the classifier maps to a score. The embeddings and classifier are trained jointly.

A few insults among hundreds of words barely affect the mean, while thousands of non-toxic subwords would each add
noise. Only subwords that correlate with the toxic label therefore get an embedding; the rest stay zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, when

from tablecare.llm import arrays
from tablecare.llm.learning import (
    SampleLimit,
    SparseRows,
    optimize_with_adam,
    draw_sample,
    softmax,
)
from tablecare.llm.texts import (
    TokenizedTexts,
    normalize_code_points,
    add_library_to_worker_path,
    map_texts,
    text_slices,
)

THRESHOLD = 0.5

_NGRAM_LENGTHS = range(3, 7)
_BUCKET_BITS = 22
_SLICE_BYTES = 2**19

# Smooth each mean with this many neutral words so that one spurious n-gram cannot flag a short text as toxic.
_NEUTRAL_WORDS = 50

# Minimum ratio of a subword's frequency in toxic texts to that in non-toxic texts. Also keeps the features sparse.
_MIN_LIFT = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    At most ``subwords`` subwords get an embedding of size ``dimensions``. ``penalty`` is the L2 regularization
    strength; subwords with a lower log-likelihood ratio are regularized more heavily.
    """

    dimensions: int = 8
    subwords: int = 2_000
    penalty: float = 0.01
    steps: int = 300
    rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: ``embeddings`` for the sorted subword ``buckets``, and the softmax ``weights`` and ``bias``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` is toxic. Text that is null or has no words scores as non-toxic."""
        return map_texts(self._score, text, "double", _SLICE_BYTES)

    def chances(self, features: SparseRows) -> np.ndarray:
        """Return both class probabilities. Projecting embeddings before averaging is equivalent and much cheaper."""
        return softmax(features.times(self.embeddings @ self.weights) + self.bias)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.chances(_build_subword_bags(texts, self.buckets))[:, 1])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(rows=16_000, text_bytes=64 * 2**20),
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 1 or 0. Other values, including null, are ignored.

    Executors featurize a sample bounded by ``limit``, and only the sparse features are collected to the driver. If
    either class is missing, every text gets the same score, which is below the threshold if no example was toxic.
    """
    add_library_to_worker_path(docs.sparkSession)
    sample = draw_sample(docs, labels.filter(col("toxic").isin(0, 1)), "toxic", limit)
    examples = sample.rows.withColumn(
        "label", lit(sample.classes).cast("array<int>")[col("label")]
    )
    buckets, llr_scores = _select_top_subwords(examples, config.subwords)

    schema = "lot bigint, label int, columns array<int>, values array<float>"
    feature_table = (
        examples.mapInArrow(partial(_featurize_batches, buckets), schema)
        .toArrow()
        .sort_by("lot")
    )
    columns, values = (
        feature_table[name].combine_chunks() for name in ("columns", "values")
    )
    features = SparseRows(
        columns.values.to_numpy(), values.values.to_numpy(), columns.offsets.to_numpy()
    )
    return _train(
        buckets, llr_scores, features, feature_table["label"].to_numpy(), config
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold. Preserves all columns and requires no shuffle."""
    return docs.filter(model.score("text") < threshold)


def _hash_subwords(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word codes and subword hash buckets. A space marks each end of a word."""
    code_points, offsets = normalize_code_points(words.vocabulary)
    word_indices = arrays.offsets_to_parent_indices(offsets)
    codes = [np.arange(len(words.vocabulary))]
    subword_hashes = [words.vocabulary_hashes()]
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for shift in range(min(_NGRAM_LENGTHS[-1], len(code_points))):
        hashes = (hashes[:-1] + code_points[shift:]) * arrays.HASH_MULTIPLIER
        if shift + 1 in _NGRAM_LENGTHS:
            within_word = word_indices[shift:] == word_indices[: len(hashes)]
            codes.append(word_indices[shift:][within_word])
            subword_hashes.append(hashes[within_word])
    return np.concatenate(codes), (
        np.concatenate(subword_hashes) >> (64 - _BUCKET_BITS)
    ).view(np.int64)


def _build_subword_bags(texts: pa.Array, buckets: np.ndarray) -> SparseRows:
    """Build a sparse matrix with the weight of each of the ``buckets`` in each text's mean embedding."""
    words = TokenizedTexts.folded(texts)
    codes, subword_buckets = _hash_subwords(words)
    is_selected = np.isin(subword_buckets, buckets, kind="table")
    columns = np.searchsorted(buckets, subword_buckets[is_selected])
    word_features = SparseRows.count(
        codes[is_selected], columns, len(words.vocabulary), _BUCKET_BITS
    )

    sizes = np.diff(word_features.offsets)[words.codes]
    entries = arrays.concat_ranges(word_features.offsets[words.codes], sizes)
    positions = np.repeat(np.arange(len(sizes)), sizes)
    rows = arrays.offsets_to_parent_indices(words.offsets)[positions]
    weights = (
        word_features.values[entries]
        / np.bincount(codes)[words.codes[positions]]
        / (words.counts[rows] + _NEUTRAL_WORDS)
    )
    cell_keys, inverse_indices = np.unique(
        rows << _BUCKET_BITS | word_features.columns[entries], return_inverse=True
    )
    return SparseRows(
        (cell_keys & (2**_BUCKET_BITS - 1)).astype(np.int32),
        np.bincount(inverse_indices, weights).astype(np.float32),
        np.searchsorted(cell_keys >> _BUCKET_BITS, np.arange(len(texts) + 1)),
    )


def _featurize_batches(
    buckets: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], _SLICE_BYTES)
    ):
        features = _build_subword_bags(rows["text"], buckets)
        columns, values = (
            arrays.to_list_array(flat, features.offsets)
            for flat in (features.columns, features.values)
        )
        yield pa.record_batch(
            {
                "lot": rows["lot"],
                "label": rows["label"],
                "columns": columns,
                "values": values,
            }
        )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the non-toxic and toxic documents in this partition that contain each bucket."""
    doc_frequencies = np.zeros((2, 2**_BUCKET_BITS), np.int32)
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], _SLICE_BYTES)
    ):
        words = TokenizedTexts.folded(rows["text"])
        word_features = SparseRows.count(
            *_hash_subwords(words), len(words.vocabulary), _BUCKET_BITS
        )
        sizes = np.diff(word_features.offsets)[words.codes]
        subword_buckets = word_features.columns[
            arrays.concat_ranges(word_features.offsets[words.codes], sizes)
        ]
        doc_features = SparseRows.count(
            np.repeat(arrays.offsets_to_parent_indices(words.offsets), sizes),
            subword_buckets,
            len(rows),
            _BUCKET_BITS,
        )
        for row_index, label in enumerate(rows["label"].to_pylist()):
            doc_frequencies[label, doc_features.row(row_index)[0]] += 1
    seen = np.flatnonzero(doc_frequencies.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen,
            "harmless": doc_frequencies[0, seen],
            "toxic": doc_frequencies[1, seen],
        }
    )


def _select_top_subwords(
    examples: DataFrame, max_subwords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most over-represented in toxic texts, sorted by id, and their log-likelihood ratios (LLR)."""
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return np.empty(0, np.int64), np.empty(0)
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "bucket bigint, harmless int, toxic int"
    )
    totals = partial_counts.groupBy("bucket").agg(
        F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")
    )

    def log_likelihood(doc_frequency: Column, n_docs: int) -> Column:
        return sum(
            when(count > 0, count * log(count / n_docs)).otherwise(0)
            for count in (doc_frequency, n_docs - doc_frequency)
        )

    harmless = col("harmless")
    toxic = col("toxic")
    alt_log_likelihood = log_likelihood(harmless, class_counts[0]) + log_likelihood(
        toxic, class_counts[1]
    )
    llr_score = (
        alt_log_likelihood
        - log_likelihood(harmless + toxic, class_counts[0] + class_counts[1])
    ).alias("evidence")
    candidates = totals.filter(
        toxic * class_counts[0] > _MIN_LIFT * harmless * class_counts[1]
    ).select("bucket", llr_score)
    top_buckets = (
        candidates.filter(col("evidence") > 0)
        .orderBy(desc("evidence"), "bucket")
        .limit(max_subwords)
    )
    top_buckets = top_buckets.toArrow().sort_by("bucket")
    return top_buckets["bucket"].to_numpy(), top_buckets["evidence"].to_numpy()


def _train(
    buckets: np.ndarray,
    llr_scores: np.ndarray,
    features: SparseRows,
    labels: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Fit the model by minimizing full-batch cross-entropy with balanced class weights."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels, minlength=2)
    vectors = rng.normal(0, 0.01, (len(buckets), config.dimensions))
    weights = rng.normal(0, 0.3, (config.dimensions, 2))
    bias = np.zeros(2)
    if not len(buckets):
        return ToxicityModel(buckets, vectors, weights, np.log(class_counts + (2, 1)))

    # Scale each embedding by the square root of its LLR, normalized so that a toxic text's mean is about 1.
    scales = np.sqrt(llr_scores)[:, None]
    scales /= features.times(scales)[labels == 1].mean()
    one_hot_labels = np.eye(2)[labels]
    sample_weights = 0.5 / class_counts[labels, None]
    penalty = config.penalty / len(labels)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        model = ToxicityModel(buckets, vectors * scales, weights, bias)
        logit_grads = (model.chances(features) - one_hot_labels) * sample_weights
        subword_grads = features.transposed_times(logit_grads, len(buckets))
        vector_grads = subword_grads @ weights.T * scales
        weight_grads = model.embeddings.T @ subword_grads
        return (
            vector_grads + penalty * vectors,
            weight_grads + penalty * weights,
            logit_grads.sum(axis=0),
        )

    optimize_with_adam(
        (vectors, weights, bias), compute_gradients, config.steps, config.rate
    )
    return ToxicityModel(buckets, vectors * scales, weights, bias)
