"""Shared classifier utilities: bounded stratified sampling, sparse matrices, gradient descent and calibration."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sort_array,
    split,
    transform,
    xxhash64,
)

from tablecare.errors import ConfigurationError
from tablecare.llm.arrays import count_values, offsets_to_parent_indices, sums
from tablecare.llm.texts import select_id_and_text
from tablecare.sources.working import inline_rows, materialize

MAX_CLASSES = 256

# A text's bottom-k MinHash sketch holds the smallest hashes of its word shingles.
_SKETCH_HASHES = 12
_SKETCH_SHINGLE_SIZE = 4


@dataclass(frozen=True)
class SampleLimit:
    """Maximum size of a training sample, in labelled ``rows`` and total bytes of untruncated text.

    Both limits are split equally across classes. The last text selected for a class may exceed its byte quota.
    """

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class LabelledSample:
    """Deduplicated texts with their class index in ``label`` and a pseudo-random sort key in ``lot``.

    ``classes`` holds the sorted label values, and ``class_rows`` their row counts before sampling.
    """

    rows: DataFrame
    classes: list
    class_rows: np.ndarray

    def collect(self) -> tuple[pa.Array, np.ndarray]:
        """Collect the texts and labels to the driver in a deterministic pseudo-random order."""
        table = self.rows.toArrow().sort_by(
            [(name, "ascending") for name in ("lot", "label", "text")]
        )
        return table["text"].combine_chunks(), table["label"].to_numpy()


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def draw_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> LabelledSample:
    """Draw a deterministic sample of documents, stratified by the ``label_col`` column of ``labels``.

    About ``limit.rows`` ids are sampled first and then broadcast, so only the sampled texts are shuffled.
    Rows with a null id or label are dropped. An id with several labels is an example of each class. Near-duplicates
    within a class are skipped so that models do not overfit to the wording of heavily duplicated documents.
    """
    spark = docs.sparkSession
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col(label_col).alias("value")
    ).dropna()
    class_counts = (
        valid_labels.groupBy("value")
        .count()
        .orderBy("value")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > min(MAX_CLASSES, limit.rows):
        raise ConfigurationError(
            f"{label_col} has more than {min(MAX_CLASSES, limit.rows)} values"
        )
    quota = SampleLimit(
        limit.rows // max(len(class_counts), 1),
        limit.text_bytes // max(len(class_counts), 1),
    )

    # Slightly oversample each class's ids, then trim to its quota once the text sizes are known.
    fractions = [
        (value, index, (1.1 * quota.rows + 30) / count)
        for index, (value, count) in enumerate(class_counts)
    ]
    max_candidates = 2 * limit.rows + 60 * len(class_counts)
    classes = inline_rows(
        spark,
        fractions,
        f"value {dict(valid_labels.dtypes)['value']}, label int, chance double",
    )
    priority = (xxhash64(lit("sample"), "doc_id") / 2.0**64 + 0.5) / col("chance")
    sampled_ids = (
        valid_labels.join(broadcast(classes), "value")
        .select("doc_id", "label", priority.alias("turn"))
        .filter("turn < 1")
    )
    sampled_docs = select_id_and_text(docs).join(
        broadcast(sampled_ids.distinct().orderBy("turn").limit(max_candidates)),
        "doc_id",
    )
    deduplicated = sampled_docs.groupBy("label", "text").agg(
        F.min("turn").alias("turn")
    )
    tokenized = deduplicated.withColumns(
        {"lot": xxhash64("label", "text"), "words": split("text", r"\s+")}
    )
    texts = materialize(
        tokenized.withColumns(
            {"size": octet_length("text"), "sketch": _minhash_sketch("words")}
        ).drop("words")
    )

    metadata = texts.select("label", "turn", "lot", "size", "sketch")
    candidates = metadata.orderBy("turn", "lot").limit(max_candidates).collect()
    selected_keys = inline_rows(
        spark, zip(_select_sample_keys(candidates, quota)), "lot bigint"
    )
    sample = texts.join(broadcast(selected_keys), "lot", "left_semi").select(
        "lot", "label", "text"
    )
    return LabelledSample(
        sample,
        [value for value, _ in class_counts],
        np.array([count for _, count in class_counts]),
    )


def _minhash_sketch(words_col: str) -> Column:
    shingle_hashes = transform(
        words_col,
        lambda _, i: xxhash64(
            *[get(words_col, i + shift) for shift in range(_SKETCH_SHINGLE_SIZE)]
        ),
    )
    return F.slice(array_distinct(sort_array(shingle_hashes)), 1, _SKETCH_HASHES)


def _select_sample_keys(candidates: Sequence[Row], quota: SampleLimit) -> Iterator[int]:
    row_counts = Counter()
    byte_counts = Counter()
    seen_hashes = defaultdict(set)
    for label, _, key, size, sketch in candidates:
        is_new = 2 * len(seen_hashes[label].intersection(sketch)) <= len(sketch)
        if (
            is_new
            and row_counts[label] < quota.rows
            and byte_counts[label] < quota.text_bytes
        ):
            row_counts[label] += 1
            byte_counts[label] += size
            seen_hashes[label].update(sketch)
            yield key


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix: flat ``columns`` and ``values`` arrays, delimited by row ``offsets``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def count(
        cls, rows: np.ndarray, columns: np.ndarray, row_count: int, column_bits: int
    ) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        dtype = np.uint32 if (row_count + 1) << column_bits < 2**32 else np.uint64
        packed_keys, counts = count_values(
            rows.astype(dtype, copy=False) << column_bits
            | columns.astype(dtype, copy=False)
        )
        offsets = np.searchsorted(
            packed_keys, np.arange(row_count + 1, dtype=dtype) << column_bits
        )
        return cls(
            (packed_keys & (2**column_bits - 1)).astype(np.int32),
            counts.astype(np.float32),
            offsets,
        )

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.columns[row_slice], self.values[row_slice]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, one dense column at a time to bound memory use."""
        return np.stack(
            [
                sums(self.values * column[self.columns], self.offsets)
                for column in weights.T
            ],
            axis=1,
        )

    def transposed_times(self, errors: np.ndarray, column_count: int) -> np.ndarray:
        """Multiply the transpose of this matrix by a dense matrix."""
        row_indices = offsets_to_parent_indices(self.offsets)
        return np.stack(
            [
                np.bincount(
                    self.columns, self.values * column[row_indices], column_count
                )
                for column in errors.T
            ],
            1,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out ``labels``, or 1 if there is too little data.

    Labels are smoothed as if one extra example had been misclassified, to avoid overconfidence on an error-free sample.
    """
    num_rows, num_classes = logits.shape
    if num_rows == 0 or num_classes < 2:
        return 1.0
    smoothing = 1 / (num_rows + 2)
    targets = np.where(
        np.arange(num_classes) == labels[:, None],
        1 - smoothing,
        smoothing / (num_classes - 1),
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return float(
            (np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)).sum()
        )

    return float(min(np.geomspace(0.01, 100, 185), key=loss))
