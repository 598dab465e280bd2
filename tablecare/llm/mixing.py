"""Corpus resampling to target token proportions per domain, where a document may belong to several domains.

A classifier trained on labelled documents assigns every document a probability for each domain. A document with a
given *sampling rate* contributes rate x tokens x probability to each domain's expected token count. The rates are
fitted by projected gradient descent on the squared error against the targets. Each step is one aggregation over all
documents, returning one value per domain, and the projection clips each rate between 0 and a maximum.

A document's rate depends only on its own probabilities and those per-domain values, so resampling needs no join.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tablecare.llm.arrays import to_list_array, offsets_to_parent_indices, sums
from tablecare.llm.learning import SampleLimit, draw_sample, fit_temperature, softmax
from tablecare.llm.texts import (
    TokenizedTexts,
    map_texts,
    row_key,
    text_slices,
    unique_column_name,
)
from tablecare.sources.working import materialize

_logger = logging.getLogger(__name__)

_FEATURE_BITS = 18
_CALIBRATION_EVERY = 5

# Interpolation weight for smoothing each domain's word frequencies towards the mean across domains.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes on hashed words, with scores divided by the square root of the word count and then calibrated."""

    domains: list
    log_frequencies: np.ndarray
    log_priors: np.ndarray
    temperature: float = 1.0

    def posteriors(self, text: Column | str) -> Column:
        """Return an array of probabilities, one per entry in ``domains``. A text without words gets the priors."""
        if not self.domains:
            return array().cast("array<double>")
        return map_texts(self._posteriors, text, "array<double>")

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated score for each text and domain."""
        words = TokenizedTexts.split(texts)
        totals = sums(
            self.log_frequencies[_hash_word_features(words)].take(words.codes, axis=0),
            words.offsets,
        )
        return totals / np.sqrt(np.maximum(words.counts, 1))[:, None]

    def _posteriors(self, texts: pa.Array) -> pa.Array:
        probs = softmax(self.evidence(texts) / self.temperature + self.log_priors)
        return to_list_array(
            probs.ravel(), np.arange(len(texts) + 1) * len(self.domains)
        )


@dataclass(frozen=True)
class Mixture:
    """Target mixture: ``weights`` splits ``total_tokens`` (by default the corpus token count) across domains.

    A domain without a weight has a target of zero. Weights for domains missing from the corpus are ignored and the
    rest renormalised. Sampling rates are capped at ``max_rate``. Gradient descent stops when a step changes no domain's
    token count by more than ``tolerance`` times the total, or after ``max_steps``.
    """

    weights: Mapping[object, float]
    total_tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-5
    max_steps: int = 100

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=0) < 0
            or self.max_rate <= 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "weights and the total cannot be negative, and the highest rate must be positive"
            )


@dataclass(frozen=True)
class FittedMixture:
    """Fitted per-row sampling rates, with the target and expected token counts for each domain.

    ``posteriors`` computes a document's domain probabilities, and ``rate_of`` maps a column of them to rates.
    """

    rows: DataFrame
    targets: dict
    expected: dict
    posteriors: Column
    rate_of: Callable[[str], Column]

    def rates(self) -> DataFrame:
        """Return each row's id, token count, most likely ``domain``, ``posteriors``, ``rate`` and sampled ``copies``."""
        domain_index = (
            array_position("posteriors", array_max("posteriors")).cast("int") - 1
        )
        domain = get(lit(list(self.targets)).cast("array<string>"), domain_index)
        with_rates = self.rows.withColumns(
            {"domain": domain, "rate": self.rate_of("posteriors")}
        )
        copies = _sample_copy_count(col("rate"), col("key")).alias("copies")
        return with_rates.select(
            "doc_id", "n_tokens", "domain", "posteriors", "rate", copies
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return each row ``copies`` times, preserving all columns. Requires no shuffle.

        Rows not seen during fitting, such as a later batch, get their rates from the same gradient steps.
        """
        posteriors_col = unique_column_name(docs, "posteriors")
        copy_col = unique_column_name(docs, "copy")
        copies = _sample_copy_count(self.rate_of(posteriors_col), row_key()).cast("int")
        classified = docs.withColumn(posteriors_col, self.posteriors)
        return classified.withColumn(
            copy_col, explode(array_repeat(lit(0), copies))
        ).drop(posteriors_col, copy_col)


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: SampleLimit = SampleLimit(rows=8_000, text_bytes=24 * 2**20),
) -> DomainModel:
    """Train a domain classifier on the ``label_col`` column of ``labels``, using a sample bounded by ``limit``.

    The priors are the class proportions across all labelled rows. Null ids and labels are ignored.
    """
    sample = draw_sample(docs, labels, label_col, limit)
    texts, class_ids = sample.collect()
    is_holdout = np.arange(1, len(texts) + 1) % _CALIBRATION_EVERY == 0
    train_texts = texts.filter(~is_holdout)
    train_class_ids = class_ids[~is_holdout]

    counts = np.zeros((2**_FEATURE_BITS, len(sample.classes)), np.float32)
    for chunk in text_slices(train_texts):
        words = TokenizedTexts.split(train_texts[chunk])
        np.add.at(
            counts,
            (
                _hash_word_features(words)[words.codes],
                train_class_ids[chunk][offsets_to_parent_indices(words.offsets)],
            ),
            1,
        )
    domain_freqs = counts / np.maximum(counts.sum(axis=0), 1)
    mean_freqs = domain_freqs.sum(axis=1, keepdims=True) / max(len(sample.classes), 1)
    ratios = np.divide(
        domain_freqs, mean_freqs, out=np.ones_like(domain_freqs), where=mean_freqs > 0
    )
    log_priors = np.log(sample.class_rows / sample.class_rows.sum())
    model = DomainModel(
        sample.classes, np.log((1 - _SMOOTHING) * ratios + _SMOOTHING), log_priors
    )

    temperature = fit_temperature(
        model.evidence(texts.filter(is_holdout)), class_ids[is_holdout]
    )
    return DomainModel(model.domains, model.log_frequencies, log_priors, temperature)


def fit_mixture(
    docs: DataFrame,
    token_count: Column,
    posteriors: Column,
    domains: Sequence,
    mixture: Mixture,
) -> FittedMixture:
    """Fit a sampling rate for each row from its ``token_count`` and its ``posteriors`` over ``domains``.

    Gradient descent starts from uniform rates to change the corpus as little as possible. Infeasible targets get the
    closest least-squares fit and log a warning. If no weighted domain is present, the rates stay uniform. Null token
    counts and posteriors are treated as 0. ``copies`` is the rate stochastically rounded using a hash of id and
    text, so it is the same for duplicate rows and across task retries.
    """
    probs = transform(
        coalesce(posteriors, array_repeat(lit(0.0), len(domains))), zeroifnull
    )
    n_tokens = zeroifnull(token_count).cast("bigint").alias("n_tokens")
    rows = materialize(
        docs.select(
            "doc_id", row_key().alias("key"), n_tokens, probs.alias("posteriors")
        )
    )

    def sum_expected_tokens(rate: Column) -> tuple[float, np.ndarray]:
        weighted = rows.select("posteriors", (rate * col("n_tokens")).alias("used"))
        domain_tokens = [
            col("used") * col("posteriors")[index] for index in range(len(domains))
        ]
        total, *by_domain = weighted.agg(
            *[zeroifnull(F.sum(column)) for column in (col("used"), *domain_tokens)]
        ).first()
        return total, np.array(by_domain)

    corpus_tokens, available = sum_expected_tokens(lit(1.0))
    token_budget = (
        corpus_tokens if mixture.total_tokens is None else mixture.total_tokens
    )
    weights = np.array([mixture.weights.get(domain, 0.0) for domain in domains]) * (
        available > 0
    )
    initial_rate = min(
        token_budget / corpus_tokens if corpus_tokens else 1.0, mixture.max_rate
    )
    expected = initial_rate * available
    targets = token_budget * weights / weights.sum() if weights.any() else expected

    # Normalise each residual by its domain's size and each update by its document's size. This bounds the
    # curvature by 1, so a step size of 1 is stable.
    steps, deltas = [], np.abs(targets - expected)
    while (
        deltas.max(initial=0) > mixture.tolerance * token_budget
        and len(steps) < mixture.max_steps
    ):
        steps.append(
            np.divide(
                targets - expected,
                available,
                out=np.zeros(len(domains)),
                where=available > 0,
            )
        )
        previous, (_, expected) = expected, sum_expected_tokens(
            _compute_sampling_rate(initial_rate, steps, mixture.max_rate, "posteriors")
        )
        deltas = np.abs(expected - previous)
    if np.abs(targets - expected).max(initial=0) > 0.01 * token_budget:
        _logger.warning(
            "the domains %s get %s tokens instead of %s",
            list(domains),
            expected.round(),
            targets.round(),
        )

    targets_by_domain, expected_by_domain = (
        dict(zip(domains, totals.tolist())) for totals in (targets, expected)
    )
    return FittedMixture(
        rows,
        targets_by_domain,
        expected_by_domain,
        probs,
        partial(_compute_sampling_rate, initial_rate, steps, mixture.max_rate),
    )


def _hash_word_features(words: TokenizedTexts) -> np.ndarray:
    return (words.vocabulary_hashes() >> (64 - _FEATURE_BITS)).view(np.int64)


def _sample_copy_count(rate: Column, key: Column) -> Column:
    uniform_draw = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    return floor(rate + uniform_draw)


def _compute_sampling_rate(
    start: float, steps: list[np.ndarray], max_rate: float, posteriors: str
) -> Column:
    """Compute a row's rate by replaying the gradient steps, which is cheaper than materialising rates after each."""

    def apply_step(rate: Column, step: Column) -> Column:
        updates = zip_with(
            posteriors, step, lambda prob, domain_update: prob * domain_update
        )
        updated_rate = aggregate(updates, rate, lambda acc, update: acc + update)
        return least(greatest(updated_rate, lit(0.0)), lit(max_rate))

    history = lit([step.tolist() for step in steps]).cast("array<array<double>>")
    return aggregate(history, lit(float(start)), apply_step)
