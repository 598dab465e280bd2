"""Document quality filtering based on the proportion of content versus boilerplate.

A linear-chain conditional random field (CRF; Lafferty et al., 2001) scores each line's structural features and each
transition between adjacent lines. Viterbi decoding finds the best label sequence for the whole document, so a short
line is content within prose but boilerplate within a menu. The features are purely structural and never depend on
specific words, so one model works for every language that separates words with spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tablecare.llm import arrays
from tablecare.llm.learning import SampleLimit, optimize_with_adam, draw_sample
from tablecare.llm.texts import (
    TokenizedTexts,
    add_library_to_worker_path,
    map_texts,
    text_slices,
    utf8_bytes,
    sanitize_text,
)
from tablecare.sources.working import materialize

SYMBOLS = "#*$%&|<>"

_SENTENCE_ENDS = ".?!:;\"')"
_RATIO_BIN_EDGES = (0.01, 0.1, 0.25, 0.5, 0.75)

# Bin edges for each line metric; each edge is the inclusive lower bound of the next bin. Line position is excluded:
# low-quality text tends to be one long line, so the model would penalise every single-paragraph document.
_FEATURE_BIN_EDGES = {
    "words": (2, 3, 5, 9, 17, 33, 65),
    "word_length": (2, 3, 4, 6, 8, 10, 16),
    "symbol_words": _RATIO_BIN_EDGES,
    "shouted_words": _RATIO_BIN_EDGES,
    "numeric_words": _RATIO_BIN_EDGES,
    "repeated_words": _RATIO_BIN_EDGES,
    "ends_sentence": (1,),
    "repeats_line": (1,),
}
_FEATURE_OFFSETS = arrays.lengths_to_offsets(
    np.array([len(edges) + 1 for edges in _FEATURE_BIN_EDGES.values()])
)

# For training, documents are split into chains of up to this many lines so computation can be vectorised across them.
_CHAIN_LINES = 32

_ASSESSMENT_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "base_failed: boolean, kept: boolean, content_share: double, boilerplate_lines: array<bigint>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for keeping a document. The first two are the base rules, which apply regardless of line labels."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


@dataclass(frozen=True)
class LineModel:
    """A CRF with feature ``weights`` for content lines and ``transitions`` between boilerplate (0) and content (1)."""

    weights: np.ndarray
    transitions: np.ndarray

    def assess(
        self, text: Column | str, rules: QualityRules = QualityRules()
    ) -> Column:
        """Return a struct of quality metrics and the filter decision for each text. Requires no shuffle.

        Words are split on ASCII whitespace and lines on line feeds; lines without words are skipped.
        ``n_dup_lines`` counts duplicates of earlier lines, and ``n_repeat_words`` counts words covered by a repeated
        word trigram. ``content_share`` is the fraction of ``word_chars`` in content lines, and ``boilerplate_lines``
        holds the zero-based indices of the other lines. A null or empty text has all-zero metrics and is not kept.
        """
        return map_texts(partial(self._assess, rules), text, _ASSESSMENT_SCHEMA)

    def decode(self, scores: list[float]) -> list[bool]:
        """Viterbi-decode line scores into the most likely labels (True for content). Ties resolve to content."""
        if not scores:
            return []
        (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
            self.transitions.tolist()
        )
        boilerplate = 0.0
        content = scores[0]
        backpointers = []
        for score in scores[1:]:
            backpointers.append(
                (
                    content + to_boilerplate >= boilerplate + stay_boilerplate,
                    content + stay_content >= boilerplate + to_content,
                )
            )
            boilerplate, content = (
                max(boilerplate + stay_boilerplate, content + to_boilerplate),
                max(boilerplate + to_content, content + stay_content) + score,
            )
        labels = [content >= boilerplate]
        for previous_states in reversed(backpointers):
            labels.append(previous_states[labels[-1]])
        return labels[::-1]

    def _assess(self, rules: QualityRules, texts: pa.Array) -> pa.Array:
        lines = _LineFeatures(texts)
        scores = self.weights[lines.features()].sum(axis=1).tolist()
        decoded = (
            self.decode(scores[start:stop])
            for start, stop in pairwise(lines.offsets.tolist())
        )
        is_content = np.fromiter(chain.from_iterable(decoded), bool)

        sum_by_text = partial(arrays.sums, offsets=lines.offsets)
        word_counts = sum_by_text(lines.word_counts)
        char_counts = sum_by_text(lines.chars)
        repeat_counts = sum_by_text(lines.repeated_words)
        base_failed = (word_counts < rules.min_words) | (
            100 * repeat_counts > rules.max_repeat_percent * word_counts
        )
        content_share = sum_by_text(lines.chars * is_content) / np.maximum(
            char_counts, 1
        )
        return arrays.to_struct_array(
            n_words=word_counts,
            word_chars=char_counts,
            n_symbols=sum_by_text(lines.symbols),
            n_dup_lines=sum_by_text(lines.repeats_line),
            n_repeat_words=repeat_counts,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= rules.min_content_share),
            content_share=content_share,
            boilerplate_lines=arrays.to_list_array(
                lines.numbers[~is_content],
                arrays.lengths_to_offsets(sum_by_text(~is_content)),
            ),
        )


def label_lines(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(rows=4_000, text_bytes=16 * 2**20),
    template_share: float = 0.005,
) -> DataFrame:
    """Build examples for ``fit_line_model`` from documents with a ``quality`` label of 1 or 0, up to ``limit``.

    Line labels are unavailable, so they are derived. Lines in a high-quality document are content, except for template
    lines: those found in at least ``template_share`` of all documents and in at least five. A high-quality document
    made up mostly of template lines is treated as a widely duplicated text and labelled entirely as content. Lines in a
    low-quality document are boilerplate unless a first-pass model, trained on these labels with each line in
    isolation, classifies them as content.
    """
    sample = draw_sample(
        docs, labels.filter(col("quality").isin(0, 1)), "quality", limit
    )
    is_high_quality = lit(sample.classes).cast("array<int>")[col("label")] == 1
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    metadata_cols = {
        "good": is_high_quality,
        "example": xxhash64("text", "label"),
        "line_count": size(line_hashes),
    }
    examples = materialize(sample.rows.withColumns(metadata_cols))
    sample_lines = examples.select(
        "example", posexplode(line_hashes).alias("number", "line")
    )

    # The sample limit bounds the size of both broadcasts.
    corpus_lines = docs.select(explode(array_distinct(line_hashes)).alias("line"))
    doc_counts = (
        corpus_lines.join(broadcast(sample_lines.select("line")), "line", "left_semi")
        .groupBy("line")
        .count()
    )
    templates = doc_counts.filter(
        col("count") >= max(5.0, template_share * docs.count())
    )
    template_indices = (
        sample_lines.join(broadcast(templates), "line")
        .groupBy("example")
        .agg(collect_set("number").alias("numbers"))
    )

    annotated = examples.join(template_indices, "example", "left").withColumn(
        "numbers", coalesce("numbers", array())
    )
    flagged = annotated.withColumn("is_copied", 2 * size("numbers") > col("line_count"))

    def is_content(line_index: Column) -> Column:
        return col("good") & (col("is_copied") | ~array_contains("numbers", line_index))

    content = transform(sequence(lit(0), col("line_count") - 1), is_content)
    return _relabel_clean_lines(
        materialize(flagged.select("text", "good", content.alias("content")))
    )


def fit_line_model(
    examples: DataFrame,
    max_chains: int = 8_000,
    l2_penalty: float = 1.0,
    steps: int = 150,
) -> LineModel:
    """Train the CRF on texts with a boolean ``content`` array holding one label per line.

    Executors convert the texts to chains of line features, and at most ``max_chains`` are collected to the driver.
    Rows whose array is null, contains a null or does not have one value per line are dropped. With no examples, the
    model classifies every line as content.
    """
    add_library_to_worker_path(examples.sparkSession)
    sanitized = examples.select(sanitize_text("text").alias("text"), "content")
    valid_examples = sanitized.filter(
        size("content") == size(split("text", "\n"))
    ).filter(~exists("content", isnull))
    chains = valid_examples.mapInArrow(
        _extract_chains, "features array<smallint>, content array<boolean>"
    )
    sampled_chains = (
        chains.orderBy(xxhash64("features", "content")).limit(max_chains).toArrow()
    )

    model = LineModel(np.zeros(_FEATURE_OFFSETS[-1]), np.zeros((2, 2)))
    if len(sampled_chains):
        features, content = (
            sampled_chains[name].combine_chunks() for name in ("features", "content")
        )
        gradient_fn = partial(
            likelihood_slopes,
            model,
            features.values.to_numpy()
            .reshape(-1, len(_FEATURE_BIN_EDGES))
            .astype(np.intp),
            content.values.to_numpy(zero_copy_only=False).astype(np.intp),
            content.offsets.to_numpy(),
        )
        parameters = model.weights, model.transitions
        optimize_with_adam(
            parameters,
            lambda: [
                l2_penalty * param - gradient
                for param, gradient in zip(parameters, gradient_fn())
            ],
            steps,
            0.2,
        )
    return model


def likelihood_slopes(
    model: LineModel, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradient: observed minus expected feature and transition counts.

    Expected counts come from the forward-backward algorithm, vectorised across all chains.
    """
    scores = np.stack(
        [np.zeros(len(labels)), model.weights[features].sum(axis=1)], axis=1
    )
    lengths = np.diff(offsets)
    transitions = model.transitions
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for step in range(1, lengths.max()):
        indices = offsets[:-1][lengths > step] + step
        forward[indices] += np.logaddexp(
            *(
                forward[indices - 1, state, None] + transitions[state]
                for state in (0, 1)
            )
        )
        indices = offsets[1:][lengths > step] - step
        suffix_scores = scores[indices] + backward[indices]
        backward[indices - 1] = np.logaddexp(
            *(suffix_scores[:, state, None] + transitions[:, state] for state in (0, 1))
        )
    backward -= np.repeat(np.logaddexp(*forward[offsets[1:] - 1].T), lengths)[:, None]

    residuals = labels - np.exp(forward[:, 1] + backward[:, 1])
    successors = arrays.concat_ranges(offsets[:-1] + 1, lengths - 1)
    expected = np.exp(
        forward[successors - 1, :, None]
        + transitions
        + (scores + backward)[successors, None, :]
    ).sum(axis=0)
    observed = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    ).reshape(2, 2)
    return (
        np.bincount(
            features.ravel(),
            np.repeat(residuals, features.shape[1]),
            len(model.weights),
        ),
        observed - expected,
    )


class _LineFeatures:
    """Metrics for each non-blank line. ``offsets`` delimits the lines of each text."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        all_lines = lines_by_text.flatten()
        text_offsets = lines_by_text.offsets.to_numpy()
        self._words = words = TokenizedTexts.split(all_lines)
        nonblank_indices = np.flatnonzero(words.counts)
        self.offsets = np.searchsorted(nonblank_indices, text_offsets)
        line_text_indices = arrays.offsets_to_parent_indices(self.offsets)
        self.numbers = nonblank_indices - text_offsets[line_text_indices]
        self.word_counts = words.counts[nonblank_indices]
        self._word_offsets = arrays.lengths_to_offsets(self.word_counts)

        self._word_symbols = _count_characters(words.vocabulary, SYMBOLS)
        self.chars = self._per_line(pc.utf8_length(words.vocabulary).to_numpy())
        self.symbols = self._per_line(self._word_symbols)

        line_codes = (
            all_lines.take(nonblank_indices).dictionary_encode().indices.to_numpy()
        )
        group_ids = _factorize_rows(line_text_indices, line_codes)
        self.repeats_line = ~arrays.change_mask(np.maximum.accumulate(group_ids))

        words_by_text = TokenizedTexts(
            words.codes, self._word_offsets[self.offsets], words.vocabulary
        )
        trigram_starts = words_by_text.window_starts(3)
        trigram_text_indices = arrays.offsets_to_parent_indices(words_by_text.offsets)[
            trigram_starts
        ]
        group_ids = _factorize_rows(
            trigram_text_indices,
            *(words.codes[trigram_starts + shift] for shift in range(3)),
        )
        repeat_starts = trigram_starts[np.bincount(group_ids)[group_ids] > 1]
        self.repeated_words = arrays.sums(
            arrays.coverage_mask(repeat_starts, repeat_starts + 3, len(words.codes)),
            self._word_offsets,
        )

    def features(self) -> np.ndarray:
        """Bin the metrics and return the active feature index for each line and metric."""
        vocabulary = self._words.vocabulary
        counts = self.word_counts
        last_characters = pc.utf8_slice_codeunits(
            vocabulary.take(self._words.codes[self._word_offsets[1:] - 1]), -1
        )
        metrics = {
            "words": counts,
            "word_length": self.chars / counts,
            "symbol_words": self._per_line(self._word_symbols > 0) / counts,
            "shouted_words": self._per_line(
                pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
            )
            / counts,
            "numeric_words": self._per_line(
                _count_characters(vocabulary, "0123456789") > 0
            )
            / counts,
            "repeated_words": self.repeated_words / counts,
            "ends_sentence": _count_characters(last_characters, _SENTENCE_ENDS),
            "repeats_line": self.repeats_line,
        }
        bin_indices = [
            np.searchsorted(edges, metrics[name], "right")
            for name, edges in _FEATURE_BIN_EDGES.items()
        ]
        return np.stack(bin_indices, axis=1) + _FEATURE_OFFSETS[:-1]

    def _per_line(self, values_by_code: np.ndarray) -> np.ndarray:
        return arrays.sums(values_by_code[self._words.codes], self._word_offsets)


def _relabel_clean_lines(examples: DataFrame) -> DataFrame:
    """Relabel clean lines in low-quality documents so the CRF does not learn to reject prose next to boilerplate."""
    lines = examples.select(inline(arrays_zip(split("text", "\n"), "content"))).toDF(
        "text", "content"
    )
    first_pass_model = fit_line_model(lines.withColumn("content", array("content")))
    classified = examples.withColumn(
        "unsound", first_pass_model.assess("text")["boilerplate_lines"]
    )
    is_clean = transform(
        "content", lambda _, line_index: ~array_contains("unsound", line_index)
    )
    return classified.select(
        "text", when(col("good"), col("content")).otherwise(is_clean).alias("content")
    )


def _count_characters(texts: pa.Array, ascii_characters: str) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    return arrays.sums(
        np.isin(np.arange(256), list(ascii_characters.encode()))[data], offsets
    )


def _factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign an id to each distinct row in order of first appearance. Column values must fit in int32."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return packed.dictionary_encode().indices.to_numpy()


def _extract_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        lines = _LineFeatures(rows["text"])
        content = rows["content"]
        text_indices = arrays.offsets_to_parent_indices(lines.offsets)
        labels = content.values.take(
            content.offsets.to_numpy()[text_indices] + lines.numbers
        )
        chain_starts = np.flatnonzero(
            (np.arange(len(text_indices)) - lines.offsets[text_indices]) % _CHAIN_LINES
            == 0
        )
        offsets = np.append(chain_starts, len(text_indices))
        features = arrays.to_list_array(
            lines.features().ravel().astype(np.int16), offsets * len(_FEATURE_BIN_EDGES)
        )
        yield pa.record_batch(
            {"features": features, "content": arrays.to_list_array(labels, offsets)}
        )
