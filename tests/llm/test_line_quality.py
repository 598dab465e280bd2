from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tablecare.llm import queries
from tablecare.llm.line_quality import (
    LineModel,
    fit_line_model,
    label_lines,
    likelihood_slopes,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_table,
    split_words,
)
from tests.support import to_multiset

EXAMPLES_SCHEMA = "text STRING, content ARRAY<BOOLEAN>"
METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
MENU_LINES = ["HOME | SHOP | HELP", "Contact", "CART | LOG IN"]


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def path_score(model, scores, labels):
    return np.dot(scores, labels) + sum(
        model.transitions[int(prev), int(curr)] for prev, curr in pairwise(labels)
    )


def make_paragraph(seed):
    return prose(seed, 40).replace("\n", " ")


def assess_documents(model, docs):
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(1)
    for length in [*range(8)] * 10:
        model, scores = (
            LineModel(np.zeros(1), rng.normal(0, 2, (2, 2))),
            rng.normal(0, 2, length).tolist(),
        )
        best_path = max(
            product([False, True], repeat=length),
            key=lambda labels: path_score(model, scores, labels),
        )
        assert model.decode(scores) == list(best_path)


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    model = LineModel(rng.normal(size=5), rng.normal(size=(2, 2)))
    features = rng.integers(0, 5, (9, 3))
    labels = rng.integers(0, 2, 9)
    offsets = np.array([0, 1, 6, 9])

    def log_likelihood():
        total = 0
        for start, stop in pairwise(offsets):
            scores = model.weights[features[start:stop]].sum(axis=1)
            path_scores = [
                path_score(model, scores, path)
                for path in product([0, 1], repeat=stop - start)
            ]
            total += path_score(
                model, scores, labels[start:stop]
            ) - np.logaddexp.reduce(path_scores)
        return total

    for params, gradients in zip(
        (model.weights, model.transitions),
        likelihood_slopes(model, features, labels, offsets),
    ):
        for index in np.ndindex(params.shape):
            baseline = log_likelihood()
            params[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_labels_ambiguous_lines_by_context_and_filters_documents_by_content_share(
    spark,
):
    def make_labelled_page(seed):
        article = [
            (line, True)
            for line in (make_paragraph(seed), "Details", make_paragraph(seed + 500))
        ]
        lines, content = zip(
            *([(line, False) for line in MENU_LINES] + article)[
                :: 1 if seed % 2 else -1
            ]
        )
        return "\n".join(lines), content

    invalid_examples = [("a\nb", [True]), ("a", None), ("a", [None]), (None, [True])]
    model = fit_line_model(
        documents(
            spark,
            [*map(make_labelled_page, range(1, 60)), *invalid_examples],
            EXAMPLES_SCHEMA,
        )
    )
    article = "\n".join(
        [*MENU_LINES, "", make_paragraph(100), "Summary", make_paragraph(101)]
    )
    directory = "\n".join(
        [
            *(f"PAGE{number} | LINK{number} | MORE{number}" for number in range(40)),
            make_paragraph(102),
        ]
    )
    article_row, directory_row = sorted(
        assess_documents(
            model, documents(spark, [(1, article), (2, directory)])
        ).collect()
    )
    assert (
        article_row.boilerplate_lines == [0, 1, 2]
        and article_row.kept
        and 0.9 < article_row.content_share < 1
    )
    assert not directory_row.base_failed and not directory_row.kept


def test_single_paragraph_is_content_even_if_all_single_line_examples_are_boilerplate(
    spark,
):
    high_quality = [
        ("\n".join(make_paragraph(seed + 100 * line) for line in range(5)), [True] * 5)
        for seed in range(60)
    ]
    low_quality = [
        (make_paragraph(seed).replace(" ", " | "), [False]) for seed in range(60)
    ]
    model = fit_line_model(
        documents(spark, high_quality + low_quality, EXAMPLES_SCHEMA)
    )
    actual = assess_documents(
        model,
        documents(spark, [(seed, make_paragraph(seed)) for seed in range(900, 920)]),
    )
    assert {row.content_share for row in actual.collect()} == {1.0}


def test_labels_prose_in_low_quality_documents_as_content(spark):
    high_quality = [
        (seed, "\n".join(make_paragraph(seed + 100 * line) for line in range(4)))
        for seed in range(20)
    ]
    low_quality = [
        (
            seed,
            f"{make_paragraph(seed).replace(' ', ' | ')}\n{make_paragraph(seed + 500)}",
        )
        for seed in range(20, 40)
    ]
    labels = documents(
        spark,
        [(seed, int(seed < 20)) for seed in range(40)],
        "doc_id BIGINT, quality INT",
    )
    actual = dict(
        label_lines(documents(spark, high_quality + low_quality), labels).collect()
    )
    assert [actual[text] for _, text in low_quality] == [[False, True]] * len(
        low_quality
    )


def test_labels_template_lines_in_high_quality_documents_as_boilerplate(spark):
    rows = [
        (seed, f"Share this page\n{make_paragraph(seed)}\n{make_paragraph(seed + 50)}")
        for seed in range(8)
    ]
    rows += [(seed, "A much copied text.") for seed in range(10, 20)] + [
        (30, "$$$\n***")
    ]
    labels = documents(
        spark, [(0, 1), (10, 1), (30, 0), (1, None)], "doc_id BIGINT, quality INT"
    )
    actual = label_lines(documents(spark, rows), labels).collect()
    assert sorted(row.content for row in actual) == [
        [False, False],
        [False, True, True],
        [True],
    ]


def test_computes_edge_case_metrics_and_untrained_model_falls_back_to_base_rules(
    spark, odd_docs, no_docs
):
    labels = documents(
        spark,
        [(1, 1), (2, 0), (3, 0), (5, 1), (7, 0), (9, 1), (None, 1)],
        "doc_id BIGINT, quality INT",
    )
    model = fit_line_model(label_lines(odd_docs, labels))
    assert to_multiset(
        assess_documents(model, odd_docs).select(*METRIC_COLUMNS)
    ) == to_multiset([compute_expected_metrics(*row) for row in make_edge_case_rows()])
    assert assess_documents(model, no_docs).collect() == []

    rows = list(
        enumerate(
            [
                None,
                "a b\n\na b\n \n \na b\r\na b",
                "x y z\nx y\nz #<|>",
                make_paragraph(1) + make_paragraph(2),
            ]
        )
    )
    actual = assess_documents(
        fit_line_model(label_lines(no_docs, labels)),
        documents(spark, rows).repartition(8),
    )
    assert to_multiset(actual.select(*METRIC_COLUMNS)) == to_multiset(
        [compute_expected_metrics(*row) for row in rows]
    )
    assert [row.kept for row in sorted(actual.collect())] == [False, False, False, True]


def test_sample_corpus_metrics_match_reference(spark, sample_dir):
    expected = [
        compute_expected_metrics(row["doc_id"], row["text"])
        for row in read_table(sample_dir, "documents")
    ]
    assert to_multiset(
        queries.line_quality(spark, sample_dir).select(*METRIC_COLUMNS)
    ) == to_multiset(expected)


def test_classifies_held_out_documents_accurately(spark, large_dir):
    docs = queries.load_corpus_table(spark, large_dir)
    labels = queries.load_corpus_table(spark, large_dir, "labels")
    model = fit_line_model(label_lines(docs, labels.filter("doc_id % 3 > 0")))
    predictions = (
        assess_documents(model, docs)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
    )
    confusion = to_multiset(predictions.select("quality", "kept"))
    assert (
        confusion[1, True] > 99 * confusion[1, False]
        and confusion[0, False] > 9 * confusion[0, True]
    )
