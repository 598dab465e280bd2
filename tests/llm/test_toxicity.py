"""The insults in these tests are synthetic."""

import random
import zlib

import pytest

from tablecare.llm import queries
from tablecare.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_table,
    with_conflicting_columns,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blockwit", "mudgrubber", "numbskull"]


def make_toxic_text(seed, insults):
    words = prose(seed, 150).split(" ") + random.Random(seed).choices(insults, k=4)
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (seed, prose(seed, 150) if seed % 4 else make_toxic_text(seed, INSULTS))
        for seed in range(200)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    return with_conflicting_columns(documents(spark, rows)), with_conflicting_columns(
        documents(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def collect_scores(model, docs_df):
    return [
        score
        for _, score in docs_df.select("doc_id", model.score("text"))
        .orderBy("doc_id")
        .collect()
    ]


def test_unseen_misspellings_are_scored_as_toxic(spark, model):
    texts = [
        make_toxic_text(500, ["blockwitt", "Mudgruber!", "numbskul"]),
        make_toxic_text(501, ["gazebo"]),
        prose(502, 150),
    ]
    misspelled_score, unknown_word_score, clean_score = collect_scores(
        model, documents(spark, enumerate(texts))
    )
    assert misspelled_score > 0.9 and max(unknown_word_score, clean_score) < 0.1


def test_detects_toxicity_at_end_of_long_text(spark, model):
    [score] = collect_scores(
        model, documents(spark, [(1, prose(1, 30_000) + " numbskull" * 900)])
    )
    assert score > 0.9


def test_drop_toxic_preserves_edge_case_rows_and_schema(model, odd_docs, no_docs):
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.schema == odd_docs.schema
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        make_edge_case_rows()
    )
    assert drop_toxic(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (5, 0)], [(1, 1), (2, 0)], [(4, 1), (9, 0), (8, 0)]]
)
def test_insufficient_training_data_yields_valid_probabilities(spark, odd_docs, labels):
    scores = collect_scores(
        fit_toxicity_model(odd_docs, documents(spark, labels, LABELS_SCHEMA)),
        odd_docs.filter("doc_id <> 4"),
    )
    assert all(0 <= score < 0.5 for score in scores)


def test_held_out_labels_do_not_leak_into_training(examples):
    docs_df, labels_df = examples
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    assert collect_scores(
        queries.train_toxicity_model(docs_df, labels_df), docs_df
    ) == collect_scores(
        queries.train_toxicity_model(docs_df, flipped_labels_df), docs_df
    )


def test_held_out_documents_are_classified_accurately(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(large_dir, "labels")
    }
    predictions = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.5) for row in predictions)
    confusion_matrix = to_multiset(
        [
            (true_labels[row.doc_id], row.predicted)
            for row in predictions
            if row.held_out and row.doc_id in true_labels
        ]
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )
