import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablecare.llm import queries
from tablecare.llm.language import FtrlConfig, fit_language_model
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    prose,
    read_table,
    write_corpus,
)
from tests.support import to_multiset

LABELLED_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
EXAMPLES = [
    (doc_id, prose(doc_id, 40, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [(None, "a", "xx"), (98, "b", None), (99, None, "en")]
    return fit_language_model(
        documents(spark, EXAMPLES + rows_with_nulls, LABELLED_DOCUMENTS_SCHEMA)
    )


def collect_predictions(model, docs):
    return (
        docs.select("doc_id", model.predict("text").alias("found"))
        .select("doc_id", "found.*")
        .collect()
    )


def test_predicts_language_from_full_text(spark, model):
    mostly_russian = prose(1, 500, "en") + prose(2, 20_000, "ru")
    predictions = collect_predictions(
        model, documents(spark, [(1, mostly_russian), (2, prose(500, 8, "de").upper())])
    )
    assert [row.lang_pred for row in sorted(predictions)] == ["ru", "de"]


def test_texts_without_letters_are_undetermined_and_other_edge_cases_are_scored(
    spark, model, odd_docs, no_docs
):
    non_alphabetic_docs = documents(
        spark, enumerate([None, "", " 12 + 3 = 15 ", "😀 \u0301"])
    )
    assert {row[1:] for row in collect_predictions(model, non_alphabetic_docs)} == {
        ("und", 0.0)
    }
    predictions = collect_predictions(model, odd_docs)
    assert (
        len(predictions) == len(make_edge_case_rows())
        and collect_predictions(model, no_docs) == []
    )
    assert to_multiset(
        [row[:1] for row in predictions if row.lang_pred == "und"]
    ) == to_multiset([(1,), (2,), (3,), (None,)])
    assert all(
        row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        for row in predictions
        if row.lang_pred != "und"
    )


def test_handles_empty_and_single_language_training_sets(spark, odd_docs, no_docs):
    empty_model = fit_language_model(no_docs.withColumn("lang", lit("en")))
    assert {row[1:] for row in collect_predictions(empty_model, odd_docs)} == {
        ("und", 0.0)
    }
    single_language_model = fit_language_model(odd_docs.withColumn("lang", lit("en")))
    assert {
        row[1:] for row in collect_predictions(single_language_model, odd_docs)
    } == {("und", 0.0), ("en", 1.0)}


def test_l1_penalty_zeroes_weights_of_uninformative_features():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 400)
    examples = [
        (np.array([label, rng.integers(2, 200)]), np.ones(2, np.float32))
        for label in labels
    ]
    sparse, dense = (FtrlConfig(l1=l1).fit(examples, labels, 2) for l1 in (1.0, 0.0))
    assert sparse[0, 0] > 0 > sparse[0, 1] and sparse[1, 1] > 0 > sparse[1, 0]
    assert not sparse[2:].any() and np.count_nonzero(dense[2:]) > 200


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")
    }
    held_out = queries.languages(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_langs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    accuracy = np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out])
    assert accuracy > 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    def predict(name, held_out_overrides):
        rows = [dict(zip(("doc_id", "text", "lang"), row)) for row in EXAMPLES]
        rows = [
            (
                row | held_out_overrides
                if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
                else row
            )
            for row in rows
        ]
        return to_multiset(
            queries.languages(
                spark, write_corpus(tmp_path / name, documents=rows)
            ).filter("NOT held_out")
        )

    assert predict("true", {}) == predict(
        "altered", {"text": "other words", "lang": "xx"}
    )
