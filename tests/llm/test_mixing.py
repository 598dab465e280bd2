import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tablecare.llm import queries
from tablecare.llm.mixing import Mixture, fit_domain_model, fit_mixture
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_table
from tests.support import to_multiset, get_query_plan

MEMBERS_SCHEMA = "doc_id BIGINT, text STRING, size INT, chances ARRAY<DOUBLE>"


def fit(spark, rows, mixture, domains="abc"):
    docs = documents(
        spark,
        [(doc_id, "text", *row) for doc_id, row in enumerate(rows)],
        MEMBERS_SCHEMA,
    )
    return docs, fit_mixture(docs, col("size"), col("chances"), list(domains), mixture)


def test_soft_membership_rates_match_reference_descent_and_meet_targets(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 500, 2_000)
    probs = rng.dirichlet([0.6, 0.2, 0.1], 2_000)
    mixture = Mixture({"a": 1, "b": 2, "c": 1}, total_tokens=300_000)
    docs, fitted = fit(spark, zip(sizes.tolist(), probs.tolist()), mixture)
    rows = fitted.rates().orderBy("doc_id").collect()
    rates = np.array([row.rate for row in rows])
    copies = np.array([row.copies for row in rows])

    targets = np.array([75_000, 150_000, 75_000])
    expected_rates = np.full(2_000, 300_000 / sizes.sum())
    for _ in range(500):
        expected_rates = np.clip(
            expected_rates
            + probs @ ((targets - (expected_rates * sizes) @ probs) / (sizes @ probs)),
            0,
            4,
        )
    assert rates == pytest.approx(expected_rates, abs=0.01)
    assert rates.min() == 0 and (rates * sizes) @ probs == pytest.approx(
        targets, rel=0.001
    )
    assert list(fitted.expected.values()) == pytest.approx((rates * sizes) @ probs)

    assert np.abs(copies - rates).max() < 1 and (
        copies * sizes
    ) @ probs == pytest.approx(targets, rel=0.1)
    assert to_multiset(fitted.resample(docs).select("doc_id")) == {
        (row.doc_id,): row.copies for row in rows if row.copies
    }


def test_fitted_mixture_resamples_new_batch(spark):
    _, fitted = fit(
        spark, [(10, [1.0, 0.0, 0.0]), (10, [0.0, 1.0, 0.0])], Mixture({"a": 1})
    )
    new_batch = documents(
        spark,
        [*[(7, "new", 3, [1.0, 0.0, 0.0])] * 3, (8, "new", 3, [0.0, 1.0, 0.0])],
        MEMBERS_SCHEMA,
    )
    assert to_multiset(fitted.resample(new_batch).select("doc_id")) == {(7,): 6}


def test_resamples_sample_corpus_at_fitted_rates_without_shuffle(spark, sample_dir):
    docs = queries.load_corpus_table(spark, sample_dir)
    fitted = queries.fit_domain_mixture(docs)
    resampled = fitted.resample(docs)
    assert to_multiset(resampled.select("doc_id")) == {
        (row.doc_id,): row.copies for row in fitted.rates().collect() if row.copies
    }
    assert get_query_plan(resampled).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(resampled)


def test_unreachable_target_is_capped_at_max_rate_and_warns(spark, caplog):
    rows = [(1_000, [1.0, 0.0, 0.0]), (10, [0.0, 1.0, 0.0]), (990, [0.0, 0.0, 1.0])]
    rows += [(None, None), (0, [None, 1.0, 0.0])]
    _, fitted = fit(spark, rows, Mixture({"a": 1, "b": 1, "unknown": 5}, max_rate=3))
    assert fitted.targets == {"a": 1_000, "b": 1_000, "c": 0}
    assert fitted.expected == {"a": 1_000, "b": 30, "c": 0}
    assert "instead of" in caplog.text


def test_rates_stay_uniform_when_no_weighted_domain_is_present(spark):
    _, fitted = fit(
        spark, [(5, [1.0, 0.0, 0.0]), (9, [0.0, 1.0, 0.0])], Mixture({"c": 1})
    )
    assert [row.rate for row in fitted.rates().collect()] == [1, 1]


def test_mixed_text_has_soft_membership_in_both_domains(spark):
    rows = [
        (seed, prose(seed, 1 + seed % 40, lang), lang)
        for seed, lang in enumerate(["en", "en", "en", "de"] * 100)
    ]
    docs = documents(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    model = fit_domain_model(docs, docs, "lang")
    texts = documents(
        spark, enumerate([prose(900, 50, "de"), prose(901, 50), "sch th", None])
    )
    posteriors = sorted(texts.select("doc_id", model.posteriors("text")).collect())
    german, english, mixed, empty = (probs for _, probs in posteriors)
    assert model.domains == ["de", "en"]
    assert german[0] > 0.99 and english[1] > 0.99 and 0.05 < mixed[0] < 0.95
    assert empty == pytest.approx([0.25, 0.75])


@pytest.mark.parametrize("lang", ["if(doc_id < 6, 'de', 'en')", "string(NULL)"])
def test_resamples_edge_case_rows_and_preserves_schema(odd_docs, lang):
    docs = odd_docs.withColumn("lang", expr(lang))
    fitted = queries.fit_domain_mixture(docs)
    rates = fitted.rates().collect()
    resampled = fitted.resample(docs)
    assert len(rates) == len(make_edge_case_rows()) and all(
        0 <= row.rate <= 4 for row in rates
    )
    assert resampled.schema == docs.schema
    assert to_multiset(resampled.select("doc_id")) == to_multiset(
        [(row.doc_id,) for row in rates for _ in range(row.copies)]
    )


def test_sample_corpus_meets_target_shares_by_true_language(spark, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")
    }
    rows = queries.mixing_rates(spark, sample_dir).collect()
    assert np.mean([row.domain == true_langs[row.doc_id] for row in rows]) > 0.97
    total_tokens = sum(row.n_tokens for row in rows)
    for lang, share in queries.LANGUAGE_MIXTURE.weights.items():
        weighted_tokens = sum(
            row.rate * row.n_tokens for row in rows if true_langs[row.doc_id] == lang
        )
        assert weighted_tokens / total_tokens == pytest.approx(share, abs=0.01)
