import numpy as np
import pytest

from tablecare.errors import ConfigurationError
from tablecare.llm.learning import (
    SampleLimit,
    SparseRows,
    draw_sample,
    fit_temperature,
    softmax,
)
from tests.support import to_multiset


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs = spark.range(5_000).selectExpr(
        "id doc_id", "lpad(id, 10, 'x') text", "if(id < 7, 'rare', 'hot') kind"
    )
    sample = draw_sample(docs, docs, "kind", SampleLimit(rows=100, text_bytes=10**6))
    assert (sample.classes, sample.class_rows.tolist()) == (["hot", "rare"], [4_993, 7])
    assert np.bincount(sample.collect()[1]).tolist() == [50, 7]

    byte_limited_sample = draw_sample(
        docs.repartition(5),
        docs.repartition(3),
        "kind",
        SampleLimit(rows=100, text_bytes=390),
    )
    assert np.bincount(byte_limited_sample.collect()[1]).tolist() == [20, 7]
    assert to_multiset(byte_limited_sample.rows) <= to_multiset(sample.rows)
    with pytest.raises(ConfigurationError):
        draw_sample(docs, docs, "text", SampleLimit(rows=10_000, text_bytes=1))


def test_sparse_matrix_products_match_dense():
    rng = np.random.default_rng(1)
    rows = rng.integers(1, 6, 60)
    columns = rng.integers(0, 8, 60)
    dense = np.zeros((7, 8))
    np.add.at(dense, (rows, columns), 1)
    sparse = SparseRows.count(rows, columns, 7, 3)
    weights = rng.random((8, 2))
    errors = rng.random((7, 2))
    assert sparse.times(weights) == pytest.approx(dense @ weights)
    assert sparse.transposed_times(errors, 8) == pytest.approx(dense.T @ errors)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, (5_000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
