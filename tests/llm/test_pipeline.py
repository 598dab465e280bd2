import zlib

import numpy as np
import pytest

import corpus_pipeline
from tablecare.llm import queries
from tablecare.llm.__main__ import STEPS, main
from tablecare.llm.token_files import TokenFiles
from tests.llm.corpus import make_edge_case_rows, write_corpus
from tests.llm.test_near_duplicates import find_near_duplicates_brute_force
from tests.support import to_multiset


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, output, plain_ids
):
    result = corpus_pipeline.run(spark, sample_dir, output.path)
    docs = queries.load_corpus_table(spark, sample_dir)
    non_toxic, deduplicated, decontaminated, resampled = (
        output[name].read() for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        non_toxic.dtypes
        == deduplicated.dtypes
        == decontaminated.dtypes
        == resampled.dtypes
        == docs.dtypes
    )
    assert (
        ids(docs)
        > ids(non_toxic)
        > ids(deduplicated)
        > ids(decontaminated)
        > ids(resampled)
    )

    assert ids(non_toxic) == ids(
        queries.toxicity_scores(spark, sample_dir).filter("predicted = 0")
    )
    assert ids(deduplicated) == {
        component_id
        for _, _, component_id in find_near_duplicates_brute_force(
            non_toxic.select("doc_id", "text").collect()
        )
    }
    assert ids(decontaminated) == ids(deduplicated) - ids(
        queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    )
    assert resampled.count() > len(ids(resampled))
    expected_checksums = [
        (row.doc_id, zlib.crc32(np.array([*plain_ids(row.text), 0], "<u4")))
        for row in resampled.collect()
    ]
    assert to_multiset(result.select("doc_id", "ids_crc32")) == to_multiset(
        expected_checksums
    )
    assert TokenFiles(spark, f"{output.path}/tokens").documents().count() == len(
        expected_checksums
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, odd_docs, tmp_path):
    input_dir = write_corpus(
        tmp_path, labels=[{"doc_id": 5, "toxic": 0}, {}], benchmark=[{}]
    )
    docs = odd_docs.selectExpr("*", "if(doc_id > 5, 'en', NULL) AS lang")
    *filters, (_, encode) = corpus_pipeline.STAGES
    results = [stage(spark, docs, input_dir) for _, stage in filters]
    assert all(result.schema == docs.schema for result in results)
    assert [result.count() for result in results] == [
        len(make_edge_case_rows()),
        9,
        len(make_edge_case_rows()),
        len(make_edge_case_rows()),
    ]
    assert encode(spark, docs, input_dir).count() == len(make_edge_case_rows())


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("step", STEPS)
def test_step_writes_one_row_for_all_null_input(spark, tmp_path, output, step):
    input_dir = write_corpus(
        tmp_path / "input", documents=[{}], labels=[{}], benchmark=[{}], pages=[{}]
    )
    assert main([step, "--input", input_dir, "--output", output.path]) == 0
    assert spark.read.parquet(f"{output.path}/{step}").count() == 1


def test_results_are_unchanged_when_shuffle_output_is_lost(
    spark, as_if_large, sample_dir, request
):
    shuffle_queries = [
        queries.repeated_passages,
        queries.token_files,
        queries.near_duplicate_groups,
    ]
    baseline = [to_multiset(query(spark, sample_dir)) for query in shuffle_queries]
    request.getfixturevalue("losing_shuffle_output")
    assert [
        to_multiset(query(spark, sample_dir)) for query in shuffle_queries
    ] == baseline
