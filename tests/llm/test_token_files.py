import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tablecare.llm import queries
from tablecare.llm.token_files import PlaneCodec, TokenFiles
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_table
from tests.support import to_multiset


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(max_examples=100)
@given(
    ids=st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3), min_size=1),
    bits=st.sampled_from([1, 8]),
)
def test_plane_codec_round_trips_any_block(ids, bits):
    codec = PlaneCodec(plane_bits=bits)
    assert (
        codec.decompress(codec.compress(np.array(ids, "<u4")), len(ids)).tolist() == ids
    )


def test_decompress_raises_on_corrupted_plane():
    [frame] = PlaneCodec().compress(
        np.random.default_rng(1).integers(0, 256, 500, "uint32")
    )
    with pytest.raises(zstandard.ZstdError):
        PlaneCodec().decompress(
            [frame[:100] + bytes([frame[100] ^ 1]) + frame[101:]], 500
        )


@pytest.mark.parametrize(
    "codec", [PlaneCodec(), PlaneCodec(block_ids=1_001, plane_bits=1)]
)
def test_edge_case_documents_round_trip_in_id_order(
    spark, as_if_large, odd_docs, tokenizer, plain_ids, tmp_path, codec
):
    files = TokenFiles(spark, str(tmp_path))
    files.write(odd_docs, tokenizer, 50_256, codec)
    actual = files.documents().orderBy("start").collect()
    expected = [
        (doc_id, (*plain_ids(text), 50_256)) for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        [(row.doc_id, tuple(unpack_token_ids(row.ids))) for row in actual]
    ) == to_multiset(expected)
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids[:-3]) + [None] * 3
    assert [row.start for row in actual] == list(
        accumulate([row.n_tokens for row in actual[:-1]], initial=0)
    )


def test_reads_arbitrary_token_ranges_using_index(
    spark, as_if_large, tokenizer, plain_ids, tmp_path
):
    rows = [(doc_id, prose(doc_id, 100)) for doc_id in range(40)]
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, rows), tokenizer, 0, PlaneCodec(block_ids=64))
    all_tokens = [token for _, text in rows for token in (*plain_ids(text), 0)]
    assert files.index().count() > 4
    for start, stop in (
        (0, 1),
        (64, 128),
        (999, 5_000),
        (len(all_tokens) - 3, 10**9),
        (7, 7),
        (10**8, 10**9),
    ):
        parts = files.between(start, stop).orderBy("start").collect()
        assert [
            token for part in parts for token in unpack_token_ids(part.ids)
        ] == all_tokens[start:stop]


def test_heavily_duplicated_row_is_written_by_multiple_tasks(
    spark, as_if_large, tokenizer, tmp_path
):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, [(6, ""), *[(5, "")] * 300, (4, "")]), tokenizer, 0)
    assert max(chunk.n_documents for chunk in files.index().collect()) < 150
    assert sorted(files.documents().select("start", "doc_id").collect()) == list(
        enumerate([4, *[5] * 300, 6])
    )


def test_empty_input_writes_empty_files_and_overwrite_is_rejected(
    spark, no_docs, tokenizer, tmp_path
):
    files = TokenFiles(spark, str(tmp_path))
    files.write(no_docs, tokenizer, 0)
    with pytest.raises(AnalysisException):
        files.write(documents(spark, [(1, "late")]), tokenizer, 0)
    assert files.documents().collect() == files.between(0, 9).collect() == []


def test_sample_corpus_round_trips_and_uses_under_two_bytes_per_token(
    spark, sample_dir, plain_ids, output
):
    expected, offset = [], 0
    for row in sorted(
        read_table(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*plain_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(
        queries.token_files(spark, sample_dir, output.path)
    ) == to_multiset(expected)
    assert (
        sum(
            row.n_bytes
            for row in TokenFiles(spark, f"{output.path}/tokens").index().collect()
        )
        < 1.7 * offset
    )
