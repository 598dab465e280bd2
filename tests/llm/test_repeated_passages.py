import random

import duckdb
import pytest

from tablecare.llm import queries
from tablecare.llm.repeated_passages import remove_repeats
from tablecare.llm.sql import REPEATED_PASSAGES
from tests.llm.corpus import (
    documents,
    max_task_row_fraction,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import to_multiset, get_query_plan


def remove_repeated_passages_brute_force(rows, window):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        yield doc_id, len(remaining_words) + len(removed_positions), len(
            removed_positions
        ), " ".join(remaining_words), tuple(sorted(removed_positions))


def assert_matches_brute_force(docs, rows, window=13, **options):
    actual = [
        (
            *row[:4],
            tuple(pos for start, stop in row.removed for pos in range(start, stop)),
        )
        for row in remove_repeats(docs, window, **options).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        list(remove_repeated_passages_brute_force(rows, window))
    )


@pytest.mark.parametrize(("window", "alphabet"), [(1, 900), (2, 40), (5, 5), (13, 2)])
def test_overlapping_repeats_match_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        " ".join(map(str, rng.choices(range(alphabet), k=rng.randint(0, 60))))
        for _ in range(150)
    ]
    rows = [(rng.randrange(120), text) for text in texts]
    assert_matches_brute_force(documents(spark, rows), rows, window)


def test_skewed_duplicates_and_partial_overlaps_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    passage = split_words(prose(0, 1_300))

    def make_text(seed):
        start = rng.randrange(1_250)
        excerpt = " \n".join(passage[start : start + rng.choice([12, 13, 14, 60, 700])])
        return (
            " ".join(passage)
            if seed % 3 == 0
            else f"{prose(seed, 30)} {excerpt}\t{prose(-seed, 5)}"
        )

    rows = [(seed * 7 % 200, make_text(seed)) for seed in range(1, 200)]
    assert_matches_brute_force(documents(spark, rows), rows, shard_bytes=20_000)


def test_heavily_duplicated_row_is_distributed_across_shards(spark, as_if_large):
    rows = [(5, f"{prose(1, 20)} {prose(2, 20)}")] * 200 + [
        (4, prose(1, 20)),
        (6, prose(2, 20)),
        (None, prose(2, 20)),
    ]
    assert_matches_brute_force(documents(spark, rows), rows)
    assert max_task_row_fraction(remove_repeats(documents(spark, rows))) < 0.5


def test_handles_edge_case_and_empty_tables(odd_docs, no_docs):
    assert_matches_brute_force(odd_docs, make_edge_case_rows())
    assert remove_repeats(no_docs).collect() == []


def test_sample_corpus_matches_reference_sql_and_is_scanned_once(spark, sample_dir):
    cleaned = queries.repeated_passages(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert to_multiset(cleaned) == to_multiset(
            connection.sql(REPEATED_PASSAGES).fetchall()
        )
    assert (
        get_query_plan(cleaned).partition("Initial Plan")[0].count("FileScan parquet")
        == 1
    )
