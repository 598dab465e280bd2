import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecare.llm import queries
from tablecare.llm.arrays import mix_hash_bits
from tablecare.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_leaks,
    greedy_tiles,
)
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_table
from tests.support import to_multiset, get_query_plan

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def find_tiles_brute_force(item, text, min_tile):
    item, text, tiles = list(item), list(text), []

    def match_length(item_start, text_start):
        word_matches = [
            item_word == text_word
            for item_word, text_word in zip(item[item_start:], text[text_start:])
        ]
        return [*word_matches, False].index(False)

    while True:
        matches = [
            (-match_length(item_start, text_start), item_start, text_start)
            for item_start in range(len(item))
            for text_start in range(len(text))
        ]
        neg_length, item_start, text_start = min(matches, default=(0, 0, 0))
        if (length := -neg_length) < min_tile:
            return tiles
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = ["marked"] * length, ["taken"] * length
        tiles.append((item_start, text_start, length))


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


runs = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from([1, 1, 1, 2, 20])), max_size=14
)
word_sequences = runs.map(
    lambda word_runs: [
        word for word, run_length in word_runs for _ in range(run_length)
    ]
)


@settings(max_examples=200)
@given(item=word_sequences, text=word_sequences, min_tile=st.integers(1, 5))
def test_karp_rabin_greedy_tiling_matches_brute_force(item, text, min_tile):
    hashed = [mix_hash_bits(np.array(words, np.uint64)) for words in (item, text)]
    assert greedy_tiles(*hashed, min_tile) == find_tiles_brute_force(
        item, text, min_tile
    )


def test_flags_reordered_and_reformatted_items_but_not_fragments(spark):
    benchmark = documents(
        spark,
        [(7, make_numbered_words(0, 40)), (8, "which one is it"), (9, "too short")],
        ITEMS_SCHEMA,
    )
    rows = {
        1: f"{prose(1, 3)} {make_numbered_words(30, 40)} or {make_numbered_words(10, 30)} and {make_numbered_words(0, 10)}",
        2: make_numbered_words(0, 20).upper().replace(" ", ",\n“"),
        3: make_numbered_words(0, 19),
        4: " ".join([make_numbered_words(0, 12)] * 9),
        5: " x ".join(make_numbered_words(start, start + 3) for start in range(38)),
        6: "Too short? Which one is it?",
    }
    actual = {
        row.doc_id: row[1:]
        for row in find_leaks(documents(spark, rows.items()), benchmark).collect()
    }
    assert actual[1] == (True, 1, 1.0, 7, [(10, 14, 20), (0, 35, 10), (30, 3, 10)])
    assert actual[2] == (True, 1, 0.5, 7, [(0, 0, 20)])
    assert actual[3] == actual[4] == actual[5] == (False, 0, 0.0, None, [])
    assert actual[6] == (True, 1, 1.0, 8, [(0, 2, 4)])


def test_tiling_of_scattered_and_overlapping_fragments_matches_brute_force(spark):
    rng = random.Random(1)
    item = rng.choices("abc", k=20)
    texts = [rng.choices("abcx", k=rng.randint(0, 70)) for _ in range(200)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = documents(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    actual = (
        find_leaks(
            docs, benchmark, TilingConfig(min_tile=3, min_coverage=0.01, min_words=1)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.tiles for row in actual] == [
        find_tiles_brute_force(item, text, 3) for text in texts
    ]


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [
        (item_id, make_numbered_words(30 * item_id, 30 * item_id + 30))
        for item_id in range(3_000)
    ]
    docs = documents(spark, [(1, " next ".join(text for _, text in reversed(items)))])
    [actual] = find_leaks(docs, documents(spark, items, ITEMS_SCHEMA)).collect()
    assert actual == (1, True, 3_000, 1.0, 0, [(0, 2_999 * 31, 30)])


def test_tiles_do_not_overlap_in_document(spark):
    benchmark = documents(
        spark, [(1, " ".join([make_numbered_words(0, 10)] * 3))], ITEMS_SCHEMA
    )
    docs = documents(
        spark,
        [
            (1, make_numbered_words(0, 10)),
            (2, f"{make_numbered_words(0, 10)} and {make_numbered_words(0, 10)}"),
        ],
    )
    assert to_multiset(
        find_leaks(docs, benchmark).select("doc_id", "contaminated")
    ) == to_multiset([(1, False), (2, True)])


def test_result_is_independent_of_benchmark_block_size(spark):
    items = [
        (item_id, make_numbered_words(20 * item_id, 20 * item_id + 20))
        for item_id in range(12)
    ]
    benchmark = documents(
        spark, [*items, items[3], (None, items[4][1]), (50, None)], ITEMS_SCHEMA
    )
    docs = documents(
        spark,
        [
            (1, make_numbered_words(45, 130)),
            *[(2, make_numbered_words(75, 100))] * 2,
            (3, "clean"),
        ],
    )
    single_block, multi_block = (
        sorted(find_leaks(docs, benchmark, block_bytes=size).collect())
        for size in (10**6, 1_000)
    )
    assert single_block == multi_block
    assert [(row.n_items, row.item_id) for row in single_block] == [
        (6, 3),
        (2, 4),
        (2, 4),
        (0, None),
    ]


def test_handles_edge_case_and_empty_tables(spark, odd_docs, no_docs):
    benchmark = documents(spark, [(1, prose(7, 40)), (2, "again " * 50)], ITEMS_SCHEMA)
    decontaminated = drop_contaminated(odd_docs, benchmark)
    assert decontaminated.schema == odd_docs.schema
    expected = [
        row
        for row in make_edge_case_rows()
        if row[1] not in (prose(7, 40), "again " * 3_000)
    ]
    assert to_multiset(decontaminated.select("doc_id", "text")) == to_multiset(expected)
    assert drop_contaminated(
        odd_docs, documents(spark, [], ITEMS_SCHEMA)
    ).count() == len(make_edge_case_rows())
    assert find_leaks(no_docs, benchmark).collect() == []


def test_sample_corpus_leaks_match_normalized_substring_search(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = list(map(normalize_text, read_table(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    leaks = queries.benchmark_leaks(spark, sample_dir)
    assert to_multiset(leaks.select("doc_id", "contaminated")) == to_multiset(expected)
    assert get_query_plan(leaks).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(leaks)
