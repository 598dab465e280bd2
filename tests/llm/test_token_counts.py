import pyarrow
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecare.llm import queries
from tablecare.llm.token_counts import apply_edits, count_tokens, build_counted_texts
from tests.llm.corpus import (
    documents,
    max_task_row_fraction,
    make_edge_case_rows,
    prose,
    read_table,
    with_conflicting_columns,
)
from tests.llm.test_tokenizing import edge_case_texts
from tests.support import to_multiset

EDITS_SCHEMA = "doc_id BIGINT, seq INT, start INT, length INT, replacement STRING"

texts = st.builds(
    lambda fragment, repeats: fragment * repeats, edge_case_texts, st.integers(0, 60)
)


@settings(max_examples=300)
@given(
    text=texts,
    edits=st.lists(
        st.tuples(st.floats(-0.1, 1.1), st.sampled_from([0, 1, 5, 400]), texts),
        max_size=8,
    ),
)
def test_incremental_count_matches_full_recount_after_each_edit(
    tokenizer, plain_ids, text, edits
):
    [counted] = build_counted_texts(tokenizer.encoder(), [1], pyarrow.array([text]))
    for relative_pos, length, replacement in edits:
        start = int(relative_pos * len(text))
        counted.edit(tokenizer.encoder(), start, length, replacement)
        text = text[: max(start, 0)] + replacement + text[max(start + length, 0) :]
        assert (counted.text, counted.char_sums[1], counted.n_tokens) == (
            text,
            len(text),
            len(plain_ids(text)),
        )


def test_edit_at_any_offset_accounts_for_adjacent_text(tokenizer, plain_ids):
    text = prose(1, 80)
    for start in range(len(text) + 1):
        for length, replacement in ((1, ""), (0, " "), (0, "re")):
            [counted] = build_counted_texts(
                tokenizer.encoder(), [1], pyarrow.array([text])
            )
            counted.edit(tokenizer.encoder(), start, length, replacement)
            assert counted.n_tokens == len(
                plain_ids(text[:start] + replacement + text[start + length :])
            )


def test_stored_trees_support_successive_edit_batches(
    spark, tokenizer, plain_ids, output
):
    text = prose(2, 5_000)
    table = output["counted"]
    table.replace(count_tokens(documents(spark, [(1, text)]), tokenizer))
    for start in (9_000, 100):
        previous_text = text
        text = text[:start] + "new words" + text[start + 30 :]
        edits = documents(spark, [(1, 1, start, 30, "new words")], EDITS_SCHEMA)
        [row] = table.replace(apply_edits(table.read(), edits, tokenizer)).collect()
        assert (row.text, row.n_tokens, row.n_edits) == (text, len(plain_ids(text)), 1)
        assert row.token_change == len(plain_ids(text)) - len(plain_ids(previous_text))
        assert row.chars_encoded < len(text) / 50


def test_edge_case_edits_behave_as_documented(spark, tokenizer, plain_ids):
    docs = documents(
        spark, [(1, "a b c"), (2, None), (3, "x"), (3, "y"), (None, "z"), (4, "kept")]
    )
    edits = [
        (1, 2, 0, 1, "second"),
        (1, 2, 0, 1, "second"),
        (1, None, 0, None, "0"),
        (1, 3, 99, 5, "!"),
        (1, 3, -4, 5, None),
        (2, 1, 0, 0, "now here"),
        (3, 1, 1, -1, "z"),
        (None, 1, 0, 1, "lost"),
        (4, 1, None, 1, "lost"),
        (9, 1, 0, 1, "lost"),
    ]
    edit_batch = with_conflicting_columns(documents(spark, edits, EDITS_SCHEMA))
    edited = apply_edits(count_tokens(docs, tokenizer), edit_batch, tokenizer)
    expected = [
        (1, "econda b c!", 4),
        (2, "now here", 1),
        (3, "xz", 1),
        (3, "yz", 1),
        (None, "z", 0),
        (4, "kept", 0),
    ]
    actual = edited.select("doc_id", "text", "n_edits", "n_tokens")
    assert to_multiset(actual) == to_multiset(
        [(*row, len(plain_ids(row[1]))) for row in expected]
    )


def test_hot_key_rows_are_distributed_across_tasks_and_receive_each_edit_once(
    spark, as_if_large, tokenizer, plain_ids
):
    rows = [(7, prose(i % 20, 9)) for i in range(200)] + [
        (8, "another text"),
        (9, "left alone"),
    ]
    edits = documents(
        spark,
        [(7, 2, 0, 0, "b "), (7, 1, 0, 0, "a "), (8, 1, 0, 0, "c ")],
        EDITS_SCHEMA,
    )
    edited = apply_edits(
        count_tokens(documents(spark, rows), tokenizer), edits, tokenizer
    )
    expected = [
        (doc_id, {7: "b a ", 8: "c ", 9: ""}[doc_id] + text) for doc_id, text in rows
    ]
    assert to_multiset(edited.select("doc_id", "text", "n_tokens")) == to_multiset(
        [(*row, len(plain_ids(row[1]))) for row in expected]
    )
    assert max_task_row_fraction(edited) < 0.5


def test_handles_edge_case_and_empty_tables(
    spark, odd_docs, no_docs, tokenizer, plain_ids
):
    no_edits = documents(spark, [], EDITS_SCHEMA)
    token_counts = apply_edits(
        count_tokens(odd_docs, tokenizer), no_edits, tokenizer
    ).select("doc_id", "n_tokens")
    assert to_multiset(token_counts) == to_multiset(
        [(doc_id, len(plain_ids(text))) for doc_id, text in make_edge_case_rows()]
    )
    assert (
        apply_edits(count_tokens(no_docs, tokenizer), no_edits, tokenizer).collect()
        == []
    )


def test_sample_corpus_counts_match_full_text_tokenization(
    spark, sample_dir, plain_ids
):
    expected = [
        (row["doc_id"], len(plain_ids(row["text"])))
        for row in read_table(sample_dir, "documents")
    ]
    assert to_multiset(
        queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens")
    ) == to_multiset(expected)
