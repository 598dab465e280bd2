"""Remove passages that also occur in an earlier document, using sharded Aho-Corasick automata.

A single automaton of all repeated passages would grow with the corpus, and scanning every document against every
part of it would take quadratic time. Instead, documents are partitioned into small shards, and each shard gets an
automaton of only the passages that occur in it:

1. Each window of words has an *anchor* (a minimizer): the minimum hash of its half-length n-grams. Adjacent windows
   usually share an anchor, so only a few anchors need to be shuffled to prune windows that cannot be duplicates.
2. The remaining windows are compared by hash, once per shard, to confirm duplicates and find their first occurrence.
3. Each shard receives the text of its repeated passages from the previous shard that contains them. Chaining
   shards this way avoids skew, even if a third of the corpus is the same text.
4. Each shard builds its automaton and scans all its documents with it. Words are removed only where the
   automaton finds an exact match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    xxhash64,
)

from tablecare.llm import arrays
from tablecare.llm.texts import (
    ROW_BYTES,
    TokenizedTexts,
    select_id_and_text,
    add_library_to_worker_path,
)
from tablecare.operators.skew import find_hot_keys
from tablecare.session import get_parallelism, get_shuffle_partitions
from tablecare.sources.working import materialize

# Anchors are shuffled as 32-bit values within buckets. A bucket holds only a few shards' worth, so collisions are rare.
_SHARDS_PER_BUCKET = 4

# Longer passages are split into chunks, and a shard with more pattern words gets multiple automata.
_WINDOWS_PER_PASSAGE = 512
_WORDS_PER_AUTOMATON = 250_000

# The automaton scans a node's edges linearly, so each word is encoded as several symbols from a small alphabet.
_SYMBOLS_PER_WORD = 3

_ANCHOR_SCHEMA = "shard int, bucket int, anchors array<int>"
_WINDOW_SCHEMA = "hash bigint, doc_id bigint, shard int, place int, continues boolean, recurs_here boolean"
_PASSAGE_SCHEMA = "shard int, first_doc_id bigint, passage string"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
    "removed array<struct<start: bigint, stop: bigint>>"
)


def remove_repeats(
    docs: DataFrame, window_size: int = 13, shard_bytes: int = 2 * 2**20
) -> DataFrame:
    """Remove every sequence of ``window_size`` consecutive words that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words joined by single
    spaces) and ``removed`` (ranges of word indices). Text is split on ASCII whitespace, and words are compared
    without normalization. Windows are matched against the original input, not the text left after removal.

    Null texts and texts shorter than a window have no words removed. Repeats within a document or between rows with
    the same id are ignored, and rows with a null id are excluded from both sides of the match.
    ``shard_bytes`` is the target amount of text that a task holds at a time, and does not affect the result.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    rows = select_id_and_text(docs)
    add_library_to_worker_path(spark)
    num_partitions = max(get_shuffle_partitions(spark), get_parallelism(spark))
    total_bytes = (
        rows.agg(F.sum(octet_length("text") + lit(ROW_BYTES).cast("bigint"))).first()[0]
        or 0
    )
    num_shards = max(2 * num_partitions, math.ceil(total_bytes / shard_bytes))
    num_buckets = max(num_partitions, num_shards // _SHARDS_PER_BUCKET)

    # The texts are shuffled once, and all four steps reuse that shuffle.
    shards = (
        _assign_shards(rows, num_shards)
        .repartition(num_partitions, "shard")
        .groupBy("shard")
    )

    anchors = shards.applyInArrow(
        lambda texts: _list_anchors(_Shard(texts, window_size), num_buckets),
        _ANCHOR_SCHEMA,
    )
    windows = shards.cogroup(
        _find_shared_anchors(anchors, num_partitions).groupBy("shard")
    ).applyInArrow(
        lambda texts, shared_anchors: _list_windows(
            _Shard(texts, window_size), shared_anchors, num_buckets
        ),
        _WINDOW_SCHEMA,
    )
    passages = shards.cogroup(
        _find_repeated_windows(windows).groupBy("source")
    ).applyInArrow(
        lambda texts, requested_windows: _extract_passages(
            _Shard(texts, window_size), requested_windows
        ),
        _PASSAGE_SCHEMA,
    )
    return shards.cogroup(passages.groupBy("shard")).applyInArrow(
        lambda texts, shard_passages: _remove_passages(
            _Shard(texts, window_size), shard_passages
        ),
        _RESULT_SCHEMA,
    )


def _assign_shards(rows: DataFrame, num_shards: int) -> DataFrame:
    """Assign each row to a ``shard`` by hashing its id and text.

    Rows with a hot id may all be identical, so they are hashed by position instead. Positions can change when a
    task is retried, so those assignments are materialized.
    """

    def add_shard_column(df: DataFrame, *hash_cols: Column | str) -> DataFrame:
        return df.withColumn(
            "shard", pmod(xxhash64(*hash_cols), lit(num_shards)).cast("int")
        )

    hot_keys = find_hot_keys(rows, ["doc_id"])
    if not hot_keys:
        return add_shard_column(rows, "doc_id", "text")
    hot_rows = materialize(
        add_shard_column(rows.filter(hot_keys.is_hot()), monotonically_increasing_id())
    )
    return add_shard_column(
        rows.filter(~hot_keys.is_hot()), "doc_id", "text"
    ).unionByName(hot_rows)


class _Shard:
    """A shard's documents, sorted deterministically so that word positions are consistent across steps."""

    def __init__(self, rows: pa.Table, window_size: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window = window_size
        self.number = rows["shard"][0]
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.texts = rows["text"].combine_chunks()

    def ids_or_least(self) -> np.ndarray:
        """Return the document ids, with nulls replaced by the minimum int64 value."""
        return self.doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()

    def windows(
        self, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's position, row, hash and anchor (bucket in the high 32 bits), skipping null ids."""
        words = TokenizedTexts.split(
            self.texts[: len(self.texts) - self.doc_ids.null_count]
        )
        positions = words.window_starts(self.window)
        word_hashes = words.hashes()
        hashes = arrays.rolling_hashes(word_hashes, self.window)
        ngram_size = (self.window + 1) // 2
        ngram_hashes = arrays.rolling_hashes(word_hashes, ngram_size)
        min_hashes = ngram_hashes[: len(hashes)].copy()
        for shift in range(1, self.window - ngram_size + 1):
            np.minimum(
                min_hashes, ngram_hashes[shift : shift + len(hashes)], out=min_hashes
            )
        anchors = (
            arrays.mix_hash_bits(min_hashes[positions]) % np.uint64(num_buckets << 32)
        ).view(np.int64)
        return (
            positions,
            arrays.offsets_to_parent_indices(words.offsets)[positions],
            hashes[positions].view(np.int64),
            anchors,
        )


def _list_anchors(shard: _Shard, num_buckets: int) -> pa.Table:
    """Return the shard's distinct anchors, with one row per bucket."""
    anchors = shard.windows(num_buckets)[3]
    anchors, _ = arrays.count_values(anchors[arrays.change_mask(anchors)])
    bucket_ids, bucket_sizes = arrays.count_values((anchors >> 32).astype(np.int32))
    anchor_lists = arrays.to_list_array(
        anchors.astype(np.int32), arrays.lengths_to_offsets(bucket_sizes)
    )
    return pa.table(
        {
            "shard": pa.repeat(shard.number, len(bucket_ids)),
            "bucket": bucket_ids,
            "anchors": anchor_lists,
        }
    )


def _find_shared_anchors(anchors: DataFrame, num_partitions: int) -> DataFrame:
    """Return the (shard, anchor) pairs whose anchor occurs in more than one shard."""
    exploded = anchors.repartition(num_partitions, "bucket").select(
        "shard", "bucket", explode("anchors").alias("anchor")
    )
    with_counts = exploded.withColumn(
        "shards", count("*").over(Window.partitionBy("anchor", "bucket"))
    )
    full_anchor = shiftleft(col("bucket").cast("bigint"), 32) + col("anchor").cast(
        "bigint"
    ).bitwiseAND(2**32 - 1)
    return with_counts.filter(col("shards") > 1).select(
        "shard", full_anchor.alias("anchor")
    )


def _list_windows(
    shard: _Shard, shared_anchors: pa.Table, num_buckets: int
) -> pa.Table:
    """Return the first occurrence in the shard of each window whose anchor is not unique.

    ``continues`` is true if a window and its predecessor only ever occur together within the shard.
    """
    positions, rows, hashes, anchors = shard.windows(num_buckets)
    run_starts = np.flatnonzero(arrays.change_mask(anchors, rows))
    _, codes, counts = np.unique(
        np.concatenate([anchors[run_starts], shared_anchors["anchor"].to_numpy()]),
        return_inverse=True,
        return_counts=True,
    )
    is_candidate = np.repeat(
        counts[codes[: len(run_starts)]] > 1, np.diff(run_starts, append=len(positions))
    )
    positions = positions[is_candidate]
    doc_ids = shard.ids_or_least()[rows[is_candidate]]
    hashes = hashes[is_candidate]

    unique_hashes, first_indices, codes, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    prev_codes = np.where(np.diff(positions, prepend=-2) == 1, np.roll(codes, 1), -1)
    first_prev_codes = prev_codes[first_indices]
    is_continuation = (first_prev_codes >= 0) & (counts[first_prev_codes] == counts)
    is_continuation[codes[prev_codes != first_prev_codes[codes]]] = False
    repeats_in_shard = np.zeros(len(unique_hashes), bool)
    repeats_in_shard[codes[doc_ids > doc_ids[first_indices][codes]]] = True
    columns = {
        "hash": unique_hashes,
        "doc_id": doc_ids[first_indices],
        "shard": pa.repeat(shard.number, len(unique_hashes)),
        "place": positions[first_indices].astype(np.int32),
        "continues": is_continuation,
        "recurs_here": repeats_in_shard,
    }
    return pa.table(columns).take(np.argsort(first_indices))


def _find_repeated_windows(windows: DataFrame) -> DataFrame:
    """Return the windows that each shard must search for, with the ``source`` shard and position of their text."""
    window_spec = Window.partitionBy("hash").orderBy("doc_id", "shard")
    with_source = windows.withColumns(
        {
            "first_doc_id": first("doc_id").over(
                window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "source": coalesce(lag("shard").over(window_spec), "shard"),
            "source_place": coalesce(lag("place").over(window_spec), "place"),
        }
    )
    repeated = with_source.filter(
        col("recurs_here") | (col("first_doc_id") < col("doc_id"))
    )
    return repeated.select(
        "source", "source_place", "shard", "place", "continues", "first_doc_id"
    )


def _extract_passages(shard: _Shard, requested_windows: pa.Table) -> pa.Table:
    """Merge the windows requested from this shard into passages that only occur in full in their target shard."""
    requested_windows = requested_windows.sort_by(
        [("shard", "ascending"), ("place", "ascending")]
    )
    target_shards, positions, source_positions, is_continuation, first_doc_ids = (
        requested_windows[name].to_numpy()
        for name in ("shard", "place", "source_place", "continues", "first_doc_id")
    )
    indices = np.arange(len(positions))
    is_boundary = arrays.change_mask(
        target_shards,
        first_doc_ids,
        positions - indices,
        source_positions - indices,
        positions // _WINDOWS_PER_PASSAGE,
    )
    run_starts = np.flatnonzero(is_boundary | ~is_continuation)
    lengths = np.diff(run_starts, append=len(positions)) + shard.window - 1
    passages = TokenizedTexts.split(shard.texts).join(
        arrays.concat_ranges(source_positions[run_starts], lengths),
        arrays.lengths_to_offsets(lengths),
    )
    return pa.table(
        {
            "shard": target_shards[run_starts],
            "first_doc_id": first_doc_ids[run_starts],
            "passage": passages,
        }
    )


def _remove_passages(shard: _Shard, passages: pa.Table) -> pa.Table:
    num_docs = len(shard.texts)
    words = TokenizedTexts.split(
        pa.concat_arrays([shard.texts, *passages["passage"].chunks])
    )
    offsets = words.offsets[: num_docs + 1]
    first_doc_ids = passages["first_doc_id"].to_pylist()
    doc_ids = shard.ids_or_least().tolist()

    is_removed = np.zeros(offsets[-1], bool)
    for row, start, stop, passage_index in _find_passage_matches(words, num_docs):
        if first_doc_ids[passage_index] < doc_ids[row]:
            is_removed[start:stop] = True

    removed_positions = np.flatnonzero(is_removed)
    kept_positions = np.flatnonzero(~is_removed)
    run_starts = np.flatnonzero(
        arrays.change_mask(
            removed_positions - np.arange(len(removed_positions)),
            arrays.offsets_to_parent_indices(offsets)[removed_positions],
        )
    )
    range_offsets = np.searchsorted(removed_positions[run_starts], offsets)
    span_starts = (
        removed_positions[run_starts]
        - offsets[arrays.offsets_to_parent_indices(range_offsets)]
    )
    spans = arrays.to_struct_array(
        start=span_starts,
        stop=span_starts + np.diff(run_starts, append=len(removed_positions)),
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_words": np.diff(offsets),
            "n_removed": arrays.sums(is_removed, offsets),
            "kept_text": words.join(
                kept_positions, np.searchsorted(kept_positions, offsets)
            ),
            "removed": arrays.to_list_array(spans, range_offsets),
        }
    )


def _find_passage_matches(
    words: TokenizedTexts, num_docs: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, start, stop, passage index) per match. ``words`` holds ``num_docs`` documents, then the passages."""
    encoded = _encode_words(words)
    spans = list(pairwise(words.offsets.tolist()))
    lengths = words.counts[num_docs:].tolist()
    get_symbols = partial(_slice_encoded_words, encoded)
    for batch in arrays.slice_by_size(words.counts[num_docs:], _WORDS_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_index in range(batch.start, batch.stop):
            automaton.add_word(
                get_symbols(*spans[num_docs + passage_index]), passage_index
            )
        automaton.make_automaton()
        for row, (start, stop) in enumerate(spans[:num_docs]):
            for last_symbol, passage_index in automaton.iter(get_symbols(start, stop)):
                end = start + last_symbol // _SYMBOLS_PER_WORD + 1
                yield row, end - lengths[passage_index], end, passage_index


def _encode_words(words: TokenizedTexts) -> str:
    """Encode word codes as fixed-width digits. Each digit has its own alphabet, so a match cannot start mid-word."""
    base = math.ceil(len(words.vocabulary) ** (1 / _SYMBOLS_PER_WORD)) + 1
    digit_positions = np.arange(_SYMBOLS_PER_WORD)
    encodings = (
        np.arange(len(words.vocabulary))[:, None] // base**digit_positions % base
        + base * digit_positions
        + 1
    )
    return (
        encodings.astype("<u4").take(words.codes, axis=0).tobytes().decode("utf-32-le")
    )


def _slice_encoded_words(spelt: str, start: int, stop: int) -> str:
    return spelt[start * _SYMBOLS_PER_WORD : stop * _SYMBOLS_PER_WORD]
