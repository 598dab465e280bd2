"""Benchmark contamination detection using greedy string tiling, which also catches reordered passages.

Documents and benchmark items are joined on *seeds*, the hashes of word n-grams of the minimum match length. Pairs
whose seeds could cover enough of the item are tiled (Wise, 1993): the longest common run of words is marked in
both, then the longest among the unmarked words, and so on. Coverage is the fraction of the item covered by tiles.
"""

from __future__ import annotations

import heapq
import json
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tablecare.llm import arrays
from tablecare.llm.texts import (
    ROW_BYTES,
    TokenizedTexts,
    map_texts,
    row_key,
    unique_column_name,
    sanitize_text,
)
from tablecare.operators.reports import union_all
from tablecare.sources.working import materialize

_INITIAL_SEARCH_LENGTH = 32

# Limit on the (document seed, item seed) pairs that a task holds in memory at a time.
_MAX_JOINED_SEEDS = 2**19

# Seeds are prefiltered with a single-hash Bloom filter that has at least this many slots per indexed seed.
_FLAGS_PER_SEED = 16

_TILE_TYPE = pa.struct(
    {"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()}
)
_LEAK_TYPE = pa.struct(
    {
        "n_items": pa.int64(),
        "coverage": pa.float64(),
        "item_id": pa.int64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)
_NO_LEAK = {"n_items": 0, "coverage": 0.0, "item_id": None, "tiles": []}


@dataclass(frozen=True)
class TilingConfig:
    """Leak thresholds: tiles of at least ``min_tile`` words must cover at least ``min_coverage`` of an item.

    The tiles must also cover at least ``min_words`` words or the whole item, so that a common phrase in a short item
    does not cause a false positive. Items shorter than ``min_tile`` words are never reported.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_words: int = 10

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a tile has at least one word, and coverage lies above 0 and up to 1"
            )

    def words_needed(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the number of words that tiles must cover for each item to count as leaked."""
        return np.maximum(
            np.ceil(self.min_coverage * word_counts),
            np.minimum(self.min_words, word_counts),
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and the number of items it leaks, ``n_items``.

    ``item_id``, ``coverage`` and ``tiles`` describe the leaked item with the highest coverage, with ties broken by
    smallest id. For a clean document they are null, 0 and empty. Words are case-insensitive runs of letters and
    digits, and tile positions are zero-based word indices. Null texts have no words, and duplicate ``benchmark``
    rows count as one item.

    The benchmark's size is computed first. It is then sent to the tasks in blocks of up to roughly ``block_bytes`` of
    text, with one pass over the documents per block. Seeds are joined map-side, so neither duplicates nor common
    phrases can cause skew.
    """
    annotated = _with_leaks(
        docs.select("doc_id", "text"), "leak", benchmark, config, block_bytes
    )
    return annotated.select(
        "doc_id", (col("leak.n_items") > 0).alias("contaminated"), "leak.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags, preserving all columns. An empty benchmark drops no rows."""
    leak_col = unique_column_name(docs, "leak")
    return (
        _with_leaks(docs, leak_col, benchmark, config, block_bytes)
        .where(col(leak_col)["n_items"] == 0)
        .drop(leak_col)
    )


def greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Tile two sequences of word hashes and return (item start, document start, length) tuples, longest first.

    Uses running Karp-Rabin matching: each pass uses rolling hashes to find matches of at least the search length,
    marks them longest first, and halves the search length. Ties are broken by the earliest start positions.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, len(item) // 2, min_tile)
    while True:
        queue = sorted(
            _maximal_matches(item, doc, item_unmarked, doc_unmarked, search_length)
        )
        while queue:
            neg_length, item_start, doc_start = heapq.heappop(queue)
            item_span, doc_span = (
                slice(start, start - neg_length) for start in (item_start, doc_start)
            )
            unmarked = item_unmarked[item_span] & doc_unmarked[doc_span]
            if unmarked.all():
                item_unmarked[item_span] = doc_unmarked[doc_span] = False
                tiles.append((item_start, doc_start, -neg_length))
                continue
            # The match overlaps an existing tile. Requeue the unmarked segments that are still long enough.
            for start, stop in (
                np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if stop - start >= search_length:
                    heapq.heappush(
                        queue, (start - stop, item_start + start, doc_start + start)
                    )
        if search_length == min_tile or item_unmarked.sum() < min_tile:
            return tiles
        search_length = max(search_length // 2, min_tile)


def _maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    min_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield the maximal unmarked matches of at least ``min_length`` words as (-length, item start, document start)."""

    def hash_windows(
        words: np.ndarray, unmarked: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        marked_cumsum = arrays.lengths_to_offsets(~unmarked)
        starts = np.flatnonzero(
            marked_cumsum[min_length:]
            == marked_cumsum[: max(len(marked_cumsum) - min_length, 0)]
        )
        return starts, arrays.rolling_hashes(words, min_length)[starts]

    (item_starts, item_hashes), (doc_starts, doc_hashes) = hash_windows(
        item, item_unmarked
    ), hash_windows(doc, doc_unmarked)
    starts_by_hash = defaultdict(list)
    for i, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[window_hash].append(i)

    is_shared = np.isin(doc_hashes, item_hashes)
    for j, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        for i in starts_by_hash[window_hash]:
            if (
                i
                and j
                and item_unmarked[i - 1]
                and doc_unmarked[j - 1]
                and item[i - 1] == doc[j - 1]
            ):
                continue
            max_length = min(len(item) - i, len(doc) - j)
            item_span = slice(i, i + max_length)
            doc_span = slice(j, j + max_length)
            is_match = (
                (item[item_span] == doc[doc_span])
                & item_unmarked[item_span]
                & doc_unmarked[doc_span]
            )
            if (
                match_length := max_length if is_match.all() else int(is_match.argmin())
            ) >= min_length:
                yield -match_length, i, j


class _ItemIndex:
    """An index over one block of benchmark items: their word hashes, sorted seeds and seed positions."""

    def __init__(self, items: pa.Table, config: TilingConfig):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = TokenizedTexts.folded(items["text"].combine_chunks())
        self.min_tile = config.min_tile
        self.needed = config.words_needed(words.counts)
        self.item_ids = items["item_id"].to_pylist()
        self.hashes = words.hashes()
        self.offsets = words.offsets

        positions = words.window_starts(self.min_tile)
        seeds = arrays.rolling_hashes(self.hashes, self.min_tile)[positions]
        order = np.argsort(seeds)
        self.seeds = seeds[order]
        self.places = positions[order]
        self.flags = np.zeros(1 << (_FLAGS_PER_SEED * len(seeds)).bit_length(), bool)
        self.flags[seeds & (len(self.flags) - 1)] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Match the texts against this block's items and return one leak struct per text."""
        words = TokenizedTexts.folded(texts)
        hashes = words.hashes()
        rows, seeds, starts = self._likely_seeds(words, hashes)
        results = [dict(_NO_LEAK) for _ in range(len(texts))]
        for row, item in self._candidates(rows, seeds, len(texts)):
            item_words = self.hashes[self.offsets[item] : self.offsets[item + 1]]
            row_span = slice(*np.searchsorted(rows, [row, row + 1]))
            tiles = self._tiles(
                item_words,
                hashes[words.offsets[row] :],
                seeds[row_span],
                starts[row_span],
            )
            n_covered = sum(length for _, _, length in tiles)
            if n_covered >= self.needed[item]:
                results[row]["n_items"] += 1
                if n_covered / len(item_words) > results[row]["coverage"]:
                    results[row].update(
                        coverage=n_covered / len(item_words),
                        item_id=self.item_ids[item],
                        tiles=tiles,
                    )
        return pa.array(results, _LEAK_TYPE)

    def _likely_seeds(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, hash and in-text start of each seed that passes the Bloom filter, sorted by row and hash."""
        positions = words.window_starts(self.min_tile)
        seeds = arrays.rolling_hashes(hashes, self.min_tile)[positions]
        passes_filter = self.flags[(seeds & (len(self.flags) - 1)).view(np.int64)]
        positions = positions[passes_filter]
        seeds = seeds[passes_filter]
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        order = np.lexsort((seeds, rows))
        return rows[order], seeds[order], (positions - words.offsets[rows])[order]

    def _tiles(
        self, item: np.ndarray, doc: np.ndarray, seeds: np.ndarray, starts: np.ndarray
    ) -> list[tuple]:
        """Tile an item against only the words its seeds cover, to avoid rescanning a long document for every item."""
        item_seeds = np.unique(arrays.rolling_hashes(item, self.min_tile))
        lower, upper = (
            np.searchsorted(seeds, item_seeds, side) for side in ("left", "right")
        )
        positions = np.unique(
            starts[arrays.concat_ranges(lower, upper - lower), None]
            + np.arange(self.min_tile)
        )

        # Insert a zero sentinel at each gap so that no tile can span it.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt = np.insert(doc[positions], gaps, 0)
        doc_positions = np.insert(positions, gaps, 0)
        return [
            (i, int(doc_positions[j]), length)
            for i, j, length in greedy_tiles(item, excerpt, self.min_tile)
        ]

    def _candidates(
        self, rows: np.ndarray, seeds: np.ndarray, row_count: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the (row, item) pairs with enough shared-seed coverage, which is an upper bound on tile coverage."""
        starts = np.searchsorted(self.seeds, seeds)
        counts = np.searchsorted(self.seeds, seeds, "right") - starts
        rows, starts, counts = np.unique(
            np.stack([rows, starts, counts])[:, counts > 0], axis=1
        )

        row_offsets = np.searchsorted(rows, np.arange(row_count + 1))
        for batch in arrays.slice_by_size(
            arrays.sums(counts, row_offsets), _MAX_JOINED_SEEDS
        ):
            hits = slice(row_offsets[batch.start], row_offsets[batch.stop])
            hit_positions = self.places[
                arrays.concat_ranges(starts[hits], counts[hits])
            ]
            row, position = np.divmod(
                np.sort(np.repeat(rows[hits], counts[hits]) << 32 | hit_positions),
                2**32,
            )
            item = np.searchsorted(self.offsets, position, "right") - 1
            is_pair_start = arrays.change_mask(row, item)
            newly_covered = np.where(
                is_pair_start,
                self.min_tile,
                np.minimum(np.diff(position, prepend=0), self.min_tile),
            )
            pair_starts = np.flatnonzero(is_pair_start)
            candidates = pair_starts[
                arrays.sums(newly_covered, np.append(pair_starts, len(row)))
                >= self.needed[item[pair_starts]]
            ]
            yield from zip(row[candidates].tolist(), item[candidates].tolist())


def _with_leaks(
    docs: DataFrame,
    leak_col: str,
    benchmark: DataFrame,
    config: TilingConfig,
    block_bytes: int,
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + lit(ROW_BYTES).cast("bigint"))).first()[
            0
        ]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    def match_block(block: int) -> Column:
        index = _ItemIndex(
            items.where(
                pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
            ).toArrow(),
            config,
        )
        return map_texts(index.leaks, "text", from_arrow_type(_LEAK_TYPE))

    if n_blocks == 1:
        return docs.withColumn(leak_col, match_block(0))

    # Each pass materializes only the few contaminated rows.
    leak_exprs = (
        explode(F.filter(array(match_block(block)), lambda leak: leak.n_items > 0))
        for block in range(n_blocks)
    )
    leaks = union_all(
        materialize(docs.select(row_key(), leak).toDF("key", "leak").distinct())
        for leak in leak_exprs
    )
    top_leak = min_by(
        "leak", struct(-col("leak.coverage"), isnull("leak.item_id"), "leak.item_id")
    )
    merged = materialize(
        leaks.groupBy("key").agg(
            top_leak.withField("n_items", F.sum("leak.n_items")).alias("leak")
        )
    )

    join_key = unique_column_name(docs, "key")
    no_leak = from_json(lit(json.dumps(_NO_LEAK)), from_arrow_type(_LEAK_TYPE))
    annotated = docs.withColumn(join_key, row_key()).join(
        merged.toDF(join_key, leak_col), join_key, "left"
    )
    return annotated.withColumn(leak_col, coalesce(leak_col, no_leak)).drop(join_key)
