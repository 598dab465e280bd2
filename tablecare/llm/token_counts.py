"""Incremental token counting that applies text edits without re-encoding whole documents.

Each document has a segment tree. Its leaves are runs of pre-tokens, and every node stores the character and token
counts of its subtree, so the root holds the document totals. An edit locates the affected leaves by character
offset, re-encodes only those, and updates their ancestors. The trees are ordinary columns: persist them, and apply
the next batch of edits to the stored table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablecare.llm.arrays import lengths_to_offsets, concat_ranges, sums
from tablecare.llm.texts import (
    ROW_BYTES,
    SLICE_BYTES,
    select_id_and_text,
    add_library_to_worker_path,
    text_slices,
    sanitize_text,
)
from tablecare.llm.tokenizing import Encoder, TokenizerFile
from tablecare.operators.skew import find_hot_keys

_PIECES_PER_LEAF = 32

# An edited region longer than this is re-split into leaves.
_MAX_LEAF_CHARS = 512

_TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "token_change": pa.int64(),
        "n_edits": pa.int64(),
        "chars_encoded": pa.int64(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
    }
)


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Encode each document once to compute ``n_tokens`` and the segment tree used by ``apply_edits``.

    Requires no shuffle. Every row is counted regardless of its id. Null text is treated as empty and has no tokens.
    """
    add_library_to_worker_path(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        partial(_count_tokens_in_batches, tokenizer),
        from_arrow_schema(_TOKEN_COUNT_SCHEMA),
    )


def apply_edits(
    token_counts: DataFrame,
    edits: DataFrame,
    tokenizer: TokenizerFile,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply text edits to the output of ``count_tokens`` or of a previous call, and update the token counts.

    An edit (``doc_id``, ``seq``, ``start``, ``length``, ``replacement``) replaces ``length`` characters at the
    zero-based offset ``start``, after all edits with a lower ``seq`` have been applied. A document's edits are
    streamed in that order rather than collected in memory. ``n_edits``, ``token_change`` and ``chars_encoded`` are
    per-row metrics for this call only.

    Ties in ``seq`` are broken by start, length and replacement, and a null ``seq`` sorts first. Edits are
    deduplicated. Ranges are clamped to the text, a null length is 0 and a null replacement is empty. An edit applies
    to all rows with its id; edits with a null or unknown id, or a null start, are ignored.

    Rows with a hot id are salted, and that id's edits are replicated to every salt value. If ``token_counts`` is not
    materialized, pass the source documents as ``skewed_like`` to detect hot keys without encoding the texts twice.
    """
    add_library_to_worker_path(token_counts.sparkSession)
    edit_struct = struct(
        *[col(name).cast("bigint").alias(name) for name in ("seq", "start")],
        greatest(col("length").cast("bigint"), lit(0)).alias("length"),
        sanitize_text("replacement").alias("replacement"),
    )
    valid_edits = edits.dropna(subset=["doc_id", "start"]).select(
        col("doc_id").cast("bigint"), edit_struct.alias("edit")
    )

    hot_keys = find_hot_keys(
        token_counts if skewed_like is None else skewed_like, ["doc_id"]
    )
    salt = when(
        hot_keys.is_hot(),
        pmod(xxhash64(spark_partition_id(), "text"), hot_keys.part_count()),
    ).otherwise(0)
    trees = token_counts.select(
        "doc_id", salt.alias("part"), "text", "char_sums", "token_sums"
    )
    replicated_edits = valid_edits.distinct().withColumn(
        "part", explode(sequence(lit(0), hot_keys.part_count() - 1))
    )
    combined_df = trees.unionByName(replicated_edits, allowMissingColumns=True)
    partitioned_df = combined_df.repartition(
        coalesce("doc_id", xxhash64("text")), "part"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "part", "edit")
    return sorted_df.mapInArrow(
        partial(_apply_edits_to_batches, tokenizer),
        from_arrow_schema(_TOKEN_COUNT_SCHEMA),
    )


@dataclass
class CountedText:
    """A text and its segment tree. Node 1 is the root, node n has children 2n and 2n + 1, and leaves may be empty."""

    doc_id: int | None
    text: str
    char_sums: list[int]
    token_sums: list[int]
    token_change: int = 0
    n_edits: int = 0
    chars_encoded: int = 0

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the text."""
        return self.token_sums[1]

    def edit(self, encoder: Encoder, start: int, length: int, replacement: str) -> None:
        """Replace a range of characters and update the counts.

        The re-encoded region extends at least one character past each end of the range. The characters on both
        sides of its boundaries are therefore unchanged, so they remain valid pre-token boundaries.
        """
        start, stop = (
            min(max(position, 0), len(self.text))
            for position in (start, start + length)
        )
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, last_leaf_start = self._leaf_at(stop)
        region_stop = last_leaf_start + self.char_sums[last_leaf]
        region = (
            self.text[region_start:start] + replacement + self.text[stop:region_stop]
        )

        previous_count = self.n_tokens
        if len(region) <= _MAX_LEAF_CHARS:
            self._replace_leaves(
                first_leaf, last_leaf, [len(region)], [encoder.count(region)]
            )
        else:
            self._replace_leaves(
                first_leaf,
                last_leaf,
                *next(_compute_leaf_counts(encoder, pa.array([region]))),
            )
        self.text = self.text[:start] + replacement + self.text[stop:]
        self.token_change += self.n_tokens - previous_count
        self.n_edits += 1
        self.chars_encoded += len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, which is clamped to the text."""
        position = max(min(position, len(self.text) - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if position >= start + self.char_sums[node]:
                start += self.char_sums[node]
                node += 1
        return node, start

    def _replace_leaves(
        self, first: int, last: int, char_counts: list[int], token_counts: list[int]
    ) -> None:
        capacity = last + 1 - first
        for tree, leaves in (
            (self.char_sums, char_counts),
            (self.token_sums, token_counts),
        ):
            if len(leaves) > capacity:
                # Rebuild the tree from the known counts, dropping empty leaves.
                tree[:] = _build_segment_tree(
                    [
                        size
                        for size in (
                            *tree[len(tree) // 2 : first],
                            *leaves,
                            *tree[last + 1 :],
                        )
                        if size
                    ]
                )
            else:
                tree[first : last + 1] = leaves + [0] * (capacity - len(leaves))
                _update_ancestor_sums(tree, first, last)


def build_counted_texts(
    encoder: Encoder, doc_ids: Iterable[int | None], texts: pa.Array
) -> Iterator[CountedText]:
    """Yield a ``CountedText`` with a new segment tree for each text."""
    for doc_id, text, (char_counts, token_counts) in zip(
        doc_ids, texts.to_pylist(), _compute_leaf_counts(encoder, texts)
    ):
        yield CountedText(
            doc_id,
            text,
            _build_segment_tree(char_counts),
            _build_segment_tree(token_counts),
            chars_encoded=len(text),
        )


def _compute_leaf_counts(
    encoder: Encoder, texts: pa.Array
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the per-leaf character and token counts of each text."""
    pieces, offsets = encoder.cut(texts)
    leaf_counts = -(-np.diff(offsets) // _PIECES_PER_LEAF)
    leaf_starts = (
        np.repeat(offsets[:-1], leaf_counts)
        + concat_ranges(np.zeros_like(leaf_counts), leaf_counts) * _PIECES_PER_LEAF
    )
    leaf_offsets = np.append(leaf_starts, len(pieces))
    char_counts = sums(pc.utf8_length(pieces).to_numpy(), leaf_offsets).tolist()
    token_counts = sums(encoder.count_pieces(pieces), leaf_offsets).tolist()
    for start, stop in pairwise(lengths_to_offsets(leaf_counts).tolist()):
        yield char_counts[start:stop], token_counts[start:stop]


def _build_segment_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    _update_ancestor_sums(tree, width, 2 * width - 1)
    return tree


def _update_ancestor_sums(tree: list[int], first: int, last: int) -> None:
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]


def _count_tokens_in_batches(
    tokenizer: TokenizerFile, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            rows = batch[row_slice]
            yield from _to_record_batches(
                build_counted_texts(
                    tokenizer.encoder(), rows["doc_id"].to_pylist(), rows["text"]
                )
            )


def _apply_edits_to_batches(
    tokenizer: TokenizerFile, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"].fill_null(""))
    )
    return _to_record_batches(
        _apply_edits_to_rows(
            tokenizer.encoder(),
            (row for sub_batch in sub_batches for row in sub_batch.to_pylist()),
        )
    )


def _apply_edits_to_rows(
    encoder: Encoder, rows: Iterable[dict[str, Any]]
) -> Iterator[CountedText]:
    """Apply edits to their texts. Rows must be grouped by (``doc_id``, ``part``), with texts before edits."""
    for (doc_id, _), group in groupby(rows, itemgetter("doc_id", "part")):
        texts = []
        for row in group:
            del row["part"]
            if edit := row.pop("edit"):
                for text in texts:
                    text.edit(
                        encoder, edit["start"], edit["length"], edit["replacement"]
                    )
            elif doc_id is None:
                yield CountedText(**row)
            else:
                texts.append(CountedText(**row))
        yield from texts


def _to_record_batches(texts: Iterable[CountedText]) -> Iterator[pa.RecordBatch]:
    rows, estimated_bytes = [], 0
    for text in texts:
        rows.append({**vars(text), "n_tokens": text.n_tokens})
        estimated_bytes += len(text.text) + ROW_BYTES
        if estimated_bytes > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _TOKEN_COUNT_SCHEMA)
            rows, estimated_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _TOKEN_COUNT_SCHEMA)
