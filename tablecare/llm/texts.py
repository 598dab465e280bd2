"""Utilities for processing text columns on executors in size-bounded batches, as arrays of words or characters."""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

import tablecare
from tablecare.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_size

# A task's intermediate arrays are tens of times larger than the batch of text they are built from.
SLICE_BYTES = 2**20

# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
ROW_BYTES = 128

SPACE = ord(" ")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select each document's id and its sanitized, non-null text."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_key() -> Column:
    """Build a non-null join key that distinguishes rows with the same ``doc_id`` by a hash of their ``text``."""
    content_hash = xxhash64(isnull("doc_id"), coalesce("text", lit("")))
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("id"),
        content_hash.alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library to the workers' ``PYTHONPATH``. Remote executors need it installed or in ``--py-files``."""
    environment = spark.sparkContext.environment
    library_path = str(Path(tablecare.__file__).parent.parent)
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if library_path not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, library_path])


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, max_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, passing non-null texts in batches sized by ``max_bytes``."""
    add_library_to_worker_path(SparkSession.active())

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch]) for batch in text_slices(texts, max_bytes)]
        )

    return arrow_udf(apply_in_batches, result_type)(sanitize_text(text))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points and offsets, with each text padded by a space at both ends.

    Letters are lowercased, numbers and combining marks are preserved, and every other character becomes a space.
    """
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    code_points = np.frombuffer(
        str(utf8_bytes(padded)[0].data, "utf-8").encode("utf-32-le"), np.uint32
    )
    return _build_case_fold_table().take(code_points), lengths_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with each word dictionary-encoded as an index into ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_word).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
            encoded.dictionary,
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric words, so that matching ignores case and punctuation."""
        code_points, offsets = normalize_code_points(texts)
        joined = code_points.tobytes().decode("utf-32-le")
        return cls.split(
            pa.array(
                [joined[start:stop] for start, stop in pairwise(offsets.tolist())],
                pa.string(),
            )
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are consistent across tasks."""
        return self.vocabulary_hashes()[self.codes]

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, indexed by code."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start position of every window of ``window_size`` words that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def join(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with single spaces, producing one text per range in ``offsets``."""
        words = self.vocabulary.cast(pa.string()).take(self.codes[positions])
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), " ")


@cache
def _build_case_fold_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LMN":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table
