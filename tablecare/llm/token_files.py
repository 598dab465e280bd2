"""Indexed on-disk storage for token ids, using compressed bit or byte planes.

The token ids of all documents form one sequence, in ascending order of ``doc_id``. A folder holds two tables::

    chunks/   One row per run of whole documents, with their ids and lengths. The run's token ids are split into
              fixed-size blocks; the last may be shorter. Each block is transposed into planes, lowest bits
              first, and each plane is one Zstandard frame with a checksum. All-zero high planes are omitted.
    index/    One row per chunk: its offset in the sequence, its document range and its size. Written last.

Parquet serves only as the container format. It lets Spark commit each task's file exactly once on any storage, and
lets readers skip the chunks they do not need.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablecare.llm.arrays import lengths_to_offsets
from tablecare.llm.texts import (
    select_id_and_text,
    add_library_to_worker_path,
    text_slices,
)
from tablecare.llm.tokenizing import ID_TYPE, TokenizerFile

_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "shard_offset": pa.int64(),
        "n_ids": pa.int64(),
        "n_bytes": pa.int64(),
        "block_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.list_(pa.binary())),
    }
)

# Frames are already compressed. Rows are large, so the writer must check its buffered size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class PlaneCodec:
    """Codec that stores blocks of ``block_ids`` ids as 8-bit or 1-bit planes, compressed at Zstandard ``level``."""

    block_ids: int = 65_536
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("planes have 1 or 8 bits, and a block has at least one id")

    def compress(self, block: np.ndarray) -> list[bytes]:
        """Compress a block into one frame per plane."""
        compressor = zstandard.ZstdCompressor(level=self.level, write_checksum=True)
        shifts = range(0, int(block.max()).bit_length(), self.plane_bits)
        planes = ((block >> shift).astype(np.uint8) for shift in shifts)
        return [
            compressor.compress(
                plane if self.plane_bits == 8 else np.packbits(plane & 1)
            )
            for plane in planes
        ]

    def decompress(self, frames: Sequence[bytes], n_ids: int) -> np.ndarray:
        """Decompress a block of ``n_ids`` token ids. A corrupt frame raises ``zstandard.ZstdError``."""
        block = np.zeros(n_ids, ID_TYPE)
        for plane_index, frame in enumerate(frames):
            plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
            plane = plane if self.plane_bits == 8 else np.unpackbits(plane, count=n_ids)
            block |= plane.astype(ID_TYPE) << (plane_index * self.plane_bits)
        return block


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes a folder of token ids. Ids are returned as binary: little-endian unsigned 32-bit integers."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: TokenizerFile,
        end_id: int,
        codec: PlaneCodec = PlaneCodec(),
    ) -> None:
        """Encode and write the documents, appending ``end_id`` to each. Fails if the folder already has token files.

        Rows are not deduplicated. Null or empty text produces only the end id. Rows with the same id are ordered by
        a hash of their text, and null ids sort last. Empty input produces empty tables.
        """
        add_library_to_worker_path(self.spark)
        # Use the source partition id as a tiebreaker so that duplicate rows can span range partitions.
        source_df = select_id_and_text(docs).withColumn("origin", spark_partition_id())
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        sorted_df = (
            source_df.repartitionByRange(*sort_keys, "origin")
            .drop("origin")
            .sortWithinPartitions(*sort_keys)
        )
        chunks = sorted_df.mapInArrow(
            partial(_encode_shard, tokenizer, end_id, codec),
            from_arrow_schema(_CHUNK_SCHEMA),
        )
        chunks.write.options(**_PARQUET_OPTIONS).parquet(f"{self.folder}/chunks")

        # There is one shard per write task, which bounds the size of both the unpartitioned window and the broadcast.
        shard_sizes = self._chunks().groupBy("shard").agg(F.sum("n_ids").alias("size"))
        shard_starts = shard_sizes.select(
            "shard",
            (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("base"),
        )
        joined_df = self._chunks().join(broadcast(shard_starts), "shard")
        joined_df.select(
            "shard",
            "shard_offset",
            (col("base") + col("shard_offset")).alias("start"),
            "n_ids",
            "n_bytes",
            size("doc_ids").alias("n_documents"),
            array_min("doc_ids").alias("first_doc_id"),
            array_max("doc_ids").alias("last_doc_id"),
        ).write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Read the index, with one row per chunk. ``start`` is the chunk's global token offset."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``, including the end id."""
        add_library_to_worker_path(self.spark)
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._placed(self._chunks()).mapInArrow(_decode_documents, schema)

    def between(self, start: int, stop: int) -> DataFrame:
        """Read the token ids at offsets ``[start, stop)``, as one row (``start``, ``ids``) per overlapping chunk.

        Chunks are pruned using the index, and only the blocks that overlap the range are decompressed.
        """
        add_library_to_worker_path(self.spark)
        overlaps = greatest("start", lit(start)) < least(
            col("start") + col("n_ids"), lit(stop)
        )
        chunk_key = struct("shard", "shard_offset")
        first, last = (
            self.index().where(overlaps).agg(F.min(chunk_key), F.max(chunk_key)).first()
        )
        predicate = lit(False)
        if first is not None:
            shard = col("shard")
            offset = col("shard_offset")
            at_or_after_first = (shard > first.shard) | (
                (shard == first.shard) & (offset >= first.shard_offset)
            )
            predicate = at_or_after_first & (
                (shard < last.shard)
                | ((shard == last.shard) & (offset <= last.shard_offset))
            )
        chunks = self._placed(
            self._chunks().where(predicate).drop("doc_ids", "lengths")
        )
        return chunks.mapInArrow(
            partial(_decode_range, start, stop), "start bigint, ids binary"
        )

    def _chunks(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(
            f"{self.folder}/chunks"
        )

    def _placed(self, chunks: DataFrame) -> DataFrame:
        shard_starts = (
            self.index().where(col("shard_offset") == 0).select("shard", "start")
        )
        joined_df = chunks.join(broadcast(shard_starts), "shard")
        return joined_df.withColumn("start", col("start") + col("shard_offset"))


def _encode_shard(
    tokenizer: TokenizerFile,
    end_id: int,
    codec: PlaneCodec,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        ids, offsets = tokenizer.encoder().encode(rows["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        blocks = [
            codec.compress(ids[start : start + codec.block_ids])
            for start in range(0, len(ids), codec.block_ids)
        ]
        chunk = {
            "shard": TaskContext.get().partitionId(),
            "shard_offset": shard_offset,
            "n_ids": len(ids),
            "n_bytes": sum(len(frame) for block in blocks for frame in block),
            "block_ids": codec.block_ids,
            "plane_bits": codec.plane_bits,
            "doc_ids": rows["doc_id"].to_pylist(),
            "lengths": np.diff(offsets) + 1,
            "blocks": blocks,
        }
        yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)
        shard_offset += len(ids)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row_index, 1).to_pylist()[0]
        for batch in batches
        for row_index in range(len(batch))
    )


def _decode_chunk(chunk: dict, start: int, stop: int) -> np.ndarray:
    """Decode the token ids at offsets ``[start, stop)`` within a chunk."""
    codec = PlaneCodec(chunk["block_ids"], chunk["plane_bits"])
    block_size = chunk["block_ids"]
    blocks = [
        codec.decompress(
            chunk["blocks"][block_index],
            min(block_size, chunk["n_ids"] - block_index * block_size),
        )
        for block_index in range(start // block_size, -(-stop // block_size))
    ]
    return np.concatenate(blocks)[start % block_size :][: stop - start]


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        offsets = lengths_to_offsets(np.array(chunk["lengths"]))
        byte_offsets = pa.array(offsets * ID_TYPE.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(_decode_chunk(chunk, 0, chunk["n_ids"]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                "start": chunk["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
                ),
            }
        )


def _decode_range(
    start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        overlap_start = max(start, chunk["start"])
        ids = _decode_chunk(
            chunk,
            overlap_start - chunk["start"],
            min(stop - chunk["start"], chunk["n_ids"]),
        )
        yield pa.record_batch({"start": [overlap_start], "ids": [ids.tobytes()]})
