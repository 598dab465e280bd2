"""Near-duplicate document detection based on the Hamming distance between SimHash fingerprints.

Each fingerprint is embedded as a vector of per-segment popcounts. Flipping a bit changes one count by one, so the
Manhattan distance between two embeddings is a lower bound on the Hamming distance. A grid-based range join finds
candidate pairs within that distance, and their fingerprints are then compared exactly.

Scanning neighbouring cells is too expensive in this many dimensions, so the axes are split into groups. Points
within distance d differ in at most d groups, so they share a cell in one of the grids that omit d groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tablecare.llm.components import connected_components
from tablecare.llm.texts import (
    add_library_to_worker_path,
    map_texts,
    row_key,
    unique_column_name,
)
from tablecare.operators.joins import lookup_join
from tablecare.session import get_shuffle_partitions
from tablecare.sources.working import materialize

_FINGERPRINT_BITS = 64
_SEED = 42

# Grid resolution is chosen so that a cell holds about this many unrelated fingerprints.
_TARGET_CELL_SIZE = 64
_MAX_GRIDS = 1_000

# Target number of points that a task compares at a time.
_POINTS_PER_BUCKET = 250_000


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: ``shingle_words`` is the shingle size, ``max_distance`` the maximum Hamming distance to match.

    The other two settings only affect performance: ``segment_bits`` is the segment width, and cells with more than
    ``cell_points`` fingerprints are split into tiles of about that size.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    cell_points: int = 8_192

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8)
            or not 0 <= self.max_distance < _FINGERPRINT_BITS // self.segment_bits
        ):
            raise ValueError(
                "segments have 2, 4 or 8 bits, and must outnumber the bits that may differ"
            )
        if self.shingle_words < 1 or self.cell_points < 2:
            raise ValueError(
                "a shingle has at least one word, and a tile at least two points"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the 64-bit SimHash: the strict bitwise majority of the XXH64 shingle hashes, duplicates included.

        Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size is
        treated as a single shingle. Null texts and texts without words get fingerprint 0.
        """
        return map_texts(
            partial(_compute_fingerprints, self.shingle_words), text, "bigint"
        )


def find_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are deduplicated before the search. Texts without words are matched like any others. Rows with a
    null id still connect other rows, and ``component_id`` is null only if every id in the group is null.
    """
    members = _assign_components(docs, config)
    component_ids = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup_join(members, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, keeping the row with the smallest id and all columns.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the remaining columns.
    """
    *key_cols, rank_col = (
        unique_column_name(docs, name) for name in ("id", "content", "rank")
    )
    min_key = F.min(struct(isnull("doc_id"), "key"))["key"]
    keys_to_keep = (
        _assign_components(docs, config)
        .groupBy("component")
        .agg(min_key.alias("key"))
        .select("key.*")
        .toDF(*key_cols)
    )

    # Each task deduplicates its rows before the shuffle, and the join reuses that shuffle.
    tiebreaker = xxhash64(struct("*").dropFields("text").cast("string"))
    keyed = docs.withColumns(
        dict(
            zip(
                [*key_cols, rank_col],
                [row_key()["id"], row_key()["content"], tiebreaker],
            )
        )
    )
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key_cols).orderBy(rank_col))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(keys_to_keep, key_cols)
        .drop(*key_cols, rank_col)
    )


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all matching ``fingerprint`` pairs.

    Each task emits a spanning forest of the pairs it finds, which avoids emitting every pair in a dense group.
    """
    add_library_to_worker_path(fingerprints.sparkSession)
    points = materialize(fingerprints.select("fingerprint").dropna().distinct())
    num_points = points.count()
    grid_masks = _build_grid_masks(num_points, config)
    embedded = points.select("fingerprint", _embedding(config).alias("counts"))
    exploded = embedded.select(
        "*", explode(array(*map(_signed_long_literal, grid_masks))).alias("axes")
    )
    cell_assignments = exploded.select(
        "fingerprint",
        xxhash64("axes", col("counts").bitwiseAND(col("axes"))).alias("cell"),
    )

    num_buckets = max(
        4 * get_shuffle_partitions(points.sparkSession),
        math.ceil(num_points * len(grid_masks) / _POINTS_PER_BUCKET),
    )
    tiled, num_added_rows = _split_skewed_cells(cell_assignments, config.cell_points)
    num_buckets += num_added_rows // _POINTS_PER_BUCKET
    by_bucket = tiled.withColumn("bucket", pmod("cell", lit(num_buckets))).groupBy(
        "bucket"
    )
    return by_bucket.applyInArrow(
        lambda bucket: _spanning_forest(bucket, config), "left bigint, right bigint"
    )


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's id, key, fingerprint and ``component``, the representative fingerprint of its group."""
    fingerprint = config.fingerprint("text").alias("fingerprint")
    fingerprinted = materialize(
        docs.select(col("doc_id").cast("bigint"), row_key().alias("key"), fingerprint)
    )
    components = connected_components(link_fingerprints(fingerprinted, config)).toDF(
        "fingerprint", "component"
    )
    members = lookup_join(fingerprinted, components, ["fingerprint"])
    return materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), _FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
        )
        hashes = np.array(
            [xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _FINGERPRINT_BITS)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)).cast(
        "bigint"
    )


def _embedding(config: SimHashConfig) -> Column:
    """Pack the per-segment popcounts into one integer, each at its segment's bit offset."""
    segment_mask = 2**config.segment_bits - 1
    popcounts = [
        shiftleft(
            bit_count(
                col("fingerprint").bitwiseAND(
                    _signed_long_literal(segment_mask << shift)
                )
            ).cast("bigint"),
            shift,
        )
        for shift in range(0, _FINGERPRINT_BITS, config.segment_bits)
    ]
    return reduce(lambda packed, count: packed.bitwiseOR(count), popcounts)


def _build_grid_masks(num_points: int, config: SimHashConfig) -> list[int]:
    """Build one bitmask per grid to select its embedding axes. Larger inputs get more axis groups and finer grids."""
    width = config.segment_bits
    max_distance = config.max_distance
    num_axes = _FINGERPRINT_BITS // width
    collision_prob = math.comb(2 * width, width) / 4**width
    num_groups = max_distance + 1
    while (
        num_groups < num_axes and math.comb(num_groups + 1, max_distance) <= _MAX_GRIDS
    ):
        if (
            num_points
            * collision_prob ** (num_axes * (num_groups - max_distance) / num_groups)
            <= _TARGET_CELL_SIZE
        ):
            break
        num_groups += 1
    masks = [
        sum(
            (2**width - 1) << (axis * width)
            for axis in range(group, num_axes, num_groups)
        )
        for group in range(num_groups)
    ]
    return [sum(subset) for subset in combinations(masks, num_groups - max_distance)]


def _split_skewed_cells(
    cell_assignments: DataFrame, max_cell_size: int
) -> tuple[DataFrame, int]:
    """Salt oversized cells and create one tile per pair of salts. Return the result and the number of rows added."""
    sizes = (
        cell_assignments.groupBy("cell").count().filter(col("count") > max_cell_size)
    )
    skewed_cells = materialize(
        sizes.withColumn("parts", ceil(2 * col("count") / max_cell_size))
    )
    num_added_rows = skewed_cells.agg(F.sum(col("count") * (col("parts") - 2))).first()[
        0
    ]
    if num_added_rows is None:
        return cell_assignments, 0
    with_parts = lookup_join(
        cell_assignments, skewed_cells.drop("count"), ["cell"]
    ).fillna({"parts": 2})
    salt = pmod(xxhash64("fingerprint"), col("parts"))
    paired = with_parts.withColumn(
        "other", explode(array_remove(sequence(lit(0), col("parts") - 1), salt))
    )
    tile = xxhash64("cell", least(salt, "other"), greatest(salt, "other"))
    return paired.select("fingerprint", tile.alias("cell")), num_added_rows


def _spanning_forest(points: pa.Table, config: SimHashConfig) -> pa.Table:
    _, cell_indices, cell_sizes = np.unique(
        points["cell"].to_numpy(), return_inverse=True, return_counts=True
    )
    order = np.lexsort((cell_indices, cell_sizes[cell_indices]))
    fingerprints = points["fingerprint"].to_numpy()[order]
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(unique_fingerprints))
    for left, right in _find_close_pairs(
        fingerprints.view(np.uint64), cell_sizes[cell_indices[order]], config
    ):
        _union_sets(parents, nodes[left], nodes[right])
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.table(
        {
            "left": unique_fingerprints[_find_roots(parents, non_roots)],
            "right": unique_fingerprints[non_roots],
        }
    )


def _find_close_pairs(
    bits: np.ndarray, cell_sizes: np.ndarray, config: SimHashConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching index pairs, vectorized across cells: adjacent rows first, then rows two apart, and so on.

    Cells must be sorted by size, so that those larger than the current gap always form a suffix of the array.
    """
    # With unary-encoded counts, Manhattan distance reduces to Hamming distance.
    unary = np.zeros_like(bits)
    segment_mask = 2**config.segment_bits - 1
    for shift in range(0, _FINGERPRINT_BITS, config.segment_bits):
        unary |= (
            (np.uint64(1) << np.bitwise_count((bits >> shift) & segment_mask)) - 1
        ) << shift

    for gap in range(1, cell_sizes[-1]):
        start = np.searchsorted(cell_sizes, gap, "right")
        manhattan = np.bitwise_count(unary[start:-gap] ^ unary[start + gap :])
        candidates = start + np.flatnonzero(manhattan <= config.max_distance)
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + gap])
            <= config.max_distance
        ]
        yield matches, matches + gap


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents
