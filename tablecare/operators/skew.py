"""Skew detection: find hot keys with too many rows for one task, and split points for dividing their rows.

The results only affect how operators distribute their work. Operators process every row and produce the same
output regardless of which keys are considered hot or where the split points fall.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    desc,
    get,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tablecare.functions.images import parse_image, row_image
from tablecare.session import get_shuffle_partitions

HOT_ROWS_SETTING = "spark.tablecare.hotKeyRows"
_DEFAULT_HOT_ROWS = 50_000

# Expected number of sampled rows for the smallest hot key.
_SAMPLES_PER_HOT_KEY = 100

# Hot keys are split into buckets well below a task's share of rows, so that one task can handle several buckets.
_PARTS_PER_TASK = 16
_MAX_PARTS = 2**16


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key. ``parts`` maps each one's hash to a number of buckets of about ``part_rows`` rows.

    ``table_rows`` is the estimated total row count, including non-hot keys, if the table was sampled.
    """

    key: StructType
    parts: Mapping[int, int]
    part_rows: float
    table_rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.parts)

    def is_hot(self) -> Column:
        """Return whether a row's key is hot. Null is treated like any other value."""
        return _key_hash(self.key).isin(*self.parts)

    def part_count(self) -> Column:
        """Return the number of buckets for a row's key, which is 1 unless the key is hot.

        Spark scans a literal map linearly, but evaluates ``isin`` with a hash lookup. Counts are therefore rounded up
        to powers of two, which leaves only a few ``isin`` lists regardless of the number of hot keys.
        """
        hashes_by_count = defaultdict(list)
        for key_hash, num_buckets in self.parts.items():
            hashes_by_count[1 << (num_buckets - 1).bit_length()].append(key_hash)
        counts = [
            when(_key_hash(self.key).isin(*hashes), count)
            for count, hashes in hashes_by_count.items()
        ]
        return coalesce(*counts, lit(1)).cast("bigint")


@dataclass(frozen=True, eq=False)
class SplitPoints:
    """Boundaries that split the sorted rows of hot keys into contiguous buckets.

    ``place`` is a struct of a row's key hash and sort columns, and ``images`` holds the sorted boundaries as JSON.
    """

    hot: HotKeys
    place: Column
    images: Sequence[str]

    @property
    def has_ties(self) -> bool:
        """Whether a boundary is duplicated, meaning that many rows share a sort key and cannot be split."""
        return len(set(self.images)) < len(self.images)

    def with_part(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a bucket id column: the number of boundaries before each hot row, or 0 for all other rows."""
        keyed_df = df.withColumn("_place", when(self.hot.is_hot(), self.place))
        bounds = parse_image(
            lit(f"[{','.join(self.images)}]"),
            ArrayType(keyed_df.schema["_place"].dataType),
        )
        bucket_id = count_leading(
            bounds, len(self.images), lambda bound: bound < col("_place")
        )
        return keyed_df.withColumn(
            output_col, when(isnull("_place"), 0).otherwise(bucket_id)
        ).drop("_place")


def count_leading(
    sorted_array: Column, length: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading elements of a sorted array that satisfy ``predicate``, using binary search."""
    strides = lit([2**power for power in range(length.bit_length(), -1, -1)])

    def advance(acc: Column, stride: Column) -> Column:
        candidate = acc + stride
        return when(
            (candidate <= length) & predicate(get(sorted_array, candidate - 1)),
            candidate,
        ).otherwise(acc)

    return aggregate(strides, lit(0), advance)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with at least ``spark.tablecare.hotKeyRows`` rows and at least half the average rows per partition.

    Only the ``keys`` present in ``df`` are read, and only a sample is shuffled. At most twice as many keys as
    there are partitions can reach that size, which bounds the data collected to the driver.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    threshold = _get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_schema = StructType([df.schema[name] for name in keys if name in df.columns])

    sample_df = df.select(_key_hash(key_schema).alias("key_hash")).sample(
        fraction, seed=0
    )
    frequent_df = (
        sample_df.rollup("key_hash")
        .count()
        .filter(col("count") >= min(threshold, _SAMPLES_PER_HOT_KEY))
    )
    counts = dict(
        frequent_df.orderBy(desc("count"), "key_hash")
        .limit(2 * num_partitions + 1)
        .collect()
    )
    sample_size = counts.pop(None, 0)
    bucket_size = sample_size / min(_PARTS_PER_TASK * num_partitions, _MAX_PARTS)
    buckets = {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in counts.items()
        if count >= sample_size / num_partitions / 2
    }
    return HotKeys(key_schema, buckets, bucket_size / fraction, sample_size / fraction)


def find_high_fan_out_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    """Return the keys to salt on each side: those with a very large join output, even if both inputs are small.

    A key is salted on the side that has more of its rows. Only twice as many keys as there are partitions are
    considered, since any further key produces less than half the average rows per partition.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    key_schema = left.select(*keys).schema
    key_hash = _key_hash(key_schema).alias("key_hash")
    hashes_df = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    key_stats_df = hashes_df.groupBy("key_hash").agg(
        (left_count.cast("double") * right_count).alias("joined"),
        greatest(left_count, right_count).alias("larger_side"),
        (left_count >= right_count).alias("cut_left"),
    )
    high_fan_out_df = key_stats_df.filter(
        col("joined") >= _get_hot_key_threshold(left.sparkSession)
    )
    top_key_stats = (
        high_fan_out_df.orderBy(desc("joined")).limit(2 * num_partitions).collect()
    )

    bucket_size = sum(stats.joined for stats in top_key_stats) / min(
        _PARTS_PER_TASK * num_partitions, _MAX_PARTS
    )
    left_buckets, right_buckets = {}, {}
    for stats in top_key_stats:
        buckets = left_buckets if stats.cut_left else right_buckets
        buckets[stats.key_hash] = min(
            math.ceil(stats.joined / bucket_size), stats.larger_side
        )
    return HotKeys(key_schema, left_buckets, bucket_size), HotKeys(
        key_schema, right_buckets, bucket_size
    )


def find_split_points(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> SplitPoints:
    """Find split points for the hot keys' rows, sorted by ``order_by``, by sampling about one row per bucket."""
    sort_cols = [_key_hash(hot_keys.key).alias("_key_hash"), *map(col, order_by)]
    sample_df = (
        df.filter(hot_keys.is_hot())
        .select(*sort_cols)
        .sample(min(1.0, 1 / hot_keys.part_rows), seed=0)
    )
    sorted_df = sample_df.orderBy(*sample_df.columns).limit(
        2 * sum(hot_keys.parts.values())
    )
    images = [
        image for (image,) in sorted_df.select(row_image(sample_df.columns)).collect()
    ]
    return SplitPoints(hot_keys, struct(*sort_cols), images)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))


def _key_hash(key_schema: StructType) -> Column:
    # Equal values only have equal hashes if their types also match.
    return xxhash64(*[col(field.name).try_cast(field.dataType) for field in key_schema])
