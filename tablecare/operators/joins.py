"""Joins that preserve or fan out the rows of a large, possibly skewed table.

Jobs that only need totals aggregate before joining and do not need this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tablecare.operators.skew import HotKeys, find_hot_keys, find_high_fan_out_keys
from tablecare.operators.windows import Preceding, over_groups
from tablecare.session import (
    get_parallelism,
    get_shuffle_partitions,
    partitions_for_rows,
)
from tablecare.sources.working import materialize

_PART, _KEY = "_part", "_lookup_key"
_LOOKUP_JOINS = ("inner", "left", "left_semi", "left_anti")
_MAX_BROADCAST_ROWS = 1_000_000

# Approximate lower bound on a key's size on disk, used to skip the row count for the smallest dimensions.
_MIN_BYTES_PER_KEY = 1

# The Bloom filter is stored as a table of 64-bit words. Saturation adds false positives, but never false negatives.
_BLOOM_FILTER_JOINS = ("inner", "left_semi", "left_anti")
_KEYS_PER_WORD = 4
_MAX_BLOOM_FILTER_WORDS = 2**19


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is based on the sizes of its source files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a small extract of a large table, so that the table is read once and joins use the actual size.

    The optimizer estimates a filter or an aggregate to be about as large as its input, however few rows it returns.
    """
    return df if fits_broadcast(df) else materialize(df)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The result has the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``dimension`` that has few rows per key.

    A dimension within the broadcast threshold is broadcast, unless it is found to have over a million rows: the
    threshold is based on compressed bytes, and a hash table of narrow rows is many times larger.

    Otherwise a shuffle join is used and only the hot keys are salted: their rows are split across salt values, and
    their dimension rows are replicated for each salt. Large inputs get one task per ``spark.tablecare.taskRows``
    rows, which bounds the memory per task.

    When ``df`` is expensive to compute, pass a plain table as ``skewed_like`` to use for hot key detection instead.
    It may contain only a subset of the key columns.
    """
    if how not in _LOOKUP_JOINS:
        raise ValueError(f"how must be one of {_LOOKUP_JOINS}, not {how!r}")
    if fits_broadcast(dimension):
        if _fits_broadcast_row_limit(dimension):
            return _join(df, broadcast(dimension), keys, how, null_safe)
        # Without the hint, Spark would still broadcast the dimension because of its small size in bytes.
        dimension = dimension.hint("merge")
    hot_keys = find_hot_keys(df if skewed_like is None else skewed_like, keys)
    return _shuffle_lookup_join(df, dimension, keys, how, hot_keys, null_safe)


def sparse_lookup_join(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``lookup_join`` optimized for few matching rows, such as a join of a table to its changed keys.

    If the dimension is too large to broadcast, a Bloom filter of bounded size is broadcast instead. Only rows that
    pass the filter are shuffled and joined; the rest are known to have no match. Both sides should be cheap to rescan.
    """
    if how not in _BLOOM_FILTER_JOINS:
        raise ValueError(f"how must be one of {_BLOOM_FILTER_JOINS}, not {how!r}")
    if df.select(*keys).dtypes != dimension.select(*keys).dtypes:
        # Equal values only have equal hashes if their types also match.
        return lookup_join(df, dimension, keys, how)
    dimension_count = dimension.count()
    if fits_broadcast(dimension) and dimension_count <= _MAX_BROADCAST_ROWS:
        return df.join(broadcast(dimension), list(keys), how)

    candidate_df, unmatched_df = _split_by_bloom_filter(
        df,
        dimension,
        keys,
        min(dimension_count // _KEYS_PER_WORD + 1, _MAX_BLOOM_FILTER_WORDS),
    )
    joined_df = _shuffle_lookup_join(
        candidate_df,
        dimension.hint("merge"),
        keys,
        how,
        find_hot_keys(df, keys),
        null_safe=False,
    )
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, tasks: int | None = None
) -> DataFrame:
    """Run an inner join whose output is far larger than its inputs, such as a role's members with its privileges.

    Work is balanced by output size: the larger side of a high fan-out key is salted, and the smaller side is
    replicated for each salt. The partition count is fixed, or Spark would coalesce the small input partitions.

    A small ``right`` is broadcast, unless ``tasks`` requests a shuffle with that many partitions. It is counted first,
    because the optimizer's estimate does not account for rows added by an explode.
    """
    should_broadcast = (
        tasks is None and fits_broadcast(right) and right.count() <= _MAX_BROADCAST_ROWS
    )
    tasks = tasks or get_parallelism(left.sparkSession)
    if should_broadcast:
        return left.repartition(tasks, *left.columns).join(broadcast(right), list(keys))

    def salt_and_repartition(
        df: DataFrame, salted_keys: HotKeys, replicated_keys: HotKeys
    ) -> DataFrame:
        salted_df = df.withColumn(_PART, _row_salt(df, salted_keys))
        salts = when(replicated_keys.is_hot(), _all_salts(replicated_keys)).otherwise(
            array(_PART)
        )
        return salted_df.withColumn(_PART, explode(salts)).repartition(
            tasks, *keys, _PART
        )

    left_hot_keys, right_hot_keys = find_high_fan_out_keys(left, right, keys)
    # Without the hint, Spark would still broadcast a side that it estimates to be small.
    salted_right = salt_and_repartition(right, right_hot_keys, left_hot_keys).hint(
        "merge"
    )
    return (
        salt_and_repartition(left, left_hot_keys, right_hot_keys)
        .join(salted_right, [*keys, _PART])
        .drop(_PART)
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add to each distinct row the latest ``value_col`` in ``history`` for its key at or before its ``time_col``.

    Both sides are unioned into one sequence per key, so the cost is that of a sort. A join on the keys with a
    time predicate would pair each row with its key's entire history. ``skewed_like`` replaces ``df`` for hot key
    detection, as in ``lookup_join``, and must also contain ``time_col``.
    """
    updates_df = history.select(
        *keys, time_col, col(value_col).alias("_setting"), lit(False).alias("_asks")
    )
    combined_df = df.withColumn("_asks", lit(True)).unionByName(
        updates_df, allowMissingColumns=True
    )
    if skewed_like is not None:
        common_cols = [
            name for name in (*keys, time_col) if name in skewed_like.columns
        ]
        skewed_like = skewed_like.select(*common_cols).unionByName(
            history.select(*common_cols)
        )

    order_by = [time_col, "_asks", *df.drop(time_col, *keys).columns]
    window_exprs = {value_col: Preceding(col("_setting"))}
    filled_df = over_groups(
        combined_df,
        keys,
        order_by,
        window_exprs,
        distinct=True,
        skewed_like=skewed_like,
    )
    return filled_df.filter("_asks").drop("_asks", "_setting")


def _fits_broadcast_row_limit(dimension: DataFrame) -> bool:
    can_skip_count = (
        estimated_bytes(dimension) <= _MAX_BROADCAST_ROWS * _MIN_BYTES_PER_KEY
    )
    return can_skip_count or dimension.count() <= _MAX_BROADCAST_ROWS


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    return (
        null_safe_join(left, right, keys, how)
        if null_safe
        else left.join(right, list(keys), how)
    )


def _repartition_and_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    tasks: int,
) -> DataFrame:
    """Join like ``_join``, shuffling each side once into ``tasks`` partitions."""
    if null_safe:
        # Structs of the same type compare equal even if they contain null fields.
        join_key = struct(*keys).cast(
            left.select(*keys).union(right.select(*keys)).schema.toNullable()
        )
        left = left.withColumn(_KEY, join_key)
        right = right.withColumn(_KEY, join_key).drop(*keys)
        return _repartition_and_join(left, right, [_KEY], how, False, tasks).drop(_KEY)
    left = left.repartition(tasks, *keys)
    right = right.repartition(tasks, *keys)
    if how in ("inner", "left"):
        return left.join(right, list(keys), how)
    # Use a left join: Spark would push a semi or anti join below the repartition and plan its own shuffle for it.
    right_keys_df = right.select(*keys).distinct().withColumn("_found", lit(True))
    joined_df = left.join(right_keys_df.hint("merge"), list(keys), "left")
    return joined_df.filter(
        isnull("_found") if how == "left_anti" else isnotnull("_found")
    ).drop("_found")


def _shuffle_lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
    null_safe: bool,
) -> DataFrame:
    """Salt hot keys and size partitions by row count: compressed bytes underestimate sort memory for narrow rows."""
    spark = df.sparkSession
    min_partitions = partitions_for_rows(spark, hot_keys.table_rows)

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        if min_partitions <= spark.sparkContext.defaultParallelism:
            return _join(left, right, on, how, null_safe)
        return _repartition_and_join(
            left,
            right,
            on,
            how,
            null_safe,
            max(min_partitions, get_shuffle_partitions(spark)),
        )

    if not hot_keys:
        return join(df, dimension, keys)
    salted_df = df.withColumn(_PART, _row_salt(df, hot_keys))
    replicated_dimension = dimension.withColumn(_PART, explode(_all_salts(hot_keys)))
    return join(salted_df, replicated_dimension, [*keys, _PART]).drop(_PART)


def _split_by_bloom_filter(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches. Each dimension key sets three bits of one word."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    bloom_filter = dimension.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined_df = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def _row_salt(df: DataFrame, hot_keys: HotKeys) -> Column:
    # The partition id spreads even identical rows. Unlike a random number, it is stable across task retries.
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), hot_keys.part_count())
    return when(hot_keys.is_hot(), salt).otherwise(0)


def _all_salts(hot_keys: HotKeys) -> Column:
    return sequence(lit(0), hot_keys.part_count() - 1)
