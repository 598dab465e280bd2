"""Table equality checks. Row order is ignored, duplicates are counted, and comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit, when

from tablecare.errors import VerificationError
from tablecare.functions.images import row_hashes
from tablecare.operators.grouping import aggregate_small_groups
from tablecare.operators.reports import aggregate_rows, with_labels, total, union_all

_ORIGIN = "_origin"


def has_same_columns(source: DataFrame, copy: DataFrame) -> bool:
    """Return whether both DataFrames have the same column names and types."""
    return sorted(source.dtypes) == sorted(copy.dtypes)


def compare_checksums(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return one row with ``source_rows``, ``restored_rows`` and ``verified``, using one scan and no row shuffle.

    The 128-bit row hashes of the source are summed and those of the copy are subtracted.
    """

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return with_labels(
            df.select(*row_hashes(sorted(df.columns))).toDF("high", "low"), sign=sign
        )

    def sums_to_zero(value: Column) -> Column:
        return total(value.cast("decimal(20,0)") * col("sign")) == 0

    verified = (
        lit(has_same_columns(source, copy))
        & sums_to_zero(lit(1))
        & sums_to_zero(col("high"))
        & sums_to_zero(col("low"))
    )
    hashes_df = hash_rows(source, 1).union(hash_rows(copy, -1))
    return hashes_df.agg(
        count_if(col("sign") > 0).alias("source_rows"),
        count_if(col("sign") < 0).alias("restored_rows"),
        verified.alias("verified"),
    )


def require_same_rows(source: DataFrame, copy: DataFrame) -> None:
    """Raise ``VerificationError`` if the checksums of the source and the copy differ."""
    result = compare_checksums(source, copy).first()
    if not result.verified:
        raise VerificationError(
            f"the copy ({result.restored_rows} rows) differs from its source ({result.source_rows} rows)"
        )


def compare_rows(source: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact counts of missing and extra rows for each named copy.

    Both counts are null for a copy with a different schema. The source is shuffled once regardless of the number of
    copies, using one task per ``spark.tablecare.taskRows`` rows if it is large.
    """
    tables = [source, *copies.values()]
    source_count, *copy_counts = [
        col(f"_count_{index}") for index in range(len(tables))
    ]

    def build_metrics(copy: DataFrame, copy_count: Column) -> dict[str, Column]:
        schemas_match = lit(has_same_columns(source, copy))
        missing = total(greatest(source_count - copy_count, lit(0)))
        extra = total(greatest(copy_count - source_count, lit(0)))
        return {
            "source_rows": total(source_count),
            "restored_rows": total(copy_count),
            "same_columns": schemas_match,
            "missing_rows": when(schemas_match, missing),
            "extra_rows": when(schemas_match, extra),
            "verified": schemas_match & (missing == 0) & (extra == 0),
        }

    metrics_by_copy = {
        name: build_metrics(copy, count)
        for (name, copy), count in zip(copies.items(), copy_counts)
    }
    return aggregate_rows(_count_row_occurrences(tables), "copy_name", metrics_by_copy)


def _count_row_occurrences(tables: Sequence[DataFrame]) -> DataFrame:
    """Count each distinct row per table. Tables whose schema differs from the first are totaled in one extra row."""
    source = tables[0]
    counts = [
        count_if(col(_ORIGIN) == index).alias(f"_count_{index}")
        for index in range(len(tables))
    ]
    matching_dfs, mismatched_dfs = [], []
    for index, df in enumerate(tables):
        (matching_dfs if has_same_columns(source, df) else mismatched_dfs).append(
            df.withColumn(_ORIGIN, lit(index))
        )
    counts_df = aggregate_small_groups(
        union_all(matching_dfs), source.columns, counts, group_rows=len(matching_dfs)
    )
    if not mismatched_dfs:
        return counts_df
    mismatched_counts_df = union_all(df.select(_ORIGIN) for df in mismatched_dfs).agg(
        *counts
    )
    return counts_df.unionByName(mismatched_counts_df, allowMissingColumns=True)
