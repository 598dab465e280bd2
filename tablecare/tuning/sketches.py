"""Cardinality and frequency estimates computed in a single scan, shuffling sketches instead of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablecare.operators.reports import aggregate_rows, total

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A large scan produces too many sketches for a single task to merge, so they are merged in groups first.
_MERGE_GROUPS = 512


def estimate_distinct_values(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""
    sketches = {
        name: hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), _DISTINCT_SKETCH_BITS
        )
        for name in df.columns
    }
    metrics_by_column = {
        name: {
            "non_null_values": total(col(name)["values"]),
            "distinct_estimate": hll_sketch_estimate(
                hll_union_agg(col(name)["sketch"])
            ),
        }
        for name in sketches
    }
    return aggregate_rows(
        _sketch_in_groups(df, sketches), "column_name", metrics_by_column
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find values in at least a ``support`` fraction of a column's non-null rows, using frequent-items sketches.

    Top-k counts are computed per partition group and then summed. The combined truncation and sketch error stays
    below a quarter of ``support``, so the reporting threshold is lowered to ``0.75 * support``.
    """
    k = lit(int(10 / support))
    max_tracked = lit(int(30 / support))
    sketches = _sketch_in_groups(
        df,
        {name: call_function("approx_top_k", name, k, max_tracked) for name in columns},
    )

    # Replace the sketch's null entry with a sentinel entry that holds the non-null count.
    non_null_items = F.filter("summary.sketch", lambda entry: entry["item"].isNotNull())
    entries = concat(
        non_null_items,
        array(struct(lit(None).alias("item"), col("summary.values").alias("count"))),
    )
    partial_counts = sketches.unpivot(
        [], list(columns), "column_name", "summary"
    ).select("column_name", inline(entries))
    counts = partial_counts.groupBy("column_name", col("item").alias("key_value")).agg(
        F.sum("count").alias("estimated_rows")
    )

    estimate = col("estimated_rows")
    non_null_count = F.max(when(isnull("key_value"), estimate)).over(
        Window.partitionBy("column_name")
    )
    counts_with_total = counts.withColumn("non_null_rows", non_null_count)
    return counts_with_total.filter(
        isnotnull("key_value") & (estimate >= 0.75 * support * col("non_null_rows"))
    )


def _sketch_in_groups(df: DataFrame, sketches: Mapping[str, Column]) -> DataFrame:
    """Aggregate each column per partition group into a struct of its non-null count (``values``) and ``sketch``."""
    summaries = [
        struct(count(name).alias("values"), sketch.alias("sketch")).alias(name)
        for name, sketch in sketches.items()
    ]
    return df.groupBy((spark_partition_id() % _MERGE_GROUPS).alias("_group")).agg(
        *summaries
    )
