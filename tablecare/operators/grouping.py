"""Aggregation by high-cardinality keys that are nearly unique, such as entire rows.

Spark runs a partial aggregation in each input task. With such keys it reduces nothing, and the task holds all its rows
in memory, many times the size of its input files. Rows are therefore repartitioned first, based on the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from tablecare.operators.joins import fits_broadcast
from tablecare.operators.skew import find_hot_keys
from tablecare.session import partitions_for_rows


def aggregate_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    group_rows: int = 1,
) -> DataFrame:
    """Compute ``aggregates`` per key, with at most about ``spark.tablecare.taskRows`` groups per task.

    ``group_rows`` is the typical group size. Hot keys are still partially aggregated before the shuffle, so that
    their rows never all land in one task.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates)

    if fits_broadcast(df):
        return aggregate(df)
    hot_keys = find_hot_keys(df, keys)
    num_partitions = partitions_for_rows(
        df.sparkSession, hot_keys.table_rows / group_rows
    )
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return aggregate(df)
    if not hot_keys:
        return aggregate(df.repartition(num_partitions, *keys))
    non_hot_df = df.filter(~hot_keys.is_hot()).repartition(num_partitions, *keys)
    return aggregate(non_hot_df).unionByName(aggregate(df.filter(hot_keys.is_hot())))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a table in which most rows are unique."""
    return aggregate_small_groups(df, df.columns, [count("*").alias("_copies")]).drop(
        "_copies"
    )
