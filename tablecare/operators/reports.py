"""Helpers for building small aggregate reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 rather than null when there are none."""
    return coalesce(F.sum(column), lit(0))


def aggregate_rows(
    rows: DataFrame, label_col: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute multiple aggregates in one scan and unpivot them into rows, even if the input is empty.

    ``aggs_by_label`` maps each output row's ``label_col`` value to that row's named aggregates.
    """
    structs = [
        struct(
            lit(label).alias(label_col),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        for label, aggregates in aggs_by_label.items()
    ]
    return rows.agg(array(*structs).alias("_lines")).select(inline("_lines"))


def metrics(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per aggregate, with its name in ``metric`` and its ``value`` cast to string."""
    aggs_by_label = {
        metric: {"value": aggregate.cast("string")}
        for metric, aggregate in aggregates.items()
    }
    return aggregate_rows(rows, "metric", aggs_by_label)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    row_count = count("*").alias("row_count")
    return union_all(
        with_labels(df.agg(row_count), table_name=name) for name, df in tables.items()
    )


def with_labels(rows: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend a literal column for each label."""
    return rows.select(*[lit(value).alias(name) for name, value in labels.items()], "*")
