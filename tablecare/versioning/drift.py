"""Detect schema drift: tables whose schema differs from the most common one across databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    greatest,
    isnull,
    min_by,
    struct,
)

from tablecare.functions.images import row_hashes
from tablecare.operators.joins import lookup_join, materialize_if_large
from tablecare.sources.working import materialize
from tablecare.versioning.snapshots import in_public_schema, latest_snapshot


def find_baseline_schemas(columns: DataFrame) -> DataFrame:
    """For each table, return the first database (by name) with the most common schema, and its column count.

    A schema is treated as a set of (column name, type) pairs and reduced to an order-independent 128-bit
    fingerprint, which avoids collecting all of a table's columns in one place.
    """
    hash_aggs = [
        bit_xor(hash_col) for hash_col in row_hashes(["column_name", "data_type"])
    ]
    fingerprints = columns.groupBy("db_name", "table_name").agg(
        array(*hash_aggs).alias("fingerprint"), count("*").alias("standard_columns")
    )
    schema_counts = fingerprints.groupBy(
        "table_name", "fingerprint", "standard_columns"
    ).agg(count("*").alias("databases"), F.min("db_name").alias("standard_db"))
    baseline = min_by(
        struct("standard_db", "standard_columns"),
        struct(-col("databases"), "standard_db"),
    )
    return (
        schema_counts.groupBy("table_name")
        .agg(baseline.alias("best"))
        .select("table_name", "best.*")
    )


def find_drift(catalog: DataFrame) -> DataFrame:
    """Return current public tables that differ from their baseline, with missing, extra and retyped column counts."""
    current = latest_snapshot(catalog, in_public_schema())
    columns = materialize(
        current.select("db_name", "table_name", "column_name", "data_type")
    )
    baselines = materialize(find_baseline_schemas(columns))

    baseline_keys = baselines.select(col("standard_db").alias("db_name"), "table_name")
    baseline_columns = lookup_join(
        columns, baseline_keys, ["db_name", "table_name"], "left_semi"
    ).select("table_name", "column_name", col("data_type").alias("standard_type"))
    joined = lookup_join(
        columns, materialize_if_large(baseline_columns), ["table_name", "column_name"]
    )
    counts = joined.groupBy("db_name", "table_name").agg(
        count("standard_type").alias("shared_columns"),
        count_if(isnull("standard_type")).alias("extra_columns"),
        count_if(col("data_type") != col("standard_type")).alias("retyped_columns"),
    )
    table_diffs = lookup_join(
        counts, baselines, ["table_name"], "inner", skewed_like=columns
    ).select(
        "db_name",
        "table_name",
        "standard_db",
        (col("standard_columns") - col("shared_columns")).alias("missing_columns"),
        "extra_columns",
        "retyped_columns",
    )
    return table_diffs.filter(
        greatest("missing_columns", "extra_columns", "retyped_columns") > 0
    )
