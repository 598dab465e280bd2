"""Catalog snapshots. A snapshot is the set of catalog rows with the same ``db_name`` and ``taken_at``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tablecare.operators.joins import lookup_join, materialize_if_large
from tablecare.operators.windows import RunningCount, over_groups

SNAPSHOT_KEY = ("db_name", "taken_at")
COLUMN_COUNT_SCHEMA = (
    "db_name STRING, taken_at TIMESTAMP_NTZ, table_name STRING, column_count INT"
)


def in_public_schema() -> Column:
    """Return a predicate for catalog rows in the ``public`` schema, which contains the application's tables."""
    return col("table_schema") == "public"


def latest_snapshot(catalog: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Return each database's latest snapshot, optionally filtered by ``predicate``.

    The latest snapshot is determined from the unfiltered catalog.
    """
    latest = materialize_if_large(
        catalog.groupBy("db_name").agg(F.max("taken_at").alias("taken_at"))
    )
    return lookup_join(
        catalog if predicate is None else catalog.filter(predicate),
        latest,
        SNAPSHOT_KEY,
        "left_semi",
    )


def list_current_columns(catalog: DataFrame) -> DataFrame:
    """Return each database's current public columns, with a ``line_no`` ordered by table and ordinal position."""
    current = latest_snapshot(catalog, in_public_schema())
    columns = current.select(
        "db_name",
        "table_name",
        "column_name",
        "ordinal_position",
        "data_type",
        "taken_at",
    )
    order_by = ["table_name", "ordinal_position", "column_name"]
    return over_groups(
        columns, ["db_name"], order_by, {"line_no": RunningCount()}, skewed_like=catalog
    )


def count_objects(catalog: DataFrame) -> DataFrame:
    """Count tables and columns per schema in each database's latest snapshot."""
    current = latest_snapshot(
        catalog.select(*SNAPSHOT_KEY, "table_schema", "table_name")
    )
    per_schema = current.groupBy(*SNAPSHOT_KEY, "table_schema")
    return per_schema.agg(
        count_distinct("table_name").alias("table_count"),
        count("*").alias("column_count"),
    )


def count_columns(catalog: DataFrame) -> DataFrame:
    """Count columns per table and snapshot. ``catalog`` must already be filtered to a single schema."""
    return catalog.groupBy(*SNAPSHOT_KEY, "table_name").agg(
        count("*").cast("int").alias("column_count")
    )
