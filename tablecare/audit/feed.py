"""The change data capture (CDC) feed: full-row upserts and deletes for multiple tables, ordered by ``seq``.

Each record contains a table name and that table's columns. A table's key is its first column. Records may
be duplicated or arrive out of order, and they do not include before images.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from tablecare.errors import SchemaError
from tablecare.functions.stamps import timestamp_ntz_literal
from tablecare.operators.keyed import latest_per_key, merge_changes
from tablecare.sources.schemas import find_schema_mismatches


def get_key_column(table: DataFrame) -> str:
    """Return the name of the table's key column."""
    return table.columns[0]


def record_key(tables: Mapping[str, DataFrame]) -> Column:
    """Return each record's key value for its target table, or null if that table is not in ``tables``."""
    return coalesce(
        *[
            when(col("table_name") == name, col(get_key_column(table)))
            for name, table in tables.items()
        ]
    )


def validate_feed_schema(feed: DataFrame, tables: Mapping[str, DataFrame]) -> None:
    """Raise ``SchemaError`` unless the feed schema is compatible with every column of the tables."""
    mismatches = [
        f"for {name}, {mismatch}"
        for name, table in tables.items()
        for mismatch in find_schema_mismatches(feed.schema, table.schema)
    ]
    if mismatches:
        raise SchemaError(
            f"the change feed does not fit its tables: {'; '.join(mismatches)}"
        )


def rejected_records(feed: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct records with a null key or an unknown table, each with its rejection ``reason``."""
    reason = when(col("table_name").isin(*tables), "null_key").otherwise(
        "unknown_table"
    )
    return (
        feed.filter(record_key(tables).isNull()).distinct().withColumn("reason", reason)
    )


def get_table_records(feed: DataFrame, table_name: str, table: DataFrame) -> DataFrame:
    """Return one table's valid records with ``seq``, ``is_delete``, ``changed_at`` and the table's columns."""
    valid_records = feed.filter(
        (col("table_name") == table_name) & isnotnull(get_key_column(table))
    )
    return valid_records.select("seq", "is_delete", "changed_at", *table.columns)


def get_min_seq_since(records: DataFrame, timestamp: datetime) -> int | None:
    """Return the lowest ``seq`` of the records or audit entries changed at or after ``timestamp``, if any."""
    return (
        records.filter(col("changed_at") >= timestamp_ntz_literal(timestamp))
        .agg(F.min("seq"))
        .first()[0]
    )


def apply_changes(table: DataFrame, records: DataFrame) -> DataFrame:
    """Merge the latest record per key, by ``seq``, into the table. The merge is idempotent."""
    keys = [get_key_column(table)]
    return merge_changes(
        table,
        latest_per_key(records.select("seq", "is_delete", *table.columns), keys, "seq"),
        keys,
    )
