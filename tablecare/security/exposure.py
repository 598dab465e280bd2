"""Detect protected columns and sensitive data exposed as plaintext."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, count, count_if

from tablecare.functions.text import ascii_lower, contains_email
from tablecare.operators.reports import aggregate_rows
from tablecare.versioning.snapshots import latest_snapshot

# Keywords in a column name that suggest its content is protected.
PROTECTED_COLUMN_KEYWORDS = ("encrypt", "hash", "secret")


def protected_columns(
    catalog: DataFrame, keywords: Sequence[str] = PROTECTED_COLUMN_KEYWORDS
) -> DataFrame:
    """Return the columns in each database's latest snapshot whose names contain any of the lowercase keywords."""
    name = ascii_lower(col("column_name"))
    has_keyword = array_contains(
        array(*[name.contains(keyword) for keyword in keywords]), True
    )
    return latest_snapshot(catalog.drop("ordinal_position"), has_keyword).drop(
        "taken_at"
    )


def count_plaintext_emails(df: DataFrame) -> DataFrame:
    """Count the non-null values and the values containing an email address in each string column."""
    metrics_by_column = {
        name: {
            "non_null_values": count(name),
            "exposed_values": count_if(contains_email(col(name))),
        }
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    return aggregate_rows(df, "column_name", metrics_by_column)
