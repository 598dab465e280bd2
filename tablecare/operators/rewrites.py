"""UPDATE and DELETE as DataFrame transformations. Rows where the condition is null do not match."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tablecare.errors import SchemaError


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def update_rows(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag: str | None = None,
) -> DataFrame:
    """Update the matching rows. Assignments are evaluated against the original row and preserve column types.

    ``flag`` optionally names a boolean output column indicating which rows matched.
    """
    unknown_cols = [name for name in assignments if name not in df.columns]
    if unknown_cols:
        raise SchemaError(
            f"cannot assign to unknown columns: {', '.join(unknown_cols)}"
        )
    updated_cols = {
        name: when(condition, value.cast(df.schema[name].dataType)).otherwise(col(name))
        for name, value in assignments.items()
    }
    return df.withColumns(
        updated_cols if flag is None else {**updated_cols, flag: is_true(condition)}
    )


def delete_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows that do not match ``condition``."""
    return df.filter(~is_true(condition))
