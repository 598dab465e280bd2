"""Snapshot comparison for auditing tables that have no change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablecare.operators.keyed import changed_columns, diff_tables
from tablecare.sources.stored import StoredTable


def write_snapshot_diff(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    keys: Sequence[str],
    target: StoredTable,
) -> DataFrame:
    """Write the net changes with full row images, and return each change's ``op`` and ``changed_columns``.

    Snapshots with null or duplicate keys are rejected.
    """
    stored_diff = target.replace(diff_tables(old_snapshot, new_snapshot, keys))
    return stored_diff.select(
        *keys, "op", changed_columns(old_snapshot.columns).alias("changed_columns")
    )
