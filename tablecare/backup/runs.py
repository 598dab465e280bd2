"""Helpers for backup run reports. Reports may be duplicated; kinds and statuses are matched exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct

FULL = "FULL"
INCREMENTAL = "INCREMENTAL"
DIFFERENTIAL = "DIFFERENTIAL"
BACKUP_KINDS = (FULL, INCREMENTAL, DIFFERENTIAL)
SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"


def deduplicate_runs(reports: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run, selecting only ``run_id`` and the given columns."""
    return reports.select("run_id", *columns).distinct()


def is_successful() -> Column:
    """Return a predicate that matches successful runs."""
    return col("status") == SUCCEEDED


def is_failed() -> Column:
    """Return a predicate that matches failed runs. Cancelled runs count as neither successful nor failed."""
    return col("status") == FAILED


def finish_sort_key() -> Column:
    """Return a sort key that orders runs by finish time, breaking ties by run ID."""
    return struct("finished_at", "run_id")


def get_full_backups_with_size(reports: DataFrame) -> DataFrame:
    """Filter to successful full backups with a non-null size, which indicates the size of the database."""
    return reports.filter(
        is_successful() & (col("kind") == FULL) & isnotnull("size_bytes")
    )
