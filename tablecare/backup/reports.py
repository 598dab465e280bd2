"""Logs, summaries and alerts derived from backup run reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    split_part,
)

from tablecare.backup.runs import (
    deduplicate_runs,
    is_failed,
    finish_sort_key,
    get_full_backups_with_size,
    is_successful,
)
from tablecare.functions.sizes import (
    BYTE_TOTAL_TYPE,
    bytes_to_mb,
    integer_divide,
    pretty_size,
)
from tablecare.operators.windows import RunningCount, over_groups

LOG_SCHEMA = """
    run_id BIGINT, db_name STRING, kind STRING, status STRING, size_mb DECIMAL(18,2), started_at TIMESTAMP_NTZ,
    finished_at TIMESTAMP_NTZ, note STRING"""

# Default duration for runs reported without a start time.
ASSUMED_DURATION = timedelta(minutes=5)


def build_log_entries(reports: DataFrame) -> DataFrame:
    """Build one log entry per run, with its size in MB, a start time, and a note such as 'FULL backup FAILED'."""
    runs = deduplicate_runs(
        reports, "db_name", "kind", "status", "size_bytes", "started_at", "finished_at"
    )
    return runs.select(
        "run_id",
        "db_name",
        "kind",
        "status",
        bytes_to_mb(col("size_bytes")).alias("size_mb"),
        coalesce("started_at", col("finished_at") - lit(ASSUMED_DURATION)).alias(
            "started_at"
        ),
        "finished_at",
        concat("kind", lit(" backup "), "status").alias("note"),
    )


def outcome_counts() -> list[Column]:
    """Return the ``total``, ``succeeded`` and ``failed`` aggregate expressions, for use on deduplicated runs."""
    return [
        count("*").alias("total"),
        count_if(is_successful()).alias("succeeded"),
        count_if(is_failed()).alias("failed"),
    ]


def count_outcomes(reports: DataFrame) -> DataFrame:
    """Count total, successful and failed runs per backup kind."""
    return (
        deduplicate_runs(reports, "kind", "status")
        .groupBy("kind")
        .agg(*outcome_counts())
    )


def build_failure_alerts(reports: DataFrame) -> DataFrame:
    """Build an alert for each failed run report, without deduplicating. Supports batch and streaming input."""
    alert = concat(lit("WARNING: "), "kind", lit(" backup failed!")).alias("alert")
    return reports.filter(is_failed()).select("run_id", "db_name", alert, "finished_at")


def build_run_history(reports: DataFrame) -> DataFrame:
    """Return each database's runs, numbered from newest to oldest."""
    runs = reports.select(
        "run_id", "db_name", "kind", "status", "size_bytes", "finished_at"
    )
    window_columns = {"sort_position": RunningCount()}
    ranked_runs = over_groups(
        runs,
        ["db_name"],
        ["finished_at", "run_id"],
        window_columns,
        descending=True,
        distinct=True,
    )
    size = bytes_to_mb(col("size_bytes")).alias("size_mb")
    return ranked_runs.select(
        "run_id", "db_name", "sort_position", "kind", "status", size, "finished_at"
    )


def summarize_storage_usage(reports: DataFrame) -> DataFrame:
    """Return the count, total size and mean size of successful runs per database and backup kind."""
    runs = deduplicate_runs(
        reports.filter(is_successful() & isnotnull("size_bytes")),
        "db_name",
        "kind",
        "size_bytes",
    )
    run_count = count("*")
    total_bytes = F.sum(col("size_bytes").cast(BYTE_TOTAL_TYPE))
    return runs.groupBy("db_name", "kind").agg(
        run_count.alias("runs"),
        total_bytes.alias("total_bytes"),
        integer_divide(total_bytes, run_count).alias("mean_bytes"),
        pretty_size(total_bytes).alias("total_text"),
    )


def get_database_sizes(reports: DataFrame) -> DataFrame:
    """Return each database's size and measurement time from its latest successful full backup."""
    latest_size = max_by("size_bytes", finish_sort_key())
    per_database = get_full_backups_with_size(reports).groupBy("db_name")
    return per_database.agg(
        F.max("finished_at").alias("measured_at"),
        latest_size.alias("size_bytes"),
        pretty_size(latest_size).alias("size_text"),
    )


def summarize_agent_versions(reports: DataFrame) -> DataFrame:
    """Count runs, failures and databases per backup agent version, parsed from the second word of ``agent``."""
    version = split_part("agent", lit(" "), lit(2)).alias("agent_version")
    per_version = deduplicate_runs(reports, "db_name", "status", "agent").groupBy(
        version
    )
    return per_version.agg(
        count("*").alias("runs"),
        count_if(is_failed()).alias("failed"),
        count_distinct("db_name").alias("db_count"),
    )
