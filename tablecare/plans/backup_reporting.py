"""Backup reporting job: log backup runs, count their outcomes, generate failure alerts and report totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tablecare.backup import reports
from tablecare.backup.runs import is_failed, is_successful
from tablecare.functions.sizes import BYTE_TOTAL_TYPE, pretty_size
from tablecare.operators.reports import metrics, total
from tablecare.session import run_concurrently
from tablecare.sources.inputs import InputFolder
from tablecare.sources.schemas import conform_to_schema
from tablecare.sources.stored import OutputFolder


def run_backup_reporting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``backup_log``, ``backup_outcomes`` and ``backup_alerts``, and report run counts and total size."""
    inputs = InputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    inputs.check("backup_runs")
    backup_runs = inputs["backup_runs"]

    log_df = output["backup_log"].replace(
        conform_to_schema(reports.build_log_entries(backup_runs), reports.LOG_SCHEMA)
    )
    run_concurrently(
        spark,
        lambda: output["backup_outcomes"].replace(
            log_df.groupBy("kind").agg(*reports.outcome_counts())
        ),
        lambda: output["backup_alerts"].replace(reports.build_failure_alerts(log_df)),
    )

    run_counts = metrics(
        log_df,
        total_runs=count("*"),
        succeeded_runs=count_if(is_successful()),
        failed_runs=count_if(is_failed()),
    )
    total_size = total(col("size_bytes").cast(BYTE_TOTAL_TYPE))
    return run_counts.unionByName(
        metrics(
            reports.get_database_sizes(backup_runs),
            database_size=pretty_size(total_size),
        )
    )
