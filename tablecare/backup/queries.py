"""Backup steps that can each run independently on a directory of input tables.

Steps that persist tables write them to ``output_dir``, or to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecare.backup import chains, forecasts, reports, schedule
from tablecare.backup.exports import TableBackups
from tablecare.backup.runs import FULL
from tablecare.functions.stamps import utc_now
from tablecare.operators.reports import union_all
from tablecare.session import run_concurrently
from tablecare.sources.inputs import InputFolder
from tablecare.sources.logs import AppendLog
from tablecare.sources.stored import OutputFolder

EXPORTED_TABLES = (
    "shop_customers",
    "shop_orders",
    "order_details",
    "products",
    "rentals",
    "payments",
)


def backup_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new runs to the backup log, with a size in MB, a start time and a note."""
    log = AppendLog(OutputFolder(spark, output_dir)["backup_log"], reports.LOG_SCHEMA)
    log.append_new(
        reports.build_log_entries(_load_reports(spark, data_dir)), ["run_id"]
    )
    return log.read()


def backup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, successful and failed backup runs per kind."""
    return reports.count_outcomes(_load_reports(spark, data_dir))


def backup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an alert for each failed backup run."""
    return reports.build_failure_alerts(_load_reports(spark, data_dir)).distinct()


def backup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each database's backup runs, newest first."""
    return reports.build_run_history(_load_reports(spark, data_dir))


def backup_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage used by successful backups per database and kind."""
    return reports.summarize_storage_usage(_load_reports(spark, data_dir))


def backup_agent_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs, failures and databases per backup agent version, to track an upgrade rollout."""
    return reports.summarize_agent_versions(_load_reports(spark, data_dir))


def missed_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a database missed its nightly backup."""
    return schedule.find_days_without_backup(_load_reports(spark, data_dir))


def missed_full_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks in which a database missed its weekly full backup."""
    return schedule.find_weeks_without_full_backup(_load_reports(spark, data_dir))


def database_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each database's size as of its latest full backup."""
    return reports.get_database_sizes(_load_reports(spark, data_dir))


def restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the backups to apply, in order, to restore each database to its latest backed-up state."""
    return chains.plan_restores(_load_reports(spark, data_dir))


def backup_retention(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Identify expired backups, retaining recent backups, their dependencies and the latest full backup."""
    return chains.apply_retention_policy(
        _load_reports(spark, data_dir), timedelta(days=days)
    )


def backup_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each backup's dependency chain to determine whether it can be restored."""
    return chains.validate_chains(_load_reports(spark, data_dir))


def forecast_backup_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each database's growth from its full backups and forecast its size 30 days ahead."""
    return forecasts.forecast_sizes(_load_reports(spark, data_dir))


def predict_backup_duration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict backup durations and write the model, its predictions and its test-set error."""
    output = OutputFolder(spark, output_dir)
    runs = forecasts.build_duration_dataset(_load_reports(spark, data_dir))
    training_runs = runs.filter(col("subset") == forecasts.TRAIN)
    model = output["duration_model"].replace(
        forecasts.fit_duration_model(training_runs)
    )
    predictions = output["predicted_durations"].replace(
        forecasts.predict_durations(runs, model)
    )
    output["duration_model_error"].replace(
        forecasts.evaluate_duration_predictions(predictions)
    )
    return predictions.select("run_id", "subset", "actual_seconds", "predicted_seconds")


def export_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = EXPORTED_TABLES,
    export_name: str | None = None,
) -> DataFrame:
    """Run full table exports concurrently and return their run records. A failed export doesn't stop the others.

    ``export_name`` defaults to the current UTC date.
    """
    inputs = InputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    name = export_name or utc_now().date().isoformat()

    def export_table(table: str) -> DataFrame:
        backups = TableBackups(output, table)
        run = backups.export(name, FULL, partial(inputs.as_found, table))
        return backups.run_log.read().filter(col("run_number") == run.run_number)

    records = union_all(
        run_concurrently(spark, *[partial(export_table, table) for table in tables])
    )
    return records.select(
        "table_name", "kind", "status", "row_count", "column_count", "size_bytes"
    )


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir)["backup_runs"]
