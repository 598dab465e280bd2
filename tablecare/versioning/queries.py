"""Schema versioning steps, each of which runs independently on a directory of input tables.

Output tables are written to ``output_dir``, or by default to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from tablecare.operators.reports import with_labels, union_all
from tablecare.sources.inputs import InputFolder
from tablecare.sources.logs import AppendLog
from tablecare.sources.stored import OutputFolder
from tablecare.versioning import changes, drift, snapshots
from tablecare.versioning.migration import ADD_COLUMN, DROP_COLUMN, Migration


def schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current columns of every database before an upgrade."""
    return snapshots.list_current_columns(_read_catalog(spark, data_dir))


def upgrade_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each schema's tables and columns as a baseline for post-upgrade validation."""
    return snapshots.count_objects(_read_catalog(spark, data_dir))


def schema_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each table's column count to the rollback log, skipping snapshots that are already logged."""
    log = AppendLog(
        OutputFolder(spark, output_dir)["column_count_log"],
        snapshots.COLUMN_COUNT_SCHEMA,
    )
    counts = snapshots.count_columns(
        _read_catalog(spark, data_dir).filter(snapshots.in_public_schema())
    )
    log.append_new(counts, snapshots.SNAPSHOT_KEY)
    return log.read()


def schema_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a log of created, altered and dropped tables from consecutive catalog snapshots."""
    return changes.build_change_log(_read_catalog(spark, data_dir))


def schema_rollback_plan(
    spark: SparkSession, data_dir: str, upgraded_at: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """List the DDL operations that would roll back each database's schema to its state before ``upgraded_at``."""
    return changes.plan_rollback(_read_catalog(spark, data_dir), upgraded_at)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that differ from the most common schema across databases, ahead of a shared upgrade."""
    return drift.find_drift(_read_catalog(spark, data_dir))


def column_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "trial_note",
) -> DataFrame:
    """Test migration idempotency on a stored copy of rentals: add a column twice, then drop it twice.

    Return one row per step with the state of the table as read after that step.
    """
    output = OutputFolder(spark, output_dir)
    table = output["rentals"]
    table.create_if_absent(InputFolder(spark, data_dir)["rentals"])
    migration = Migration(table, output["migration_log"])
    add = (ADD_COLUMN, partial(migration.add_column, column, "string"))
    drop = (DROP_COLUMN, partial(migration.drop_column, column))

    summaries = []
    for step, (operation, apply_change) in enumerate([add, add, drop, drop], start=1):
        changed, df = apply_change(), table.read()
        null_count = (
            count_if(isnull(column))
            if column in df.columns
            else lit(None).cast("bigint")
        )
        counts = df.agg(count("*").alias("row_count"), null_count.alias("null_count"))
        col_names = ",".join(df.columns)
        summaries.append(
            with_labels(
                counts,
                step=step,
                operation=operation,
                changed=changed,
                column_names=col_names,
            )
        )
    return union_all(summaries)


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir)["catalog_columns"]
