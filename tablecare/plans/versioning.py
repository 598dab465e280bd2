"""Schema versioning job: build a column inventory, schema change log and rollback snapshot for each database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tablecare.session import run_concurrently
from tablecare.sources.inputs import InputFolder
from tablecare.sources.schemas import conform_to_schema
from tablecare.sources.stored import OutputFolder
from tablecare.versioning.changes import CHANGE_LOG_SCHEMA, build_change_log
from tablecare.versioning.snapshots import (
    COLUMN_COUNT_SCHEMA,
    count_columns,
    list_current_columns,
)


def run_schema_versioning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``schema_inventory``, ``schema_change_log`` and ``rollback_snapshot``; return a per-database report."""
    inputs = InputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    inputs.check("catalog_columns")
    catalog = inputs["catalog_columns"]

    def write_inventory_and_snapshot() -> None:
        inventory = output["schema_inventory"].replace(list_current_columns(catalog))
        output["rollback_snapshot"].replace(
            conform_to_schema(count_columns(inventory), COLUMN_COUNT_SCHEMA)
        )

    def write_change_log() -> None:
        output["schema_change_log"].replace(
            conform_to_schema(build_change_log(catalog), CHANGE_LOG_SCHEMA)
        )

    run_concurrently(spark, write_inventory_and_snapshot, write_change_log)

    report = catalog.groupBy("db_name").agg(
        count_distinct("taken_at").alias("snapshots"),
        F.max("taken_at").alias("latest_at"),
    )
    metric_tables = {
        "inventory_columns": "schema_inventory",
        "snapshot_rows": "rollback_snapshot",
        "change_entries": "schema_change_log",
    }
    for metric, table in metric_tables.items():
        report = report.join(
            output[table].read().groupBy("db_name").agg(count("*").alias(metric)),
            "db_name",
            "left",
        )
    return report.fillna(0, list(metric_tables))
