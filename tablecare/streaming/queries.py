"""Entry points for running each streaming job on a directory of input tables.

Each call processes the available files and returns the current output table. Calling it again with the same
``output_dir`` resumes from the checkpoint. With a trigger interval ``every`` (e.g. '1 minute'), it runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecare.sources.inputs import MUTABLE_TABLES, InputFolder
from tablecare.sources.stored import OutputFolder
from tablecare.streaming import catalogs, changes, monitoring, segments


def stream_audit_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a single audit log from the change feed of three tables, replacing row-level triggers."""
    inputs = InputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    feed = inputs.stream("change_feed")
    tables = inputs.by_name(*MUTABLE_TABLES)
    return changes.audit_log_job(
        feed, tables, output["live_audit_log"], output["last_row_images"]
    ).run(every)


def stream_customer_replica(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a replica of the customer table by applying upserts and deletes from the change feed."""
    inputs = InputFolder(spark, data_dir)
    replica = OutputFolder(spark, output_dir)["customer_replica"]
    job = changes.replica_job(
        inputs.stream("change_feed"),
        "shop_customers",
        inputs["shop_customers"],
        replica,
    )
    return job.run(every)


def stream_change_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count total and late-arriving change records per table and hour."""
    feed = InputFolder(spark, data_dir).stream("change_feed")
    return changes.activity_job(
        feed, OutputFolder(spark, output_dir)["change_activity"]
    ).run(every)


def stream_schema_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the schema change log from catalog listings, replacing a DDL trigger."""
    listings = InputFolder(spark, data_dir).stream("catalog_columns")
    output = OutputFolder(spark, output_dir)
    tables = (
        output[name]
        for name in ("live_schema_changes", "catalog_listings", "catalog_snapshots")
    )
    return catalogs.schema_change_job(listings, *tables).run(every)


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per failed backup."""
    reports = InputFolder(spark, data_dir).stream("backup_runs")
    return monitoring.failure_alert_job(
        reports, f"{OutputFolder(spark, output_dir).path}/failure_alerts"
    ).run(every)


def stream_backup_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each database's backup outcome counts and last success time."""
    reports = InputFolder(spark, data_dir).stream("backup_runs")
    return monitoring.backup_outcome_job(
        reports, OutputFolder(spark, output_dir)["live_backup_outcomes"]
    ).run(every)


def stream_customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's spend and tier from their order lines."""
    inputs = InputFolder(spark, data_dir)
    table = OutputFolder(spark, output_dir)["live_customer_segments"]
    customers, orders = inputs.read("shop_customers", "shop_orders")
    return segments.segment_job(
        inputs.stream("order_details"), customers, orders, table
    ).run(every)


def stream_injection_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag users with non-integer lookup arguments, which may indicate SQL injection attempts."""
    statements = InputFolder(spark, data_dir).stream("statement_log")
    return monitoring.injection_alert_job(
        statements, OutputFolder(spark, output_dir)["injection_alerts"]
    ).run(every)
