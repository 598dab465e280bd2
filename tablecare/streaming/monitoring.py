"""Streaming jobs that monitor backup reports and user-supplied lookup arguments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, to_date, when

from tablecare.backup.reports import build_failure_alerts, outcome_counts
from tablecare.backup.runs import is_successful
from tablecare.functions.text import is_integer_text
from tablecare.sources.stored import StoredTable
from tablecare.streaming.checkpoints import file_sink_progress
from tablecare.streaming.jobs import StreamJob, aggregate_upsert_job
from tablecare.streaming.repeats import deduplicate_stream
from tablecare.streaming.upserts import UpsertTable

OUTCOME_SCHEMA = """
    db_name STRING, kind STRING, total BIGINT, succeeded BIGINT, failed BIGINT, last_success TIMESTAMP_NTZ"""
SUSPECT_SCHEMA = """
    db_name STRING, user_name STRING, log_date DATE, lookups BIGINT, suspect_lookups BIGINT,
    first_suspect_at TIMESTAMP_NTZ"""


def failure_alert_job(reports: DataFrame, output_path: str) -> StreamJob:
    """Build a job that appends one alert per failed backup to a Parquet directory that other streams can read."""
    alerts = deduplicate_stream(build_failure_alerts(reports), "run_id")
    writer = alerts.writeStream.format("parquet").option("path", output_path)
    spark = alerts.sparkSession
    read_result = partial(spark.read.schema(alerts.schema).parquet, output_path)
    return StreamJob(
        spark,
        writer,
        output_path,
        read_result,
        lambda: [file_sink_progress(spark, output_path)],
    )


def backup_outcome_job(reports: DataFrame, table: StoredTable) -> StreamJob:
    """Build a job that maintains outcome counts and the last success time per database and backup kind."""
    keys = ("db_name", "kind")
    runs = deduplicate_stream(
        reports.select("run_id", *keys, "status", "finished_at"), "run_id"
    )
    last_success = F.max(when(is_successful(), col("finished_at"))).alias(
        "last_success"
    )
    counts = runs.groupBy(*keys).agg(*outcome_counts(), last_success)
    return aggregate_upsert_job(counts, UpsertTable(table, OUTCOME_SCHEMA, keys))


def injection_alert_job(statements: DataFrame, table: StoredTable) -> StreamJob:
    """Build a job that upserts an alert for each database, user and day with a non-integer lookup argument."""
    keys = ("db_name", "user_name", "log_date")
    suspect_at = when(~is_integer_text(col("argument")), col("logged_at")).alias(
        "suspect_at"
    )
    raw_lookups = statements.filter(isnotnull("argument")).withColumn(
        "log_date", to_date("logged_at")
    )
    lookups = deduplicate_stream(
        raw_lookups.select("statement_id", *keys, suspect_at), "statement_id"
    )
    counts = lookups.groupBy(*keys).agg(
        count("*").alias("lookups"),
        count("suspect_at").alias("suspect_lookups"),
        F.min("suspect_at").alias("first_suspect_at"),
    )
    return aggregate_upsert_job(
        counts.filter(col("suspect_lookups") > 0),
        UpsertTable(table, SUSPECT_SCHEMA, keys),
    )
