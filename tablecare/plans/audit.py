"""Audit jobs: merge the change feed into its target tables, log every change, and quarantine invalid records."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from tablecare.audit.deliveries import AuditedTables
from tablecare.audit.feed import (
    apply_changes,
    validate_feed_schema,
    record_key,
    get_table_records,
    rejected_records,
)
from tablecare.audit.log import ENTRY_SCHEMA, build_audit_entries
from tablecare.operators.keyed import DELETE, INSERT, UPDATE
from tablecare.operators.reports import with_labels, union_all
from tablecare.session import run_concurrently
from tablecare.sources.inputs import MUTABLE_TABLES, InputFolder
from tablecare.sources.schemas import conform_to_schema
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import inline_rows

OTHER_TABLES = "other"

_DELIVERY_SCHEMA = """
    table_name STRING, inserts BIGINT, updates BIGINT, deletes BIGINT, corrected BIGINT, rows_after BIGINT"""


def run_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed and write the three merged tables, the ``audit_log`` and the ``rejected_records``.

    The job is idempotent: every output is derived only from the inputs and fully overwritten, so a rerun never
    loses or duplicates a change or its audit entry. The report accounts for each feed record exactly once.
    """
    inputs = InputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    tables = inputs.check("change_feed", *MUTABLE_TABLES)
    feed = tables.pop("change_feed")
    validate_feed_schema(feed, tables)

    def merge_table(name: str) -> None:
        output[name].replace(
            apply_changes(tables[name], get_table_records(feed, name, tables[name]))
        )

    def write_audit_log() -> None:
        output["audit_log"].replace(
            conform_to_schema(build_audit_entries(feed, tables), ENTRY_SCHEMA)
        )

    write_rejected_records = partial(
        output["rejected_records"].replace, rejected_records(feed, tables)
    )
    run_concurrently(
        spark,
        write_audit_log,
        write_rejected_records,
        *[partial(merge_table, name) for name in tables],
    )
    return _report(feed, tables, output)


def run_audit_delivery(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Apply one change feed batch to the stored tables and audit log, correcting both for late-arriving records.

    The batch is read from the ``change_feed`` input. Only the first run also needs the three base tables. Replaying
    a batch is safe, and an interrupted run is completed by the next one.
    """
    inputs = InputFolder(spark, data_dir)
    audited_tables = AuditedTables(OutputFolder(spark, output_dir), MUTABLE_TABLES)
    feed = inputs.check("change_feed")["change_feed"]
    audited_tables.start_from(lambda name: inputs.check(name)[name])
    return deliver(audited_tables, feed)


def deliver(audited_tables: AuditedTables, feed: DataFrame) -> DataFrame:
    """Apply a batch and report each table's cumulative audit entries, newly corrected entries and row count."""
    corrected_counts = audited_tables.take_delivery(feed)
    row_dfs = [
        with_labels(
            audited_tables.folder[name].read().select(), table_name=name, op="row"
        )
        for name in audited_tables.names
    ]
    labeled_df = union_all(
        [audited_tables.log.read().select("table_name", "op"), *row_dfs]
    )
    counts = Counter(
        {
            (name, op): count
            for name, op, count in labeled_df.groupBy("table_name", "op")
            .count()
            .collect()
        }
    )
    report_rows = [
        (
            name,
            *(counts[name, op] for op in (INSERT, UPDATE, DELETE)),
            corrected_counts[name],
            counts[name, "row"],
        )
        for name in audited_tables.names
    ]
    return inline_rows(feed.sparkSession, report_rows, _DELIVERY_SCHEMA)


def _report(
    feed: DataFrame, tables: Mapping[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Label records by table and kind, then compute all per-table counts in a single aggregation."""
    table_label = when(col("table_name").isin(*tables), col("table_name")).otherwise(
        OTHER_TABLES
    )
    deletes = (
        feed.filter(col("is_delete") & record_key(tables).isNotNull())
        .select("table_name", "seq")
        .distinct()
    )
    labeled_dfs = [
        inline_rows(
            output.spark,
            [(name, None) for name in (*tables, OTHER_TABLES)],
            "table_name STRING, kind STRING",
        ),
        output["audit_log"].read().select("table_name", col("op").alias("kind")),
        with_labels(
            output["rejected_records"].read().select(table_label.alias("table_name")),
            kind="rejected",
        ),
        with_labels(deletes.drop("seq"), kind="delete_record"),
    ]
    for name, df in tables.items():
        labeled_dfs.append(with_labels(df.select(), table_name=name, kind="row_before"))
        labeled_dfs.append(
            with_labels(output[name].read().select(), table_name=name, kind="row_after")
        )

    def count_kind(kind: str) -> Column:
        return count_if(col("kind") == kind)

    grouped_by_table = union_all(labeled_dfs).groupBy("table_name")
    return grouped_by_table.agg(
        count_kind("row_before").alias("rows_before"),
        count_kind(INSERT).alias("inserts"),
        count_kind(UPDATE).alias("updates"),
        count_kind(DELETE).alias("deletes"),
        (count_kind("delete_record") - count_kind(DELETE)).alias("ignored_deletes"),
        count_kind("rejected").alias("rejected"),
        count_kind("row_after").alias("rows_after"),
    )
