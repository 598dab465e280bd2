"""Backup jobs: back up the mutable tables, restore them, and verify a backup row by row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablecare.audit.feed import get_key_column
from tablecare.backup.exports import TableBackups
from tablecare.backup.runs import FAILED, FULL
from tablecare.operators.comparison import compare_checksums, compare_rows
from tablecare.operators.reports import count_rows, union_all
from tablecare.session import run_concurrently
from tablecare.sources.inputs import MUTABLE_TABLES, InputFolder
from tablecare.sources.schemas import INPUT_SCHEMAS, as_struct
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import inline_rows, materialize

_REPORT_SCHEMA = """
    table_name STRING, export_name STRING, kind STRING, status STRING, upserts BIGINT, delete_markers BIGINT,
    restored_rows BIGINT, verified BOOLEAN"""


def back_up_tables(
    tables: Mapping[str, DataFrame], folder: OutputFolder, export_name: str, kind: str
) -> DataFrame:
    """Export each table, restore it from the exports alone, and compare its checksum with the source's.

    Each table's first column is its primary key. An export completed by an interrupted run is reused and only
    reverified. A table whose export fails is reported as unverified and does not block the others.
    """

    def back_up_and_verify(name: str, df: DataFrame) -> tuple:
        backups = TableBackups(folder, name, [get_key_column(df)])
        run = backups.export(export_name, kind, df)
        restored_count, verified = 0, False
        if run.status != FAILED:
            _, restored_count, verified = compare_checksums(
                df, backups.restore(export_name)
            ).first()
        return (
            name,
            export_name,
            run.kind,
            run.status,
            run.row_count,
            run.delete_markers,
            restored_count,
            verified,
        )

    results = run_concurrently(
        folder.spark,
        *[partial(back_up_and_verify, name, df) for name, df in tables.items()],
    )
    return inline_rows(folder.spark, results, _REPORT_SCHEMA)


def run_backup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    export_name: str,
    kind: str = FULL,
) -> DataFrame:
    """Create and verify a backup of the mutable tables. Use a new ``export_name`` for each nightly run."""
    tables = InputFolder(spark, data_dir).check(*MUTABLE_TABLES)
    return back_up_tables(tables, OutputFolder(spark, output_dir), export_name, kind)


def run_restore(
    spark: SparkSession, backup_dir: str, output_dir: str, export_name: str
) -> DataFrame:
    """Restore the mutable tables as of an export. Nothing is written unless every backup chain is complete."""
    output = OutputFolder(spark, output_dir)
    restored_dfs = restore_tables(spark, backup_dir, export_name)
    written_dfs = run_concurrently(
        spark, *[partial(output[name].replace, df) for name, df in restored_dfs.items()]
    )
    return count_rows(dict(zip(restored_dfs, written_dfs)))


def run_verification(
    spark: SparkSession, data_dir: str, backup_dir: str, export_name: str
) -> DataFrame:
    """Compare an export with the mutable tables and return exact counts of its missing and extra rows."""
    inputs = InputFolder(spark, data_dir)
    restored_dfs = restore_tables(spark, backup_dir, export_name)
    return materialize(
        union_all(
            compare_rows(inputs.as_found(name), {name: df})
            for name, df in restored_dfs.items()
        )
    )


def restore_tables(
    spark: SparkSession, backup_dir: str, export_name: str
) -> dict[str, DataFrame]:
    """Return the mutable tables as of an export, keyed by table name."""
    folder = OutputFolder(spark, backup_dir)
    primary_keys = {
        name: as_struct(INPUT_SCHEMAS[name]).names[:1] for name in MUTABLE_TABLES
    }
    return {
        name: TableBackups(folder, name, primary_keys[name]).restore(export_name)
        for name in MUTABLE_TABLES
    }
