"""Recovery jobs: recover the mutable tables from a backup and the audit log, and run an end-to-end recovery drill."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecare.audit.deliveries import AuditedTables
from tablecare.audit.feed import get_min_seq_since, get_key_column
from tablecare.audit.log import roll_forward
from tablecare.backup.runs import FAILED
from tablecare.errors import VerificationError
from tablecare.operators.comparison import compare_checksums
from tablecare.operators.keyed import changed_keys
from tablecare.operators.reports import count_rows
from tablecare.plans.backup_cycle import restore_tables, run_backup
from tablecare.session import run_concurrently
from tablecare.sources.inputs import MUTABLE_TABLES, InputFolder
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import inline_rows
from tablecare.tuning.profiles import measure_tables

_DRILL_EXPORT = "drill"
_REPORT_SCHEMA = """
    table_name STRING, backup_rows BIGINT, size_bytes BIGINT, size_rank INT, redone_entries BIGINT, stale_keys BIGINT,
    recovered_rows BIGINT, verified BOOLEAN"""


def run_recovery(
    spark: SparkSession,
    audited_dir: str,
    output_dir: str,
    backup_dir: str,
    export_name: str,
    from_seq: int | None,
) -> DataFrame:
    """Restore the mutable tables from an export and replay the audit log starting at ``from_seq``.

    Only the audit log is read from ``audited_dir``. The export must include every change before ``from_seq``, and
    may safely include later ones.
    """
    output = OutputFolder(spark, output_dir)
    entries = (
        OutputFolder(spark, audited_dir)["audit_log"]
        .read()
        .filter(col("seq") >= from_seq)
    )
    restored_dfs = restore_tables(spark, backup_dir, export_name)
    tasks = [
        partial(output[name].replace, roll_forward(df, name, entries))
        for name, df in restored_dfs.items()
    ]
    return count_rows(dict(zip(restored_dfs, run_concurrently(spark, *tasks))))


def run_recovery_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backup_dir: str | None = None,
    backup_at: datetime = datetime(2025, 1, 15),
) -> DataFrame:
    """Take a backup partway through the change feed, recover the tables from it and the audit log, and verify them.

    The backup is taken just before the first change at or after ``backup_at``, or at the end if there is none. Each
    stage reads the previous stage's stored output: audited tables are in ``live``, recovered tables in
    ``recovered``, and exports in ``backups`` unless ``backup_dir`` is set.
    """
    inputs = InputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    live, recovered = (
        OutputFolder(spark, f"{output.path}/{subdir}")
        for subdir in ("live", "recovered")
    )
    backup_dir = backup_dir or f"{output.path}/backups"
    tables = inputs.check("change_feed", *MUTABLE_TABLES)
    feed = tables["change_feed"]
    audited_tables = AuditedTables(live, MUTABLE_TABLES)
    cutoff_seq = get_min_seq_since(feed, backup_at)

    audited_tables.start_from(tables.get)
    audited_tables.take_delivery(
        feed if cutoff_seq is None else feed.filter(col("seq") < cutoff_seq)
    )
    sizes_df = measure_tables(
        InputFolder(spark, live.path), MUTABLE_TABLES, rank_by="bytes"
    )
    sizes = {
        row.table_name: row
        for row in output["table_sizes"].create_if_absent(sizes_df).collect()
    }
    if FAILED in {
        run.status
        for run in run_backup(spark, live.path, backup_dir, _DRILL_EXPORT).collect()
    }:
        raise VerificationError("not every table could be backed up")
    audited_tables.take_delivery(feed.filter(col("seq") >= cutoff_seq))

    run_recovery(
        spark, live.path, recovered.path, backup_dir, _DRILL_EXPORT, cutoff_seq
    )
    replay_counts = dict(
        audited_tables.log.read_from(cutoff_seq).groupBy("table_name").count().collect()
    )

    def verify_table(name: str, backup_df: DataFrame) -> tuple:
        live_df, size = live[name].read(), sizes[name]
        stale_key_count = changed_keys(
            backup_df, live_df, [get_key_column(live_df)]
        ).count()
        _, row_count, verified = compare_checksums(
            live_df, recovered[name].read()
        ).first()
        return (
            name,
            backup_df.count(),
            size.size_bytes,
            size.size_rank,
            replay_counts.get(name, 0),
            stale_key_count,
            row_count,
            verified,
        )

    tasks = [
        partial(verify_table, name, df)
        for name, df in restore_tables(spark, backup_dir, _DRILL_EXPORT).items()
    ]
    return inline_rows(spark, run_concurrently(spark, *tasks), _REPORT_SCHEMA)
