"""On-demand maintenance jobs: secret rotation, rollback and snapshot comparison."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tablecare.audit.feed import get_min_seq_since, get_key_column
from tablecare.audit.log import roll_back_table
from tablecare.audit.snapshots import write_snapshot_diff
from tablecare.operators.reports import count_rows, with_labels, metrics, union_all
from tablecare.security.encryption import Secret, rotate_secret
from tablecare.session import run_concurrently
from tablecare.sources.inputs import MUTABLE_TABLES, InputFolder
from tablecare.sources.stored import OutputFolder, StoredTable


def run_rotation(
    spark: SparkSession,
    table_dir: str,
    secrets: Sequence[Secret],
    keep_plain: bool = False,
) -> DataFrame:
    """Re-encrypt a stored table's emails with the latest secret.

    ``secrets`` must list every secret the table has used, oldest first, because a value's version is the 1-based
    position of its secret. Plaintext emails are dropped from the rotated table unless ``keep_plain`` is set.
    """
    secrets_by_version = dict(enumerate(secrets, start=1))
    rotated_df = rotate_secret(
        StoredTable(spark, table_dir),
        "email",
        secrets_by_version,
        keep_plain=keep_plain,
    )
    return metrics(
        rotated_df,
        encrypted_values=count("email_encrypted"),
        rotated_values=count_if("rotated"),
    )


def run_rollback(
    spark: SparkSession, audited_dir: str, output_dir: str, since: datetime
) -> DataFrame:
    """Write the audited tables rolled back to just before the first change logged at or after ``since``."""
    audited_folder = OutputFolder(spark, audited_dir)
    output = OutputFolder(spark, output_dir)
    log = audited_folder["audit_log"]
    from_seq = get_min_seq_since(log.read(), since)
    tasks = [
        partial(roll_back_table, audited_folder[name], log, from_seq, output[name])
        for name in MUTABLE_TABLES
    ]
    return count_rows(dict(zip(MUTABLE_TABLES, run_concurrently(spark, *tasks))))


def run_comparison(
    spark: SparkSession, data_dir: str, output_dir: str, earlier_dir: str
) -> DataFrame:
    """Write each mutable table's diff against an earlier snapshot, and count changes by table and operation."""
    new_snapshot = InputFolder(spark, data_dir)
    old_snapshot = InputFolder(spark, earlier_dir)
    output = OutputFolder(spark, output_dir)

    def diff_table(name: str) -> DataFrame:
        old_df = old_snapshot.as_found(name)
        new_df = new_snapshot.as_found(name)
        changes = write_snapshot_diff(
            old_df, new_df, [get_key_column(old_df)], output[f"{name}_differences"]
        )
        return with_labels(changes.select("op"), table_name=name)

    changes = union_all(
        run_concurrently(spark, *[partial(diff_table, name) for name in MUTABLE_TABLES])
    )
    return changes.groupBy("table_name", "op").agg(count("*").alias("row_count"))
