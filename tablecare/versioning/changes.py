"""Schema diffs between two catalog snapshots of a database.

Names and types are compared exactly, so a rename appears as a drop and an add. Column order is ignored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from tablecare.functions.stamps import timestamp_ntz_literal
from tablecare.operators.joins import lookup_join, materialize_if_large
from tablecare.operators.windows import Preceding, over_groups
from tablecare.sources.working import materialize
from tablecare.versioning.snapshots import SNAPSHOT_KEY, in_public_schema

CREATE_TABLE = "CREATE TABLE"
ALTER_TABLE = "ALTER TABLE"
DROP_TABLE = "DROP TABLE"

TABLE_CHANGE_KEY = ("db_name", "changed_at", "table_schema", "table_name")
CHANGE_LOG_SCHEMA = """
    db_name STRING, changed_at TIMESTAMP_NTZ, table_schema STRING, table_name STRING, column_name STRING,
    command STRING, old_type STRING, new_type STRING"""


def consecutive_snapshots(catalog: DataFrame) -> DataFrame:
    """Pair each snapshot (``new_at``) with the previous one (``old_at``), skipping each database's first."""
    snapshots = materialize(
        catalog.select("db_name", col("taken_at").alias("new_at")).distinct()
    )
    pairs = over_groups(
        snapshots, ["db_name"], ["new_at"], {"old_at": Preceding(col("new_at"))}
    )
    return pairs.filter(isnotnull("old_at"))


def diff_columns(catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the columns that differ between the ``old_at`` and ``new_at`` snapshots of each row in ``pairs``.

    Each output row has the table key (with ``new_at`` as ``changed_at``), ``column_name``, ``old_type``,
    ``new_type``, and a ``command`` indicating whether the table was created, dropped or altered.

    Catalog rows are tagged as old or new for each pair they belong to, then aggregated so that columns present
    in both snapshots can be filtered out. This replaces a self-join with a single shuffle.
    """
    snapshot_tags = pairs.select(
        "db_name",
        col("new_at").alias("changed_at"),
        stack(lit(2), "old_at", lit(False), "new_at", lit(True)).alias(
            "taken_at", "is_new"
        ),
    )
    tagged = lookup_join(
        catalog.drop("ordinal_position"),
        materialize_if_large(snapshot_tags),
        SNAPSHOT_KEY,
        "inner",
    )

    # The second grouping set computes table-level presence in the same pass.
    column_key = [*TABLE_CHANGE_KEY, "column_name", "data_type"]
    presence = tagged.groupingSets([column_key, TABLE_CHANGE_KEY], *column_key).agg(
        bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new")
    )
    unmatched = materialize(presence.filter(col("in_old") != col("in_new")))

    table_diffs = unmatched.filter(isnull("column_name")).select(
        *TABLE_CHANGE_KEY,
        when(col("in_new"), CREATE_TABLE).otherwise(DROP_TABLE).alias("command"),
    )
    unmatched_columns = unmatched.filter(isnotnull("column_name"))
    column_diffs = unmatched_columns.groupBy(*TABLE_CHANGE_KEY, "column_name").agg(
        F.max(when(col("in_old"), col("data_type"))).alias("old_type"),
        F.max(when(col("in_new"), col("data_type"))).alias("new_type"),
    )
    return lookup_join(
        column_diffs, table_diffs, TABLE_CHANGE_KEY, skewed_like=unmatched_columns
    ).fillna({"command": ALTER_TABLE})


def build_change_log(catalog: DataFrame) -> DataFrame:
    """Return one log entry per created or dropped table, and one per changed column in altered tables."""
    column_diffs = diff_columns(catalog, consecutive_snapshots(catalog))
    is_altered = col("command") == ALTER_TABLE
    detail_cols = {
        name: when(is_altered, col(name))
        for name in ("column_name", "old_type", "new_type")
    }
    entries = column_diffs.withColumns(detail_cols).distinct()
    return entries.select(
        *TABLE_CHANGE_KEY, "column_name", "command", "old_type", "new_type"
    )


def summarize_table_changes(column_diffs: DataFrame) -> DataFrame:
    """Aggregate the output of ``diff_columns`` to one row per table change, with a ``changed_columns`` count."""
    return column_diffs.groupBy(*TABLE_CHANGE_KEY, "command").agg(
        count("*").alias("changed_columns")
    )


def plan_rollback(catalog: DataFrame, upgraded_at: datetime) -> DataFrame:
    """Return the DDL actions that revert each database's public schema to its last snapshot before ``upgraded_at``."""
    target_at = F.max(
        when(col("taken_at") < timestamp_ntz_literal(upgraded_at), col("taken_at"))
    )
    pairs = catalog.groupBy("db_name").agg(
        F.max("taken_at").alias("old_at"), target_at.alias("new_at")
    )
    column_diffs = diff_columns(
        catalog.filter(in_public_schema()), pairs.filter(col("old_at") != col("new_at"))
    )

    command = col("command")
    action = (
        when(command != ALTER_TABLE, command)
        .when(isnull("new_type"), "DROP COLUMN")
        .when(isnull("old_type"), "ADD COLUMN")
        .otherwise("ALTER TYPE")
    )
    return column_diffs.select(
        "db_name",
        "table_name",
        when(command != DROP_TABLE, col("column_name")).alias("column_name"),
        action.alias("command"),
        col("new_type").alias("target_type"),
    ).distinct()
