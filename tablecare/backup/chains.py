"""Restore planning, backup chain validation and retention for each database's backups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, struct, when

from tablecare.backup.runs import (
    DIFFERENTIAL,
    FULL,
    INCREMENTAL,
    deduplicate_runs,
    finish_sort_key,
    is_successful,
)
from tablecare.functions.sizes import BYTE_TOTAL_TYPE
from tablecare.operators.graphs import (
    REACHES_TOP,
    resolve_parent_chains,
    mark_ancestors,
)
from tablecare.operators.joins import lookup_join, materialize_if_large
from tablecare.operators.rewrites import is_true
from tablecare.operators.windows import RunningCount, over_groups
from tablecare.sources.working import materialize


def plan_restores(reports: DataFrame) -> DataFrame:
    """Plan each database's restore: latest full backup, latest differential after it, then incrementals after both."""
    runs = reports.filter(is_successful()).select(
        "db_name", "run_id", "kind", "finished_at", "size_bytes"
    )

    def get_latest_sort_key(kind: str) -> Column:
        return F.max(when(col("kind") == kind, finish_sort_key()))

    base_backups = runs.groupBy("db_name").agg(
        get_latest_sort_key(FULL).alias("full"),
        greatest(get_latest_sort_key(FULL), get_latest_sort_key(DIFFERENTIAL)).alias(
            "base"
        ),
    )
    runs_with_base = lookup_join(
        runs,
        materialize_if_large(base_backups.filter(isnotnull("full"))),
        ["db_name"],
        "inner",
    )
    is_base_backup = (finish_sort_key() == col("full")) | (
        finish_sort_key() == col("base")
    )
    is_later_incremental = (col("kind") == INCREMENTAL) & (
        finish_sort_key() > col("base")
    )
    restore_runs = runs_with_base.filter(is_base_backup | is_later_incremental).select(
        *runs.columns
    )

    order_by = ["finished_at", "run_id"]
    plan = over_groups(
        restore_runs,
        ["db_name"],
        order_by,
        {"step": RunningCount()},
        distinct=True,
        skewed_like=runs,
    )
    return plan.select(
        "db_name",
        col("step").cast("int"),
        "run_id",
        "kind",
        "finished_at",
        "size_bytes",
    )


def validate_chains(reports: DataFrame) -> DataFrame:
    """Check whether each successful run chains back to a full backup through successful runs of the same database."""
    runs = deduplicate_runs(
        reports.filter(is_successful()), "db_name", "kind", "base_run_id", "size_bytes"
    )
    chains = resolve_parent_chains(
        runs.select(
            _run_node_key("run_id").alias("node"),
            _run_node_key("base_run_id").alias("parent"),
            col("kind").eqNullSafe(FULL).alias("is_top"),
            coalesce("size_bytes", lit(0)).cast(BYTE_TOTAL_TYPE).alias("weight"),
        )
    )
    is_restorable = col("outcome") == REACHES_TOP
    return chains.select(
        "node.run_id",
        "node.db_name",
        is_restorable.alias("restorable"),
        when(is_restorable, col("last_node.run_id")).alias("full_run_id"),
        when(is_restorable, col("length")).alias("chain_length"),
        when(is_restorable, col("total_weight")).alias("chain_bytes"),
    )


def apply_retention_policy(
    reports: DataFrame, retention_period: timedelta
) -> DataFrame:
    """Label each successful run with the first retention ``reason`` that applies, or 'expired'.

    The reasons are 'recent' (within ``retention_period`` of the database's latest success), 'last_full' (its latest full
    backup) and 'needed' (an ancestor of a recent run, through runs of any status). Ancestry stops at a full backup.
    """
    columns = ("db_name", "kind", "status", "size_bytes", "finished_at", "base_run_id")
    latest_per_db = (
        reports.filter(is_successful())
        .groupBy("db_name")
        .agg(
            F.max("finished_at").alias("latest_at"),
            F.max(when(col("kind") == FULL, finish_sort_key())).alias("last_full"),
        )
    )
    runs_with_latest = lookup_join(
        deduplicate_runs(reports, *columns),
        latest_per_db,
        ["db_name"],
        "inner",
        skewed_like=reports,
    )
    is_recent = is_true(
        is_successful()
        & (col("finished_at") >= col("latest_at") - lit(retention_period))
    )
    runs = materialize(
        runs_with_latest.withColumns(
            {"node": _run_node_key("run_id"), "is_recent": is_recent}
        )
    )

    parent = when(~col("kind").eqNullSafe(FULL), _run_node_key("base_run_id"))
    dependency_flags = mark_ancestors(
        runs.withColumns({"parent": parent, "is_marked": col("is_recent")})
    )
    reason = (
        when(col("is_recent"), "recent")
        .when(col("run_id") == col("last_full.run_id"), "last_full")
        .when(col("is_marked"), "needed")
        .otherwise("expired")
    )
    flagged_runs = runs.filter(is_successful()).join(dependency_flags, "node")
    return flagged_runs.select(
        "run_id", "db_name", "kind", "size_bytes", reason.alias("reason")
    )


def _run_node_key(run_id_column: str) -> Column:
    # Include the database in the key so that a base run in another database never matches.
    return when(
        isnotnull(run_id_column), struct("db_name", col(run_id_column).alias("run_id"))
    )
