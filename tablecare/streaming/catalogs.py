"""Incrementally update the schema change log from a stream of catalog snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, explode, lit

from tablecare.operators.joins import lookup_join
from tablecare.sources.stored import StoredTable
from tablecare.sources.working import materialize
from tablecare.streaming.checkpoints import batch_label, batch_metadata
from tablecare.streaming.jobs import StreamJob, foreach_batch_job
from tablecare.streaming.upserts import UpsertTable
from tablecare.versioning.changes import (
    TABLE_CHANGE_KEY,
    diff_columns,
    consecutive_snapshots,
    summarize_table_changes,
)
from tablecare.versioning.snapshots import SNAPSHOT_KEY

TABLE_CHANGE_SCHEMA = """
    db_name STRING, changed_at TIMESTAMP_NTZ, table_schema STRING, table_name STRING, command STRING,
    changed_columns BIGINT"""
_SNAPSHOT_SCHEMA = "db_name STRING, taken_at TIMESTAMP_NTZ, arrived_in BIGINT"


def schema_change_job(
    catalog_stream: DataFrame,
    log_table: StoredTable,
    catalog_table: StoredTable,
    snapshot_table: StoredTable,
) -> StreamJob:
    """Build a job that logs one entry for each table that differs between consecutive snapshots of its database.

    A snapshot may arrive late or span several batches, so each batch diffs the snapshots it updates against the
    previous and next ones and deletes stale entries. ``catalog_table`` stores all catalog rows, and
    ``snapshot_table`` maps each snapshot to its source batches, so only those batches are reread.
    """
    log = UpsertTable(log_table, TABLE_CHANGE_SCHEMA, TABLE_CHANGE_KEY, fold_after=None)
    snapshots = UpsertTable(
        snapshot_table, _SNAPSHOT_SCHEMA, [*SNAPSHOT_KEY, "arrived_in"]
    )

    def write_catalog(batch_df: DataFrame, batch_id: int) -> None:
        catalog_table.pinned().append(
            batch_df, **batch_metadata(catalog_table.spark, batch_id)
        )

    def write_snapshots(batch_df: DataFrame, batch_id: int) -> None:
        snapshots.merge(
            batch_df.select(
                *SNAPSHOT_KEY, lit(batch_id).alias("arrived_in")
            ).distinct(),
            batch_id,
        )

    def write_entries(batch_df: DataFrame, batch_id: int) -> None:
        if not log_table.exists():
            log.merge(
                summarize_table_changes(
                    diff_columns(batch_df, consecutive_snapshots(snapshots.read()))
                ),
                batch_id,
            )
            return
        db_snapshots = materialize(
            lookup_join(
                snapshots.read(),
                batch_df.select("db_name").distinct(),
                ["db_name"],
                "left_semi",
            )
        )
        updated_snapshots = db_snapshots.filter(col("arrived_in") == batch_id)
        affected_pairs = _explode_snapshot_pairs(
            consecutive_snapshots(db_snapshots)
        ).join(updated_snapshots, list(SNAPSHOT_KEY), "left_semi")
        pairs = materialize(affected_pairs.drop("taken_at").distinct())

        # Collects at most one row per batch. A snapshot's log entries cannot predate its first source batch.
        is_new_side = bool_or(col("taken_at") == col("new_at"))
        source_batches = (
            _explode_snapshot_pairs(pairs)
            .join(db_snapshots, list(SNAPSHOT_KEY))
            .groupBy("arrived_in")
            .agg(is_new_side)
        )
        batches = {batch_id: True, **dict(source_batches.collect())}
        min_batch_id = min(
            batch for batch, has_new_side in batches.items() if has_new_side
        )
        catalog = catalog_table.read_writes(
            [catalog_table.find_write(batch_label(batch)) for batch in batches]
        )
        log.merge(
            _build_log_updates(
                pairs,
                catalog,
                log.read_recent(lambda metadata: metadata["batch"] >= min_batch_id),
            ),
            batch_id,
        )

    writers = {
        catalog_table: write_catalog,
        snapshot_table: write_snapshots,
        log_table: write_entries,
    }
    return foreach_batch_job(catalog_stream, log_table.path, writers, log.read)


def _explode_snapshot_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("taken_at", explode(array("old_at", "new_at")))


def _build_log_updates(
    pairs: DataFrame, catalog: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    entries = materialize(summarize_table_changes(diff_columns(catalog, pairs)))
    recomputed_snapshots = pairs.select("db_name", col("new_at").alias("changed_at"))
    existing_keys = lookup_join(
        existing_entries.select(*TABLE_CHANGE_KEY),
        recomputed_snapshots,
        ["db_name", "changed_at"],
        "left_semi",
    )
    tombstones = existing_keys.join(
        entries, list(TABLE_CHANGE_KEY), "left_anti"
    ).withColumn("is_delete", lit(True))
    return entries.withColumn("is_delete", lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )
