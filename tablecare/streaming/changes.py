"""Streaming jobs that consume the change feed: audit log, table replica and hourly activity metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    isnotnull,
    lit,
    make_dt_interval,
    to_date,
)

from tablecare.audit.feed import get_key_column, get_table_records
from tablecare.audit.log import ENTRY_SCHEMA
from tablecare.audit.replay import (
    ROW_KEY_COLUMNS,
    get_records_with_images,
    json_image,
    get_entries_to_replay,
    replay_new_records,
    table_rows,
)
from tablecare.operators.keyed import latest_per_key
from tablecare.sources.stored import StoredTable
from tablecare.sources.working import materialize
from tablecare.streaming.jobs import StreamJob, aggregate_upsert_job, foreach_batch_job
from tablecare.streaming.repeats import deduplicate_stream
from tablecare.streaming.upserts import UpsertTable

ACTIVITY_SCHEMA = """
    table_name STRING, hour_start TIMESTAMP_NTZ, records BIGINT, deletes BIGINT, actors BIGINT, late_records BIGINT"""


def audit_log_job(
    feed: DataFrame,
    tables: Mapping[str, DataFrame],
    log_table: StoredTable,
    image_table: StoredTable,
    hidden_columns: Sequence[str] = (),
) -> StreamJob:
    """Build a job that maintains an audit log equivalent to replaying all received records in ``seq`` order.

    ``image_table`` stores the latest image of every changed row, so in-order batches never read the log.
    A late record changes the effect of the next record for its key, so the log is reread from that point and the
    corrected entry is appended. Deletes of nonexistent rows are stored but filtered out on read, because a late
    insert can turn them into real deletes. Existing log files are never rewritten.
    """
    log = UpsertTable(log_table, ENTRY_SCHEMA, ["seq"], fold_after=None)
    latest_images = UpsertTable(
        image_table,
        "table_name STRING, row_key BIGINT, new_row STRING",
        ROW_KEY_COLUMNS,
    )
    row_image = json_image(hidden_columns)

    def read_entries_from(seq: int | None) -> DataFrame:
        recent_entries = log.read_recent(
            lambda metadata: None not in (seq, metadata["last_seq"])
            and metadata["last_seq"] >= seq
        )
        return recent_entries.filter(col("seq") >= seq)

    def get_current_rows(keys: DataFrame) -> DataFrame:
        if not image_table.exists():
            return table_rows(keys, tables, row_image)
        key_ranges = _get_key_ranges(keys, tables)
        range_filters = [
            (col("table_name") == name) & col("row_key").between(*bounds)
            for name, bounds in key_ranges.items()
        ]
        changed_rows = materialize(
            latest_images.read()
            .filter(reduce(or_, range_filters))
            .join(keys, list(ROW_KEY_COLUMNS), "left_semi")
        )
        unchanged_keys = materialize(
            keys.join(changed_rows, list(ROW_KEY_COLUMNS), "left_anti")
        )
        key_ranges = _get_key_ranges(unchanged_keys, tables)
        pruned_tables = {
            name: table.filter(col(get_key_column(table)).between(*key_ranges[name]))
            for name, table in tables.items()
        }
        return changed_rows.unionByName(
            table_rows(unchanged_keys, pruned_tables, row_image)
        )

    def write_entries(batch_df: DataFrame, batch_id: int) -> None:
        first_seq, last_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
        last_seqs = (last_seq, log_table.last_facts().get("last_seq"))
        entries = replay_new_records(
            batch_df, read_entries_from(first_seq), get_current_rows
        )
        log.merge(
            entries,
            batch_id,
            last_seq=max((seq for seq in last_seqs if seq is not None), default=None),
        )

    def write_images(batch_df: DataFrame, batch_id: int) -> None:
        entries = get_entries_to_replay(
            batch_df, read_entries_from(batch_df.agg(F.min("seq")).first()[0])
        )
        latest_images.merge(
            latest_per_key(
                entries.select(*ROW_KEY_COLUMNS, "seq", "new_row"),
                ROW_KEY_COLUMNS,
                "seq",
            ).drop("seq"),
            batch_id,
        )

    records = get_records_with_images(feed, tables, row_image)
    writers = {log_table: write_entries, image_table: write_images}
    return foreach_batch_job(
        records, log_table.path, writers, lambda: log.read().filter(isnotnull("op"))
    )


def _get_key_ranges(
    keys: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, tuple[int | None, int | None]]:
    """Return each table's min and max key for file skipping. Tables with no keys get null bounds, which skip the scan."""
    key_ranges = (
        keys.groupBy("table_name").agg(F.min("row_key"), F.max("row_key")).collect()
    )
    return {name: (None, None) for name in tables} | {
        name: (min_key, max_key) for name, min_key, max_key in key_ranges
    }


def replica_job(
    feed: DataFrame, table_name: str, initial_df: DataFrame, replica_table: StoredTable
) -> StreamJob:
    """Build a job that replicates one table, tracking each row's latest applied change in ``last_seq``.

    The state store holds the highest-``seq`` record for each changed key, including deletes, so a late record can
    neither overwrite newer values nor restore a deleted row.
    """
    keys = [get_key_column(initial_df)]
    replica = UpsertTable(
        replica_table,
        f"{initial_df.schema.toNullable().toDDL()}, last_seq BIGINT",
        keys,
    )
    replica.start_from(initial_df)
    records = (
        get_table_records(feed, table_name, initial_df)
        .drop("changed_at")
        .withColumnRenamed("seq", "last_seq")
    )
    return aggregate_upsert_job(latest_per_key(records, keys, "last_seq"), replica)


def activity_job(
    feed: DataFrame, table: StoredTable, late_threshold: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Build a job that counts records, deletes, distinct actors and late records per table and event-time hour.

    Streaming does not support distinct aggregations, and a set of actors per hour would be unbounded. Instead,
    actors are deduplicated per table and hour, and the remaining rows are counted.
    """
    group_keys = ("table_name", "hour_start")
    hour_start = to_date("changed_at").cast("timestamp_ntz") + make_dt_interval(
        hours=hour("changed_at")
    )
    is_late = col("received_at") > col("changed_at") + lit(late_threshold)
    hourly_feed = feed.withColumns({"hour_start": hour_start, "is_late": is_late})

    records = deduplicate_stream(
        hourly_feed.select(*group_keys, "seq", "is_delete", "is_late"), "seq"
    )
    distinct_actors = deduplicate_stream(
        hourly_feed.filter(isnotnull("actor")).select(*group_keys, "actor"),
        *group_keys,
        "actor",
    )
    grouped = records.unionByName(distinct_actors, allowMissingColumns=True).groupBy(
        *group_keys
    )
    counts = grouped.agg(
        count("seq").alias("records"),
        count_if("is_delete").alias("deletes"),
        count("actor").alias("actors"),
        count_if("is_late").alias("late_records"),
    )
    return aggregate_upsert_job(counts, UpsertTable(table, ACTIVITY_SCHEMA, group_keys))
