"""Check that streams match their reference SQL after each micro-batch, despite out-of-order data and restarts."""

import random
import shutil
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablecare.audit.sql import AUDIT_ENTRIES
from tablecare.backup.sql import BACKUP_ALERTS
from tablecare.errors import CheckpointError
from tablecare.session import settings
from tablecare.sources.inputs import BATCH_BYTES_SETTING, MUTABLE_TABLES, InputFolder
from tablecare.sources.schemas import INPUT_SCHEMAS
from tablecare.sources.working import inline_rows
from tablecare.streaming import queries, sql
from tablecare.streaming.monitoring import backup_outcome_job
from tablecare.streaming.upserts import UpsertTable, read_current
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_matches_sql,
    to_multiset,
    corrupt_parquet_files,
    write_file,
    write_tables,
)

STREAMS = {
    queries.stream_audit_log: ("change_feed", AUDIT_ENTRIES),
    queries.stream_customer_replica: ("change_feed", sql.CUSTOMER_REPLICA),
    queries.stream_change_activity: ("change_feed", sql.CHANGE_ACTIVITY),
    queries.stream_schema_changes: ("catalog_columns", sql.TABLE_CHANGES),
    queries.stream_backup_outcomes: ("backup_runs", sql.OUTCOMES_PER_DATABASE),
    queries.stream_customer_segments: ("order_details", sql.SEGMENTS_OF_BUYERS),
    queries.stream_injection_alerts: ("statement_log", sql.SUSPECT_LOOKUPS),
    queries.stream_failure_alerts: ("backup_runs", BACKUP_ALERTS),
}


class IncrementalInputFolder:
    """An input folder that simulates a file stream by writing one table's rows in random order, one file at a time."""

    def __init__(self, folder, table, files, seed):
        generator = EdgeCaseTableGenerator(seed)
        records = getattr(generator, table)()
        random.Random(seed).shuffle(records)
        self.table = table
        self.waiting = [records[start::files] for start in range(files)]
        self.folder = write_tables(
            folder,
            **{
                name: getattr(generator, name)()
                for name in INPUT_SCHEMAS
                if name != table
            },
        )

    def deliver(self):
        write_file(
            self.folder, self.table, self.waiting.pop(), f"arrival-{len(self.waiting)}"
        )


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_matches_sql_after_each_batch_and_replay(
    spark, as_if_large, tmp_path, output, stream
):
    table, expected_sql = STREAMS[stream]
    source = IncrementalInputFolder(tmp_path / "input", table, files=3, seed=4)
    for batch_id in range(3):
        source.deliver()
        assert_matches_sql(
            stream(spark, source.folder, output.path), source.folder, expected_sql
        )
        # Delete the commit file so that Spark treats the batch as uncommitted and replays it.
        [commits_dir] = Path(output.path).glob("*.checkpoint/commits")
        for file in (commits_dir / str(batch_id), commits_dir / f".{batch_id}.crc"):
            file.unlink()


@pytest.mark.parametrize("stream", list(STREAMS)[:-1])
def test_stream_recovers_from_write_failure(spark, tmp_path, output, stop_once, stream):
    table, expected_sql = STREAMS[stream]
    source = IncrementalInputFolder(tmp_path / "input", table, files=4, seed=5)
    source.deliver()
    stream(spark, source.folder, output.path)
    while source.waiting:
        source.deliver()
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        stop_once("batch-2")
        with pytest.raises(StreamingQueryException):
            stream(spark, source.folder, output.path)
        assert_matches_sql(
            stream(spark, source.folder, output.path), source.folder, expected_sql
        )


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_rejects_mismatched_table_and_checkpoint(spark, tmp_path, stream):
    source = IncrementalInputFolder(
        tmp_path / "input", STREAMS[stream][0], files=2, seed=9
    )
    source.deliver()
    stream(spark, source.folder, str(tmp_path / "sound"))
    source.deliver()
    [checkpoint] = (tmp_path / "sound").glob("*.checkpoint")

    shutil.copytree(
        checkpoint.parent,
        tmp_path / "no-checkpoint",
        ignore=shutil.ignore_patterns(checkpoint.name),
    )
    shutil.copytree(checkpoint, tmp_path / "no-table" / checkpoint.name)
    shutil.copytree(
        checkpoint.parent,
        tmp_path / "foreign",
        ignore=shutil.ignore_patterns(".metadata.crc"),
    )
    (tmp_path / "foreign" / checkpoint.name / "metadata").write_text(
        '{"id": "another stream"}'
    )
    # Skip the "foreign" case for Spark's built-in file sink, which does not record which query wrote a batch.
    for folder in ["no-checkpoint", "no-table", "foreign"][
        : 2 if stream is queries.stream_failure_alerts else 3
    ]:
        with pytest.raises(CheckpointError):
            stream(spark, source.folder, str(tmp_path / folder))


def test_batch_does_not_read_audit_log_before_its_first_record(spark, tmp_path, output):
    def process_batch(*seqs):
        base_row = {"table_name": "payments", "payment_id": 1, "is_delete": False}
        write_file(
            tmp_path,
            "change_feed",
            [{**base_row, "seq": seq, "rental_id": seq} for seq in seqs],
            str(seqs[0]),
        )
        queries.stream_audit_log(spark, str(tmp_path), output.path)
        written_df = log.read_writes([log.last_write()])
        return sorted(
            written_df.selectExpr(
                "seq", "int(get_json_object(old_row, '$.rental_id'))"
            ).collect()
        )

    write_tables(tmp_path, **dict.fromkeys(MUTABLE_TABLES, []))
    log = output["live_audit_log"]
    assert process_batch(1, 2) == [(1, None), (2, 1)]
    corrupt_parquet_files(log.last_write().path)
    assert process_batch(5, 6) == [(5, 2), (6, 5)]
    assert process_batch(4) == [(4, 2), (5, 4)]
    assert process_batch(7) == [(7, 6)]


def test_batch_reads_only_adjacent_catalog_snapshots(spark, tmp_path, output):
    for day in (1, 2, 3):
        base_row = {
            "db_name": "main",
            "taken_at": datetime(2025, 1, day),
            "table_schema": "public",
            "table_name": "film",
        }
        write_file(
            tmp_path,
            "catalog_columns",
            [{**base_row, "column_name": "id", "data_type": str(day)}],
            str(day),
        )
        queries.stream_schema_changes(spark, str(tmp_path), output.path)
        log = output["live_schema_changes"]
        snapshots = output["catalog_listings"]
        assert log.read_writes([log.last_write()]).count() == (day > 1)
        for write in (*log.current_writes(), *snapshots.current_writes()[:-1]):
            corrupt_parquet_files(write.path)


def test_out_of_order_snapshot_updates_schema_change_log(spark, tmp_path, output):
    catalog = EdgeCaseTableGenerator(seed=6).catalog_columns()
    timestamps = sorted({row["taken_at"] for row in catalog})
    for index in (4, 1, 2, 0, 3):
        write_file(
            tmp_path,
            "catalog_columns",
            [row for row in catalog if row["taken_at"] == timestamps[index]],
            str(index),
        )
        log_df = queries.stream_schema_changes(spark, str(tmp_path), output.path)
        assert_matches_sql(log_df, tmp_path, sql.TABLE_CHANGES)


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, tmp_path, output
):
    source = IncrementalInputFolder(tmp_path / "input", "backup_runs", files=2, seed=7)
    original_conf = spark.conf.getAll
    job = backup_outcome_job(
        InputFolder(spark, source.folder).stream("backup_runs"), output["outcomes"]
    )
    assert job.result().isEmpty()
    query = job.start(every="1 second")
    try:
        while source.waiting:
            source.deliver()
            time.sleep(1)
            query.processAllAvailable()
            assert_matches_sql(job.result(), source.folder, sql.OUTCOMES_PER_DATABASE)
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_upsert_table_compaction_preserves_rows(spark, output):
    table = UpsertTable(output["values"], "key INT, value INT", ["key"], fold_after=3)
    rng, expected = random.Random(8), {}
    for batch_id in range(8):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, 1, 2, 3, 4], 3)
        ]
        table.merge(
            inline_rows(spark, changes, "key INT, value INT, is_delete BOOLEAN"),
            batch_id,
        )
        expected |= {
            key: None if is_delete else value for key, value, is_delete in changes
        }
        assert to_multiset(read_current(output["values"])) == to_multiset(
            [row for row in expected.items() if row[1] is not None]
        )
        assert len(table.table.current_writes()) <= 3
