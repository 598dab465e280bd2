"""Tests for incremental updates to the audit log and audited tables, late-arriving records, and recovery."""

import random
from pathlib import Path

import pytest

from tablecare.audit import queries, sql
from tablecare.audit.feed import apply_changes, get_table_records
from tablecare.audit.log import roll_back
from tablecare.audit.replay import get_entries_to_replay
from tablecare.cli import main
from tablecare.plans.audit import run_audit_delivery
from tablecare.plans.recovery import run_recovery_drill
from tablecare.plans.sql import RECOVERY_COUNTS
from tablecare.sources.inputs import MUTABLE_TABLES, InputFolder
from tablecare.sources.working import inline_rows
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    to_multiset,
    corrupt_parquet_files,
    write_file,
    write_tables,
)


@pytest.fixture
def first_rows():
    generator = EdgeCaseTableGenerator(seed=3)
    return {name: getattr(generator, name)() for name in MUTABLE_TABLES}


@pytest.fixture
def deliveries():
    """Split the change feed into three deliveries by seq, delaying about 40% of records to the next delivery, if any."""
    rng = random.Random(3)
    records = sorted(
        EdgeCaseTableGenerator(seed=3).change_feed(), key=lambda record: record["seq"]
    )
    delivery_ids = [
        min(2, 3 * index // len(records) + (rng.random() < 0.4))
        for index in range(len(records))
    ]
    return [
        [
            record
            for record, assigned_id in zip(records, delivery_ids)
            if assigned_id == delivery_id
        ]
        for delivery_id in range(3)
    ]


def make_payment_change(seq, amount=None):
    return {
        "seq": seq,
        "table_name": "payments",
        "payment_id": 1,
        "amount": amount,
        "is_delete": amount is None,
    }


def assert_state_equals_replay(spark, output, input_dir):
    """Assert that the audit log and audited tables, read as plain Parquet, match a full replay of the change feed."""
    for name, expected_sql in {
        "audit_log": sql.AUDIT_LOG,
        **{name: sql.table_after_feed_sql(name) for name in MUTABLE_TABLES},
    }.items():
        assert_matches_sql(
            spark.read.parquet(output[name].path), input_dir, expected_sql
        )


def test_incremental_audit_log_with_late_records_matches_full_replay(
    spark, as_if_large, tmp_path, output, first_rows, deliveries
):
    input_dir = write_tables(tmp_path / "input", **first_rows)
    for delivery_id, records in enumerate(deliveries):
        write_file(input_dir, "change_feed", records, str(delivery_id))
        log_df = queries.audit_log(spark, input_dir, output.path)
        assert_matches_sql(log_df, input_dir, sql.AUDIT_LOG)
    payments_df, feed_df = InputFolder(spark, input_dir).read("payments", "change_feed")
    current_df = apply_changes(
        payments_df, get_table_records(feed_df, "payments", payments_df)
    )
    assert to_multiset(roll_back(current_df, "payments", log_df, 0)) == to_multiset(
        payments_df
    )


def test_delivery_uses_stored_state_without_earlier_inputs(
    spark, as_if_large, tmp_path, output, first_rows, deliveries
):
    cumulative_dir = write_tables(tmp_path / "everything", **first_rows)
    for delivery_id, records in enumerate(deliveries):
        write_file(cumulative_dir, "change_feed", records, str(delivery_id))
        delivery_dir = write_tables(
            tmp_path / str(delivery_id),
            change_feed=records,
            **({} if delivery_id else first_rows),
        )
        run_audit_delivery(spark, delivery_dir, output.path)
        assert_state_equals_replay(spark, output, cumulative_dir)

    write_history = output["audit_log"].history()
    rejected_records = to_multiset(output["rejected_records"].read())
    assert {
        row.corrected
        for row in run_audit_delivery(spark, str(tmp_path / "1"), output.path).collect()
    } == {0}
    assert (
        output["audit_log"].history() == write_history
        and to_multiset(output["rejected_records"].read()) == rejected_records
    )
    assert max(rejected_records.values()) == 1


def test_replays_only_entries_after_late_record_with_same_key(spark):
    def make_entries_df(*key_seq_pairs):
        return inline_rows(
            spark, key_seq_pairs, "row_key BIGINT, seq BIGINT"
        ).selectExpr("'payments' AS table_name", "*")

    logged_df = make_entries_df((1, 10), (1, 30), (1, 50), (2, 20), (3, 40))
    incoming_df = make_entries_df((1, 25), (2, 60), (4, 5))
    assert to_multiset(
        get_entries_to_replay(incoming_df, logged_df).select("row_key", "seq")
    ) == to_multiset([(1, 30), (1, 50)])


def test_late_record_does_not_overwrite_latest_row(spark, tmp_path, output):
    empty_tables = dict.fromkeys(MUTABLE_TABLES, [])
    on_time_records = [
        make_payment_change(1, 10),
        make_payment_change(3, 30),
        make_payment_change(4, 40),
    ]
    late_records = [make_payment_change(2, 20)]
    run_audit_delivery(
        spark,
        write_tables(tmp_path / "early", change_feed=on_time_records, **empty_tables),
        output.path,
    )
    report_df = run_audit_delivery(
        spark, write_tables(tmp_path / "late", change_feed=late_records), output.path
    )
    assert report_df.collect()[-1] == ("payments", 1, 3, 0, 1, 1)
    assert output["payments"].read().first().amount == 40


@pytest.mark.parametrize(
    "stopped_at", ["/pending_entries/", "/payments/", "/audit_log/000004", "-drop"]
)
def test_interrupted_delivery_completes_on_next_run(
    spark, tmp_path, output, stop_once, stopped_at
):
    empty_tables = dict.fromkeys(MUTABLE_TABLES, [])
    on_time_records = [
        make_payment_change(2),
        make_payment_change(3, 30),
        make_payment_change(5),
    ]
    late_records = [make_payment_change(1, 10), make_payment_change(4)]
    run_audit_delivery(
        spark,
        write_tables(tmp_path / "early", change_feed=on_time_records, **empty_tables),
        output.path,
    )
    stop_once(stopped_at)
    with pytest.raises(SimulatedJobFailure):
        run_audit_delivery(
            spark,
            write_tables(tmp_path / "late", change_feed=late_records),
            output.path,
        )
    report_df = run_audit_delivery(spark, str(tmp_path / "late"), output.path)
    assert report_df.collect()[-1] == ("payments", 2, 0, 2, 1, 0)
    assert_state_equals_replay(
        spark,
        output,
        write_tables(
            tmp_path / "all", change_feed=on_time_records + late_records, **empty_tables
        ),
    )


def test_audit_output_can_be_backed_up_restored_and_verified(
    spark, awkward_dir, tmp_path, output
):
    audit_dir = str(tmp_path / "audited")
    backup_dir = str(tmp_path / "backups")
    assert main(["audit", "--input", awkward_dir, "--output", audit_dir]) == 0
    assert (
        main(
            [
                "backup",
                "--input",
                audit_dir,
                "--output",
                backup_dir,
                "--name",
                "tonight",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "restore",
                "--input",
                backup_dir,
                "--output",
                output.path,
                "--name",
                "tonight",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "verify",
                "--input",
                output.path,
                "--backups",
                backup_dir,
                "--name",
                "tonight",
            ]
        )
        == 0
    )
    for name in MUTABLE_TABLES:
        assert_matches_sql(
            spark.read.parquet(f"{output.path}/{name}"),
            awkward_dir,
            sql.table_after_feed_sql(name),
        )


def test_recovery_drill_restores_tables_using_only_backup_and_audit_log(
    spark, any_dir, tmp_path, output
):
    report_df = run_recovery_drill(spark, any_dir, output.path)
    assert_matches_sql(
        report_df.drop("size_bytes", "size_rank"), any_dir, RECOVERY_COUNTS
    )
    rows_by_size = sorted(
        report_df.collect(), key=lambda row: (-row.size_bytes, row.table_name)
    )
    assert [row.size_rank for row in rows_by_size] == [1, 2, 3] and rows_by_size[
        -1
    ].size_bytes > 0

    for name in MUTABLE_TABLES:
        corrupt_parquet_files(Path(output.path, "live", name))
    source_args = [
        "--input",
        f"{output.path}/live",
        "--backups",
        f"{output.path}/backups",
        "--name",
        "drill",
    ]
    assert (
        main(
            [
                "recover",
                *source_args,
                "--from-seq",
                "0",
                "--output",
                str(tmp_path / "again"),
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "again/rentals")),
        any_dir,
        sql.table_after_feed_sql("rentals"),
    )
