import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tablecare.audit import queries, sql
from tablecare.audit.feed import validate_feed_schema, get_min_seq_since
from tablecare.audit.log import roll_back_table
from tablecare.audit.mutations import Delete, Insert, Update, commit_with_audit
from tablecare.audit.snapshots import write_snapshot_diff
from tablecare.errors import SchemaError
from tablecare.functions.stamps import AuditStamp, utc_now
from tablecare.plans.audit import run_audit
from tablecare.sources.inputs import MUTABLE_TABLES, InputFolder
from tablecare.sources.working import inline_rows
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    to_multiset,
    write_file,
    write_tables,
)


def test_incremental_audit_log_is_idempotent_and_continues_id_sequence(
    spark, tmp_path, output
):
    generator = EdgeCaseTableGenerator(seed=2)
    records = sorted(generator.change_feed(), key=lambda record: record["seq"])
    initial_rows = {name: getattr(generator, name)() for name in MUTABLE_TABLES}
    input_dir = write_tables(
        tmp_path / "input", change_feed=records[:200], **initial_rows
    )
    first_run_entries = to_multiset(queries.audit_log(spark, input_dir, output.path))
    assert (
        to_multiset(queries.audit_log(spark, input_dir, output.path))
        == first_run_entries
    )

    write_file(input_dir, "change_feed", records[150:], "later")
    assert_matches_sql(
        queries.audit_log(spark, input_dir, output.path), input_dir, sql.AUDIT_LOG
    )


def test_row_images_exclude_hidden_columns(spark, awkward_dir):
    entries_df = queries.audit_log(
        spark, awkward_dir, hidden=["email", "notes"]
    ).filter("table_name = 'shop_customers'")
    fields = {
        tuple(json.loads(image))
        for row in entries_df.collect()
        for image in (row.old_row, row.new_row)
        if image
    }
    assert fields == {
        tuple(
            name
            for name in sql.COLUMNS["shop_customers"]
            if name not in ("email", "notes")
        )
    }


def test_apply_change_feed_is_idempotent(spark, awkward_dir, output):
    queries.apply_change_feed(spark, awkward_dir, output.path)
    assert_matches_sql(
        queries.apply_change_feed(spark, awkward_dir, output.path),
        awkward_dir,
        sql.RENTALS_AFTER_FEED,
    )


def test_row_image_timestamp_defaults_to_run_time(spark, awkward_dir):
    started_at = utc_now()
    [(stamped_at,)] = (
        queries.row_images(spark, awkward_dir, stamp=None)
        .select("stamped_at")
        .distinct()
        .collect()
    )
    assert started_at <= stamped_at <= utc_now()


def test_audit_log_supports_point_in_time_rollback(spark, awkward_dir, output):
    run_audit(spark, awkward_dir, output.path)
    log_table = output["audit_log"]
    assert get_min_seq_since(log_table.read(), datetime(2030, 1, 1)) is None
    for name in MUTABLE_TABLES:
        expected_sql_by_seq = {
            None: sql.table_after_feed_sql(name),
            2**33: sql.table_after_feed_sql(name, f"seq < {2**33}"),
            -(2**63): f"FROM {name}",
        }
        for from_seq, expected_sql in expected_sql_by_seq.items():
            assert_matches_sql(
                roll_back_table(output[name], log_table, from_seq, output["earlier"]),
                awkward_dir,
                expected_sql,
            )


def test_rollback_fails_when_log_has_hidden_columns(spark, awkward_dir, output):
    queries.apply_change_feed(spark, awkward_dir, output.path)
    queries.audit_log(spark, awkward_dir, output.path, hidden=["inventory_id"])
    with pytest.raises(Exception, match="lacks columns"):
        roll_back_table(output["rentals"], output["audit_log"], 0, output["earlier"])
    assert not output["earlier"].exists()


def test_snapshot_diff_contains_only_net_changes(spark, output):
    schema = "id INT, name STRING, region STRING"
    old_df = inline_rows(spark, [(1, "a", None), (2, "b", None), (3, "c", "x")], schema)
    new_df = inline_rows(spark, [(1, "a", None), (2, "B", ""), (4, "d", None)], schema)
    changes_df = write_snapshot_diff(old_df, new_df, ["id"], output["changes"])
    assert to_multiset(changes_df) == to_multiset(
        [(2, "UPDATE", "name,region"), (3, "DELETE", None), (4, "INSERT", None)]
    )
    update = output["changes"].read().filter("id = 2").first()
    assert (update.old_row, update.new_row) == ((2, "b", None), (2, "B", ""))


@pytest.mark.parametrize("stopped_table", ["/entries/", "/stock/"])
def test_retried_transaction_does_not_duplicate_changes_or_audit_entries(
    spark, output, stop_once, stopped_table
):
    table = output["stock"]
    log_table = output["entries"]
    stamp = AuditStamp("ann", datetime(2025, 1, 1))
    table.replace(inline_rows(spark, [(1, 5), (2, None)], "id BIGINT, count INT"))
    mutations = [
        Insert(inline_rows(spark, [(3,)], "id BIGINT")),
        Update(col("count") > 0, {"count": col("count") + 1}),
        Delete(col("id") == 2),
    ]

    stop_once(stopped_table)
    with pytest.raises(SimulatedJobFailure):
        commit_with_audit(table.read(), mutations, table, log_table, "restock", stamp)
    assert to_multiset(table.read()) == to_multiset([(1, 5), (2, None)])
    for _ in range(2):
        entries_df = commit_with_audit(
            table.read(), mutations, table, log_table, "restock", stamp
        )

    assert to_multiset(table.read()) == to_multiset([(1, 6), (3, None)])
    assert sorted(entries_df.select("id", "op", "old_row", "new_row").collect()) == [
        (1, "INSERT", None, '{"id":3,"count":null}'),
        (2, "UPDATE", '{"id":1,"count":5}', '{"id":1,"count":6}'),
        (3, "DELETE", '{"id":2,"count":null}', None),
    ]
    assert entries_df.select("actor", "changed_at").distinct().collect() == [
        (stamp.actor, stamp.at)
    ]


def test_feed_schema_validation_rejects_missing_column(spark, awkward_dir):
    inputs = InputFolder(spark, awkward_dir)
    with pytest.raises(SchemaError, match="for payments, amount is missing"):
        validate_feed_schema(
            inputs["change_feed"].drop("amount"), inputs.by_name(*MUTABLE_TABLES)
        )
