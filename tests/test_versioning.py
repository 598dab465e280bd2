from datetime import datetime
from pathlib import Path

import pytest

from tablecare.functions.stamps import AuditStamp
from tablecare.sources.inputs import InputFolder
from tablecare.sources.working import inline_rows
from tablecare.versioning import queries, sql
from tablecare.versioning.migration import Migration
from tablecare.versioning.upgrades import ColumnChange, VersionedTables
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    to_multiset,
    write_file,
    write_tables,
)


def make_schema_snapshot(day, **tables):
    return [
        {
            "db_name": "main",
            "taken_at": datetime(2025, 1, day),
            "table_schema": "public",
            "table_name": table,
            "column_name": column,
            "ordinal_position": position,
            "data_type": data_type,
        }
        for table, columns in tables.items()
        for position, (column, data_type) in enumerate(columns.items())
    ]


@pytest.fixture
def migration(spark, output):
    output["films"].replace(
        inline_rows(spark, [(1, "old title")], "id INT, title STRING")
    )
    return Migration(
        output["films"], output["log"], AuditStamp("ann", datetime(2025, 1, 1))
    )


def test_schema_change_log_records_changes_and_their_reversals(spark, tmp_path):
    catalog = [
        *make_schema_snapshot(
            1, film={"id": "int", "title": "text"}, actor={"id": "int"}
        ),
        *make_schema_snapshot(
            2, film={"title": "text", "id": "bigint", "trial": "text"}
        ),
        *make_schema_snapshot(
            9,
            film={"title": "text", "id": "bigint"},
            actor={"id": "int", "name": "text"},
        ),
    ]
    log_df = queries.schema_change_log(
        spark, write_tables(tmp_path, catalog_columns=catalog)
    )
    assert to_multiset(
        [(row.changed_at.day, *row[3:]) for row in log_df.collect()]
    ) == to_multiset(
        [
            (2, "actor", None, "DROP TABLE", None, None),
            (2, "film", "id", "ALTER TABLE", "int", "bigint"),
            (2, "film", "trial", "ALTER TABLE", None, "text"),
            (9, "film", "trial", "ALTER TABLE", "text", None),
            (9, "actor", None, "CREATE TABLE", None, None),
        ]
    )


def test_schema_snapshot_is_idempotent(spark, tmp_path, output):
    rows = EdgeCaseTableGenerator(seed=3).catalog_columns()
    input_dir = write_tables(
        tmp_path / "input",
        catalog_columns=[row for row in rows if row["taken_at"].year == 2024],
    )
    queries.schema_snapshot(spark, input_dir, output.path)
    write_file(
        input_dir,
        "catalog_columns",
        [row for row in rows if row["taken_at"].year == 2025],
        "later",
    )
    queries.schema_snapshot(spark, input_dir, output.path)
    assert_matches_sql(
        queries.schema_snapshot(spark, input_dir, output.path),
        input_dir,
        sql.COLUMN_COUNTS,
    )


def test_column_migration_logs_add_and_drop_without_rewriting_data(
    spark, awkward_dir, output
):
    queries.column_migration(spark, awkward_dir, output.path)
    assert to_multiset(output["rentals"].read()) == to_multiset(
        InputFolder(spark, awkward_dir)["rentals"]
    )
    assert {
        file.name.partition("-")[0]
        for file in Path(output["rentals"].path).glob("*.parquet")
    } == {"000001"}
    assert sorted(
        output["migration_log"].read().drop("actor", "changed_at").collect()
    ) == [
        (1, "ALTER TABLE", "table", "rentals", "ADD COLUMN trial_note string"),
        (2, "ALTER TABLE", "table", "rentals", "DROP COLUMN trial_note"),
    ]


def test_recreating_dropped_column_does_not_restore_values(migration):
    assert not migration.add_column("TITLE", "string")
    assert migration.drop_column("title")
    assert migration.add_column("Title", "string")
    assert migration.table.read().collect() == [(1, None)]


def test_append_after_add_column_preserves_values(spark, migration):
    migration.add_column("year", "int")
    migration.table.append(
        inline_rows(spark, [(2, "new title", 1999)], "id INT, title STRING, year INT")
    )
    assert to_multiset(migration.table.read()) == to_multiset(
        [(1, "old title", None), (2, "new title", 1999)]
    )


def test_retried_schema_change_is_logged_once(migration, stop_once):
    stop_once("/films/")
    with pytest.raises(SimulatedJobFailure):
        migration.add_column("year", "int")
    assert migration.add_column("year", "int")
    assert migration.log_table.read().select("actor", "changed_at").collect() == [
        ("ann", datetime(2025, 1, 1))
    ]


@pytest.fixture
def versioned(spark, output):
    tables = VersionedTables(
        output, ["films", "prices"], AuditStamp("ann", datetime(2025, 1, 1))
    )
    tables.start_from(
        lambda name: inline_rows(
            spark, [(1, "old"), (300, None)], "id INT, note STRING"
        )
    )
    return tables


MIGRATIONS = [
    [
        ColumnChange("films", "note"),
        ColumnChange("prices", "id", new_name="amount", new_type="bigint"),
    ],
    [
        ColumnChange("films", "id", new_name="number"),
        ColumnChange("prices", "amount", new_type="tinyint"),
    ],
]


def test_migration_with_failed_cast_rolls_back_all_tables(versioned):
    assert sorted(versioned.move_to(2, MIGRATIONS).collect()) == [
        ("films", "undone", 1, "id:int", 2, 0, 0),
        ("prices", "undone", 1, "amount:bigint;note:string", 2, 1, 1),
    ]
    assert versioned.move_to(1, MIGRATIONS).first().outcome == "unchanged"
    assert versioned.move_to(0).first().outcome == "restored"
    assert to_multiset(versioned.table("films").read()) == to_multiset(
        [(1, "old"), (300, None)]
    )
    log_rows = sorted(versioned.log.read().collect())
    assert [row.command for row in log_rows] == ["CREATE TABLE"] * 2 + [
        "ALTER TABLE"
    ] * 2 + ["RESTORE TABLE"] * 2
    assert log_rows[2] == (
        3,
        1,
        "ALTER TABLE",
        "films",
        "DROP COLUMN note",
        "id:int",
        "ann",
        datetime(2025, 1, 1),
    )


@pytest.mark.parametrize("stopped_at", ["/prices/", "/schema_log/"])
def test_interrupted_migration_leaves_all_tables_at_previous_version(
    versioned, stop_once, stopped_at
):
    stop_once(stopped_at)
    with pytest.raises(SimulatedJobFailure):
        versioned.move_to(1, MIGRATIONS)
    assert versioned.version() == 0 and versioned.table("films").read().columns == [
        "id",
        "note",
    ]
    assert versioned.move_to(1, MIGRATIONS).first().outcome == "applied"
    assert versioned.log.read().count() == 4
