import itertools
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablecare.errors import (
    ConfigurationError,
    MissingTableError,
    SchemaError,
    VerificationError,
)
from tablecare.etl.queries import clean_customers
from tablecare.etl.repairs import replace_table
from tablecare.session import run_concurrently, shared_folder
from tablecare.sources import files
from tablecare.sources.csv_files import read_csv, write_csv
from tablecare.sources.inputs import InputFolder
from tablecare.sources.logs import AppendLog, SequenceLog
from tablecare.sources.stored import REPLACE
from tablecare.sources.working import inline_rows, materialize, working_scope
from tablecare.streaming.queries import stream_backup_outcomes
from tests.support import SimulatedJobFailure, to_multiset, corrupt_parquet_files


def ids(df):
    return sorted(row.id for row in df.collect())


def read_ids_with_plain_readers(spark, table):
    """Read IDs directly from the table's Parquet files, asserting that Spark, PyArrow and DuckDB agree."""
    spark_ids = ids(spark.read.parquet(table.path))
    assert sorted(pyarrow.parquet.read_table(table.path)["id"].to_pylist()) == spark_ids
    assert duckdb.sql(
        f"SELECT list(id ORDER BY id) FROM '{table.path}/**/*.parquet'"
    ).fetchall() == [(spark_ids,)]
    return spark_ids


def test_plain_parquet_readers_see_exactly_the_current_rows(spark, output, stop_once):
    table = output["numbers"]
    table.replace(
        spark.range(3).selectExpr("id", "string(id % 2) AS part"), partition_by="part"
    )
    assert read_ids_with_plain_readers(spark, table) == [0, 1, 2]
    table.replace(table.read().select((col("id") + 10).alias("id")))
    before_append_df = table.read()
    table.append(spark.range(1))
    stop_once("numbers")
    with pytest.raises(SimulatedJobFailure):
        table.replace(spark.range(50))
    assert (
        read_ids_with_plain_readers(spark, table)
        == ids(table.read())
        == [0, 10, 11, 12]
    )
    assert ids(before_append_df) == [10, 11, 12]
    assert ids(spark.read.parquet(table.superseded_folders()[0])) == [0, 1, 2]


@pytest.mark.parametrize("moves_done", [0, 1, 3])
def test_next_read_recovers_from_interrupted_file_moves(
    spark, output, monkeypatch, moves_done
):
    def move_with_failure(spark, targets):
        for source, target in targets.items():
            if next(move_counter) == moves_done:
                raise SimulatedJobFailure(source)
            original_move(spark, {source: target})

    table = output["numbers"]
    original_move = files.move
    move_counter = itertools.count()
    table.replace(spark.range(0, 4, numPartitions=2))
    monkeypatch.setattr(files, "move", move_with_failure)
    with pytest.raises(SimulatedJobFailure):
        table.replace(spark.range(5, 9, numPartitions=2))
    assert (
        ids(table.read()) == read_ids_with_plain_readers(spark, table) == [5, 6, 7, 8]
    )


def test_part_file_order_is_preserved_beyond_five_digits(spark, output):
    write = output["sorted"].begin(REPLACE)
    part_numbers = ["00007", "99999", "100000", "1000000"]
    Path(write.path).mkdir(parents=True)
    for part_number in part_numbers:
        Path(write.path, f"part-{part_number}-job-c000.parquet").write_text(part_number)
    write.complete(spark.range(0).schema)
    assert [
        file.read_text() for file in sorted(Path(output["sorted"].path).iterdir())
    ] == part_numbers


def test_sequence_log_rewrite_does_not_read_earlier_ranges(spark, output):
    def make_df(*seqs):
        return inline_rows(spark, zip(seqs), "seq BIGINT")

    log = SequenceLog(output["log"], "seq BIGINT", is_numbered=True)
    log.replace_from(1, make_df(1, 2))
    corrupt_parquet_files(log.table.path)
    log.replace_from(10, make_df(10, 20, 30))
    log.replace_from(40, make_df())
    log.replace_from(15, make_df(15, 30))
    assert sorted(log.read_from(3).collect()) == [(3, 10), (4, 15), (5, 30)]


def test_pinned_table_snapshot_stays_readable_after_self_overwrite(spark, output):
    table = output["numbers"].pinned()
    snapshot_df = table.replace(spark.range(3))
    table.replace(table.read().select((col("id") + 10).alias("id")))
    assert ids(table.read()) == [10, 11, 12]
    assert ids(snapshot_df) == [0, 1, 2]


def test_uncommitted_write_is_not_visible(spark, output, stop_once):
    table = output["numbers"]
    table.replace(spark.range(2))
    for write in (table.replace, table.append):
        stop_once("numbers")
        with pytest.raises(SimulatedJobFailure):
            write(spark.range(5, 9))
        assert ids(table.read()) == [0, 1]
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "000002-replace",
        "000003-append",
    ]


def test_failed_validation_preserves_existing_rows(spark, output):
    def fail_validation(staged_df):
        raise VerificationError(f"{staged_df.count()} rows")

    table = output["numbers"]
    table.replace(spark.range(2))
    with pytest.raises(VerificationError, match="7 rows"):
        table.replace(spark.range(7), check=fail_validation)
    assert ids(table.read()) == [0, 1]


def test_drop_removes_table_and_resets_batch_history(spark, output):
    table = output["numbers"]
    table.append(spark.range(2), label="first")
    table.drop()
    with pytest.raises(MissingTableError):
        table.read()
    table.append(spark.range(5, 6), label="first")
    assert ids(table.read()) == [5]


def test_create_if_absent_preserves_existing_table(spark, output):
    output["numbers"].create_if_absent(spark.range(1))
    assert ids(output["numbers"].create_if_absent(spark.range(9))) == [0]


def test_append_rejects_mismatched_columns(spark, output):
    output["numbers"].append(spark.range(1))
    with pytest.raises(SchemaError):
        output["numbers"].append(spark.range(1).toDF("other"))


@pytest.mark.parametrize(
    ("expressions", "message"),
    [
        (["1 AS id", "2 AS surplus"], "surplus"),
        (["'one' AS id"], "id"),
        (["CAST(NULL AS INT) AS id"], "must not be null"),
        (["5000000000 AS id"], "(?i)overflow"),
    ],
)
def test_schema_violation_leaves_table_unchanged(spark, output, expressions, message):
    table = output["numbers"]
    schema = "id INT NOT NULL, note STRING"
    assert replace_table(table, spark.range(1), schema).collect() == [(0, None)]
    with pytest.raises(Exception, match=message):
        replace_table(table, spark.range(1).selectExpr(*expressions), schema)
    assert table.read().collect() == [(0, None)]


def test_append_log_assigns_sequential_ids_and_skips_duplicate_batches(
    spark, output, stop_once
):
    log = AppendLog(
        output["log"],
        "id BIGINT, item STRING, origin STRING",
        {"origin": "import"},
        ["item"],
    )
    log.create()
    assert log.read().isEmpty()
    first_df = inline_rows(spark, [("b",), ("a",)], "item STRING")
    second_df = inline_rows(spark, [("c", None)], "item STRING, origin STRING")

    log.append(first_df, batch="first")
    log.append(first_df, batch="first")
    log.append(first_df.limit(0), batch="nothing")
    stop_once("second")
    with pytest.raises(SimulatedJobFailure):
        log.append(second_df, batch="second")
    log.append(second_df, batch="second")
    assert to_multiset(log.read()) == to_multiset(
        [(1, "a", "import"), (2, "b", "import"), (3, "c", None)]
    )


@given(
    texts=st.lists(
        st.none() | st.text(st.sampled_from(" \t\r\n\"',\\#\x00﻿aé\U0001f600")),
        min_size=40,
    )
)
@example(texts=[None, "", " ", '""', "\r\n", "null", "\\", "#"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    schema = "first STRING, at TIMESTAMP_NTZ, last STRING"
    records = [
        (text, datetime(2024, 12, 1, 0, 0, 0, index), text)
        for index, text in enumerate(texts)
    ]
    path = str(tmp_path_factory.mktemp("csv") / "files")
    write_csv(inline_rows(spark, records, schema), path)
    assert to_multiset(read_csv(spark, path, schema)) == to_multiset(
        [(*record, None) for record in records]
    )


def test_input_validation_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.range(1).selectExpr("CAST(id AS INT) AS employee_id").write.parquet(
        str(tmp_path / "employees.parquet")
    )
    with pytest.raises(SchemaError) as exc_info:
        InputFolder(spark, str(tmp_path)).check("employees", "products")
    for message in (
        "employees.employee_id is int",
        "employees.reports_to is missing",
        "products cannot be read",
    ):
        assert message in str(exc_info.value)


@pytest.mark.parametrize(
    ("step", "table", "column"),
    [
        (clean_customers, "shop_customers", "region"),
        (stream_backup_outcomes, "backup_runs", "status"),
    ],
)
def test_single_step_rejects_renamed_column(
    spark, awkward_dir, tmp_path, output, step, table, column
):
    renamed_df = InputFolder(spark, awkward_dir)[table].withColumnRenamed(
        column, "other"
    )
    renamed_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(SchemaError, match=f"{column} is missing"):
        step(spark, str(tmp_path), output.path)
    assert not Path(output.path).exists()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_working_scope_cleans_up_only_its_own_temp_tables(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(spark.range(3))
    with working_scope():
        [scoped_df] = run_concurrently(spark, lambda: materialize(unscoped_df))
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(unscoped_df) and not exists_on_disk(scoped_df)


def test_shared_folder_does_not_fall_back_to_local_path_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_complete_when_one_fails(spark, output):
    with pytest.raises(MissingTableError):
        run_concurrently(
            spark,
            output["absent"].read,
            lambda: output["numbers"].replace(spark.range(2)),
        )
    assert ids(output["numbers"].read()) == [0, 1]
