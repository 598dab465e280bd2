from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tablecare.backup import queries
from tablecare.backup.exports import TableBackups
from tablecare.backup.runs import DIFFERENTIAL, FULL, INCREMENTAL, BACKUP_KINDS
from tablecare.backup.sql import RUNS
from tablecare.errors import BrokenChainError
from tablecare.operators import keyed
from tablecare.sources.inputs import InputFolder
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import inline_rows
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    to_multiset,
    corrupt_parquet_files,
    get_query_plan,
    run_sql,
    write_tables,
)

RUN_DURATIONS_SQL = f"""
SELECT run_id, kind, size_bytes,
       if(started_at <= finished_at, (epoch_us(finished_at) - epoch_us(started_at)) // 1000000, NULL) AS actual_seconds,
       CASE WHEN actual_seconds IS NULL THEN 'missing' WHEN run_id % 5 = 0 THEN 'test' ELSE 'train' END AS subset
FROM {RUNS} WHERE status = 'SUCCEEDED' AND kind IN {BACKUP_KINDS} AND size_bytes >= 0
"""


def version(spark, names_by_id):
    return inline_rows(spark, names_by_id.items(), "id INT, name STRING")


def reopen_backups(backups):
    return TableBackups(backups.folder, backups.table_name, backups.keys)


@pytest.fixture
def backups(spark, output):
    table_backups = TableBackups(output, "names", ["id"])
    table_backups.export("sunday", FULL, version(spark, {1: "a", 2: "b"}))
    table_backups.export("monday", INCREMENTAL, version(spark, {1: None, 3: "c"}))
    table_backups.export("tuesday", INCREMENTAL, version(spark, {1: "a", 3: "c"}))
    return table_backups


def test_exports_store_only_changes_and_log_base_and_size(spark, backups):
    wednesday_run = backups.export(
        "wednesday", DIFFERENTIAL, version(spark, {1: "a", 3: "c"})
    )
    assert to_multiset(backups.stored_export("monday").read()) == to_multiset(
        [(False, 1, None), (True, 2, None), (False, 3, "c")]
    )
    assert to_multiset(backups.stored_export("wednesday").read()) == to_multiset(
        [(True, 2, None), (False, 3, "c")]
    )
    assert [run.export_name for run in reopen_backups(backups).chain("tuesday")] == [
        "sunday",
        "monday",
        "tuesday",
    ]
    assert (
        wednesday_run.base,
        wednesday_run.row_count,
        wednesday_run.delete_markers,
    ) == ("sunday", 1, 1)
    files = Path(backups.stored_export("wednesday").path).glob("*.parquet")
    assert wednesday_run.size_bytes == sum(file.stat().st_size for file in files)
    assert reopen_backups(backups).chain("wednesday")[-1] == wednesday_run


@hypothesis_settings(max_examples=4)
@given(
    nights=st.lists(
        st.tuples(
            st.sampled_from(BACKUP_KINDS[::-1]),
            st.dictionaries(st.integers(0, 4), st.sampled_from([None, "", "a"])),
        ),
        min_size=4,
        max_size=4,
    )
)
def test_every_version_can_be_restored(spark, tmp_path_factory, nights):
    backups = TableBackups(
        OutputFolder(spark, str(tmp_path_factory.mktemp("backups"))), "names", ["id"]
    )
    for index, (kind, names_by_id) in enumerate(nights):
        backups.export(str(index), kind if index else FULL, version(spark, names_by_id))
    for index, (_, names_by_id) in enumerate(nights):
        assert to_multiset(reopen_backups(backups).restore(str(index))) == to_multiset(
            list(names_by_id.items())
        )


@pytest.mark.parametrize(
    "lost_file", ["_writes/monday/*/_COMPLETE.json", "monday/*.parquet"]
)
def test_backup_chain_with_missing_file_is_rejected(spark, backups, lost_file):
    next(Path(backups.stored_export("monday").path).parent.glob(lost_file)).unlink()
    with pytest.raises(BrokenChainError, match="monday"):
        backups.restore("tuesday")
    assert backups.restore("sunday").count() == 2
    assert (
        backups.export("wednesday", INCREMENTAL, version(spark, {})).status == "FAILED"
    )


def test_differential_export_does_not_read_run_log_or_unrelated_exports(spark, backups):
    for table in (
        backups.run_log.table,
        backups.stored_export("monday"),
        backups.stored_export("tuesday"),
    ):
        corrupt_parquet_files(table.path)
    run = reopen_backups(backups).export(
        "wednesday", DIFFERENTIAL, version(spark, {1: "a", 2: "c"})
    )
    assert (run.run_number, run.status, run.row_count) == (4, "SUCCEEDED", 1)


def test_changed_keys_does_not_shuffle_value_columns(spark, as_if_large, monkeypatch):
    plans = []
    monkeypatch.setattr(
        keyed, "materialize", lambda df: plans.append(get_query_plan(df)) or df
    )
    old_df = spark.range(99).selectExpr("id", "string(id) AS note")
    new_df = spark.range(1, 99).selectExpr("id", "string(id % 98) AS note")
    assert to_multiset(keyed.changed_keys(old_df, new_df, ["id"])) == to_multiset(
        [(0, True), (98, False)]
    )
    assert (
        plans[0].count("Exchange") == 1 and "note" not in plans[0].partition("Union")[0]
    )


def test_restore_rejects_unknown_export(backups):
    with pytest.raises(BrokenChainError):
        backups.restore("friday")


@pytest.mark.parametrize("stopped_at", ["/exports/", "/runs/"])
def test_restart_skips_completed_exports_and_retries_interrupted_export(
    spark, backups, stop_once, stopped_at
):
    stop_once(stopped_at)
    with pytest.raises(SimulatedJobFailure):
        backups.export("wednesday", INCREMENTAL, version(spark, {4: "d"}))
    reopened_backups = reopen_backups(backups)
    monday_write = backups.stored_export("monday").last_write()
    reopened_backups.export("monday", INCREMENTAL, version(spark, {}))
    reopened_backups.export("wednesday", INCREMENTAL, version(spark, {4: "d"}))
    assert reopened_backups.stored_export("monday").last_write() == monday_write
    assert reopened_backups.restore("wednesday").collect() == [(4, "d")]
    assert reopened_backups.run_log.read().count() == 4


def test_failed_export_is_logged_and_never_used_as_base(spark, backups):
    invalid_inputs = {
        "repeated-key": inline_rows(spark, [(1, "a"), (1, "b")], "id INT, name STRING"),
        "other-columns": inline_rows(spark, [(1,)], "id INT"),
        "task-error": spark.range(2).selectExpr(
            "int(id) AS id", "string(raise_error('unreadable')) AS name"
        ),
    }
    for name, df in invalid_inputs.items():
        run = backups.export(name, INCREMENTAL, df)
        assert (run.status, run.size_bytes) == ("FAILED", 0) and run.message
        assert not backups.stored_export(name).exists()
    assert (
        backups.export("wednesday", INCREMENTAL, version(spark, {})).base == "tuesday"
    )
    assert backups.run_log.read().filter("status = 'FAILED'").count() == len(
        invalid_inputs
    )


def test_full_exports_match_sources_and_continue_after_failure(spark, any_dir, output):
    runs_df = queries.export_tables(
        spark, any_dir, output.path, ("absent", *queries.EXPORTED_TABLES), "tonight"
    )
    runs = {row.table_name: row for row in runs_df.collect()}
    assert runs.pop("absent")[1:] == ("FULL", "FAILED", 0, 0, 0)
    assert sorted(runs) == sorted(queries.EXPORTED_TABLES)
    for name, run in runs.items():
        source_df = InputFolder(spark, any_dir)[name]
        restored_df = TableBackups(output, name).restore("tonight")
        assert (run.status, run.row_count, run.column_count) == (
            "SUCCEEDED",
            source_df.count(),
            len(source_df.columns),
        )
        assert restored_df.dtypes == source_df.dtypes
        assert source_df.exceptAll(restored_df).isEmpty()


def test_size_forecasts_match_exact_least_squares(spark, any_dir):
    points_by_db = defaultdict(list)
    full_backups_sql = f"SELECT db_name, finished_at, size_bytes FROM {RUNS} WHERE kind = 'FULL' AND status = 'SUCCEEDED'"
    for db_name, finished_at, size in run_sql(
        any_dir, f"{full_backups_sql} AND size_bytes IS NOT NULL"
    )[1]:
        points_by_db[db_name].append((finished_at, size))

    forecasts = queries.forecast_backup_size(spark, any_dir).collect()
    assert sorted(row.db_name for row in forecasts) == sorted(points_by_db)
    for row in forecasts:
        times, sizes = zip(*points_by_db[row.db_name])
        days = [
            Fraction((time - max(times)) // timedelta(microseconds=1), 86400 * 10**6)
            for time in times
        ]
        mean_day = sum(days) / len(days)
        assert (row.runs, row.last_full_at) == (len(times), max(times))
        if sum_of_squares := sum((day - mean_day) ** 2 for day in days):
            slope = (
                sum((day - mean_day) * size for day, size in zip(days, sizes))
                / sum_of_squares
            )
            forecast = Fraction(sum(sizes), len(sizes)) + slope * (30 - mean_day)
            assert row[3:] == pytest.approx((float(slope), float(forecast)), rel=1e-9)
        else:
            assert row[3:] == (None, None)


def test_size_forecast_is_null_when_finish_times_are_identical(spark, tmp_path):
    run = {
        "db_name": "main",
        "kind": FULL,
        "status": "SUCCEEDED",
        "finished_at": datetime(2025, 1, 1, 2, 3, 4, 5),
    }
    input_dir = write_tables(
        tmp_path,
        backup_runs=[{**run, "run_id": size, "size_bytes": size} for size in range(7)],
    )
    assert queries.forecast_backup_size(spark, input_dir).first()[3:] == (None, None)


def test_every_valid_run_has_finite_non_negative_predicted_duration(spark, any_dir):
    predictions_df = queries.predict_backup_duration(spark, any_dir)
    expected_sql = f"SELECT run_id, subset, actual_seconds FROM ({RUN_DURATIONS_SQL})"
    assert_matches_sql(predictions_df.drop("predicted_seconds"), any_dir, expected_sql)
    assert all(0 <= row.predicted_seconds < np.inf for row in predictions_df.collect())


def test_duration_model_error_matches_per_kind_linear_regression(
    spark, large_dir, output
):
    queries.predict_backup_duration(spark, large_dir, output.path)
    runs = run_sql(large_dir, RUN_DURATIONS_SQL)[1]

    def get_sizes_and_durations(*group_key):
        return np.array(
            [
                (size, seconds)
                for _, kind, size, seconds, subset in runs
                if (kind, subset) == group_key
            ],
            float,
        ).T

    errors = []
    for kind in BACKUP_KINDS:
        coefficients = np.polyfit(*get_sizes_and_durations(kind, "train"), 1)
        sizes, seconds = get_sizes_and_durations(kind, "test")
        errors.extend(abs(np.polyval(coefficients, sizes) - seconds))
    metrics = output["duration_model_error"].read().first()
    assert metrics.test_runs == len(errors)
    assert metrics.mean_error_seconds == pytest.approx(np.mean(errors))
    assert metrics.mean_error_seconds < metrics.fixed_guess_error_seconds / 2


@pytest.mark.parametrize(
    ("first_start", "predicted"), [(None, 300), (datetime(2025, 1, 1, 1, 59), 60)]
)
def test_duration_prediction_falls_back_to_other_kinds_then_five_minutes(
    spark, tmp_path, first_start, predicted
):
    run = {
        "status": "SUCCEEDED",
        "size_bytes": 1,
        "finished_at": datetime(2025, 1, 1, 2),
    }
    runs = [
        {**run, "run_id": 1, "kind": FULL, "started_at": first_start},
        {**run, "run_id": 2, "kind": INCREMENTAL},
    ]
    predictions_df = queries.predict_backup_duration(
        spark, write_tables(tmp_path, backup_runs=runs)
    )
    assert [row.predicted_seconds for row in predictions_df.collect()] == [
        predicted,
        predicted,
    ]
