"""Linear regression for backup durations and sizes. Least-squares fits are aggregations, so no iteration is needed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from tablecare.backup.reports import ASSUMED_DURATION
from tablecare.backup.runs import (
    BACKUP_KINDS,
    deduplicate_runs,
    get_full_backups_with_size,
    is_successful,
)
from tablecare.functions.stamps import seconds_between
from tablecare.operators.joins import lookup_join, materialize_if_large

MISSING, TEST, TRAIN = "missing", "test", "train"


def build_duration_dataset(reports: DataFrame) -> DataFrame:
    """Return successful runs with a known kind and size, adding ``actual_seconds`` and a train/test ``subset``.

    The subset is 'missing' without a valid start time, otherwise 'test' for run IDs divisible by 5, else 'train'.
    """
    valid_reports = reports.filter(
        is_successful() & col("kind").isin(*BACKUP_KINDS) & (col("size_bytes") >= 0)
    )
    seconds = seconds_between(col("started_at"), col("finished_at"))
    with_duration = valid_reports.withColumn(
        "actual_seconds", when(seconds >= 0, floor(seconds).cast("bigint"))
    )
    subset = (
        when(isnull("actual_seconds"), MISSING)
        .when(col("run_id") % 5 == 0, TEST)
        .otherwise(TRAIN)
    )
    return deduplicate_runs(
        with_duration, "kind", "size_bytes", "actual_seconds"
    ).withColumn("subset", subset)


def fit_duration_model(training_runs: DataFrame) -> DataFrame:
    """Regress duration on size per kind, plus a global fallback fit (null kind) for kinds with no training data."""
    seconds = col("actual_seconds")
    size = col("size_bytes")
    return training_runs.rollup("kind").agg(
        coalesce(regr_intercept(seconds, size), avg(seconds)).alias("base_seconds"),
        coalesce(regr_slope(seconds, size), lit(0.0)).alias("seconds_per_byte"),
        count("*").alias("training_runs"),
    )


def predict_durations(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Add a non-negative ``predicted_seconds`` column, defaulting to five minutes if the model is empty."""
    predictions_by_kind = {
        fit.kind: fit.base_seconds + fit.seconds_per_byte * col("size_bytes")
        for fit in model.filter(col("training_runs") > 0).take(len(BACKUP_KINDS) + 1)
    }
    fallback: Column = predictions_by_kind.pop(
        None, lit(ASSUMED_DURATION.total_seconds())
    )
    seconds = coalesce(
        *[
            when(col("kind") == kind, expr)
            for kind, expr in predictions_by_kind.items()
        ],
        fallback,
    )
    return runs.withColumn("predicted_seconds", greatest(seconds, lit(0.0)))


def evaluate_duration_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the test-set mean absolute error of the model and of a fixed five-minute baseline."""
    actual = col("actual_seconds")
    return predictions.filter(col("subset") == TEST).agg(
        count("*").alias("test_runs"),
        avg(F.abs(actual - col("predicted_seconds"))).alias("mean_error_seconds"),
        avg(F.abs(actual - ASSUMED_DURATION.total_seconds())).alias(
            "fixed_guess_error_seconds"
        ),
    )


def forecast_sizes(reports: DataFrame, days_ahead: float = 30) -> DataFrame:
    """Fit each database's daily growth from its full backups and forecast its size ``days_ahead`` after the latest."""
    full_backups = get_full_backups_with_size(reports)
    last_full_times = materialize_if_large(
        full_backups.groupBy("db_name").agg(F.max("finished_at").alias("last_full_at"))
    )
    runs = deduplicate_runs(full_backups, "db_name", "finished_at", "size_bytes")
    # Measure days relative to the last backup to keep the fit numerically stable when timestamps are very close.
    day_offset = (
        seconds_between(col("last_full_at"), col("finished_at"))
        / timedelta(days=1).total_seconds()
    )
    slope = regr_slope("size_bytes", day_offset)
    intercept = regr_intercept("size_bytes", day_offset)
    per_database = lookup_join(
        runs, last_full_times, ["db_name"], "inner", skewed_like=full_backups
    ).groupBy("db_name")
    return per_database.agg(
        count("*").alias("runs"),
        F.max("last_full_at").alias("last_full_at"),
        slope.alias("bytes_per_day"),
        (intercept + slope * days_ahead).alias("forecast_bytes"),
    )
