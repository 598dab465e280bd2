"""Check backup runs against the schedule: a nightly backup of any kind and a weekly full backup.

Each database is checked from its own first run to the latest run across all databases. Runs are first aggregated
to one row per database and day or week, so downstream row counts are bounded by the date range, not the run count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from tablecare.backup.runs import FULL, is_failed, is_successful
from tablecare.operators.rewrites import is_true


def find_days_without_backup(reports: DataFrame) -> DataFrame:
    """Return the date ranges in which a database had no successful run, with the failed run count for each."""
    with_day = reports.withColumn("day", to_date("finished_at"))
    max_day = with_day.agg(F.max("day")).scalar()
    daily_status = with_day.groupBy("db_name", "day").agg(
        bool_or(is_true(is_successful())).alias("covered"),
        count_distinct(when(is_failed(), col("run_id"))).alias("failed_runs"),
    )

    # Gaps and islands: start a new interval on the database's first day and on each day with a successful backup.
    has_backup = col("covered")
    interval_id = count_if(has_backup).over(
        Window.partitionBy("db_name").orderBy("day")
    )
    per_interval = daily_status.withColumn("stretch", interval_id).groupBy(
        "db_name", "stretch"
    )
    intervals = per_interval.agg(
        F.min("day").alias("begins"),
        F.min(date_add("day", has_backup.cast("int"))).alias("first_day"),
        F.sum(when(has_backup, 0).otherwise(col("failed_runs"))).alias("failed_runs"),
    )
    next_interval_start = lead("begins").over(
        Window.partitionBy("db_name").orderBy("stretch")
    )
    last_day = coalesce(date_sub(next_interval_start, 1), max_day)
    gaps = intervals.withColumns(
        {"last_day": last_day, "missed_days": date_diff(last_day, "first_day") + 1}
    )
    return gaps.filter(col("missed_days") > 0).select(
        "db_name", "first_day", "last_day", "missed_days", "failed_runs"
    )


def find_weeks_without_full_backup(reports: DataFrame) -> DataFrame:
    """Return the weeks in which a database had no successful full backup, with the count of failed full backups.

    Weeks run Monday to Sunday. The week of the latest run is excluded because it may be incomplete.
    """
    with_week = reports.withColumn("week_start", trunc(to_date("finished_at"), "week"))
    current_week = with_week.agg(F.max("week_start")).scalar()
    is_full = col("kind") == FULL
    weekly_status = with_week.groupBy("db_name", "week_start").agg(
        bool_or(is_true(is_full & is_successful())).alias("covered"),
        count_distinct(when(is_full & is_failed(), col("run_id"))).alias("failed_runs"),
    )

    # Fill calendar gaps by exploding each week into itself and any directly following weeks that have no runs.
    next_week = coalesce(
        lead("week_start").over(Window.partitionBy("db_name").orderBy("week_start")),
        current_week,
    )
    intervals = weekly_status.withColumn(
        "days", date_diff(next_week, "week_start")
    ).filter(col("days") > 0)
    all_weeks = intervals.withColumn(
        "offset", explode(sequence(lit(0), col("days") - 1, lit(7)))
    )
    has_no_runs = col("offset") > 0
    return all_weeks.filter(has_no_runs | ~col("covered")).select(
        "db_name",
        date_add("week_start", "offset").alias("week_start"),
        when(has_no_runs, 0).otherwise(col("failed_runs")).alias("failed_runs"),
    )
