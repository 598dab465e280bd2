"""Refresh spending tiers incrementally by month, without re-aggregating historical orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trunc

from tablecare.etl.segments import (
    DEFAULT_TIER_THRESHOLDS,
    TierThresholds,
    roll_up_totals,
    aggregate_line_totals,
)
from tablecare.functions.money import MONEY_TYPE
from tablecare.session import run_concurrently
from tablecare.sources.stored import OutputFolder


def compute_monthly_gross(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the gross order value per known customer and calendar month."""
    dated_orders = orders.filter(isnotnull("order_date")).withColumn(
        "month_start", trunc("order_date", "month")
    )
    monthly_totals = roll_up_totals(
        aggregate_line_totals(lines, "order_id").join(dated_orders, "order_id"),
        "customer_id",
        "month_start",
    )
    return monthly_totals.join(customers, "customer_id", "left_semi").select(
        "customer_id", "month_start", "gross"
    )


def detect_tier_changes(
    monthly_gross: DataFrame, thresholds: TierThresholds = DEFAULT_TIER_THRESHOLDS
) -> DataFrame:
    """Return the months in which a customer's month-end tier changed. Expects one row per customer and month."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    prior_gross_to_date = F.sum("gross").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gross_to_date = F.sum("gross").over(
        customer_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly_gross.select(
        "customer_id",
        "month_start",
        thresholds.label(prior_gross_to_date).alias("old_segment"),
        thresholds.label(gross_to_date).alias("new_segment"),
        gross_to_date.cast(MONEY_TYPE).alias("gross_to_date"),
    ).filter(col("old_segment") != col("new_segment"))


def refresh_tiers(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    output: OutputFolder,
    before: date | None = None,
    thresholds: TierThresholds = DEFAULT_TIER_THRESHOLDS,
) -> DataFrame:
    """Load new months, refresh the stored tiers, and return the full history of tier changes.

    Each month is loaded only once, so pass today's date as ``before`` to exclude the current, incomplete month.
    All new months are loaded in one pass and one append. Tiers are derived from the stored monthly totals,
    so if a run fails after the append, the next run completes the refresh.
    """
    monthly_table = output["monthly_gross"]
    if before is not None:
        orders = orders.filter(col("order_date") < before.replace(day=1))
    if monthly_table.exists():
        loaded_months = [
            row.month_start
            for row in monthly_table.read().select("month_start").distinct().collect()
        ]
        orders = orders.filter(~trunc("order_date", "month").isin(loaded_months))
    monthly_table.append(compute_monthly_gross(customers, orders, lines))

    monthly_gross = monthly_table.read()
    gross_by_customer = monthly_gross.groupBy("customer_id").agg(
        F.sum("gross").cast(MONEY_TYPE).alias("gross_to_date")
    )
    totals = customers.select("customer_id").join(
        gross_by_customer, "customer_id", "left"
    )
    changes, _ = run_concurrently(
        output.spark,
        lambda: output["tier_changes"].replace(
            detect_tier_changes(monthly_gross, thresholds)
        ),
        lambda: output["customer_tiers"].replace(
            totals.withColumn("segment", thresholds.label(col("gross_to_date")))
        ),
    )
    return changes
