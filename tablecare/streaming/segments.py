"""Incremental updates to customer spend and tier from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablecare.etl.segments import (
    DEFAULT_TIER_THRESHOLDS,
    TierThresholds,
    roll_up_totals,
    aggregate_customer_totals,
)
from tablecare.functions.money import MONEY_TYPE, round_money
from tablecare.sources.stored import StoredTable
from tablecare.sources.working import materialize
from tablecare.streaming.jobs import StreamJob, foreach_batch_job
from tablecare.streaming.upserts import UpsertTable

# Store the unrounded sums alongside the output columns so that rounding errors do not accumulate.
SEGMENT_SCHEMA = f"""
    customer_id BIGINT, line_count BIGINT, total_spend {MONEY_TYPE}, segment STRING, gross {MONEY_TYPE}, net DECIMAL(38,4)"""


def segment_job(
    order_lines: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    table: StoredTable,
    tiers: TierThresholds = DEFAULT_TIER_THRESHOLDS,
) -> StreamJob:
    """Build a job that adds new order lines to the affected customers' totals and recomputes their tiers.

    Uses ``foreachBatch`` instead of a streaming aggregation so that lines can be pre-aggregated per order
    before the join to orders.
    """
    segments = UpsertTable(table, SEGMENT_SCHEMA, ["customer_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # New lines mostly belong to recent orders, so this lower bound lets the scan skip older order files.
        recent_orders = orders.filter(
            col("order_id") >= batch_df.agg(F.min("order_id")).first()[0]
        )
        totals = aggregate_customer_totals(
            customers.select("customer_id"), recent_orders, batch_df
        )
        if table.exists():
            batch_totals = materialize(totals)
            existing_totals = (
                segments.read()
                .join(batch_totals, "customer_id", "left_semi")
                .select(*batch_totals.columns)
            )
            totals = roll_up_totals(
                existing_totals.unionByName(batch_totals), "customer_id"
            )
        derived_cols = {
            "total_spend": round_money("net"),
            "segment": tiers.label(col("gross")),
        }
        segments.merge(totals.withColumns(derived_cols), batch_id)

    return foreach_batch_job(
        order_lines,
        table.path,
        {table: upsert_batch},
        lambda: segments.read().drop("gross", "net"),
    )
