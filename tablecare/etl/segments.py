"""Aggregate customer spend and assign spending tiers.

To avoid join skew, lines are pre-aggregated per order and orders per customer, so a bulk order or a
customer with a third of all orders is reduced to a single row before the next join.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from tablecare.functions.money import MONEY_TYPE, gross_amount, net_amount, round_money

LOW, STANDARD, VIP = "Low", "Standard", "VIP"


@dataclass(frozen=True)
class TierThresholds:
    """Minimum gross spend (before discounts) for each tier. A threshold of ``None`` disables that tier."""

    standard_from: Decimal | None = Decimal(5000)
    vip_from: Decimal | None = Decimal(10000)

    def label(self, gross: Column) -> Column:
        """Return the tier for a gross spend. Null spend maps to the lowest tier."""
        return (
            when(gross >= self.vip_from, VIP)
            .when(gross >= self.standard_from, STANDARD)
            .otherwise(LOW)
        )


DEFAULT_TIER_THRESHOLDS = TierThresholds()


def aggregate_line_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate order lines by ``keys`` into ``line_count`` and unrounded ``gross`` and ``net`` totals."""
    return lines.groupBy(*keys).agg(
        count("*").alias("line_count"),
        F.sum(gross_amount()).alias("gross"),
        F.sum(net_amount()).alias("net"),
    )


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of ``aggregate_line_totals`` to a coarser grain."""
    return totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("line_count", "gross", "net")]
    )


def aggregate_customer_totals(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the customers who have order lines, with their ``line_count``, ``gross`` and ``net`` totals."""
    order_totals = aggregate_line_totals(lines, "order_id").join(
        orders.select("order_id", "customer_id"), "order_id"
    )
    return customers.join(roll_up_totals(order_totals, "customer_id"), "customer_id")


def gross_spend(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return customers with their ``gross_spend``, excluding those with no line that has both a price and a quantity."""
    totals = aggregate_customer_totals(customers, orders, lines).filter(
        isnotnull("gross")
    )
    return totals.select(
        *customers.columns, col("gross").cast(MONEY_TYPE).alias("gross_spend")
    )


def segment_customers(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    thresholds: TierThresholds = DEFAULT_TIER_THRESHOLDS,
) -> DataFrame:
    """Return each customer's order counts, net spend and tier.

    ``order_count`` counts order lines (an order without lines counts as one), and ``distinct_orders`` counts
    orders. ``total_spend`` is net of discounts, while the tier is based on gross spend.
    """
    order_totals = orders.select("order_id", "customer_id").join(
        aggregate_line_totals(lines, "order_id"), "order_id", "left"
    )
    customer_totals = order_totals.groupBy("customer_id").agg(
        F.sum(coalesce("line_count", lit(1))).alias("order_count"),
        count("*").alias("distinct_orders"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
    )
    return customers.join(customer_totals, "customer_id", "left").select(
        "customer_id",
        "company_name",
        "country",
        coalesce("order_count", lit(0)).alias("order_count"),
        coalesce("distinct_orders", lit(0)).alias("distinct_orders"),
        round_money("net").alias("total_spend"),
        thresholds.label(col("gross")).alias("segment"),
    )


def count_segments(segments: DataFrame) -> DataFrame:
    """Count the customers in each tier. Empty tiers are omitted."""
    return segments.groupBy("segment").agg(count("*").alias("customers"))
