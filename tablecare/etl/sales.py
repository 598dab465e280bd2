"""Compute revenue by order line, product and customer segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tablecare.errors import VerificationError
from tablecare.etl.countries import SHOP_COUNTRY_NAMES
from tablecare.etl.segments import (
    DEFAULT_TIER_THRESHOLDS,
    TierThresholds,
    aggregate_line_totals,
)
from tablecare.functions.money import gross_amount, net_amount, round_money
from tablecare.functions.text import recode
from tablecare.operators.joins import lookup_join
from tablecare.operators.ordering import SortKey, number_rows
from tablecare.session import run_concurrently
from tablecare.sources.stored import StoredTable


def enrich_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each line of a known order with its customer, date, product category, and gross and net amounts."""
    return _with_order_and_category(lines, orders, products).select(
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "category_name",
        round_money(gross_amount()).alias("gross_amount"),
        round_money(net_amount()).alias("net_amount"),
    )


def summarize_products(cleaned_products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return units sold and revenue before discounts for each categorized product, ranked by revenue.

    Unsold products have null totals and sort first, so they are easy to spot.
    """
    product_totals = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        round_money(F.sum(gross_amount())).alias("revenue"),
    )
    categorized_products = _filter_categorized(cleaned_products).select(
        "product_id", "product_name", "product_status", "category_name", "unit_price"
    )
    summary = categorized_products.join(product_totals, "product_id", "left")
    return number_rows(
        summary, [SortKey("revenue", descending=True), "product_id"], "sort_position"
    )


def load_product_sales(
    cleaned_products: DataFrame, lines: DataFrame, table: StoredTable
) -> DataFrame:
    """Write the product summary, and publish it only if its row count matches the number of categorized products."""

    def check_row_count(stored_df: DataFrame) -> dict[str, int]:
        actual_count, expected_count = run_concurrently(
            table.spark, stored_df.count, _filter_categorized(cleaned_products).count
        )
        if actual_count != expected_count:
            raise VerificationError(
                f"{table.name} holds {actual_count} rows for {expected_count} products"
            )
        return {"row_count": actual_count}

    return table.replace(
        summarize_products(cleaned_products, lines), check=check_row_count
    )


def compute_revenue_breakdown(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    thresholds: TierThresholds = DEFAULT_TIER_THRESHOLDS,
) -> DataFrame:
    """Return line count, buyer count and net revenue per spending tier, standardized country and product category.

    Pre-aggregating the lines leaves at most one row per customer and category. This bounds the size of the join and
    the window, which share one shuffle, and makes each group's row count equal to its number of distinct buyers.
    """
    enriched_lines = _with_order_and_category(lines, orders, products)
    customer_category_totals = aggregate_line_totals(
        enriched_lines, "customer_id", "category_name"
    ).join(customers, "customer_id")
    # Uncategorized lines count toward the tier, so filter them out only after assigning it.
    segmented_df = customer_category_totals.withColumns(
        {
            "segment": thresholds.label(
                F.sum("gross").over(Window.partitionBy("customer_id"))
            ),
            "country": recode(col("country"), SHOP_COUNTRY_NAMES),
        }
    )
    groups = _filter_categorized(segmented_df).groupBy(
        "segment", "country", "category_name"
    )
    return groups.agg(
        F.sum("line_count").alias("line_count"),
        count("*").alias("buyers"),
        round_money(F.sum("net")).alias("net_revenue"),
    )


def _with_order_and_category(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    lines_with_orders = lookup_join(
        lines,
        orders.select("order_id", "customer_id", "order_date"),
        ["order_id"],
        "inner",
    )
    return lookup_join(
        lines_with_orders,
        products.select("product_id", "category_name"),
        ["product_id"],
        skewed_like=lines,
    )


def _filter_categorized(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull("category_name"))
