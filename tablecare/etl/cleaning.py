"""Fill nulls and derive status columns. The cleaning transformations are idempotent and require no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when

from tablecare.operators.reports import with_labels

# Placeholder for null regions, followed by the order and product status values.
UNKNOWN_REGION = "Unknown"
PENDING, DELIVERED = "Pending", "Delivered"
DISCONTINUED, ACTIVE = "Discontinued", "Active"


def clean_customers(
    customers: DataFrame, placeholder: str = UNKNOWN_REGION
) -> DataFrame:
    """Fill null regions. Empty and whitespace-only strings are left unchanged."""
    return customers.fillna({"region": placeholder})


def clean_orders(orders: DataFrame, placeholder: str = UNKNOWN_REGION) -> DataFrame:
    """Fill null shipping regions and derive ``delivery_status`` from whether ``shipped_date`` is set."""
    status = when(isnull("shipped_date"), PENDING).otherwise(DELIVERED)
    return orders.fillna({"ship_region": placeholder}).withColumn(
        "delivery_status", status
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Derive ``product_status`` from the ``discontinued`` flag. Only a value of 1 means discontinued."""
    return products.withColumn(
        "product_status", when(col("discontinued") == 1, DISCONTINUED).otherwise(ACTIVE)
    )


def count_statuses(cleaned_orders: DataFrame, cleaned_products: DataFrame) -> DataFrame:
    """Count rows per table and status as a sanity check on the cleaned data."""
    orders = with_labels(
        cleaned_orders.select(col("delivery_status").alias("status")),
        table_name="shop_orders",
    )
    products = with_labels(
        cleaned_products.select(col("product_status").alias("status")),
        table_name="products",
    )
    return (
        orders.unionByName(products)
        .groupBy("table_name", "status")
        .agg(count("*").alias("row_count"))
    )
