"""Customer rankings and activity. Rentals and payments are aggregated per customer before any join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, struct

from tablecare.functions.money import MONEY_TYPE
from tablecare.operators.ordering import top_rows
from tablecare.sources.stored import StoredTable
from tablecare.tuning.layouts import BucketedCopy, cluster_table


def rental_totals(rentals: DataFrame) -> DataFrame:
    """Compute the rental count, return count and latest rental date for each customer with rentals."""
    return rentals.groupBy("customer_id").agg(
        count("*").alias("rental_count"),
        count("return_date").alias("returned_count"),
        F.max("rental_date").alias("last_rental"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Compute the payment count and total amount, including refunds, for each customer with payments."""
    return payments.groupBy("customer_id").agg(
        count("*").alias("payment_count"),
        F.sum("amount").cast(MONEY_TYPE).alias("total_paid"),
    )


def top_renters(customers: DataFrame, rentals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the known customers with the most rentals, breaking ties by lowest customer ID."""
    return _top_customers(customers, rental_totals(rentals), "rental_count", limit)


def top_payers(customers: DataFrame, payments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the known customers with the highest total payments, breaking ties by lowest customer ID."""
    return _top_customers(customers, payment_totals(payments), "total_paid", limit)


def cluster_rentals(
    rentals: DataFrame,
    table: StoredTable,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write rentals clustered for ``customer_id`` lookups, with Bloom filters for ``inventory_id`` lookups."""
    return cluster_table(
        rentals, table, ["customer_id", "rental_id"], ["inventory_id"], check
    )


def get_customer_rentals(rentals: DataFrame, customer_id: int) -> DataFrame:
    """Return one customer's rentals. The predicate is pushed down to the scan."""
    return rentals.filter(col("customer_id") == customer_id).select(
        "rental_id", "rental_date"
    )


def summarize_activity(
    customers: BucketedCopy, rentals: BucketedCopy, payments: BucketedCopy
) -> DataFrame:
    """Return rental and payment totals for each customer, using bucketed joins to avoid a shuffle."""
    activity = customers.buckets().select("customer_id")
    for table, aggregate in ((rentals, rental_totals), (payments, payment_totals)):
        bucketed_totals = aggregate(table.buckets())
        metric_cols = bucketed_totals.drop("customer_id").columns
        # Safe to broadcast: the overflow aggregates to one row per hot key, and the number of hot keys is bounded.
        hot_totals = broadcast(
            aggregate(table.overflow()).select(
                "customer_id", struct(*metric_cols).alias("hot")
            )
        )
        activity = activity.join(bucketed_totals, "customer_id", "left").join(
            hot_totals, "customer_id", "left"
        )
        activity = activity.withColumns(
            {name: coalesce(name, col("hot")[name]) for name in metric_cols}
        ).drop("hot")
    return activity.fillna(0, ["rental_count", "returned_count", "payment_count"])


def _top_customers(
    customers: DataFrame, totals: DataFrame, metric_col: str, limit: int
) -> DataFrame:
    matched = customers.join(totals, "customer_id").select(
        "customer_id", "first_name", "last_name", metric_col
    )
    ranked = top_rows(matched, [desc(metric_col), "customer_id"], limit)
    return ranked.select("customer_id", "place", "first_name", "last_name", metric_col)
