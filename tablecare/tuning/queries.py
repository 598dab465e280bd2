"""Entry points for running each profiling and layout step independently on a directory of input tables.

Output tables are written to ``output_dir``, or to a new directory under ``spark.checkpoint.dir`` by default.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, desc

from tablecare.operators.ordering import SortKey, number_rows, top_rows
from tablecare.operators.reports import with_labels, union_all
from tablecare.session import run_concurrently
from tablecare.sources.inputs import BUSINESS_TABLES, InputFolder
from tablecare.sources.stored import OutputFolder
from tablecare.tuning import customers, profiles, sketches
from tablecare.tuning.layouts import BucketedCopy, bucket_count, measure_data_skipping

# Join and lookup keys for each large table.
JOIN_KEYS = {
    "shop_orders": ("customer_id",),
    "order_details": ("product_id",),
    "rentals": ("customer_id", "inventory_id"),
    "payments": ("customer_id",),
}


def table_sizes(spark: SparkSession, data_dir: str, rank_by: str = "rows") -> DataFrame:
    """Report row counts and sizes per business table and in total, to guide tuning and backup planning."""
    return profiles.measure_tables(
        InputFolder(spark, data_dir), BUSINESS_TABLES, rank_by
    )


def busiest_tables(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most frequently read tables across all databases, which benefit most from tuning."""
    usage = profiles.count_table_use(InputFolder(spark, data_dir)["statement_log"])
    return top_rows(usage, [desc("reads"), "table_name"], count)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, data type, row count and null count of every column in the business tables' files."""
    tables = InputFolder(spark, data_dir).all_as_found(*BUSINESS_TABLES)
    return union_all(
        with_labels(profiles.profile_columns(df), table_name=name)
        for name, df in tables.items()
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column in the large tables, to help choose clustering or bucketing keys."""
    inputs = InputFolder(spark, data_dir)
    return union_all(
        with_labels(sketches.estimate_distinct_values(inputs[name]), table_name=name)
        for name in JOIN_KEYS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which join key values account for at least 1% of their column's non-null rows."""
    inputs = InputFolder(spark, data_dir)
    hot_keys = union_all(
        with_labels(
            sketches.estimate_frequent_values(inputs[name], keys), table_name=name
        )
        for name, keys in JOIN_KEYS.items()
    )
    key_column = concat_ws(".", "table_name", "column_name").alias("key_column")
    return hot_keys.select(key_column, "key_value", "estimated_rows", "non_null_rows")


def preview_customers(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return up to ``count`` arbitrary customers. The scan stops once the limit is reached."""
    preview = InputFolder(spark, data_dir)["shop_customers"].select(
        "customer_id", "first_name", "last_name", "email"
    )
    return preview.limit(count)


def top_customers_by_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by rental count."""
    return customers.top_renters(
        *InputFolder(spark, data_dir).read("shop_customers", "rentals")
    )


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total amount paid."""
    return customers.top_payers(
        *InputFolder(spark, data_dir).read("shop_customers", "payments")
    )


def customer_rentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_id: int = 148,
) -> DataFrame:
    """Write all rentals clustered by customer, then read one customer's rentals from the clustered table."""
    table = OutputFolder(spark, output_dir)["rentals_by_customer"]
    return customers.get_customer_rentals(
        customers.cluster_rentals(InputFolder(spark, data_dir)["rentals"], table),
        customer_id,
    )


def lookup_skipping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the fraction of rentals that a customer lookup must scan, before and after clustering."""
    rentals = InputFolder(spark, data_dir)["rentals"]
    clustered = customers.cluster_rentals(
        rentals, OutputFolder(spark, output_dir)["rentals_by_customer"]
    )
    layouts = {"original": rentals, "clustered": clustered}
    return union_all(
        with_labels(measure_data_skipping(df, "customer_id"), layout=name)
        for name, df in layouts.items()
    )


def customer_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customers, rentals and payments with matching bucketing, and join them into one row per customer."""
    sources = InputFolder(spark, data_dir).read("shop_customers", "rentals", "payments")
    output = OutputFolder(spark, output_dir)
    bucketed_tables = [
        BucketedCopy(output["bucketed_customers"], "customer_id", is_unique=True),
        BucketedCopy(output["bucketed_rentals"], "customer_id"),
        BucketedCopy(output["bucketed_payments"], "customer_id"),
    ]
    num_buckets = bucket_count(*sources)
    run_concurrently(
        spark,
        *[
            partial(table.write, df, num_buckets)
            for table, df in zip(bucketed_tables, sources)
        ],
    )
    return customers.summarize_activity(*bucketed_tables)


def sorted_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number and write all orders, unshipped first, then by ship date descending. File names follow the sort order."""
    sort_keys = [
        SortKey("shipped_date", descending=True),
        SortKey("ship_region", nulls_last=True),
        "order_id",
    ]
    numbered = number_rows(
        InputFolder(spark, data_dir)["shop_orders"], sort_keys, "sort_position"
    )
    stored = OutputFolder(spark, output_dir)["sorted_orders"].replace(numbered)
    return stored.select("order_id", "sort_position", "shipped_date", "ship_region")
