"""Data quality checks on raw tables: known issues, invalid order lines, referential integrity and key uniqueness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tablecare.functions.images import row_hashes
from tablecare.operators.graphs import resolve_parent_chains
from tablecare.operators.joins import lookup_join
from tablecare.operators.reports import aggregate_rows, with_labels, total, union_all

# Maps each primary key of the business tables to the foreign keys that reference it.
FOREIGN_KEYS = {
    "shop_customers.customer_id": (
        "shop_orders.customer_id",
        "rentals.customer_id",
        "payments.customer_id",
        "crm_customers.customer_id",
    ),
    "employees.employee_id": ("shop_orders.employee_id", "employees.reports_to"),
    "shop_orders.order_id": ("order_details.order_id",),
    "products.product_id": ("order_details.product_id",),
    "rentals.rental_id": ("payments.rental_id",),
}

# Candidate keys for comparing, merging or exporting each table.
CANDIDATE_KEYS = {
    "shop_customers": ("customer_id",),
    "crm_customers": ("customer_id",),
    "order_details": ("order_id", "product_id"),
    "payments": ("rental_id",),
    "change_feed": ("seq",),
}


def count_issues(df: DataFrame, **rules: Column) -> DataFrame:
    """Count the rows matching each named condition in a single scan."""
    return aggregate_rows(
        df,
        "issue",
        {issue: {"row_count": count_if(rule)} for issue, rule in rules.items()},
    )


def count_known_issues(
    customers: DataFrame, orders: DataFrame, products: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count the rows affected by each of the five known data quality issues in the raw tables."""
    return union_all(
        [
            count_issues(
                orders,
                unshipped_orders=isnull("shipped_date"),
                orders_without_region=isnull("ship_region"),
            ),
            count_issues(customers, customers_without_region=isnull("region")),
            count_issues(products, discontinued_products=col("discontinued") == 1),
            count_issues(employees, employees_without_manager=isnull("reports_to")),
        ]
    )


def check_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with the first validation rule that each line fails, or null if the line is valid."""
    order_ids = orders.select("order_id", lit(True).alias("has_order"))
    product_ids = products.select("product_id", lit(True).alias("has_product"))
    joined_df = lookup_join(
        lookup_join(lines, order_ids, ["order_id"]),
        product_ids,
        ["product_id"],
        skewed_like=lines,
    )

    price = col("unit_price")
    quantity = col("quantity")
    discount = col("discount")
    rejection_reason = (
        when(price.isNull() | quantity.isNull() | discount.isNull(), "missing_value")
        .when((price < 0) | (quantity < 1) | ~discount.between(0, 1), "out_of_range")
        .when(isnull("has_order"), "unknown_order")
        .when(isnull("has_product"), "unknown_product")
    )
    return joined_df.select(*lines.columns, rejection_reason.alias("reason"))


def check_referential_integrity(
    tables: Mapping[str, DataFrame],
    references: Mapping[str, Sequence[str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Count the null and orphaned values in each foreign key column.

    ``references`` maps unique keys to the foreign keys that reference them, all in 'table.column' format.
    """

    def select_values(qualified_name: str) -> DataFrame:
        table_name, column_name = qualified_name.split(".")
        return tables[table_name].select(col(column_name).alias("value"))

    return union_all(
        _check_foreign_keys(
            select_values(parent_key), {fk: select_values(fk) for fk in foreign_keys}
        )
        for parent_key, foreign_keys in references.items()
    )


def _check_foreign_keys(
    parent_values: DataFrame, values_by_fk: Mapping[str, DataFrame]
) -> DataFrame:
    """Count nulls and orphans, pre-aggregating by value so all foreign keys share one join and a hot key is one row."""
    fk_values = union_all(
        with_labels(values, link=fk) for fk, values in values_by_fk.items()
    )
    count_exprs = [count_if(col("link") == fk) for fk in values_by_fk]
    value_counts = fk_values.groupBy("value").agg(array(*count_exprs).alias("uses"))
    joined_df = value_counts.join(
        parent_values.withColumn("is_known", lit(True)), "value", "left"
    )
    is_orphan = isnotnull("value") & isnull("is_known")

    def build_metrics(row_count: Column) -> dict[str, Column]:
        return {
            "row_count": total(row_count),
            "null_rows": total(when(isnull("value"), row_count)),
            "orphan_rows": total(when(is_orphan, row_count)),
            "orphan_keys": count_if(is_orphan & (row_count > 0)),
        }

    return aggregate_rows(
        joined_df,
        "link",
        {
            fk: build_metrics(col("uses")[index])
            for index, fk in enumerate(values_by_fk)
        },
    )


def check_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row reporting whether ``keys`` are unique and non-null, and whether duplicates have conflicting values.

    Only keys and 128-bit row hashes are shuffled, not full rows.
    """
    hash_differs = [
        F.min(hash_part) != F.max(hash_part) for hash_part in row_hashes(df.columns)
    ]
    key_stats = df.groupBy(*keys).agg(
        count("*").alias("rows"),
        (hash_differs[0] | hash_differs[1]).alias("rows_differ"),
    )
    has_null_key = array_contains(array(*[isnull(key) for key in keys]), True)
    metrics = key_stats.agg(
        total("rows").alias("row_count"),
        total(when(has_null_key, col("rows"))).alias("null_key_rows"),
        count_if(~has_null_key & (col("rows") > 1)).alias("repeated_keys"),
        count_if(~has_null_key & col("rows_differ")).alias("conflicting_keys"),
    )
    return metrics.withColumn(
        "usable", (col("null_key_rows") == 0) & (col("repeated_keys") == 0)
    )


def resolve_management_chains(employees: DataFrame) -> DataFrame:
    """Find the top of each employee's management chain and classify the chain as valid, broken or cyclic."""
    nodes = employees.select(
        col("employee_id").alias("node"),
        col("reports_to").alias("parent"),
        isnull("reports_to").alias("is_top"),
        lit(0).alias("weight"),
    )
    return resolve_parent_chains(nodes).select(
        col("node").alias("employee_id"),
        "outcome",
        col("last_node").alias("top_employee_id"),
        (col("length") - 1).cast("int").alias("depth"),
    )
