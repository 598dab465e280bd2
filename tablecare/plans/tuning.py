"""Tuning job: measure table sizes, cluster tables by customer, and show that query results are unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tablecare.operators.comparison import require_same_rows
from tablecare.operators.reports import with_labels, union_all
from tablecare.session import run_concurrently
from tablecare.sources.inputs import InputFolder
from tablecare.sources.stored import OutputFolder
from tablecare.tuning.customers import (
    cluster_rentals,
    get_customer_rentals,
    top_payers,
    top_renters,
)
from tablecare.tuning.layouts import cluster_table
from tablecare.tuning.profiles import measure_tables

INPUTS = ("shop_customers", "rentals", "payments")


def run_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_id: int = 148,
) -> DataFrame:
    """Write table sizes and copies of rentals and payments clustered by customer.

    Each copy replaces the previous one only after its checksum matches the source. The report contains row counts,
    one customer's rental count before and after clustering, and the top customers by rentals and by spend.
    """
    inputs = InputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    customers, rentals, payments = inputs.read(*INPUTS)

    sizes, clustered_rentals, clustered_payments = run_concurrently(
        spark,
        lambda: output["table_sizes"].replace(measure_tables(inputs, INPUTS)),
        lambda: cluster_rentals(
            rentals,
            output["rentals_by_customer"],
            check=partial(require_same_rows, rentals),
        ),
        lambda: cluster_table(
            payments,
            output["payments_by_customer"],
            ["customer_id", "payment_id"],
            check=partial(require_same_rows, payments),
        ),
    )

    sections = {
        "volume": sizes.filter(col("table_name").isin(*INPUTS)).select(
            "table_name", "row_count"
        ),
        "lookup_before": get_customer_rentals(rentals, customer_id).agg(
            lit(customer_id), count("*")
        ),
        "lookup_after": get_customer_rentals(clustered_rentals, customer_id).agg(
            lit(customer_id), count("*")
        ),
        "top_rentals": top_renters(customers, clustered_rentals).select(
            "customer_id", "rental_count"
        ),
        "top_spend": top_payers(customers, clustered_payments).select(
            "customer_id", "total_paid"
        ),
    }
    return union_all(
        with_labels(_cast_to_strings(df), section=section)
        for section, df in sections.items()
    )


def _cast_to_strings(df: DataFrame) -> DataFrame:
    return df.toDF("item", "value").select(
        col("item").cast("string"), col("value").cast("string")
    )
