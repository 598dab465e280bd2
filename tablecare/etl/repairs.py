"""Repair stored tables. Each repair writes a new version; readers see the previous one until the write completes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablecare.operators.rewrites import delete_rows, update_rows
from tablecare.sources.schemas import conform_to_schema
from tablecare.sources.stored import StoredTable

PAYMENT_LEDGER_SCHEMA = """
    payment_id BIGINT NOT NULL, customer_ref STRING, amount DECIMAL(18,2), paid_on DATE, note STRING"""


def swap_reversed_dates(orders: DataFrame) -> DataFrame:
    """Swap the dates where ``shipped_date`` precedes ``order_date``, and flag those orders as ``updated``."""
    assignments = {"order_date": col("shipped_date"), "shipped_date": col("order_date")}
    return update_rows(
        orders, col("shipped_date") < col("order_date"), assignments, flag="updated"
    )


def purge_invalid_lines(lines: DataFrame, table: StoredTable) -> DataFrame:
    """Overwrite the table with ``lines``, dropping those with a non-positive quantity or a discount above 100%.

    The ``deleted_rows`` count is recorded in the write metadata.
    """
    valid_df = delete_rows(lines, (col("quantity") <= 0) | (col("discount") > 1))
    return table.replace(
        valid_df,
        check=lambda stored_df: {"deleted_rows": lines.count() - stored_df.count()},
    )


def replace_table(
    table: StoredTable, df: DataFrame, schema: StructType | str
) -> DataFrame:
    """Create or replace a table with the given schema. If any row violates it, the existing table is left unchanged."""
    return table.replace(conform_to_schema(df, schema))


def convert_to_ledger(payments: StoredTable) -> DataFrame:
    """Migrate a stored payments table to the ledger schema."""
    entries = payments.read().select(
        "payment_id",
        col("customer_id").alias("customer_ref"),
        "amount",
        col("payment_date").alias("paid_on"),
    )
    return replace_table(payments, entries, PAYMENT_LEDGER_SCHEMA)
