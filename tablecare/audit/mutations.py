"""Inserts, updates and deletes that write an audit entry for every affected row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tablecare.audit.feed import get_key_column
from tablecare.functions.images import row_image
from tablecare.functions.stamps import AuditStamp
from tablecare.operators.keyed import classify_change
from tablecare.operators.reports import with_labels, union_all
from tablecare.operators.rewrites import delete_rows, update_rows
from tablecare.sources.logs import AppendLog
from tablecare.sources.schemas import conform_to_schema
from tablecare.sources.stored import StoredTable

MUTATION_LOG_SCHEMA = """
    id BIGINT, transaction STRING, step INT, table_name STRING, row_key BIGINT, op STRING, actor STRING,
    old_row STRING, new_row STRING, changed_at TIMESTAMP_NTZ"""


@dataclass(frozen=True, eq=False)
class Insert:
    """Insert rows, filling missing columns with null."""

    rows: DataFrame

    def apply(self, table: DataFrame) -> DataFrame:
        """Return the table with the rows inserted."""
        return table.unionByName(conform_to_schema(self.rows, table.schema))

    def touched(self, table: DataFrame) -> DataFrame:
        """Return the affected rows with their ``old_row`` and ``new_row`` images."""
        inserted = conform_to_schema(self.rows, table.schema)
        return inserted.withColumns(
            {"old_row": lit(None), "new_row": row_image(table.columns)}
        )


@dataclass(frozen=True, eq=False)
class Update:
    """Update rows that match a condition. Matching rows count as affected even if no value changes."""

    condition: Column
    assignments: Mapping[str, Column]

    def apply(self, table: DataFrame) -> DataFrame:
        """Return the table with the matching rows updated."""
        return update_rows(table, self.condition, self.assignments)

    def touched(self, table: DataFrame) -> DataFrame:
        """Return the affected rows with their ``old_row`` and ``new_row`` images."""
        image = row_image(table.columns)
        return self.apply(
            table.filter(self.condition).withColumn("old_row", image)
        ).withColumn("new_row", image)


@dataclass(frozen=True, eq=False)
class Delete:
    """Delete rows that match a condition."""

    condition: Column

    def apply(self, table: DataFrame) -> DataFrame:
        """Return the table with the matching rows deleted."""
        return delete_rows(table, self.condition)

    def touched(self, table: DataFrame) -> DataFrame:
        """Return the affected rows with their ``old_row`` and ``new_row`` images."""
        return table.filter(self.condition).withColumns(
            {"old_row": row_image(table.columns), "new_row": lit(None)}
        )


Step = Insert | Update | Delete


def apply_mutations(
    df: DataFrame, steps: Sequence[Step]
) -> tuple[DataFrame, DataFrame]:
    """Apply the steps sequentially. Return the final rows and one change record per step and affected row."""
    row_key = col(get_key_column(df)).alias("row_key")
    changes = []
    for step_number, step in enumerate(steps, start=1):
        changes.append(
            with_labels(
                step.touched(df).select(row_key, "old_row", "new_row"), step=step_number
            )
        )
        df = step.apply(df)
    return df, union_all(changes).withColumn(
        "op", classify_change(col("old_row"), col("new_row"))
    )


def commit_with_audit(
    df: DataFrame,
    steps: Sequence[Step],
    table: StoredTable,
    log_table: StoredTable,
    transaction: str,
    stamp: AuditStamp | None = None,
) -> DataFrame:
    """Apply the steps to ``df``, the current contents of ``table``, write the result and return the audit entries.

    Both writes are tagged with the transaction name, and the audit entries are written first. No change is ever
    visible without its entry, and a retry completes any missing write without creating duplicates.
    """
    log = AppendLog(log_table, MUTATION_LOG_SCHEMA, serial_order=["step", "row_key"])
    if not table.has_write(transaction):
        result, changes = apply_mutations(df, steps)
        entries = with_labels(changes, transaction=transaction, table_name=table.name)
        log.append(
            entries.withColumns((stamp or AuditStamp()).columns()),
            batch=f"{table.name}.{transaction}",
        )
        table.replace(result, label=transaction)
    return log.read().filter(
        (col("transaction") == transaction) & (col("table_name") == table.name)
    )


def add_test_account(customers: DataFrame) -> Insert:
    """Build an insert of customer 'Test User' with the next available id, to verify that changes are audited."""
    next_id = customers.agg(
        coalesce(F.max("customer_id") + 1, lit(1)).alias("customer_id")
    )
    return Insert(
        with_labels(
            next_id, first_name="Test", last_name="User", store_id=1, active=True
        )
    )


def is_test_account() -> Column:
    """Return a predicate that identifies test accounts by last name."""
    return col("last_name") == "User"
