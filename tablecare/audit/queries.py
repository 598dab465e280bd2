"""Audit queries, each of which runs independently on a directory of input tables.

Output tables are written to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tablecare.audit import feed, log, mutations, replay
from tablecare.functions.images import parse_image, row_image
from tablecare.functions.stamps import AuditStamp
from tablecare.sources.inputs import MUTABLE_TABLES, InputFolder
from tablecare.sources.stored import OutputFolder

# A fixed user and timestamp keep the row image output deterministic.
BASELINE_STAMP = AuditStamp("auditor", datetime(2025, 2, 1))


def apply_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's upserts and deletes into the stored rentals table, initialized from the input if missing."""
    tables = InputFolder(spark, data_dir)
    target = OutputFolder(spark, output_dir)["rentals"]
    rentals = target.read(default=tables["rentals"])
    return target.replace(
        feed.apply_changes(
            rentals, feed.get_table_records(tables["change_feed"], "rentals", rentals)
        )
    )


def changes_from_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer change with its operation and full row images; return the old and new email and region."""
    tables = InputFolder(spark, data_dir)
    changes = replay.replay_feed(
        tables["change_feed"], tables.by_name("shop_customers"), replay.struct_image
    )
    stored_changes = OutputFolder(spark, output_dir)["customer_changes"].replace(
        changes
    )
    return stored_changes.select(
        "seq",
        col("row_key").alias("customer_id"),
        "op",
        when(isnotnull("old_row"), col("previous_seq")).alias("previous_seq"),
        *_old_and_new_columns("email", "region"),
    )


def customer_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history, with the ``seq`` range over which each version was valid."""
    customers, records = InputFolder(spark, data_dir).read(
        "shop_customers", "change_feed"
    )
    history = replay.build_row_versions(
        customers, feed.get_table_records(records, "shop_customers", customers)
    )
    stored_history = OutputFolder(spark, output_dir)["customer_versions"].replace(
        history
    )
    attribute_columns = ("company_name", "email", "country", "region")
    return stored_history.select(
        "customer_id", "version", "from_seq", "to_seq", "is_current", *attribute_columns
    )


def row_images(
    spark: SparkSession, data_dir: str, stamp: AuditStamp | None = BASELINE_STAMP
) -> DataFrame:
    """Serialize each customer to a JSON image and add audit columns. ``stamp=None`` uses the current user and time."""
    customers = InputFolder(spark, data_dir)["shop_customers"]
    images = customers.select(
        "customer_id", row_image(customers.columns).alias("row_json")
    )
    return images.withColumns((stamp or AuditStamp()).columns("stamped_at"))


def audit_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Record customer, rental and payment changes in a single audit log, excluding the ``hidden`` columns."""
    return log.update_audit_log(
        *_load_feed_and_tables(spark, data_dir),
        OutputFolder(spark, output_dir)["audit_log"],
        hidden,
    )


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each change's table, operation and actor, newest first."""
    return log.build_change_history(*_load_feed_and_tables(spark, data_dir))


def audit_field_changes(
    spark: SparkSession, data_dir: str, hidden: Sequence[str] = ("email",)
) -> DataFrame:
    """Return the old and new value of each field changed by an update, masking the ``hidden`` columns."""
    return log.get_field_changes(*_load_feed_and_tables(spark, data_dir), hidden)


def audited_mutation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transaction: str = "account-cleanup",
) -> DataFrame:
    """Verify the audit trail with a test account, deactivate customers without an email, and delete test accounts.

    Returns one row per step and affected customer, read from the stored audit entries.
    """
    output = OutputFolder(spark, output_dir)
    table = output["shop_customers"]
    customers = table.read(default=InputFolder(spark, data_dir)["shop_customers"])
    steps = [
        mutations.add_test_account(customers),
        mutations.Update(mutations.is_test_account(), {"first_name": lit("Updated")}),
        mutations.Update(isnull("email"), {"active": lit(False)}),
        mutations.Delete(mutations.is_test_account()),
    ]
    entries = mutations.commit_with_audit(
        customers, steps, table, output["mutation_log"], transaction
    )
    parsed = entries.withColumns(
        {
            column: parse_image(column, customers.schema)
            for column in ("old_row", "new_row")
        }
    )
    return parsed.select(
        "step",
        col("row_key").alias("customer_id"),
        "op",
        *_old_and_new_columns("first_name", "active"),
    )


def _load_feed_and_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    tables = InputFolder(spark, data_dir)
    return tables["change_feed"], tables.by_name(*MUTABLE_TABLES)


def _old_and_new_columns(*columns: str) -> list[Column]:
    return [
        col(f"{prefix}_row")[name].alias(f"{prefix}_{name}")
        for name in columns
        for prefix in ("old", "new")
    ]
