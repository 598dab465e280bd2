"""Schema migration jobs: migrate the stored order tables to a target version, or test all migrations on a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecare.operators.reports import with_labels, union_all
from tablecare.sources.inputs import InputFolder
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import materialize
from tablecare.versioning.upgrades import ColumnChange, Migrations, VersionedTables

ORDER_TABLES = ("shop_orders", "order_details")

ORDER_MIGRATIONS: Migrations = (
    (
        ColumnChange("shop_orders", "ship_region", new_name="region"),
        ColumnChange("shop_orders", "employee_id"),
        ColumnChange("order_details", "quantity", new_type="bigint"),
    ),
    (
        ColumnChange("shop_orders", "shipped_date"),
        ColumnChange("order_details", "unit_price", new_type="decimal(5,2)"),
    ),
)


def run_upgrade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    version: int,
    migrations: Migrations = ORDER_MIGRATIONS,
) -> DataFrame:
    """Upgrade or roll back the stored orders and order lines to ``version``.

    Only the first run reads the input, which it stores as version 0.
    """
    tables = VersionedTables(OutputFolder(spark, output_dir), ORDER_TABLES)
    tables.start_from(lambda name: InputFolder(spark, data_dir)[name])
    return tables.move_to(version, migrations)


def run_upgrade_rehearsal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    migrations: Migrations = ORDER_MIGRATIONS,
) -> DataFrame:
    """Attempt each migration in sequence on a stored copy of the order tables, then roll back to version 0."""
    output_path = OutputFolder(spark, output_dir).path
    target_versions = [*range(1, len(migrations) + 1), 0]
    return union_all(
        materialize(
            with_labels(
                run_upgrade(spark, data_dir, output_path, version, migrations),
                step=step,
            )
        )
        for step, version in enumerate(target_versions, start=1)
    )
