"""Input table schemas, and helpers for schema validation and enforcement."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.types import StructType

from tablecare.errors import SchemaError

INPUT_SCHEMAS = {
    "shop_customers": """
        customer_id BIGINT, company_name STRING, first_name STRING, last_name STRING, email STRING,
        country STRING, region STRING, store_id BIGINT, active BOOLEAN, create_date DATE, notes STRING""",
    "crm_customers": """
        record_id BIGINT, customer_id BIGINT, company_name STRING, country_code STRING, region STRING,
        credit_limit STRING, exported_at TIMESTAMP_NTZ""",
    "shop_orders": """
        order_id BIGINT, customer_id BIGINT, employee_id BIGINT, order_date DATE, shipped_date DATE,
        ship_region STRING""",
    "order_details": """
        order_id BIGINT, product_id BIGINT, unit_price DECIMAL(12,2), quantity INT, discount DECIMAL(4,2)""",
    "products": """
        product_id BIGINT, product_name STRING, category_name STRING, unit_price DECIMAL(12,2),
        discontinued INT""",
    "employees": """
        employee_id BIGINT, user_name STRING, job_title STRING, reports_to BIGINT""",
    "rentals": """
        rental_id BIGINT, rental_date TIMESTAMP_NTZ, customer_id BIGINT, inventory_id BIGINT,
        return_date TIMESTAMP_NTZ, last_update TIMESTAMP_NTZ""",
    "payments": """
        payment_id BIGINT, customer_id BIGINT, rental_id BIGINT, amount DECIMAL(12,2),
        payment_date TIMESTAMP_NTZ""",
    "change_feed": """
        seq BIGINT, table_name STRING, is_delete BOOLEAN, actor STRING, changed_at TIMESTAMP_NTZ,
        customer_id BIGINT, rental_id BIGINT, payment_id BIGINT, company_name STRING, first_name STRING,
        last_name STRING, email STRING, country STRING, region STRING, store_id BIGINT, active BOOLEAN,
        create_date DATE, notes STRING, rental_date TIMESTAMP_NTZ, inventory_id BIGINT,
        return_date TIMESTAMP_NTZ, last_update TIMESTAMP_NTZ, amount DECIMAL(12,2),
        payment_date TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ""",
    "catalog_columns": """
        db_name STRING, taken_at TIMESTAMP_NTZ, table_schema STRING, table_name STRING, column_name STRING,
        ordinal_position INT, data_type STRING""",
    "statement_log": """
        statement_id BIGINT, logged_at TIMESTAMP_NTZ, db_name STRING, user_name STRING, command STRING,
        object_name STRING, privilege STRING, grantee STRING, argument STRING, received_at TIMESTAMP_NTZ""",
    "backup_runs": """
        run_id BIGINT, db_name STRING, kind STRING, status STRING, size_bytes BIGINT,
        started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, base_run_id BIGINT, agent STRING,
        message STRING, received_at TIMESTAMP_NTZ""",
}


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type. Extra columns are ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            mismatches.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return mismatches


def conform_to_schema(
    df: DataFrame, schema: StructType | str, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Conform a DataFrame to ``schema`` using SQL INSERT semantics.

    Missing columns are filled from ``defaults``, or with nulls; explicit nulls are preserved. Extra columns and
    incompatible types raise ``SchemaError`` immediately. A value that overflows its type, or a null in a
    NOT NULL column, fails at write time.
    """
    target_schema = as_struct(schema)
    extra_columns = [name for name in df.columns if name not in target_schema.names]
    if extra_columns:
        raise SchemaError(
            f"columns not in the declared schema: {', '.join(extra_columns)}"
        )
    missing_columns = {
        field.name: lit((defaults or {}).get(field.name)).cast(field.dataType)
        for field in target_schema
        if field.name not in df.columns
    }
    try:
        typed_df = df.withColumns(missing_columns).to(target_schema.toNullable())
    except AnalysisException as error:
        raise SchemaError(error.getMessage()) from error
    required = [field.name for field in target_schema if not field.nullable]
    return typed_df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} must not be null"))
            for name in required
        }
    )
