"""Load CRM customer files and merge their records into the shop's customer table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tablecare.functions.text import parse_amount, recode
from tablecare.operators.keyed import latest_per_key
from tablecare.session import run_concurrently
from tablecare.sources.csv_files import MALFORMED, read_csv
from tablecare.sources.logs import AppendLog
from tablecare.sources.schemas import INPUT_SCHEMAS
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import materialize

# Maps shop country names to CRM country codes.
CRM_COUNTRY_CODES = {"USA": "US", "UK": "GB"}

RECORD_SCHEMA = """
    record_id BIGINT, customer_id BIGINT, company_name STRING, country_code STRING, region STRING,
    credit_limit DECIMAL(12,2), exported_at TIMESTAMP_NTZ"""
QUARANTINE_SCHEMA = (
    f"{INPUT_SCHEMAS['crm_customers']}, {MALFORMED} STRING, reason STRING"
)

_MERGED_COLUMNS = ("company_name", "country", "region")


def load_crm_files(csv_path: str, output: OutputFolder) -> DataFrame:
    """Load valid CSV records into ``crm_records`` and invalid ones, with their raw values, into ``crm_quarantine``.

    Records already in either table are skipped. Returns all records loaded or quarantined so far,
    each with its ``outcome``.
    """
    records_log = AppendLog(output["crm_records"], RECORD_SCHEMA)
    quarantine_log = AppendLog(output["crm_quarantine"], QUARANTINE_SCHEMA)

    credit_limit = parse_amount(col("credit_limit"))
    rejection_reason = (
        when(isnotnull(MALFORMED), "malformed")
        .when(isnull("record_id"), "no_record_id")
        .when(isnull("customer_id"), "no_customer_id")
        .when(isnotnull("credit_limit") & credit_limit.isNull(), "bad_credit_limit")
    )
    raw_df = read_csv(output.spark, csv_path, INPUT_SCHEMAS["crm_customers"])
    checked_df = materialize(raw_df.distinct().withColumn("reason", rejection_reason))
    valid_df = (
        checked_df.filter(isnull("reason"))
        .withColumn("credit_limit", credit_limit)
        .drop(MALFORMED, "reason")
    )
    run_concurrently(
        output.spark,
        lambda: records_log.append_new(valid_df, ["record_id"]),
        lambda: quarantine_log.append_new(
            checked_df.filter(isnotnull("reason")), raw_df.columns
        ),
    )

    quarantined_df = (
        quarantine_log.read()
        .withColumn("credit_limit", credit_limit)
        .withColumnRenamed("reason", "outcome")
    )
    return (
        records_log.read()
        .withColumn("outcome", lit("loaded"))
        .unionByName(quarantined_df.drop(MALFORMED))
    )


def get_latest_records(crm_records: DataFrame) -> DataFrame:
    """Return the record with the highest ``record_id`` for each customer."""
    return latest_per_key(
        crm_records.filter(isnotnull("customer_id")), ["customer_id"], "record_id"
    )


def merge_crm_records(
    customers: DataFrame,
    crm_records: DataFrame,
    country_codes: Mapping[str, str] = CRM_COUNTRY_CODES,
) -> DataFrame:
    """Upsert each customer's latest CRM record, overwriting name, country and region with its non-null values.

    Returns all customer columns and an ``outcome`` of 'inserted', 'updated' or 'unchanged'.
    """
    country_by_code = {code: country for country, code in country_codes.items()}
    records = crm_records.withColumn(
        "country", recode(col("country_code"), country_by_code)
    )
    latest_records = get_latest_records(
        records.select(
            "customer_id", "record_id", struct(*_MERGED_COLUMNS).alias("crm")
        )
    )
    joined_df = customers.withColumn("is_known", lit(True)).join(
        latest_records, "customer_id", "full"
    )

    merged_columns = {
        name: coalesce(col("crm")[name], name) for name in _MERGED_COLUMNS
    }
    is_unchanged = array(*merged_columns.values()) == array(*_MERGED_COLUMNS)
    outcome = (
        when(isnull("is_known"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumns({**merged_columns, "outcome": outcome}).select(
        *customers.drop("outcome").columns, "outcome"
    )
