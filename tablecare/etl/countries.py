"""Standardize country names across the shop and the CRM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tablecare.etl.crm import CRM_COUNTRY_CODES, get_latest_records
from tablecare.functions.text import recode
from tablecare.operators.rewrites import is_true

# Map each system's country abbreviations to full names. Unmapped values pass through unchanged.
SHOP_COUNTRY_NAMES = {"USA": "United States", "UK": "United Kingdom"}
CRM_COUNTRY_NAMES = {"US": "United States", "GB": "United Kingdom"}


def to_crm_format(
    cleaned_customers: DataFrame, country_codes: Mapping[str, str] = CRM_COUNTRY_CODES
) -> DataFrame:
    """Convert customers to the CRM's schema and country codes."""
    country_code = recode(col("country"), country_codes).alias("country_code")
    return cleaned_customers.select(
        "customer_id", "company_name", country_code, "region"
    )


def standardize_countries(
    cleaned_customers: DataFrame,
    crm_records: DataFrame,
    shop_country_names: Mapping[str, str] = SHOP_COUNTRY_NAMES,
    crm_country_names: Mapping[str, str] = CRM_COUNTRY_NAMES,
) -> DataFrame:
    """Join each customer to their latest CRM record and standardize the country names from both systems."""
    latest_crm_records = get_latest_records(
        crm_records.select("customer_id", "record_id", "country_code")
    )
    return cleaned_customers.join(latest_crm_records, "customer_id", "left").select(
        "customer_id",
        "company_name",
        recode(col("country"), shop_country_names).alias("country_standardized"),
        recode(col("country_code"), crm_country_names).alias(
            "external_country_standardized"
        ),
        "region",
    )


def count_country_pairs(standardized_df: DataFrame) -> DataFrame:
    """Count customers per pair of standardized shop and CRM countries, and flag whether the two match."""
    shop_country = col("country_standardized")
    crm_country = col("external_country_standardized")
    return standardized_df.groupBy(shop_country, crm_country).agg(
        count("*").alias("customers"),
        is_true(shop_country == crm_country).alias("agrees"),
    )
