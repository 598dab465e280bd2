"""Cleaning and loading steps, each of which runs independently on a directory of input tables.

Output tables are written to ``output_dir``, or to a new directory under ``spark.checkpoint.dir`` by default.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tablecare.etl import (
    cleaning,
    countries,
    crm,
    monthly,
    quality,
    regions,
    repairs,
    sales,
    segments,
    spend_models,
)
from tablecare.etl.matching import match_by_name
from tablecare.functions.money import MONEY_TYPE
from tablecare.functions.stamps import timestamp_ntz_literal
from tablecare.functions.text import recode
from tablecare.operators.reports import with_labels, union_all
from tablecare.session import run_concurrently, settings
from tablecare.sources.inputs import BUSINESS_TABLES, InputFolder
from tablecare.sources.logs import AppendLog
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import inline_rows, materialize

PAYMENT_LOG_SCHEMA = "id BIGINT, payment_id BIGINT, rental_id BIGINT, amount DECIMAL(12,2), origin STRING"

# Allow more concurrent writers than there are verdict partitions, so tasks don't sort their rows before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each of the five known data quality issues in the raw tables."""
    tables = InputFolder(spark, data_dir)
    return quality.count_known_issues(
        *tables.read("shop_customers", "shop_orders", "products", "employees")
    )


def validate_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid order lines, quarantine invalid ones with a reason, and return the quarantined lines."""
    tables = InputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    checked_df = quality.check_order_lines(
        *tables.read("order_details", "shop_orders", "products")
    )
    verdict = when(isnull("reason"), "accepted").otherwise("quarantined")
    with settings(spark, _CONCURRENT_WRITERS_CONF):
        stored_df = output["checked_order_lines"].replace(
            checked_df.withColumn("verdict", verdict), partition_by="verdict"
        )
    return stored_df.filter(col("verdict") == "quarantined").drop("verdict")


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned foreign keys that inner joins would silently drop."""
    return quality.check_referential_integrity(
        InputFolder(spark, data_dir).by_name(*BUSINESS_TABLES)
    )


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which candidate keys are unique and non-null, as required to compare, merge or export their table."""
    tables = InputFolder(spark, data_dir)
    return union_all(
        with_labels(quality.check_key_uniqueness(tables[name], keys), table_name=name)
        for name, keys in quality.CANDIDATE_KEYS.items()
    )


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's management chain and flag broken or cyclic chains."""
    return quality.resolve_management_chains(InputFolder(spark, data_dir)["employees"])


def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customers with missing regions filled."""
    cleaned_df = cleaning.clean_customers(
        InputFolder(spark, data_dir)["shop_customers"]
    )
    return OutputFolder(spark, output_dir)["clean_customers"].replace(cleaned_df)


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders with missing regions filled and a delivery status added."""
    cleaned_df = cleaning.clean_orders(InputFolder(spark, data_dir)["shop_orders"])
    return OutputFolder(spark, output_dir)["clean_orders"].replace(cleaned_df)


def clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the products with a product status added."""
    cleaned_df = cleaning.clean_products(InputFolder(spark, data_dir)["products"])
    return OutputFolder(spark, output_dir)["clean_products"].replace(cleaned_df)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per delivery status and products per product status."""
    orders, products = InputFolder(spark, data_dir).read("shop_orders", "products")
    return cleaning.count_statuses(
        cleaning.clean_orders(orders), cleaning.clean_products(products)
    )


def update_where(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Swap reversed order and shipping dates in the stored orders, initialized from the input on the first run."""
    table = OutputFolder(spark, output_dir)["shop_orders"]
    return table.replace(
        repairs.swap_reversed_dates(
            table.read(default=InputFolder(spark, data_dir)["shop_orders"])
        )
    )


def delete_where(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete invalid rows from the stored order lines, initialized from the input on the first run."""
    table = OutputFolder(spark, output_dir)["order_details"]
    return repairs.purge_invalid_lines(
        table.read(default=InputFolder(spark, data_dir)["order_details"]), table
    )


def append_log_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    daily_from: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Log payments with sequential IDs: those before ``daily_from`` as the import batch, then the daily batch."""
    payments = InputFolder(spark, data_dir)["payments"]
    table = OutputFolder(spark, output_dir)["payment_log"]
    log = AppendLog(
        table,
        PAYMENT_LOG_SCHEMA,
        defaults={"origin": "import"},
        serial_order=["payment_id"],
    )
    is_daily = col("payment_date") >= timestamp_ntz_literal(daily_from)
    log.create()
    log.append(
        payments.filter(~is_daily).select("payment_id", "rental_id", "amount"),
        batch="import",
    )
    log.append(
        payments.filter(is_daily).select(
            "payment_id", "amount", lit("daily").alias("origin")
        ),
        batch="daily",
    )
    return log.read()


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's order count, net spend and tier, and the number of customers per tier."""
    output = OutputFolder(spark, output_dir)
    stored_df = output["customer_segments"].replace(
        segments.segment_customers(*_load_purchase_tables(spark, data_dir))
    )
    output["segment_counts"].replace(segments.count_segments(stored_df))
    return stored_df


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each spending tier."""
    return segments.count_segments(
        segments.segment_customers(*_load_purchase_tables(spark, data_dir))
    )


def segments_monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Incrementally refresh the stored tiers with new months of orders, and return the history of tier changes."""
    return monthly.refresh_tiers(
        *_load_purchase_tables(spark, data_dir), OutputFolder(spark, output_dir), before
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of gross spend per country, for comparison with the tier thresholds."""
    spend = segments.gross_spend(*_load_purchase_tables(spark, data_dir))
    country = recode(col("country"), countries.SHOP_COUNTRY_NAMES)
    return spend_models.estimate_spend_percentiles(
        spend.withColumn("country", country), "country"
    )


def learn_spend_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the two tier thresholds, and assign a tier to each paying customer."""
    spend = segments.gross_spend(*_load_purchase_tables(spark, data_dir))
    paying_customers = materialize(
        spend.filter(col("gross_spend") > 0).select("customer_id", "gross_spend")
    )
    thresholds = spend_models.fit_tier_thresholds(paying_customers)
    thresholds_df = inline_rows(
        spark,
        [(thresholds.standard_from, thresholds.vip_from)],
        f"standard_from {MONEY_TYPE}, vip_from {MONEY_TYPE}",
    )
    OutputFolder(spark, output_dir)["learned_tiers"].replace(thresholds_df)
    return paying_customers.withColumn("segment", thresholds.label(col("gross_spend")))


def product_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's status, category, list price, units sold and revenue, ranked by descending revenue."""
    products, lines = InputFolder(spark, data_dir).read("products", "order_details")
    table = OutputFolder(spark, output_dir)["product_sales"]
    return sales.load_product_sales(cleaning.clean_products(products), lines, table)


def order_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with their order attributes, product category, and gross and net amounts."""
    return sales.enrich_order_lines(
        *InputFolder(spark, data_dir).read("order_details", "shop_orders", "products")
    )


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net revenue by spending tier, country and product category."""
    return sales.compute_revenue_breakdown(
        *_load_purchase_tables(spark, data_dir),
        InputFolder(spark, data_dir)["products"],
    )


def load_crm_delivery(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of CRM CSV files, parsing manually entered amounts and quarantining invalid records."""
    return crm.load_crm_files(csv_dir, OutputFolder(spark, output_dir))


def recode_countries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes: Mapping[str, str] = crm.CRM_COUNTRY_CODES,
) -> DataFrame:
    """Write the cleaned customers in the CRM format, unless the table already exists."""
    customers = cleaning.clean_customers(InputFolder(spark, data_dir)["shop_customers"])
    table = OutputFolder(spark, output_dir)["external_customers"]
    return table.create_if_absent(countries.to_crm_format(customers, codes))


def standardize_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's standardized country from both the shop and the CRM."""
    return OutputFolder(spark, output_dir)["standardized_customers"].replace(
        _load_standardized_customers(spark, data_dir)
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per pair of countries to find mismatches between the shop and the CRM."""
    return countries.count_country_pairs(_load_standardized_customers(spark, data_dir))


def crm_merge_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest CRM records into the stored customers, and quarantine records with a null ``customer_id``."""
    customers, records = InputFolder(spark, data_dir).read(
        "shop_customers", "crm_customers"
    )
    output = OutputFolder(spark, output_dir)
    table = output["merged_customers"]
    merged_df, _ = run_concurrently(
        spark,
        lambda: table.replace(
            crm.merge_crm_records(table.read(default=customers), records)
        ),
        lambda: output["crm_without_customer"].replace(
            records.filter(isnull("customer_id")).distinct()
        ),
    )
    return merged_df.select(
        "customer_id", "company_name", "country", "region", "outcome"
    )


def crm_match_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match CRM records without a known customer to customers by company name, allowing one edit."""
    return match_by_name(
        *InputFolder(spark, data_dir).read("crm_customers", "shop_customers")
    )


def impute_regions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's predicted region, the model, and its accuracy on the test set."""
    output = OutputFolder(spark, output_dir)
    raw_customers = InputFolder(spark, data_dir)["shop_customers"].select(
        "customer_id", "store_id", "country", "region"
    )
    customers = regions.split_customers(raw_customers)
    model = output["region_model"].replace(
        regions.fit_region_model(customers.filter(col("subset") == regions.TRAIN))
    )
    predictions = output["predicted_regions"].replace(
        regions.predict_regions(customers, model)
    )
    output["region_model_accuracy"].replace(
        regions.evaluate_region_predictions(predictions)
    )
    return predictions.select("customer_id", "subset", "predicted_region")


def _load_purchase_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return InputFolder(spark, data_dir).read(
        "shop_customers", "shop_orders", "order_details"
    )


def _load_standardized_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, records = InputFolder(spark, data_dir).read(
        "shop_customers", "crm_customers"
    )
    return countries.standardize_countries(cleaning.clean_customers(customers), records)
