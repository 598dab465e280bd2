"""ETL job: profile, clean, segment, standardise, load and report."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tablecare.etl import cleaning, countries, quality, sales, segments
from tablecare.operators.reports import with_labels, metrics, total, union_all
from tablecare.session import run_concurrently
from tablecare.sources.inputs import InputFolder
from tablecare.sources.stored import OutputFolder, StoredTable

INPUTS = (
    "shop_customers",
    "crm_customers",
    "shop_orders",
    "order_details",
    "products",
    "employees",
)
KEPT, BUILT = "kept", "built"


@dataclass
class TableLoader:
    """Writes the job's tables and records in ``outcomes`` whether each was 'kept' or 'built'.

    A complete table is reused, even if stale, unless ``refresh`` is set. A partially written table is treated as
    missing, so a rerun resumes the job. During a rebuild, the old table stays readable until the new one is complete.
    """

    output: OutputFolder
    refresh: bool = False
    outcomes: dict[str, str] = field(default_factory=dict)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Return the stored table ``name``, first writing ``rows`` to it if it is missing or ``refresh`` is set."""
        return self._keep_or_build(name, lambda table: table.replace(rows))

    def load_segments(
        self, customers: DataFrame, orders: DataFrame, order_lines: DataFrame
    ) -> None:
        """Write the customer segments and the customer count per segment."""
        segments_df = self.store(
            "customer_segments",
            segments.segment_customers(customers, orders, order_lines),
        )
        self.store("segment_counts", segments.count_segments(segments_df))

    def load_countries(
        self, cleaned_customers: DataFrame, crm_records: DataFrame
    ) -> None:
        """Write the standardised shop and CRM country names and the count of each country pair."""
        standardized_df = self.store(
            "standardized_customers",
            countries.standardize_countries(cleaned_customers, crm_records),
        )
        self.store("country_pairs", countries.count_country_pairs(standardized_df))

    def load_product_sales(
        self, cleaned_products: DataFrame, order_lines: DataFrame
    ) -> None:
        """Write the product sales summary after validating its row count."""
        self._keep_or_build(
            "product_sales",
            lambda table: sales.load_product_sales(
                cleaned_products, order_lines, table
            ),
        )

    def load_summaries(
        self,
        customers: DataFrame,
        orders: DataFrame,
        order_lines: DataFrame,
        cleaned_products: DataFrame,
    ) -> DataFrame:
        """Load customer segments and product sales, and return each table's outcome, row count and control total."""
        run_concurrently(
            self.output.spark,
            lambda: self.load_segments(customers, orders, order_lines),
            lambda: self.load_product_sales(cleaned_products, order_lines),
        )
        return self._describe("customer_segments", "order_count").union(
            self._describe("product_sales", "units_sold")
        )

    def _describe(self, name: str, measure_col: str) -> DataFrame:
        stats_df = (
            self.output[name]
            .read()
            .agg(count("*").alias("row_count"), total(measure_col).alias("total"))
        )
        return with_labels(stats_df, table_name=name, outcome=self.outcomes[name])

    def _keep_or_build(
        self, name: str, build: Callable[[StoredTable], DataFrame]
    ) -> DataFrame:
        table = self.output[name]
        reuse_existing = not self.refresh and table.exists()
        self.outcomes[name] = KEPT if reuse_existing else BUILT
        return table.read() if reuse_existing else build(table)


def run_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Clean the shop tables and load their summaries. Complete tables are reused unless ``refresh`` is set.

    The report has three sections: 'issues' (data quality issues in the raw tables), 'segments' (customer count
    per segment) and 'report' (summary metrics for the output tables).
    """
    inputs = InputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    raw_customers, crm_records, raw_orders, order_lines, raw_products, employees = (
        inputs.read(*INPUTS)
    )
    loader = TableLoader(output, refresh)

    issues, customers, orders, products = run_concurrently(
        spark,
        lambda: output["quality_issues"].replace(
            quality.count_known_issues(
                raw_customers, raw_orders, raw_products, employees
            )
        ),
        lambda: loader.store(
            "clean_customers", cleaning.clean_customers(raw_customers)
        ),
        lambda: loader.store("clean_orders", cleaning.clean_orders(raw_orders)),
        lambda: loader.store("clean_products", cleaning.clean_products(raw_products)),
    )
    run_concurrently(
        spark,
        lambda: output["load_summary"].replace(
            loader.load_summaries(customers, orders, order_lines, products)
        ),
        lambda: loader.load_countries(customers, crm_records),
        lambda: loader.store(
            "status_counts", cleaning.count_statuses(orders, products)
        ),
    )

    issue_counts = issues.select(
        col("issue").alias("metric"), col("row_count").cast("string").alias("value")
    )
    segment_counts = {
        name: count_if(col("segment") == name)
        for name in (segments.VIP, segments.STANDARD, segments.LOW)
    }
    sections = {
        "issues": issue_counts,
        "segments": metrics(output["customer_segments"].read(), **segment_counts),
        "report": quality_report(output),
    }
    return union_all(
        with_labels(df, section=section) for section, df in sections.items()
    )


def quality_report(output: OutputFolder) -> DataFrame:
    """Return row counts and data quality metrics for the job's output tables."""
    unknown_region_count = count_if(col("region") == cleaning.UNKNOWN_REGION)
    pending_count = count_if(col("delivery_status") == cleaning.PENDING)
    discontinued_count = count_if(col("product_status") == cleaning.DISCONTINUED)
    return union_all(
        [
            metrics(
                output["clean_customers"].read(),
                customers=count("*"),
                unknown_regions=unknown_region_count,
            ),
            metrics(output["clean_orders"].read(), pending_orders=pending_count),
            metrics(
                output["clean_products"].read(),
                discontinued_products=discontinued_count,
            ),
            metrics(output["customer_segments"].read(), segment_rows=count("*")),
            metrics(output["product_sales"].read(), product_sales_rows=count("*")),
        ]
    )
