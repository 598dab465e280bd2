"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablecare.errors import SchemaError
from tablecare.session import run_concurrently
from tablecare.sources import files
from tablecare.sources.schemas import INPUT_SCHEMAS, as_struct, find_schema_mismatches
from tablecare.sources.stored import OutputFolder, StoredTable

BUSINESS_TABLES = (
    "shop_customers",
    "crm_customers",
    "shop_orders",
    "order_details",
    "products",
    "employees",
    "rentals",
    "payments",
)

# Tables captured by the change feed. The first column of each is its primary key.
MUTABLE_TABLES = ("shop_customers", "rentals", "payments")

BATCH_BYTES_SETTING = "spark.tablecare.streamBatchBytes"
_DEFAULT_BATCH_BYTES = 256 * 1024**3


@dataclass(frozen=True)
class InputFolder:
    """A directory of input tables, each a ``<table>.parquet`` file or directory, or another job's output.

    Tables missing a declared column fail validation, because Spark would read that column as nulls.
    """

    spark: SparkSession
    folder: str
    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def path(self, table: str) -> str:
        """Resolve the table's path."""
        parquet_path = f"{self.folder.rstrip('/')}/{table}.parquet"
        stored_table = self._stored(table)
        return (
            parquet_path
            if files.exists(self.spark, parquet_path) or not stored_table.exists()
            else stored_table.path
        )

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.read(table)[0]

    def read(self, *tables: str) -> list[DataFrame]:
        """Read tables with their declared schemas, in the order given."""
        if unvalidated := [table for table in tables if table not in self._checked]:
            self.check(*unvalidated)
        return [
            self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))
            for table in tables
        ]

    def by_name(self, *tables: str) -> dict[str, DataFrame]:
        """Read tables into a dict keyed by table name."""
        return dict(zip(tables, self.read(*tables)))

    def as_found(self, table: str) -> DataFrame:
        """Read a table with the actual schema of its files, for profiling and backups."""
        path = self.path(table)
        stored_table = self._stored(table)
        try:
            return (
                stored_table.read()
                if path == stored_table.path
                else self.spark.read.parquet(path)
            )
        except AnalysisException as error:
            raise SchemaError(
                f"{table} cannot be read ({error.getCondition()})"
            ) from error

    def all_as_found(self, *tables: str) -> dict[str, DataFrame]:
        """Read tables with their actual schemas, keyed by table name. File listings run concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *[partial(self.as_found, table) for table in tables]
                ),
            )
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream. Any backlog is processed in size-limited micro-batches."""
        if files.exists(self.spark, self.path(table)) and files.data_bytes(
            self.spark, self.path(table)
        ):
            self.check(table)
        batch_bytes = self.spark.conf.get(
            BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)
        )
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        pattern = re.sub(r"([^/]+)$", r"{\1}", self.path(table))
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(pattern)

    def check(self, *tables: str) -> dict[str, DataFrame]:
        """Validate tables and return them with their actual schemas. All failures are raised in one ``SchemaError``."""
        dfs, errors = zip(
            *run_concurrently(
                self.spark, *[partial(self._inspect, table) for table in tables]
            )
        )
        if any(errors):
            raise SchemaError("; ".join(chain(*errors)))
        self._checked.update(tables)
        return dict(zip(tables, dfs))

    def _stored(self, table: str) -> StoredTable:
        return OutputFolder(self.spark, self.folder)[table]

    def _inspect(self, table: str) -> tuple[DataFrame | None, list[str]]:
        try:
            df = self.as_found(table)
        except SchemaError as error:
            return None, [str(error)]
        return df, [
            f"{table}.{mismatch}"
            for mismatch in find_schema_mismatches(
                df.schema, as_struct(INPUT_SCHEMAS[table])
            )
        ]
