"""Clustered and bucketed Parquet layouts that serve the same purpose as database indexes."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit

from tablecare.operators.joins import estimated_bytes, lookup_join
from tablecare.operators.ordering import number_rows
from tablecare.operators.reports import total
from tablecare.operators.skew import find_hot_keys
from tablecare.sources.stored import REPLACE, StoredTable, TableWrite
from tablecare.sources.working import materialize

_BUCKET_BYTES = 512 * 1024**2
_MAX_BUCKETS = 2**16

# Parquet's default row count limit per page.
_PAGE_ROWS = 20_000

# A row group has one Bloom filter per column. This many bits per row keeps the false positive rate below 1%.
_BLOOM_FILTER_BYTES = 2**20
_BLOOM_BITS_PER_ROW = 12


def cluster_table(
    df: DataFrame,
    table: StoredTable,
    sort_cols: Sequence[str],
    bloom_filter_cols: Sequence[str] = (),
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write ``df`` clustered for data skipping and return the stored table.

    Files are range-partitioned by ``sort_cols``, so a lookup on the leading column can skip files using min/max
    statistics. End ``sort_cols`` with a unique column so that a hot key can span multiple files.
    The columns in ``bloom_filter_cols`` get Bloom filters, which prune row groups for equality lookups. Row
    group size is capped to keep the filters from saturating, regardless of file size.
    """
    options = {
        f"parquet.bloom.filter.enabled#{name}": "true" for name in bloom_filter_cols
    }
    if bloom_filter_cols:
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        options["parquet.bloom.filter.max.bytes"] = str(_BLOOM_FILTER_BYTES)
        options["parquet.block.row.count.limit"] = str(
            8 * _BLOOM_FILTER_BYTES // _BLOOM_BITS_PER_ROW
        )
    return table.replace(
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        options=options,
        check=check,
    )


def measure_data_skipping(
    df: DataFrame, key: str, rows_per_page: int = _PAGE_ROWS
) -> DataFrame:
    """Return a one-row summary of how well the files behind ``df`` support data skipping on ``key``.

    Parquet stores min/max statistics per page, modeled here as ``rows_per_page`` consecutive rows in a file.
    ``scanned_share`` is the fraction of rows in pages that a lookup cannot skip, averaged over the distinct keys
    present in the data. It is close to 1 for an unsorted table.
    """
    page_index = floor(col("_metadata.row_index") / rows_per_page)
    page_stats = df.groupBy(col("_metadata.file_path").alias("file"), page_index).agg(
        count("*").alias("rows"),
        F.min(key).alias("least"),
        F.max(key).alias("greatest"),
    )
    page_stats = materialize(page_stats.select("file", "rows", "least", "greatest"))
    key_ranks = materialize(
        number_rows(materialize(df.select(key).dropna().distinct()), [key], "rank")
    )
    for bound in ("least", "greatest"):
        page_stats = lookup_join(
            page_stats, key_ranks.toDF(bound, f"{bound}_rank"), [bound]
        )

    rows_scanned = F.sum(
        col("rows") * (col("greatest_rank") - col("least_rank") + 1).cast("double")
    )
    return page_stats.agg(
        count_distinct("file").alias("files"),
        total("rows").alias("row_count"),
        (rows_scanned / F.max("greatest_rank") / F.sum("rows")).alias("scanned_share"),
    )


def bucket_count(*tables: DataFrame) -> int:
    """Return a power-of-two bucket count sized for the largest table and the default parallelism."""
    parallelism = tables[0].sparkSession.sparkContext.defaultParallelism
    min_buckets = max(
        parallelism, *[estimated_bytes(table) / _BUCKET_BYTES for table in tables]
    )
    return min(2 ** math.ceil(math.log2(min_buckets)), _MAX_BUCKETS)


@dataclass(frozen=True)
class BucketedCopy:
    """A table bucketed by a key, so that aggregations and joins on that key need no shuffle.

    Each bucket is read by a single task, so rows with hot keys go to unbucketed ``overflow`` files, which can
    be read in parallel. If ``is_unique`` is set, hot key detection is skipped and the overflow is empty.
    """

    table: StoredTable
    key: str
    is_unique: bool = False

    def write(self, df: DataFrame, num_buckets: int) -> None:
        """Overwrite the bucketed table. Tables that will be joined must use the same number of buckets."""
        is_hot = (
            lit(False) if self.is_unique else find_hot_keys(df, [self.key]).is_hot()
        )
        write = self.table.pinned().begin(REPLACE)
        # Use one task per bucket so that each bucket is written as a single sorted file.
        writer = (
            df.filter(~is_hot)
            .repartition(num_buckets, self.key)
            .write.bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(
            self._catalog_name(write), format="parquet", path=f"{write.path}/buckets"
        )
        df.filter(is_hot).write.parquet(f"{write.path}/overflow")
        write.complete(df.schema, buckets=num_buckets)

    def buckets(self) -> DataFrame:
        """Return the bucketed rows (excluding hot keys), registering the table in the catalog if needed."""
        spark = self.table.spark
        write = self.table.last_write()
        table_name = self._catalog_name(write)
        if not spark.catalog.tableExists(table_name):
            spark.sql(
                f"CREATE TABLE {table_name} ({write.schema().toDDL()}) USING parquet"
                f" CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {write.facts()['buckets']} BUCKETS"
                " LOCATION :location",
                {"location": f"{write.path}/buckets"},
            )
        return spark.table(table_name)

    def overflow(self) -> DataFrame:
        """Return the rows with hot keys. There are at most twice as many hot keys as shuffle partitions."""
        write = self.table.last_write()
        return self.table.spark.read.schema(write.schema()).parquet(
            f"{write.path}/overflow"
        )

    @staticmethod
    def _catalog_name(write: TableWrite) -> str:
        return (
            f"tablecare_buckets_{hashlib.sha256(write.path.encode()).hexdigest()[:24]}"
        )
