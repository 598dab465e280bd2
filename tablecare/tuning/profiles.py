"""Profiles of table size, table usage and column completeness. Each profile takes a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from tablecare.functions.sizes import pretty_size
from tablecare.operators.ordering import top_rows
from tablecare.operators.reports import aggregate_rows, with_labels, union_all
from tablecare.sources.files import data_bytes
from tablecare.sources.inputs import InputFolder

# Maps each ``rank_by`` option to its (metric column, rank column).
RANKINGS = {"rows": ("row_count", "rows_rank"), "bytes": ("size_bytes", "size_rank")}


def measure_tables(
    inputs: InputFolder, table_names: Sequence[str], rank_by: str = "rows"
) -> DataFrame:
    """Return each table's exact row count and size on disk, ranked by 'rows' or 'bytes', plus a 'total' row."""
    metric_col, rank_col = RANKINGS[rank_by]

    def compute_table_stats(name: str, df: DataFrame) -> DataFrame:
        size_bytes = lit(data_bytes(inputs.spark, inputs.path(name))).cast("bigint")
        return with_labels(
            df.agg(count("*").alias("row_count"), size_bytes.alias("size_bytes")),
            table_name=name,
        )

    stats = union_all(
        compute_table_stats(name, df)
        for name, df in inputs.by_name(*table_names).items()
    )
    stats_with_total = stats.rollup("table_name").agg(
        *[F.sum(name).alias(name) for name in ("row_count", "size_bytes")]
    )
    is_total = isnull("table_name")
    return top_rows(
        stats_with_total,
        [is_total, desc(metric_col), "table_name"],
        len(table_names) + 1,
    ).select(
        coalesce("table_name", lit("total")).alias("table_name"),
        "row_count",
        when(~is_total, col("place")).alias(rank_col),
        "size_bytes",
        pretty_size(col("size_bytes")).alias("size_text"),
    )


def count_table_use(statements: DataFrame) -> DataFrame:
    """Count reads, writes and distinct databases per table name in the statement log."""
    command = col("command")
    dml = statements.filter(
        command.isin("SELECT", "INSERT", "UPDATE", "DELETE") & isnotnull("object_name")
    )
    accesses = dml.select(
        "statement_id", "db_name", "object_name", (command == "SELECT").alias("is_read")
    ).distinct()
    return accesses.groupBy(col("object_name").alias("table_name")).agg(
        count_if("is_read").alias("reads"),
        count_if(~col("is_read")).alias("writes"),
        count_distinct("db_name").alias("db_count"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type and null count, along with the table's row count."""
    metrics_by_column = {
        field.name: {
            "ordinal_position": lit(position),
            "data_type": lit(field.dataType.simpleString()),
            "row_count": count("*"),
            "null_count": count_if(isnull(field.name)),
        }
        for position, field in enumerate(df.schema, start=1)
    }
    return aggregate_rows(df, "column_name", metrics_by_column)
