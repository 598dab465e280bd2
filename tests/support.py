"""Helpers for building input tables and comparing results."""

import contextlib
import io
import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from tablecare.sources.schemas import INPUT_SCHEMAS, as_struct


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def write_file(input_dir, table_name, records, file_stem="part-0"):
    """Add one Parquet file to an input table. Columns that a record omits are null."""
    path = Path(input_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pyarrow.Table.from_pylist(
        records, to_arrow_schema(as_struct(INPUT_SCHEMAS[table_name]))
    )
    pyarrow.parquet.write_table(arrow_table, path / f"{file_stem}.parquet")


def write_tables(input_dir, **tables):
    """Write each input table as two Parquet files and return the directory path."""
    for table_name, records in tables.items():
        write_file(input_dir, table_name, records[::2], "part-0")
        write_file(input_dir, table_name, records[1::2], "part-1")
    return str(input_dir)


def corrupt_parquet_files(directory):
    """Corrupt the Parquet files in a directory so that any job reading them fails."""
    for file in Path(directory).glob("*.parquet"):
        file.write_text("deliberately corrupted for the test")


def run_sql(input_dir, sql):
    """Run a DuckDB query over the input tables in a directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset that ignores order but counts duplicates."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def assert_matches_sql(result_df, input_dir, sql):
    columns, expected = run_sql(input_dir, sql)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def get_query_plan(df, mode="simple"):
    """Return a DataFrame's query plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffled_rows(collected_df):
    """Count the shuffle records written for an already collected DataFrame. Adaptive execution must be disabled."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    return sum_shuffle_records(collected_df._jdf.queryExecution().executedPlan())


def measure_peak_task_memory(spark, log_dir, action):
    """Run an action and return its peak per-task execution memory (used for joins and sorts) in bytes.

    The metric is read from an event log written to `log_dir`, which must be empty.
    """
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, log_conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        action()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return max(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )
