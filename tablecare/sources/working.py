"""Temporary tables for intermediate results, and small DataFrames built on the driver.

Intermediate results are written to shared storage rather than executor memory or disk, so they survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecare.sources.files import ScratchFolder
from tablecare.sources.schemas import as_struct

_folders_in_scope: ContextVar[list[ScratchFolder]] = ContextVar("folders_in_scope")


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize a DataFrame as a temporary table that lasts until the application or ``working_scope`` exits.

    This truncates the lineage and gives the optimizer accurate size statistics, so the result is broadcast
    if and only if it is small. ``options`` go to the Parquet writer.
    """
    folder = ScratchFolder(df.sparkSession)
    _folders_in_scope.get([]).append(folder)
    df.write.options(**(options or {})).parquet(folder.path)
    folder.discard_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def working_scope() -> Iterator[None]:
    """Delete the block's temporary tables on exit, so they don't accumulate in a streaming job."""
    folders: list[ScratchFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.discard()


def inline_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a run record. Reading it requires no Python worker."""
    target_schema = as_struct(schema)
    records = [dict(zip(target_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(target_schema)),
        target_schema,
    )
