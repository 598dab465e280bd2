"""Validate that a streaming checkpoint is consistent with its output tables.

Spark retries an interrupted batch with the same batch ID, so tables skip IDs they have already committed. With a
lost checkpoint, or one from another query, IDs would be reused and new rows skipped too; with a lost table, old
rows would be missing. Every write therefore records its query ID and batch ID, and a query whose checkpoint does
not match its tables fails before it starts.
"""

from __future__ import annotations

import json
import posixpath
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tablecare.errors import CheckpointError
from tablecare.sources import files
from tablecare.sources.stored import StoredTable

NO_BATCH = -1


@dataclass(frozen=True)
class Progress:
    """The last ``batch`` written to ``path``, and the ID of the query that wrote it (``stream``), if known."""

    path: str
    batch: int = NO_BATCH
    stream: str | None = None


def batch_label(batch_id: int) -> str:
    """Return the write label for a batch."""
    return f"batch-{batch_id}"


def batch_metadata(spark: SparkSession, batch_id: int, **facts: Any) -> dict[str, Any]:
    """Return the write label and commit metadata for a batch of the running query."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return {
        "label": batch_label(batch_id),
        "facts": {"batch": batch_id, "stream": query_id, **facts},
    }


def table_progress(table: StoredTable) -> Progress:
    """Return a stored table's streaming progress from its latest commit metadata."""
    metadata = table.last_facts()
    return Progress(table.path, metadata.get("batch", NO_BATCH), metadata.get("stream"))


def file_sink_progress(spark: SparkSession, sink_dir: str) -> Progress:
    """Return the progress of Spark's built-in file sink from its metadata log."""
    return Progress(sink_dir, _get_last_batch_id(spark, f"{sink_dir}/_spark_metadata"))


def require_checkpoint_consistency(
    spark: SparkSession, checkpoint_dir: str, sink_progress: list[Progress]
) -> None:
    """Raise if a sink was written by another query, is behind the commit log, or is ahead of the offset log."""
    metadata_path = f"{checkpoint_dir}/metadata"
    query_id = (
        json.loads(files.read_text(spark, metadata_path))["id"]
        if files.exists(spark, metadata_path)
        else None
    )
    last_committed, last_planned = (
        _get_last_batch_id(spark, f"{checkpoint_dir}/{log}")
        for log in ("commits", "offsets")
    )
    for progress in sink_progress:
        if (
            progress.stream not in (None, query_id)
            or not last_committed <= progress.batch <= last_planned
        ):
            raise CheckpointError(
                f"{progress.path} does not belong with {checkpoint_dir}: restore both, or start again in a new folder"
            )


def _get_last_batch_id(spark: SparkSession, log_dir: str) -> int:
    names = map(posixpath.basename, files.matching_paths(spark, f"{log_dir}/[0-9]*"))
    return max((int(name.partition(".")[0]) for name in names), default=NO_BATCH)
