"""Utilities for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablecare.session import get_parallelism, settings
from tablecare.sources.stored import StoredTable
from tablecare.sources.working import working_scope
from tablecare.streaming.checkpoints import (
    Progress,
    require_checkpoint_consistency,
    table_progress,
)
from tablecare.streaming.upserts import UpsertTable

# Use RocksDB to keep unbounded state off the executor heap. Explicit session settings take precedence.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query with its output path and callbacks to read its result and sink progress.

    The checkpoint is stored next to the output path, so a job with the same path resumes from the previous run.
    """

    spark: SparkSession
    writer: DataStreamWriter
    path: str
    result: Callable[[], DataFrame]
    written: Callable[[], list[Progress]]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or ``availableNow`` if omitted."""
        checkpoint_path = f"{self.path}.checkpoint"
        require_checkpoint_consistency(self.spark, checkpoint_path, self.written())
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer.trigger(**trigger).option(
            "checkpointLocation", checkpoint_path
        )

        # A query captures the session config at startup. Unlike batch shuffle partitions, state partitions are
        # never coalesced, and each has a state store that must be opened and committed in every micro-batch.
        state_conf = {
            name: self.spark.conf.get(name, default)
            for name, default in _ROCKSDB_STATE_SETTINGS.items()
        }
        with settings(
            self.spark,
            {
                **state_conf,
                "spark.sql.shuffle.partitions": str(get_parallelism(self.spark)),
            },
        ):
            return writer.start()

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        query = self.start(every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def aggregate_upsert_job(aggregated_df: DataFrame, target: UpsertTable) -> StreamJob:
    """Build a job that upserts the updated rows of a streaming aggregation into a table after each micro-batch."""
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(target.merge)
    table = target.table
    return StreamJob(
        aggregated_df.sparkSession,
        writer,
        table.path,
        target.read,
        lambda: [table_progress(table)],
    )


def foreach_batch_job(
    stream_df: DataFrame,
    path: str,
    batch_writers: Mapping[StoredTable, Callable[[DataFrame, int], None]],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that writes each micro-batch to each table exactly once, in the order of ``batch_writers``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_scope():
            for table, write_batch in batch_writers.items():
                if table_progress(table).batch < batch_id:
                    write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return StreamJob(
        stream_df.sparkSession,
        writer,
        path,
        read_result,
        lambda: list(map(table_progress, batch_writers)),
    )
