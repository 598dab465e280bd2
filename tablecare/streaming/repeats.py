"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by key, however far apart duplicates arrive. Select only the required columns first.

    Unlike the batch version, streaming ``dropDuplicates`` does no map-side aggregation, so all duplicates of a
    row would be shuffled to one task. To limit this skew, each task first deduplicates within its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            yield from pyarrow.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )
