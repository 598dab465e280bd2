"""Merge-on-read tables for streaming upserts, whose cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablecare.operators.joins import null_safe_join
from tablecare.operators.keyed import latest_per_key
from tablecare.sources.schemas import conform_to_schema
from tablecare.sources.stored import StoredTable, TableWrite
from tablecare.sources.working import inline_rows
from tablecare.streaming.checkpoints import NO_BATCH, batch_metadata, table_progress


def read_current(table: StoredTable) -> DataFrame:
    """Return the latest row for each key of an upsert table, excluding deleted keys."""
    return _latest_rows(table, table.current_writes() or [table.last_write()])


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, using null-safe key matching.

    Each batch appends only its changed rows, and the table is compacted after ``fold_after`` batches. Set it to
    None for log tables, whose rows are rarely updated and do not benefit from compaction. ``schema`` is a DDL
    string. The table's files are pinned, so it can be read while the stream is running.
    """

    table: StoredTable
    schema: str
    keys: Sequence[str]
    fold_after: int | None = 32

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it does not exist yet."""
        if not self.table.exists():
            self._write(StoredTable.replace, rows, NO_BATCH)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been merged."""
        return table_progress(self.table).batch >= batch_id

    def merge(self, rows: DataFrame, batch_id: int, **facts: Any) -> None:
        """Idempotently upsert a batch with at most one row per key. A row with ``is_delete`` set deletes its key."""
        if self.has_batch(batch_id):
            # A replayed batch must still be consumed, or its stateful operators would not commit their state.
            rows.write.format("noop").mode("append").save()
            return
        self._write(StoredTable.append, rows, batch_id, **facts)
        if (
            self.fold_after is not None
            and len(self.table.current_writes()) > self.fold_after
        ):
            compacted = (
                self.read()
                .repartitionByRange(*self.keys)
                .sortWithinPartitions(*self.keys)
            )
            self._write(StoredTable.replace, compacted, batch_id, **facts)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        return self._rows_of(self.table.current_writes())

    def read_recent(self, is_recent: Callable[[dict[str, Any]], bool]) -> DataFrame:
        """Return current rows from the latest writes, stopping at the first whose metadata fails ``is_recent``."""
        recent_writes = takewhile(
            lambda write: is_recent(write.facts()), self.table.newest_first()
        )
        return self._rows_of(list(recent_writes)[::-1])

    def _rows_of(self, writes: Sequence[TableWrite]) -> DataFrame:
        return (
            _latest_rows(self.table, writes)
            if writes
            else inline_rows(self.table.spark, [], self.schema)
        )

    def _write(
        self, store: Callable[..., object], rows: DataFrame, batch_id: int, **facts: Any
    ) -> None:
        schema = f"{self.schema}, is_delete BOOLEAN, batch_id BIGINT"
        conformed = conform_to_schema(
            rows, schema, defaults={"is_delete": False, "batch_id": batch_id}
        )
        store(
            self.table.pinned(),
            conformed,
            **batch_metadata(self.table.spark, batch_id, keys=list(self.keys), **facts),
        )


def _latest_rows(table: StoredTable, writes: Sequence[TableWrite]) -> DataFrame:
    """Merge writes into the current rows. Only deltas are aggregated; the large base is anti-joined on their keys."""
    base_write, *delta_writes = writes
    df = table.read_writes([base_write])
    keys = base_write.facts()["keys"]
    if delta_writes:
        deltas = table.read_writes(delta_writes)
        unchanged = null_safe_join(df, deltas.select(*keys), keys, "left_anti")
        df = unchanged.unionByName(latest_per_key(deltas, keys, "batch_id"))
    return df.filter(~col("is_delete")).drop("is_delete", "batch_id")
