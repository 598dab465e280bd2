"""Log tables with a declared schema and sequential IDs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablecare.operators.joins import lookup_join
from tablecare.operators.ordering import number_rows
from tablecare.sources.schemas import as_struct, conform_to_schema
from tablecare.sources.stored import ZSTD_OPTIONS, REPLACE, StoredTable, TableWrite
from tablecare.sources.working import inline_rows


@dataclass(frozen=True)
class AppendLog:
    """An append-only table.

    ``schema`` is a DDL string. Columns missing from a batch are filled from ``defaults``, or with nulls. If
    ``serial_order`` is set, each batch is ordered by those columns and assigned consecutive ``id`` values,
    continuing from the log's highest ID.
    """

    table: StoredTable
    schema: str
    defaults: Mapping[str, Any] = field(default_factory=dict)
    serial_order: Sequence[str] = ()

    def create(self) -> None:
        """Create an empty log if it does not exist."""
        if not self.table.exists():
            self.table.begin(REPLACE).complete(as_struct(self.schema))

    def read(self) -> DataFrame:
        """Return all rows in the log."""
        return self.table.read()

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows atomically. Retrying a committed ``batch`` is a no-op."""
        if batch is not None and self.table.has_write(batch):
            return
        if self.serial_order:
            rows = number_rows(rows, self.serial_order, "id", start=self._last_id() + 1)
        self.table.append(
            conform_to_schema(rows, self.schema, self.defaults), label=batch
        )

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose keys are not already in the log, so inputs can overlap between runs."""
        if self.table.exists():
            rows = lookup_join(
                rows,
                self.read().select(*keys).distinct(),
                keys,
                "left_anti",
                null_safe=True,
            )
        self.append(rows)

    def _last_id(self) -> int:
        if not self.table.exists():
            return 0
        return self.read().agg(F.max("id")).first()[0] or 0


@dataclass(frozen=True)
class SequenceLog:
    """A log ordered by a unique ``seq`` column, whose tail can be overwritten.

    Each write covers one ``seq`` range and records its upper bound, so operations on recent rows skip older files.
    ``schema`` is a DDL string. If ``is_numbered`` is set, a consecutive ``id`` column starting at 1 is prepended.
    """

    table: StoredTable
    schema: str
    is_numbered: bool = False

    def create(self) -> None:
        """Create an empty log if it does not exist."""
        if not self.table.exists():
            self._write(self.read(), None)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame before the first write."""
        return self._rows_of(self.table.current_writes())

    def read_from(self, start_seq: int | None) -> DataFrame:
        """Return rows with ``seq >= start_seq``, or an empty DataFrame if ``start_seq`` is None."""
        return self._rows_of(
            [] if start_seq is None else self._split_at(start_seq)[1]
        ).filter(col("seq") >= start_seq)

    def replace_from(
        self,
        start_seq: int,
        rows: DataFrame,
        get_positions: Callable[[], DataFrame] | None = None,
    ) -> None:
        """Overwrite the log from ``start_seq`` onward with ``rows``. ``get_positions`` is passed to ``number_rows``.

        If the log ends before ``start_seq``, this is an append. Otherwise the log is first truncated by rewriting one
        range. An interruption between the two steps leaves a valid prefix of the log, so the call is safe to retry.
        """
        base_write, tail_writes = self._split_at(start_seq)
        if tail_writes:
            base_write = self._write(
                self._rows_of(tail_writes[:1]).filter(col("seq") < start_seq),
                base_write,
            )
        if self.is_numbered:
            rows = number_rows(
                rows,
                ["seq"],
                "id",
                (base_write.facts()["rows"] if base_write else 0) + 1,
                get_positions,
            )
        self._write(conform_to_schema(rows, self._stored_schema), base_write)

    @property
    def _stored_schema(self) -> str:
        return f"id BIGINT, {self.schema}" if self.is_numbered else self.schema

    def _rows_of(self, writes: Sequence[TableWrite]) -> DataFrame:
        return (
            self.table.read_writes(writes)
            if writes
            else inline_rows(self.table.spark, [], self._stored_schema)
        )

    def _split_at(self, seq: int) -> tuple[TableWrite | None, list[TableWrite]]:
        """Return the last write that ends before ``seq``, and all subsequent writes."""
        tail_writes: list[TableWrite] = []
        for write in self.table.newest_first():
            if write.facts()["last_seq"] is None or write.facts()["last_seq"] < seq:
                return write, tail_writes
            tail_writes.insert(0, write)
        return None, tail_writes

    def _write(self, rows: DataFrame, after: TableWrite | None) -> TableWrite:
        previous_stats = after.facts() if after else {"rows": 0, "last_seq": None}

        def compute_stats(written_df: DataFrame) -> dict[str, Any]:
            count, last_seq = written_df.agg(F.count("*"), F.max("seq")).first()
            return {
                "rows": previous_stats["rows"] + count,
                "last_seq": last_seq if count else previous_stats["last_seq"],
            }

        self.table.replace(rows, after=after, options=ZSTD_OPTIONS, check=compute_stats)
        return self.table.last_write()
