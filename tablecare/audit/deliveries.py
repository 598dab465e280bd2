"""Incremental updates of tables and their audit log from change feed batches (deliveries).

In addition to the tables, the output folder contains:

- ``audit_log``: one entry per change, with consecutive ids in ``seq`` order;
- ``ignored_deletes``: deletes of nonexistent rows, which can still take effect if an insert arrives late;
- ``rejected_records``: records that cannot be applied, each with its rejection reason;
- ``pending_entries``: a write-ahead log of the entries a batch has yet to apply. It is written before anything else
  changes and applying it is idempotent, so the next run recovers from an interruption by reapplying it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from tablecare.audit.feed import validate_feed_schema, rejected_records
from tablecare.audit.log import ENTRY_SCHEMA, roll_forward
from tablecare.audit.replay import (
    get_records_with_images,
    json_image,
    get_max_seq,
    replay_new_records,
    table_rows,
)
from tablecare.operators.joins import (
    lookup_join,
    materialize_if_large,
    sparse_lookup_join,
)
from tablecare.operators.reports import with_labels
from tablecare.session import run_concurrently
from tablecare.sources.logs import AppendLog, SequenceLog
from tablecare.sources.stored import ZSTD_OPTIONS, OutputFolder
from tablecare.sources.working import materialize, working_scope


@dataclass(frozen=True)
class AuditedTables:
    """The audited tables listed in ``names``, stored in ``folder`` and each keyed by its first column."""

    folder: OutputFolder
    names: Sequence[str]

    @property
    def log(self) -> SequenceLog:
        """The audit log."""
        return SequenceLog(self.folder["audit_log"], ENTRY_SCHEMA, is_numbered=True)

    def start_from(self, load_initial_rows: Callable[[str], DataFrame]) -> None:
        """Initialize the log and any missing tables. ``load_initial_rows`` is not called for existing tables."""

        def initialize_table(name: str) -> None:
            if not self.folder[name].exists():
                self.folder[name].replace(load_initial_rows(name), options=ZSTD_OPTIONS)

        run_concurrently(
            self.folder.spark,
            self.log.create,
            *[partial(initialize_table, name) for name in self.names],
        )

    def take_delivery(self, feed: DataFrame) -> dict[str, int]:
        """Apply a batch so the tables and log match a replay of all records received so far, in ``seq`` order.

        Previously delivered records are skipped. The log is read and written only from the lowest new ``seq``
        onward. Returns the number of existing entries that the batch corrected or retracted, per table.
        """
        with working_scope():
            corrected_counts = self._apply_pending()
            tables = {name: self.folder[name].read() for name in self.names}
            validate_feed_schema(feed, tables)
            rejected = rejected_records(feed, tables)
            quarantine = AppendLog(
                self.folder["rejected_records"], rejected.schema.toNullable().toDDL()
            )
            run_concurrently(
                self.folder.spark,
                partial(quarantine.append_new, rejected, ["seq"]),
                lambda: self._plan(feed),
            )
            return {
                name: corrected_counts[name] + count
                for name, count in self._apply_pending().items()
            }

    @property
    def _ignored_deletes(self) -> SequenceLog:
        return SequenceLog(self.folder["ignored_deletes"], ENTRY_SCHEMA)

    def _entries_from(self, seq: int | None) -> DataFrame:
        return (
            self.log.read_from(seq)
            .drop("id")
            .unionByName(self._ignored_deletes.read_from(seq))
        )

    def _plan(self, feed: DataFrame) -> None:
        """Stage the updated entries from the first new record onward, flagging those that were replayed."""
        tables = {name: self.folder[name].read() for name in self.names}
        image = json_image()
        batch_records = get_records_with_images(feed, tables, image)
        processed_seqs = self._entries_from(_min_seq(batch_records)).select("seq")
        new_records = materialize(
            lookup_join(batch_records, processed_seqs, ["seq"], "left_anti"),
            ZSTD_OPTIONS,
        )
        if (first_seq := _min_seq(new_records)) is None:
            return

        log_tail = self._entries_from(first_seq)
        get_current_rows = partial(table_rows, tables=tables, image=image)
        replayed = materialize(
            replay_new_records(
                new_records, log_tail, get_current_rows, keep_unchanged=True
            ),
            ZSTD_OPTIONS,
        )
        # Most replayed entries are past the end of the log, so they do not need to be compared with it.
        overlapping = replayed.filter(col("seq") <= get_max_seq(log_tail))
        revised = materialize_if_large(
            overlapping.select("seq", col("old_row").alias("revised_row"))
        )
        joined = sparse_lookup_join(
            log_tail.filter(isnotnull("op")), revised, ["seq"], "inner"
        )
        corrected_counts = (
            joined.filter(~col("old_row").eqNullSafe(col("revised_row")))
            .groupBy("table_name")
            .count()
        )
        metadata = {
            "first_seq": first_seq,
            "corrected": dict(corrected_counts.collect()),
        }
        unchanged = sparse_lookup_join(
            log_tail, revised.select("seq"), ["seq"], "left_anti"
        )
        entries = with_labels(unchanged, is_replayed=False).unionByName(
            with_labels(replayed, is_replayed=True)
        )
        self.folder["pending_entries"].replace(
            entries, facts=metadata, options=ZSTD_OPTIONS
        )

    def _apply_pending(self) -> dict[str, int]:
        pending_table = self.folder["pending_entries"]
        if not pending_table.exists():
            return dict.fromkeys(self.names, 0)
        staged = pending_table.read()
        metadata = pending_table.last_write().facts()
        entries = staged.drop("is_replayed")
        # The tables already reflect non-replayed entries. Merging is idempotent, so merge all if the flag is missing.
        replayed = (
            staged.filter("is_replayed") if "is_replayed" in staged.columns else staged
        )

        def merge_into_table(name: str) -> None:
            self.folder[name].replace(
                roll_forward(self.folder[name].read(), name, replayed),
                options=ZSTD_OPTIONS,
            )

        run_concurrently(
            self.folder.spark,
            lambda: self.log.replace_from(
                metadata["first_seq"], entries.filter(isnotnull("op"))
            ),
            lambda: self._ignored_deletes.replace_from(
                metadata["first_seq"], entries.filter(isnull("op"))
            ),
            *[partial(merge_into_table, name) for name in self.names],
        )
        pending_table.drop()
        return {name: metadata["corrected"].get(name, 0) for name in self.names}


def _min_seq(records: DataFrame) -> int | None:
    return records.agg(F.min("seq")).first()[0]
