"""Full, incremental and differential table exports, and restores from those exports.

Each export is stored in its own directory, and each attempt appends a record to the table's run log::

    <backup folder>/<table>/exports/<export name>/
    <backup folder>/<table>/runs/

A full export is a snapshot of the table. Incremental and differential exports contain the rows inserted or updated
since their base export, plus a key-only delete marker (tombstone) for each deleted row.

The commit marker of each run log append stores a copy of the run record and the base export names for subsequent
runs. Exports and restores can therefore look up only the runs they need, without scanning the log.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from datetime import datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tablecare.backup.runs import FAILED, FULL, INCREMENTAL, BACKUP_KINDS, SUCCEEDED
from tablecare.errors import BrokenChainError, TablecareError, InvalidKeyError
from tablecare.functions.stamps import utc_now
from tablecare.operators.keyed import (
    changed_keys,
    latest_per_key,
    merge_changes,
    require_unique_key,
)
from tablecare.operators.reports import union_all
from tablecare.sources.files import data_bytes
from tablecare.sources.logs import AppendLog
from tablecare.sources.stored import OutputFolder, StoredTable
from tablecare.sources.working import inline_rows

_logger = logging.getLogger(__name__)

RUN_SCHEMA = """
    table_name STRING, run_number INT, export_name STRING, kind STRING, status STRING, started_at TIMESTAMP_NTZ,
    finished_at TIMESTAMP_NTZ, base STRING, row_count BIGINT, delete_markers BIGINT, column_count INT,
    size_bytes BIGINT, message STRING"""
_TIMESTAMP_COLUMNS = ("started_at", "finished_at")


@dataclass(frozen=True)
class ExportRun:
    """The run log record of one export attempt. Counts and size are computed from the written output."""

    table_name: str
    run_number: int
    export_name: str
    kind: str
    status: str
    started_at: datetime
    finished_at: datetime | None = None
    base: str | None = None
    row_count: int = 0
    delete_markers: int = 0
    column_count: int = 0
    size_bytes: int = 0
    message: str | None = None


@dataclass
class TableBackups:
    """Manages the exports of one table. Without ``keys``, only full exports are supported."""

    folder: OutputFolder
    table_name: str
    keys: Sequence[str] = ()

    @property
    def run_log(self) -> AppendLog:
        """The append-only log of all export attempts."""
        return AppendLog(self.folder[f"{self.table_name}/runs"], RUN_SCHEMA)

    def stored_export(self, export_name: str) -> StoredTable:
        """Return the stored table for an export."""
        return self.folder[f"{self.table_name}/exports/{export_name}"]

    def export(
        self, export_name: str, kind: str, source: DataFrame | Callable[[], DataFrame]
    ) -> ExportRun:
        """Export the table's current rows and log the run. An export that already succeeded is not rewritten.

        An incremental export is based on the last successful export, a differential one on the last full export.
        Failures are logged and returned instead of raised, so that backups of other tables can continue. Pass
        ``source`` as a callable if loading it may also fail.
        """
        if kind not in BACKUP_KINDS:
            raise ValueError(f"kind must be one of {BACKUP_KINDS}, not {kind!r}")
        if existing_run := self._finished(export_name):
            return existing_run

        log_state = self._latest()
        run = ExportRun(
            self.table_name,
            log_state["runs"] + 1,
            export_name,
            kind,
            FAILED,
            started_at=utc_now(),
        )
        try:
            run = self._write(
                run, source if isinstance(source, DataFrame) else source()
            )
        except (TablecareError, PySparkException, Py4JJavaError) as error:
            cause = error.java_exception if isinstance(error, Py4JJavaError) else error
            run = replace(run, message=str(cause).partition("\n")[0])
            _logger.warning(
                "export %s of %s failed: %s", export_name, self.table_name, run.message
            )
        run = replace(run, finished_at=utc_now())
        self._log(run, log_state)
        return run

    def restore(self, export_name: str) -> DataFrame:
        """Reconstruct the table as of an export, using only exported data. Later exports are ignored."""
        full_df, *change_dfs = [
            self.stored_export(run.export_name).read()
            for run in self.chain(export_name)
        ]
        if not change_dfs:
            return full_df
        changes = union_all(
            df.withColumn("_link", lit(index)) for index, df in enumerate(change_dfs)
        )
        latest_changes = (
            changes
            if len(change_dfs) == 1
            else latest_per_key(changes, self.keys, "_link")
        )
        return merge_changes(full_df, latest_changes, self.keys)

    def restore_into(self, table: StoredTable, export_name: str) -> DataFrame:
        """Overwrite a stored table with the rows restored as of an export."""
        return table.replace(self.restore(export_name))

    def chain(self, export_name: str) -> list[ExportRun]:
        """Return the runs needed to restore an export, full export first. Raise if any is missing or corrupt."""
        chain = []
        name: str | None = export_name
        while name is not None:
            run = self._finished(name)
            export_table = self.stored_export(name)
            if run is None or not export_table.exists():
                raise BrokenChainError(
                    f"export {name} of {self.table_name} is missing or half-written"
                )
            if self._size(export_table) != run.size_bytes:
                raise BrokenChainError(
                    f"export {name} of {self.table_name} no longer has the size it was logged with"
                )
            chain.insert(0, run)
            name = run.base
        return chain

    def _latest(self) -> dict[str, Any]:
        """Return the latest log state: the ``runs`` count and the base export name for each backup kind."""
        return self.run_log.table.last_facts().get("latest", {"runs": 0})

    def _finished(self, export_name: str) -> ExportRun | None:
        if (
            commit := self.run_log.table.find_write(_hash_export_name(export_name))
        ) is None:
            return None
        record = commit.facts()["run"]
        return ExportRun(
            **record
            | {
                name: datetime.fromisoformat(record[name])
                for name in _TIMESTAMP_COLUMNS
            }
        )

    def _log(self, run: ExportRun, log_state: dict[str, Any]) -> None:
        label = None
        log_state = log_state | {"runs": run.run_number}
        if run.status == SUCCEEDED:
            label = _hash_export_name(run.export_name)
            log_state |= dict.fromkeys(
                BACKUP_KINDS if run.kind == FULL else [INCREMENTAL], run.export_name
            )
        metadata = {
            "run": asdict(run)
            | {name: getattr(run, name).isoformat() for name in _TIMESTAMP_COLUMNS},
            "latest": log_state,
        }
        self.run_log.table.append(
            inline_rows(self.folder.spark, [astuple(run)], RUN_SCHEMA),
            label=label,
            facts=metadata,
        )

    def _write(self, run: ExportRun, rows: DataFrame) -> ExportRun:
        if self.keys and run.kind == FULL:
            require_unique_key(rows, self.keys)
        base = None if run.kind == FULL else self._base_of(run.kind)
        export_table = self.stored_export(run.export_name)
        written_df = export_table.replace(
            rows if base is None else self._changes_since(base, rows)
        )
        is_delete_marker = lit(False) if base is None else col("is_delete")
        row_count, delete_marker_count = written_df.agg(
            count_if(~is_delete_marker), count_if(is_delete_marker)
        ).first()
        return replace(
            run,
            status=SUCCEEDED,
            base=base,
            row_count=row_count,
            delete_markers=delete_marker_count,
            column_count=len(written_df.columns),
            size_bytes=self._size(export_table),
        )

    def _base_of(self, kind: str) -> str:
        if not self.keys:
            raise InvalidKeyError(
                f"{self.table_name} has no key by which to export changes"
            )
        if (base := self._latest().get(kind)) is None:
            raise BrokenChainError(f"{self.table_name} has no full export to build on")
        return base

    def _changes_since(self, base: str, rows: DataFrame) -> DataFrame:
        """Return upserts and deletes since ``base``. Changed keys are materialized so a small set can be broadcast."""
        changed_keys_df = changed_keys(self.restore(base), rows, self.keys)
        upserts = rows.join(changed_keys_df.filter(~col("is_delete")), list(self.keys))
        changes = upserts.unionByName(
            changed_keys_df.filter("is_delete"), allowMissingColumns=True
        )
        return changes.select("is_delete", *rows.columns)

    def _size(self, table: StoredTable) -> int:
        return data_bytes(self.folder.spark, table.path)


def _hash_export_name(export_name: str) -> str:
    return hashlib.sha256(export_name.encode()).hexdigest()[:32]
