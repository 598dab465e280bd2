"""Apply and roll back versioned migrations atomically across multiple stored tables.

Migrations are copy-on-write: altered tables are written as a new version, leaving the previous version intact as a
rollback point. A single append to the schema change log then commits the new version for all tables, because the same
commit marker both publishes the log entries and records the version. No change is visible before that commit.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tablecare.errors import ConfigurationError, SchemaError, VerificationError
from tablecare.functions.stamps import AuditStamp
from tablecare.operators.reports import with_labels, union_all
from tablecare.session import run_concurrently
from tablecare.sources.stored import OutputFolder, StoredTable
from tablecare.sources.working import inline_rows
from tablecare.versioning.changes import ALTER_TABLE, CREATE_TABLE

APPLIED = "applied"
UNDONE = "undone"
RESTORED = "restored"
UNCHANGED = "unchanged"
RESTORE_TABLE = "RESTORE TABLE"

_CAST_FAILED = "_unfit"
_ENTRY_SCHEMA = "id BIGINT, version INT, command STRING, object_name STRING, detail STRING, layout STRING"


@dataclass(frozen=True)
class ColumnChange:
    """Renames a column to ``new_name``, casts it to ``new_type``, or both. Drops the column if neither is set."""

    table: str
    column: str
    new_name: str | None = None
    new_type: str | None = None

    def __str__(self) -> str:
        parts = [
            f"{clause} {arg}"
            for clause, arg in (("RENAME TO", self.new_name), ("TYPE", self.new_type))
            if arg
        ]
        return (
            " ".join(["ALTER COLUMN", self.column, *parts])
            if parts
            else f"DROP COLUMN {self.column}"
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the change, preserving column order, and flag rows whose value fails a round-trip cast."""
        if self.column not in df.columns or self.new_name in df.columns:
            raise SchemaError(f"{self.table} has other columns than {self} expects")
        if not (self.new_name or self.new_type):
            return df.drop(self.column)
        value = col(self.column)
        old_type = df.schema[self.column].dataType
        cast_value = value.try_cast(self.new_type or old_type)
        cast_failed = col(_CAST_FAILED) | ~cast_value.try_cast(old_type).eqNullSafe(
            value
        )
        cast_df = df.withColumns({self.column: cast_value, _CAST_FAILED: cast_failed})
        return cast_df.withColumnRenamed(self.column, self.new_name or self.column)


# Migration n produces version n and is stored at index n - 1.
Migrations = Sequence[Sequence[ColumnChange]]


@dataclass(frozen=True)
class VersionedTables:
    """A group of tables in ``folder``, listed in ``names``, that share a single schema version."""

    folder: OutputFolder
    names: Sequence[str]
    stamp: AuditStamp = field(default_factory=AuditStamp)

    @property
    def log(self) -> StoredTable:
        """The log of committed schema changes, each with the resulting table schema."""
        return self.folder["schema_log"]

    def version(self) -> int:
        """Return the current version number."""
        return len(self._versions()) - 1

    def table(self, name: str) -> StoredTable:
        """Return the named table at the current version."""
        return self.folder[self._versions()[-1][name]]

    def start_from(self, load_table: Callable[[str], DataFrame]) -> None:
        """Initialize version 0 from ``load_table``, unless a version already exists."""
        if not self.log.exists():
            paths = {name: f"version_0/{name}" for name in self.names}
            writes = [
                partial(self.folder[path].replace, load_table(name))
                for name, path in paths.items()
            ]
            run_concurrently(self.folder.spark, *writes)
            self._put_in_force(
                [paths], [(CREATE_TABLE, name, None) for name in self.names]
            )

    def move_to(self, version: int, migrations: Migrations = ()) -> DataFrame:
        """Upgrade or roll back to ``version`` and return a summary of each table. Rollbacks need no ``migrations``.

        If a value cannot be cast losslessly, its entire migration is aborted and later migrations are skipped.
        """
        start_version = self.version()
        if not 0 <= version <= max(start_version, len(migrations)):
            raise ConfigurationError(f"there is no version {version}")
        if version < start_version:
            self._put_in_force(
                self._versions()[: version + 1],
                [(RESTORE_TABLE, name, None) for name in self.names],
            )
            return self._describe(RESTORED, {})
        for changes in migrations[start_version:version]:
            if cast_failures := self._migrate(changes):
                return self._describe(UNDONE, cast_failures)
        return self._describe(APPLIED if version > start_version else UNCHANGED, {})

    def _versions(self) -> list[dict[str, str]]:
        """Return a mapping of table names to paths for each version up to and including the current one."""
        return self.log.last_write().facts()["versions"]

    def _migrate(self, changes: Sequence[ColumnChange]) -> dict[str, int]:
        versions, cast_failures = self._versions(), {}
        paths = {
            change.table: f"version_{len(versions)}/{change.table}"
            for change in changes
        }
        if unknown_tables := paths.keys() - set(self.names):
            raise SchemaError(
                f"a migration names unknown tables: {', '.join(sorted(unknown_tables))}"
            )

        def apply_changes(name: str) -> DataFrame:
            df = self.table(name).read().withColumn(_CAST_FAILED, lit(False))
            for change in changes:
                df = change.apply(df) if change.table == name else df
            if failure_count := df.filter(_CAST_FAILED).count():
                cast_failures[name] = failure_count
            return df.drop(_CAST_FAILED)

        def write_and_verify(name: str, df: DataFrame) -> None:
            if self.folder[paths[name]].replace(df).count() != df.count():
                raise VerificationError(
                    f"the migrated {name} does not have the rows that it had"
                )

        dfs = run_concurrently(
            self.folder.spark, *[partial(apply_changes, name) for name in paths]
        )
        if not cast_failures:
            run_concurrently(
                self.folder.spark,
                *[partial(write_and_verify, name, df) for name, df in zip(paths, dfs)],
            )
            entries = [(ALTER_TABLE, change.table, str(change)) for change in changes]
            self._put_in_force([*versions, versions[-1] | paths], entries)
        return cast_failures

    def _put_in_force(
        self, versions: list[dict[str, str]], changes: list[tuple[str, str, str | None]]
    ) -> None:
        last_id = self.log.last_write().facts()["entries"] if self.log.exists() else 0
        entries = [
            (
                log_id,
                len(versions) - 1,
                command,
                name,
                detail,
                _serialize_schema(self.folder[versions[-1][name]].read()),
            )
            for log_id, (command, name, detail) in enumerate(changes, start=last_id + 1)
        ]
        entries_df = inline_rows(self.folder.spark, entries, _ENTRY_SCHEMA).withColumns(
            self.stamp.columns()
        )
        self.log.append(
            entries_df.coalesce(1),
            facts={"versions": versions, "entries": last_id + len(entries)},
        )

    def _describe(self, outcome: str, cast_failures: Mapping[str, int]) -> DataFrame:
        def summarize_table(name: str) -> DataFrame:
            df = self.table(name).read()
            null_count = sum(count_if(isnull(column)) for column in df.columns).alias(
                "null_cells"
            )
            failure_count = (
                lit(cast_failures.get(name, 0)).cast("bigint").alias("unfit_rows")
            )
            counts = df.agg(count("*").alias("row_count"), null_count, failure_count)
            return with_labels(
                counts,
                table_name=name,
                outcome=outcome,
                version=self.version(),
                layout=_serialize_schema(df),
            )

        return union_all(map(summarize_table, self.names))


def _serialize_schema(df: DataFrame) -> str:
    return ";".join(f"{name}:{data_type}" for name, data_type in df.dtypes)
