"""Output tables that any Parquet reader can open and that tolerate job failures and retries.

Overwriting a Parquet directory deletes it first, and retrying an append duplicates rows. To avoid both, each write
is staged as plain Parquet in a new, numbered directory and committed by adding a marker file. Only then are its files
moved into the table directory, and the files they replace moved back to their staging directories::

    customer_segments/                  current data files only
        000002-part-....parquet
        000003-part-....parquet
    _writes/customer_segments/
        000001-replace/                 marker and files: superseded by the next write
        000002-replace/                 marker
        000003-append-july/             marker
        000004-replace/                 files but no marker: uncommitted, never read

If a job is interrupted while moving files, the next access to the table through this module finishes the move. Files
are never deleted, and each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import math
import posixpath
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecare.errors import MissingTableError, SchemaError
from tablecare.session import new_scratch_path
from tablecare.sources import files

REPLACE = "replace"
APPEND = "append"
DROP = "drop"

# Writer options for repeatedly written data, such as JSON row images, which Snappy compresses poorly.
ZSTD_OPTIONS = {"compression": "zstd"}

_logger = logging.getLogger(__name__)

_MARKER, _MOVED = "_COMPLETE.json", "_MOVED"
_FOLDER_NAME = re.compile(
    rf"(?P<number>[0-9]+)-(?P<mode>{REPLACE}|{APPEND}|{DROP})(?:_after_(?P<after>[0-9]+))?(?:-(?P<label>[\w.-]+))?"
)

# Pre-commit hook that receives the staged rows. It may raise to abort the write, or return commit metadata.
Check = Callable[[DataFrame], Mapping[str, Any] | None]


@dataclass(frozen=True)
class TableWrite:
    """A numbered write and its staging directory. A replace supersedes earlier writes numbered above ``after``."""

    table: StoredTable
    path: str
    number: int
    mode: str
    label: str | None
    after: int = 0

    def complete(self, schema: StructType, **facts: Any) -> None:
        """Commit the write, atomically recording ``facts`` as its commit metadata."""
        marker = {
            "schema": schema.toNullable().jsonValue(),
            "facts": facts,
            "pinned": self.table.is_pinned,
        }
        files.publish_text(
            self.table.spark, f"{self.path}/{_MARKER}", json.dumps(marker)
        )
        self.move_into_place()
        _logger.info("completed %s", self.path)

    def schema(self) -> StructType:
        """Return the table schema as of this write."""
        return StructType.fromJson(self._marker["schema"])

    def facts(self) -> dict[str, Any]:
        """Return the commit metadata."""
        return self._marker["facts"]

    def is_pinned(self) -> bool:
        """Return whether the write's files stay in its staging directory."""
        return self._marker["pinned"]

    def move_into_place(self) -> None:
        """Idempotently publish this write to the table directory. It must be the table's latest write."""
        spark = self.table.spark
        table_dir = self.table.path
        if self.is_pinned() or files.exists(spark, f"{self.path}/{_MOVED}"):
            return
        if self.mode != APPEND and self.number > self.after + 1:
            staging_dirs = {
                f"{w.number:06d}": w.path
                for w in self.table.history()
                if self.after < w.number < self.number
            }
            published_files = files.data_files(spark, table_dir, "[0-9]*-part-*")
            destinations = {
                name: staging_dirs.get(posixpath.basename(name).partition("-")[0])
                for name in published_files
            }
            files.move(
                spark,
                {
                    f"{table_dir}/{name}": f"{dest}/{name}"
                    for name, dest in destinations.items()
                    if dest
                },
            )
        files.make_folder(spark, table_dir)
        staged_files = files.data_files(spark, self.path, "part-*")
        files.move(
            spark,
            {
                f"{self.path}/{name}": f"{table_dir}/{self._shown_name(name)}"
                for name in staged_files
            },
        )
        files.touch(spark, f"{self.path}/{_MOVED}")

    def _shown_name(self, name: str) -> str:
        """Prefix the write number and pad Spark's five-digit part number to ten, so names always sort in task order."""
        return re.sub(
            r"part-([0-9]+)(?=[^/]*$)",
            lambda match: f"{self.number:06d}-part-{int(match[1]):010d}",
            name,
        )

    @cached_property
    def _marker(self) -> dict[str, Any]:
        return json.loads(files.read_text(self.table.spark, f"{self.path}/{_MARKER}"))


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table made up of its latest committed replace and all subsequent committed appends.

    DataFrames read from the table are valid until the next replace. If ``is_pinned`` is set, files stay in their
    staging directories, so DataFrames remain valid indefinitely but only this class can locate the data.
    """

    spark: SparkSession
    path: str
    is_pinned: bool = field(default=False, compare=False)

    @property
    def name(self) -> str:
        """The table name, taken from the last path component."""
        return posixpath.basename(self.path.rstrip("/"))

    def pinned(self) -> StoredTable:
        """Return a handle for pinned writes to this table. A table must not mix pinned and unpinned writes."""
        return StoredTable(self.spark, self.path, is_pinned=True)

    def exists(self) -> bool:
        """Return whether the table has any active committed writes."""
        return any(self.newest_first())

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label was committed since the table was last dropped."""
        return self.find_write(label) is not None

    def find_write(self, label: str) -> TableWrite | None:
        """Return the latest write committed with this label since the table was last dropped, or None."""
        candidates = self._list_writes(f"/{_MARKER}", f"*-{{{DROP},{label}}}")
        matches = [
            write for write in candidates if write.label == label or write.mode == DROP
        ]
        return matches[-1] if matches and matches[-1].mode != DROP else None

    def history(self) -> list[TableWrite]:
        """Return all committed writes, oldest first."""
        return self._list_writes(f"/{_MARKER}")

    def newest_first(self) -> Iterator[TableWrite]:
        """Yield the active writes, newest first. Costs one directory listing plus one marker lookup per write used."""
        superseded_above = math.inf
        for write in reversed(self._list_writes()):
            if write.number <= superseded_above and files.exists(
                self.spark, f"{write.path}/{_MARKER}"
            ):
                if write.mode != APPEND:
                    superseded_above = write.after
                if write.mode != DROP:
                    yield write

    def current_writes(self) -> list[TableWrite]:
        """Return the active writes, oldest first."""
        return list(self.newest_first())[::-1]

    def last_write(self) -> TableWrite:
        """Return the latest active write."""
        if (write := next(self.newest_first(), None)) is None:
            raise MissingTableError(f"{self.path} holds no complete table")
        return write

    def last_facts(self) -> dict[str, Any]:
        """Return the latest write's commit metadata, or an empty dict if the table does not exist."""
        return next((write.facts() for write in self.newest_first()), {})

    def superseded_folders(self) -> list[str]:
        """Return the directories that new readers will not open, for a retention job to delete."""
        last_committed = max((write.number for write in self.history()), default=0)
        active_numbers = {write.number for write in self.current_writes()}
        return [
            write.path
            for write in self._list_writes()
            if write.number < last_committed and write.number not in active_numbers
        ]

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """Read the table, or return ``default`` if it does not exist. Later appends don't affect the result."""
        writes = self.current_writes()
        if writes:
            return self.read_writes(writes)
        if default is None:
            raise MissingTableError(f"{self.path} holds no complete table")
        return default

    def read_writes(self, writes: Sequence[TableWrite]) -> DataFrame:
        """Read a subset of the active writes, using the schema of the last one given."""
        reader = self.spark.read.schema(writes[-1].schema())
        if writes[-1].is_pinned():
            return reader.parquet(*[write.path for write in writes])
        writes[-1].move_into_place()
        write_numbers = ",".join(f"{write.number:06d}" for write in writes)
        return reader.parquet(self.path, pathGlobFilter=f"{{{write_numbers}}}-*")

    def replace(
        self,
        rows: DataFrame,
        *,
        after: TableWrite | None = None,
        label: str | None = None,
        facts: Mapping[str, Any] | None = None,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data. ``rows`` may derive from the table itself.

        Writes up to and including ``after`` are retained. ``partition_by`` and ``options`` go to the Parquet writer.
        """
        write = self.begin(REPLACE, label, after)
        rows.write.options(**(options or {})).parquet(
            write.path, partitionBy=partition_by
        )
        check_metadata = (
            check(self.spark.read.schema(rows.schema).parquet(write.path))
            if check
            else None
        )
        write.complete(rows.schema, **(facts or {}), **(check_metadata or {}))
        return self.read_writes([write])

    def create_if_absent(self, rows: DataFrame) -> DataFrame:
        """Create the table from ``rows`` if it does not exist, and return its contents."""
        return self.read() if self.exists() else self.replace(rows)

    def append(
        self,
        rows: DataFrame,
        *,
        label: str | None = None,
        facts: Mapping[str, Any] | None = None,
    ) -> None:
        """Append rows, creating the table if needed. This is a no-op if ``label`` is already committed."""
        if label is not None and self.has_write(label):
            return
        incoming_schema = rows.schema.simpleString()
        last_write = next(self.newest_first(), None)
        if (
            last_write
            and (existing_schema := last_write.schema().simpleString())
            != incoming_schema
        ):
            raise SchemaError(
                f"{self.name} holds {existing_schema}, not {incoming_schema}"
            )
        write = self.begin(APPEND, label)
        rows.write.parquet(write.path)
        write.complete(rows.schema, **(facts or {}))

    def drop(self) -> None:
        """Logically drop the table. Its files are retained in superseded directories."""
        if self.exists():
            self.begin(DROP).complete(StructType())

    def begin(
        self, mode: str, label: str | None = None, after: TableWrite | None = None
    ) -> TableWrite:
        """Assign the next write's number and staging path. The caller writes the data and commits it."""
        writes = self._list_writes()
        if writes and files.exists(self.spark, f"{writes[-1].path}/{_MARKER}"):
            writes[-1].move_into_place()
        number = writes[-1].number + 1 if writes else 1
        base_number = after.number if after else 0
        name = (
            f"{number:06d}-{mode}"
            + (f"_after_{base_number}" if base_number else "")
            + ("" if label is None else f"-{label}")
        )
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        return TableWrite(
            self, f"{self._writes_folder}/{name}", number, mode, label, base_number
        )

    @property
    def _writes_folder(self) -> str:
        return posixpath.join(
            posixpath.dirname(self.path.rstrip("/")), "_writes", self.name
        )

    def _list_writes(self, suffix: str = "", pattern: str = "*") -> list[TableWrite]:
        writes = []
        for path in files.matching_paths(
            self.spark, f"{self._writes_folder}/{pattern}{suffix}"
        ):
            name = posixpath.basename(path.removesuffix(suffix))
            if match := _FOLDER_NAME.fullmatch(name):
                number, mode, after, label = match.groups()
                writes.append(
                    TableWrite(
                        self,
                        f"{self._writes_folder}/{name}",
                        int(number),
                        mode,
                        label,
                        int(after or 0),
                    )
                )
        return sorted(writes, key=lambda write: write.number)


class OutputFolder:
    """The directory for a job's output tables. Defaults to a new path under the shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark, "output")

    def __getitem__(self, table: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{table}")
