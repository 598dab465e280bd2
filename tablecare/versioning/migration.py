"""Idempotent, logged ADD COLUMN and DROP COLUMN migrations for stored tables.

Parquet resolves columns by name, so both operations normally update only the schema metadata without rewriting
the table. A dropped column's values stay in the data files until the table is next overwritten.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablecare.functions.stamps import AuditStamp
from tablecare.sources.logs import AppendLog
from tablecare.sources.stored import APPEND, StoredTable
from tablecare.sources.working import inline_rows
from tablecare.versioning.changes import ALTER_TABLE

ADD_COLUMN = "ADD COLUMN"
DROP_COLUMN = "DROP COLUMN"

_ENTRY_SCHEMA = "command STRING, object_type STRING, object_name STRING, detail STRING"
MIGRATION_LOG_SCHEMA = (
    f"id BIGINT, {_ENTRY_SCHEMA}, actor STRING, changed_at TIMESTAMP_NTZ"
)


@dataclass(frozen=True)
class Migration:
    """Applies schema changes to ``table``, recording each in ``log_table`` before it is committed."""

    table: StoredTable
    log_table: StoredTable
    stamp: AuditStamp = field(default_factory=AuditStamp)

    def add_column(self, name: str, data_type: str) -> bool:
        """Append a null-filled column if it does not exist. Return whether the schema changed."""
        df = self.table.read()
        if _has_column(df.schema, name):
            return False
        migrated_df = df.withColumn(name, lit(None).cast(data_type))
        self._log(f"{ADD_COLUMN} {name} {data_type}")
        if any(
            _has_column(write.schema(), name) for write in self.table.current_writes()
        ):
            # Rewrite the table so that values from a dropped column with the same name do not reappear.
            self.table.replace(migrated_df)
        else:
            self.table.begin(APPEND).complete(migrated_df.schema)
        return True

    def drop_column(self, name: str) -> bool:
        """Drop a column if it exists. Return whether the schema changed."""
        df = self.table.read()
        if not _has_column(df.schema, name):
            return False
        self._log(f"{DROP_COLUMN} {name}")
        self.table.begin(APPEND).complete(df.drop(name).schema)
        return True

    def _log(self, detail: str) -> None:
        entry = inline_rows(
            self.table.spark,
            [(ALTER_TABLE, "table", self.table.name, detail)],
            _ENTRY_SCHEMA,
        )
        # Derive the batch ID from the table version and the change, so that retries are logged only once.
        batch = hashlib.sha256(
            f"{self.table.name} {self.table.last_write().number} {detail}".encode()
        ).hexdigest()[:16]
        log = AppendLog(
            self.log_table, MIGRATION_LOG_SCHEMA, serial_order=["changed_at"]
        )
        log.append(entry.withColumns(self.stamp.columns()), batch)


def _has_column(schema: StructType, name: str) -> bool:
    return name.lower() in (column.lower() for column in schema.names)
