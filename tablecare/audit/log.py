"""Audit log maintenance, audit reports and log-based rollback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    max_by,
    min_by,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from tablecare.audit.feed import get_key_column
from tablecare.audit.replay import (
    bare_image,
    get_records_with_images,
    json_image,
    replay_feed,
    replay_records,
    table_rows,
)
from tablecare.functions.images import field_to_string, parse_image
from tablecare.operators.joins import materialize_if_large
from tablecare.operators.keyed import UPDATE, merge_changes
from tablecare.operators.ordering import SortKey, number_rows
from tablecare.sources.logs import SequenceLog
from tablecare.sources.stored import StoredTable
from tablecare.sources.working import materialize

ENTRY_SCHEMA = """
    seq BIGINT, table_name STRING, row_key BIGINT, op STRING, actor STRING, old_row STRING, new_row STRING,
    changed_at TIMESTAMP_NTZ"""

HIDDEN_VALUE = "[hidden]"

_MIN_SEQ_SENTINEL = -(2**63)


def build_audit_entries(
    feed: DataFrame,
    tables: Mapping[str, DataFrame],
    excluded_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one audit entry per change in the feed, with JSON row images that omit ``excluded_columns``."""
    return replay_feed(feed, tables, json_image(excluded_columns)).drop("previous_seq")


def update_audit_log(
    feed: DataFrame,
    tables: Mapping[str, DataFrame],
    log_table: StoredTable,
    excluded_columns: Sequence[str] = (),
) -> DataFrame:
    """Update the audit log from the full feed to date, assign sequential ids, and return the log.

    New entries are appended if they follow all existing ones. If a record arrives late, entries from its ``seq``
    onward are replayed and renumbered, so the log always matches the result of a single full run.
    """
    log = SequenceLog(log_table, ENTRY_SCHEMA, is_numbered=True)
    narrow_records = materialize_if_large(
        get_records_with_images(feed, tables, bare_image).drop("actor", "changed_at")
    )

    @cache
    def get_entry_seqs() -> DataFrame:
        replayed = replay_records(
            narrow_records,
            lambda keys: table_rows(keys, tables, bare_image),
            narrow_records,
        )
        return replayed.filter(isnotnull("op")).select("seq")

    first_seq = _MIN_SEQ_SENTINEL
    if log_table.exists():
        first_seq = (
            get_entry_seqs()
            .join(log.read(), "seq", "left_anti")
            .agg(F.min("seq"))
            .first()[0]
        )
    if first_seq is not None:
        needs_write = col("seq") >= first_seq
        entries = replay_feed(
            feed, tables, json_image(excluded_columns), narrow_records
        ).drop("previous_seq")
        log.replace_from(
            first_seq,
            entries.filter(needs_write),
            lambda: get_entry_seqs().filter(needs_write),
        )
    return log.read()


def build_change_history(feed: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each change's table, operation and actor, numbered newest first. Reads only the tables' key columns."""
    changes = replay_feed(feed, tables, bare_image)
    history = materialize_if_large(
        changes.select("seq", "table_name", "op", "actor", "changed_at")
    )
    numbered = number_rows(
        history,
        [SortKey("changed_at", descending=True), SortKey("seq", descending=True)],
        "sort_position",
    )
    return numbered.select(
        "seq", "sort_position", "table_name", "op", "actor", "changed_at"
    )


def get_field_changes(
    feed: DataFrame, tables: Mapping[str, DataFrame], masked_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the old and new value, as strings, of each field changed by an update, masking ``masked_columns``."""

    def build_string_array(schema: StructType) -> Column:
        return array(*[field_to_string(field) for field in schema])

    def apply_mask(value: Column) -> Column:
        return when(
            value.isNotNull() & col("column_name").isin(*masked_columns), HIDDEN_VALUE
        ).otherwise(value)

    updates = replay_feed(feed, tables, build_string_array).filter(col("op") == UPDATE)
    fields = updates.select("*", posexplode("new_row").alias("index", "new_value"))
    column_names = coalesce(
        *[
            when(col("table_name") == name, lit(table.columns))
            for name, table in tables.items()
        ]
    )
    old_value = col("old_row")[col("index")]
    new_value = col("new_value")
    changed_fields = fields.filter(~old_value.eqNullSafe(new_value)).withColumn(
        "column_name", column_names[col("index")]
    )
    return changed_fields.select(
        "seq",
        "column_name",
        "table_name",
        "row_key",
        "actor",
        apply_mask(old_value).alias("old_value"),
        apply_mask(new_value).alias("new_value"),
    )


def roll_back(
    table: DataFrame, table_name: str, log: DataFrame, from_seq: int | None
) -> DataFrame:
    """Return the table with all logged changes from ``from_seq`` onward reverted. None reverts nothing.

    Each row is restored to the before image of its earliest reverted change, or deleted if that image is null.
    """
    entries_to_revert = log.filter(
        (col("table_name") == table_name) & (col("seq") >= from_seq)
    )
    return _merge_images(
        table,
        table_name,
        entries_to_revert.groupBy("row_key").agg(
            min_by("old_row", "seq").alias("image")
        ),
    )


def roll_forward(table: DataFrame, table_name: str, entries: DataFrame) -> DataFrame:
    """Reapply logged changes to the table. Only the latest entry per key is used, so this is idempotent."""
    table_entries = entries.filter(col("table_name") == table_name)
    return _merge_images(
        table,
        table_name,
        table_entries.groupBy("row_key").agg(max_by("new_row", "seq").alias("image")),
    )


def roll_back_table(
    table: StoredTable,
    log_table: StoredTable,
    from_seq: int | None,
    target: StoredTable,
) -> DataFrame:
    """Write the rolled-back table to ``target``, leaving the source table consistent with its log."""
    return target.replace(
        roll_back(table.read(), table.name, log_table.read(), from_seq)
    )


def _merge_images(table: DataFrame, table_name: str, images: DataFrame) -> DataFrame:
    """Upsert each ``row_key`` from its ``image``, or delete the row if the image is null.

    An image with excluded columns fails the job, because their values would be lost.
    """
    has_missing_columns = (
        array_size(array_except(lit(table.columns), json_object_keys("image"))) > 0
    )
    validated_image = when(
        has_missing_columns, raise_error(f"an image lacks columns of {table_name}")
    ).otherwise(col("image"))
    parsed = images.withColumn("row", parse_image(validated_image, table.schema))
    key_column = get_key_column(table)
    value_columns = [
        col("row")[column].alias(column) for column in table.drop(key_column).columns
    ]
    changes = parsed.select(
        col("row_key").alias(key_column),
        isnull("image").alias("is_delete"),
        *value_columns,
    )
    return merge_changes(table, changes, [key_column])
