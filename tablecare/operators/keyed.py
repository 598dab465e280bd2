"""Operators for tables with a primary key: selecting the latest row, merging changes, and diffing versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tablecare.errors import SchemaError, InvalidKeyError
from tablecare.functions.images import row_hashes
from tablecare.operators.joins import materialize_if_large, sparse_lookup_join
from tablecare.session import run_concurrently
from tablecare.sources.working import materialize

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def classify_change(old_row: Column, new_row: Column) -> Column:
    """Classify a change as INSERT, UPDATE or DELETE. A null row is absent; the result is null if both are absent."""
    upsert_op = when(old_row.isNull(), INSERT).otherwise(UPDATE)
    return when(new_row.isNotNull(), upsert_op).when(old_row.isNotNull(), DELETE)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Each task emits one row per key, even for hot keys."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), order_by).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*rows.columns)


def require_unique_key(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``InvalidKeyError`` if any key is null or duplicated."""
    _raise_on_invalid_keys(rows.groupBy(*keys).agg(count("*").alias("_rows")), keys)


def merge_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes, at most one per key. A change is a full row, or only a key if ``is_delete`` is true.

    The target is only joined to the changed keys, so few unchanged rows are shuffled, if any.
    """
    changed_keys_df = materialize_if_large(changes.select(*keys))
    unchanged_df = sparse_lookup_join(
        target, changed_keys_df, keys, "left_anti"
    ).select(*target.columns)
    return unchanged_df.unionByName(
        changes.filter(~col("is_delete")).select(*target.columns)
    )


def diff_tables(
    old: DataFrame, new: DataFrame, keys: Sequence[str], *, check_keys: bool = True
) -> DataFrame:
    """Return the net changes between two versions: the keys, ``op``, and the structs ``old_row`` and ``new_row``.

    Comparisons are null-safe. A row whose key changed appears as a delete and an insert. Pass ``check_keys=False``
    only when both versions are already known to have a unique key.
    """
    _require_same_columns(old, new)
    if check_keys:
        run_concurrently(
            old.sparkSession,
            lambda: require_unique_key(old, keys),
            lambda: require_unique_key(new, keys),
        )
    row = struct(*old.columns)
    old_row = col("old_row")
    new_row = col("new_row")
    joined_df = old.select(*keys, row.alias("old_row")).join(
        new.select(*keys, row.alias("new_row")), list(keys), "full"
    )
    changed_df = joined_df.filter(~old_row.eqNullSafe(new_row))
    return changed_df.select(
        *keys, classify_change(old_row, new_row).alias("op"), old_row, new_row
    )


def changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of inserted, updated and deleted rows, with ``is_delete`` flagging the deletes.

    Only keys and 128-bit row hashes are shuffled, not the values. The same aggregation detects null or duplicate
    keys in either version, which raise ``InvalidKeyError``.
    """
    _require_same_columns(old, new)

    def hash_rows(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select(*keys, lit(is_new), *row_hashes(old.columns)).toDF(
            *keys, "_is_new", "_high", "_low"
        )

    old_count = count_if(~col("_is_new"))
    new_count = count_if("_is_new")
    is_changed = (
        (old_count != new_count) | (bit_xor("_high") != 0) | (bit_xor("_low") != 0)
    )
    hashes_by_key = hash_rows(old, False).union(hash_rows(new, True)).groupBy(*keys)
    compared_df = hashes_by_key.agg(
        (new_count == 0).alias("is_delete"),
        greatest(old_count, new_count).alias("_rows"),
        is_changed.alias("_differs"),
    )
    changed_df = materialize(
        compared_df.filter(col("_differs") | _is_invalid_key(keys))
    )
    _raise_on_invalid_keys(changed_df, keys)
    return changed_df.select(*keys, "is_delete")


def changed_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the changed columns for an update from ``diff_tables``."""
    changed_names = [
        when(~col("old_row")[name].eqNullSafe(col("new_row")[name]), name)
        for name in columns
    ]
    return when(col("op") == UPDATE, concat_ws(",", *changed_names))


def _require_same_columns(old: DataFrame, new: DataFrame) -> None:
    if sorted(old.dtypes) != sorted(new.dtypes):
        raise SchemaError(
            f"the versions differ in columns: {sorted(set(old.dtypes) ^ set(new.dtypes))}"
        )


def _is_invalid_key(keys: Sequence[str]) -> Column:
    return array_contains(array(*[isnull(key) for key in keys]), True) | (
        col("_rows") > 1
    )


def _raise_on_invalid_keys(key_counts: DataFrame, keys: Sequence[str]) -> None:
    if (invalid_row := key_counts.filter(_is_invalid_key(keys)).first()) is not None:
        key_text = ", ".join(f"{key} = {invalid_row[key]}" for key in keys)
        raise InvalidKeyError(
            f"the key must be unique and not null, but {invalid_row['_rows']} row(s) have {key_text}"
        )
