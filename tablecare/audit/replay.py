"""Change feed replay, which reconstructs the before and after images that a row-level trigger would capture.

Replay does not loop over records. A record's before image comes from the previous record with the same key,
or from the base table if there is none, so a single window partitioned by key replays the whole feed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tablecare.audit.feed import get_key_column, record_key
from tablecare.functions.images import row_image
from tablecare.operators.joins import (
    materialize_if_large,
    null_safe_join,
    sparse_lookup_join,
)
from tablecare.operators.keyed import classify_change
from tablecare.operators.reports import with_labels, union_all
from tablecare.operators.windows import Following, Preceding, RunningCount, over_groups
from tablecare.sources.working import materialize

ROW_KEY_COLUMNS = ("table_name", "row_key")

# Encodes a row with the given schema as a single non-null value. To replay multiple tables at
# once, the image must have the same data type for all of them.
RowImageBuilder = Callable[[StructType], Column]

# Given distinct (``table_name``, ``row_key``) pairs, returns the image of each existing row as ``new_row``.
RowSource = Callable[[DataFrame], DataFrame]


def struct_image(schema: StructType) -> Column:
    """Return the row as a struct."""
    return struct(*schema.names)


def bare_image(schema: StructType) -> Column:
    """Return a row existence marker, which is enough to classify operations and requires only the key column."""
    return lit(True)


def json_image(excluded_columns: Sequence[str] = ()) -> RowImageBuilder:
    """Return an image builder that serializes a row to JSON, omitting ``excluded_columns``."""
    return lambda schema: row_image(
        [name for name in schema.names if name not in excluded_columns]
    )


def get_records_with_images(
    feed: DataFrame, tables: Mapping[str, DataFrame], image: RowImageBuilder
) -> DataFrame:
    """Return the valid records of all tables in a single scan, with the after image ``new_row`` (null for deletes)."""
    images = [
        when(col("table_name") == name, image(table.schema))
        for name, table in tables.items()
    ]
    keyed_records = feed.filter(col("table_name").isin(*tables)).withColumn(
        "row_key", record_key(tables)
    )
    new_row = when(~col("is_delete"), coalesce(*images)).alias("new_row")
    return keyed_records.filter(isnotnull("row_key")).select(
        "seq", *ROW_KEY_COLUMNS, "actor", "changed_at", new_row
    )


def table_rows(
    keys: DataFrame, tables: Mapping[str, DataFrame], image: RowImageBuilder
) -> DataFrame:
    """Look up the distinct ``keys`` in their tables and return each matching row's image as ``new_row``."""

    def lookup_images(table_name: str, table: DataFrame) -> DataFrame:
        table_keys = keys.filter(col("table_name") == table_name).select(
            col("row_key").alias(get_key_column(table))
        )
        matched = sparse_lookup_join(
            table, table_keys, [get_key_column(table)], "left_semi"
        )
        images = matched.select(
            col(get_key_column(table)).alias("row_key"),
            image(table.schema).alias("new_row"),
        )
        return with_labels(images, table_name=table_name)

    return union_all(lookup_images(name, table) for name, table in tables.items())


def replay_records(
    records: DataFrame, get_initial_rows: RowSource, key_seqs: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the output of ``get_records_with_images`` and add ``op``, ``old_row`` and the key's ``previous_seq``.

    ``op`` is null for a delete of a nonexistent row. The affected keys, hot keys and their split points all come from
    one scan of the records' keys and ``seq``, or from ``key_seqs`` if the caller already has that projection.
    """
    if key_seqs is None:
        key_seqs = materialize_if_large(records.select(*ROW_KEY_COLUMNS, "seq"))
    initial_rows = materialize_if_large(
        get_initial_rows(
            materialize_if_large(key_seqs.select(*ROW_KEY_COLUMNS).distinct())
        )
    )

    # Initial rows have a null seq, so they sort before the records with the same key.
    states = records.unionByName(initial_rows, allowMissingColumns=True)
    window_functions = {"previous": Preceding(struct("seq", "new_row"))}
    replayed = over_groups(
        states,
        ROW_KEY_COLUMNS,
        ["seq"],
        window_functions,
        distinct=True,
        skewed_like=key_seqs,
    )
    return replayed.filter(isnotnull("seq")).select(
        *records.columns,
        classify_change(col("previous.new_row"), col("new_row")).alias("op"),
        col("previous.new_row").alias("old_row"),
        col("previous.seq").alias("previous_seq"),
    )


def replay_feed(
    feed: DataFrame,
    tables: Mapping[str, DataFrame],
    image: RowImageBuilder,
    key_seqs: DataFrame | None = None,
) -> DataFrame:
    """Return the changes the feed makes to the tables. A write that changes no values still counts as an update."""
    records = get_records_with_images(feed, tables, image)
    return replay_records(
        records, lambda keys: table_rows(keys, tables, image), key_seqs
    ).filter(isnotnull("op"))


def get_entries_to_replay(new_records: DataFrame, log_tail: DataFrame) -> DataFrame:
    """Return the ``log_tail`` entries at or after their key's earliest late-arriving record in ``new_records``."""
    late_keys = (
        new_records.filter(col("seq") <= get_max_seq(log_tail))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.min("seq").alias("_late_seq"))
    )
    entries = sparse_lookup_join(
        log_tail, materialize_if_large(late_keys), ROW_KEY_COLUMNS, "inner"
    )
    return entries.filter(col("seq") >= col("_late_seq")).drop("_late_seq")


def get_max_seq(entries: DataFrame) -> int | None:
    """Return the highest ``seq``, if any."""
    return entries.agg(F.max("seq")).first()[0]


def replay_new_records(
    new_records: DataFrame,
    log_tail: DataFrame,
    get_current_rows: RowSource,
    *,
    keep_unchanged: bool = False,
) -> DataFrame:
    """Return audit entries for ``new_records``, plus the ``log_tail`` entries whose before image they change.

    ``log_tail`` holds the existing entries, including ignored deletes, from the lowest new ``seq`` onward. A key with
    no entries after a new record starts from its current row. Any other key starts from the before image of its first
    such entry, so no earlier history is needed. With ``keep_unchanged``, all replayed entries are returned, so the
    result includes the latest entry for each of its keys.
    """
    entries_to_replay = materialize_if_large(
        get_entries_to_replay(new_records, log_tail)
    )
    rolled_back = entries_to_replay.groupBy(*ROW_KEY_COLUMNS).agg(
        min_by("old_row", "seq").alias("new_row")
    )

    def get_initial_rows(keys: DataFrame) -> DataFrame:
        return rolled_back.unionByName(
            get_current_rows(
                materialize(keys.join(rolled_back, list(ROW_KEY_COLUMNS), "left_anti"))
            )
        )

    replayed = replay_records(
        new_records.unionByName(entries_to_replay.select(*new_records.columns)),
        get_initial_rows,
    ).drop("previous_seq")
    if keep_unchanged:
        return replayed
    return null_safe_join(
        replayed,
        entries_to_replay.select("seq", "old_row"),
        ["seq", "old_row"],
        "left_anti",
    )


def build_row_versions(table: DataFrame, records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of numbered row versions, each valid from ``from_seq`` to ``to_seq``."""
    key_column = get_key_column(table)
    changes = records.select("seq", "is_delete", *table.columns)
    states = changes.unionByName(
        table.withColumn("is_delete", lit(False)), allowMissingColumns=True
    )
    window_functions = {
        "version": RunningCount(~col("is_delete")),
        "to_seq": Following(col("seq")),
    }
    history = over_groups(
        states,
        [key_column],
        ["seq"],
        window_functions,
        distinct=True,
        skewed_like=records,
    )
    return history.filter(~col("is_delete")).select(
        key_column,
        "version",
        col("seq").alias("from_seq"),
        "to_seq",
        isnull("to_seq").alias("is_current"),
        *table.drop(key_column).columns,
    )
