"""Skew-aware window functions for groups that may be too large for one task.

Without hot keys this is an ordinary window. Otherwise, each hot group is split into range partitions and the
window runs over each partition. A second window, over one partial aggregate per partition, carries values across
partition boundaries. In both cases the input rows are shuffled once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lead,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
    when,
)

from tablecare.operators.skew import find_split_points, find_hot_keys

_PIECE = "_piece"


@dataclass(frozen=True)
class RowOrder:
    """Sort order within a group. With ``distinct``, tied rows are treated as duplicates and counted once."""

    columns: Sequence[str]
    descending: bool
    distinct: bool

    def sort_keys(self, *columns: str) -> list[Column]:
        """Return sort expressions for ``columns`` in the configured direction."""
        return [desc(name) if self.descending else asc(name) for name in columns]

    def first(self, value: Column) -> Column:
        """Return an aggregate expression for the first non-null value in sort order."""
        return (max_by if self.descending else min_by)(
            value, self._place_if(value.isNotNull())
        )

    def last(self, value: Column) -> Column:
        """Return an aggregate expression for the last non-null value in sort order."""
        return (min_by if self.descending else max_by)(
            value, self._place_if(value.isNotNull())
        )

    def count(self, condition: Column) -> Column:
        """Return an aggregate expression that counts the rows matching ``condition``."""
        return (
            count_distinct(self._place_if(condition))
            if self.distinct
            else count_if(condition)
        )

    def _place_if(self, condition: Column) -> Column:
        return when(condition, struct(*self.columns))


class Measure(ABC):
    """A window function that can be computed per range partition and merged across a group."""

    @abstractmethod
    def over(self, rows: WindowSpec) -> Column:
        """Return the window expression evaluated within a single partition."""

    @abstractmethod
    def summary(self, order: RowOrder) -> Column:
        """Return the partial aggregate of a partition, used by the group's other partitions."""

    @abstractmethod
    def beyond(self, partial_agg: Column, cross_partition_window: WindowSpec) -> Column:
        """Return the contribution of the other partitions, computed from their partial aggregates."""

    def combine(self, local_value: Column, contribution: Column) -> Column:
        """Return a row's value over its whole group. ``contribution`` is null if no other partition contributes."""
        return coalesce(local_value, contribution)


@dataclass(frozen=True, eq=False)
class Preceding(Measure):
    """The last non-null value among the group's preceding rows."""

    value: Column

    def over(self, rows: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            rows.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, order: RowOrder) -> Column:
        return order.last(self.value)

    def beyond(self, partial_agg: Column, cross_partition_window: WindowSpec) -> Column:
        return Preceding(partial_agg).over(cross_partition_window)


@dataclass(frozen=True, eq=False)
class Following(Measure):
    """The value in the group's next row (``lead``). ``value`` may be null only in the group's first row."""

    value: Column

    def over(self, rows: WindowSpec) -> Column:
        return lead(self.value).over(rows)

    def summary(self, order: RowOrder) -> Column:
        return order.first(self.value)

    def beyond(self, partial_agg: Column, cross_partition_window: WindowSpec) -> Column:
        return Following(partial_agg).over(cross_partition_window)


@dataclass(frozen=True, eq=False)
class RunningCount(Measure):
    """The running count of the group's rows matching ``condition``. Defaults to the row number."""

    condition: Column | bool = True

    def over(self, rows: WindowSpec) -> Column:
        return count_if(lit(self.condition)).over(
            rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, order: RowOrder) -> Column:
        return order.count(lit(self.condition))

    def beyond(self, partial_agg: Column, cross_partition_window: WindowSpec) -> Column:
        return F.sum(partial_agg).over(
            cross_partition_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_value: Column, contribution: Column) -> Column:
        return local_value + coalesce(contribution, lit(0))


def over_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
    *,
    descending: bool = False,
    distinct: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``keys`` and ordered by ``order_by``.

    With ``distinct``, rows are deduplicated on ``keys`` and ``order_by``. This needs no extra shuffle unless
    a single row is heavily duplicated.

    If ``rows`` is expensive to compute, pass a cheap-to-scan table as ``skewed_like`` for hot key detection. It
    must contain some of the key columns and the first ``order_by`` column.
    """
    order = RowOrder(order_by, descending, distinct)
    skew_source_df = rows if skewed_like is None else skewed_like
    hot_keys = find_hot_keys(skew_source_df, keys)
    if not hot_keys:
        return _apply_measures(rows, keys, order, measures)

    splits = find_split_points(
        skew_source_df,
        hot_keys,
        list(takewhile(lambda name: name in skew_source_df.columns, order_by)),
    )
    if distinct and splits.has_ties:
        rows = rows.distinct()
    # Struct equality is null-safe for its fields, so the join below can reuse the window's shuffle.
    split_df = (
        splits.with_part(rows, "_part")
        .withColumn(_PIECE, struct(*keys, "_part"))
        .drop("_part")
    )
    local_df = _apply_measures(split_df.drop(*keys), [_PIECE], order, measures)
    joined_df = local_df.join(
        _compute_cross_part_contributions(
            split_df.filter(hot_keys.is_hot()), keys, order, measures
        ),
        _PIECE,
        "left",
    )

    key_cols = {key: col(_PIECE)[key] for key in keys}
    measure_cols = {
        name: measure.combine(col(name), col("_beyond")[name])
        for name, measure in measures.items()
    }
    return joined_df.withColumns({**key_cols, **measure_cols}).select(
        *rows.columns, *measures
    )


def _apply_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: RowOrder,
    measures: Mapping[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order.sort_keys(*order.columns))
    if order.distinct:
        is_first_occurrence = row_number().over(window) == rank().over(window)
        rows = (
            rows.withColumn("_is_first_copy", is_first_occurrence)
            .filter("_is_first_copy")
            .drop("_is_first_copy")
        )
    return rows.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def _compute_cross_part_contributions(
    split_df: DataFrame,
    keys: Sequence[str],
    order: RowOrder,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return a ``_beyond`` struct per hot-group partition with the other partitions' contribution to each measure."""
    agg_df = split_df.groupBy(_PIECE).agg(
        *[measure.summary(order).alias(name) for name, measure in measures.items()]
    )
    window = Window.partitionBy(*[col(_PIECE)[key] for key in keys]).orderBy(
        *order.sort_keys(f"{_PIECE}._part")
    )
    contributions = [
        measure.beyond(col(name), window).alias(name)
        for name, measure in measures.items()
    ]
    return agg_df.select(_PIECE, struct(*contributions).alias("_beyond"))
