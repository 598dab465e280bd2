"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    isnull,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import ArrayType

from tablecare.functions.images import parse_image, row_image
from tablecare.operators.joins import fits_broadcast
from tablecare.operators.skew import count_leading
from tablecare.session import get_shuffle_partitions
from tablecare.sources.working import materialize

_SAMPLES_PER_RANGE = 40
_RANGE = "_range"


@dataclass(frozen=True)
class SortKey:
    """A column to order by. Nulls sort first in either direction unless ``nulls_last`` is set."""

    name: str
    descending: bool = False
    nulls_last: bool = False

    def sort_key(self) -> Column:
        """Return the equivalent Spark sort expression."""
        if self.descending:
            return (desc_nulls_last if self.nulls_last else desc_nulls_first)(self.name)
        return (asc_nulls_last if self.nulls_last else asc_nulls_first)(self.name)

    def precedes(self, left: Column, right: Column) -> Column:
        """Return whether ``left`` sorts before ``right``, assuming the values differ."""
        return coalesce(
            left > right if self.descending else left < right,
            isnull(right if self.nulls_last else left),
        )


def number_rows(
    df: DataFrame,
    order_by: Sequence[SortKey | str],
    output_col: str,
    start: int = 1,
    load_keys: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers, ordered by ``order_by``.

    Only the sort columns are materialized, split into ranges and counted. The full rows are then shuffled and sorted
    once, and a row's number is its position in its range plus the sizes of the preceding ranges. The result stays
    sorted, so output file names follow the sort order. An input small enough to broadcast uses a single range.

    ``load_keys`` optionally provides a cheaper way to get exactly the same sort column values.
    """
    keys = [SortKey(key) if isinstance(key, str) else key for key in order_by]
    if fits_broadcast(df):
        range_id, range_sizes = lit(0), [0]
    else:
        range_id, range_sizes = _compute_range_partitions(
            materialize(
                (load_keys() if load_keys else df).select(*[k.name for k in keys])
            ),
            keys,
        )
    partitioned_df = df.withColumn(_RANGE, range_id).repartitionById(
        len(range_sizes), _RANGE
    )

    window = Window.partitionBy(_RANGE).orderBy(*[key.sort_key() for key in keys])
    offset = lit(list(accumulate(range_sizes, initial=start - 1))).cast(
        "array<bigint>"
    )[col(_RANGE)]
    local_row_number = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.withColumn(output_col, offset + local_row_number).drop(_RANGE)


def top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def _compute_range_partitions(
    keys_df: DataFrame, keys: Sequence[SortKey]
) -> tuple[Column, list[int]]:
    """Return a range id expression and exact range sizes, using sampled bounds and at most one range per task."""
    num_partitions = get_shuffle_partitions(keys_df.sparkSession)
    sample_size = _SAMPLES_PER_RANGE * num_partitions
    sample_df = keys_df.sample(min(1.0, sample_size / max(keys_df.count(), 1)), seed=0)
    sorted_df = sample_df.orderBy(*[key.sort_key() for key in keys]).limit(
        2 * sample_size
    )
    images = [
        image for (image,) in sorted_df.select(row_image(keys_df.columns)).collect()
    ]
    step = len(images) // num_partitions + 1
    bounds = images[step::step]

    def precedes_row(bound: Column) -> Column:
        comparisons = [
            when(
                ~bound[k.name].eqNullSafe(col(k.name)),
                k.precedes(bound[k.name], col(k.name)),
            )
            for k in keys
        ]
        return coalesce(*comparisons, lit(False))

    bounds_array = parse_image(lit(f"[{','.join(bounds)}]"), ArrayType(keys_df.schema))
    range_id = count_leading(bounds_array, len(bounds), precedes_row)
    range_sizes = dict(keys_df.groupBy(range_id).count().collect())
    return range_id, [range_sizes.get(index, 0) for index in range(len(bounds) + 1)]
