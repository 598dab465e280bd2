"""Row serialization and hashing: JSON row images for logs, and row hashes for comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    isnull,
    lit,
    rpad,
    split_part,
    struct,
    substring_index,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Row images must round-trip, but by default Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def row_image(columns: Sequence[str]) -> Column:
    """Serialize the columns to a JSON object in the given order, preserving nulls and microseconds."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def parse_image(image: Column | str, schema: StructType | ArrayType) -> Column:
    """Parse a JSON row image. Malformed input fails the job instead of producing nulls."""
    return from_json(image, schema, {**_LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"})


def field_to_string(field: StructField) -> Column:
    """Convert a column to a string. Distinct values always produce distinct strings."""
    if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
        whole_seconds = substring_index(col(field.name).cast("string"), ".", 1)
        fraction = split_part(col(field.name).cast("string"), lit("."), lit(2))
        return concat(whole_seconds, lit("."), rpad(fraction, 6, "0"))
    return col(field.name).cast("string")


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit fingerprint of the columns as two independent 64-bit hashes.

    ``xxhash64`` skips nulls, so ('a', null) would collide with (null, 'a') without the null flags.
    """
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]
