"""Conversion of byte counts to human-readable units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, concat, lit, when

# Wide enough that a sum of 64-bit sizes cannot overflow.
BYTE_TOTAL_TYPE = "decimal(38,0)"

# Units in powers of 1024, and the threshold for switching to the next unit.
_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
_NEXT_UNIT_THRESHOLD = 10240


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient truncated toward zero."""
    return call_function("div", dividend, divisor)


def bytes_to_mb(size: Column) -> Column:
    """Convert bytes to megabytes with two decimal places, rounding half away from zero."""
    return F.round(size.cast("decimal(20,0)") / 1024**2, 2).cast("decimal(18,2)")


def pretty_size(size: Column) -> Column:
    """Format a byte count as an integer in the smallest unit that keeps it below 10240: '10239 bytes', then '10 kB'."""
    magnitude = F.abs(size.cast(BYTE_TOTAL_TYPE))
    candidates = []
    for power, suffix in enumerate(_UNITS):
        unit = 1024**power
        formatted = concat(
            integer_divide(magnitude + unit // 2, lit(unit)).cast("string"),
            lit(f" {suffix}"),
        )
        fits_unit = (
            lit(True)
            if suffix == _UNITS[-1]
            else magnitude < _NEXT_UNIT_THRESHOLD * unit - unit // 2
        )
        candidates.append(when(fits_unit, formatted))
    return concat(when(size < 0, "-").otherwise(""), coalesce(*candidates))
