"""Exact decimal arithmetic for monetary amounts.

Amounts remain decimals from the order line to the report, so totals never depend on the order in which
partitions are aggregated. Each total is rounded once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

MONEY_TYPE = "decimal(38,2)"


def gross_amount(
    price_col: str = "unit_price", quantity_col: str = "quantity"
) -> Column:
    """Return the order line amount before discount, or null if either input is null."""
    return col(price_col) * col(quantity_col)


def net_amount(
    price_col: str = "unit_price",
    quantity_col: str = "quantity",
    discount_col: str = "discount",
) -> Column:
    """Return the unrounded order line amount after discount (a fraction), or null if any input is null."""
    return gross_amount(price_col, quantity_col) * (1 - col(discount_col))


def round_money(amount: Column | str) -> Column:
    """Round a decimal amount to two decimal places, rounding half away from zero."""
    return F.round(amount, 2).cast(MONEY_TYPE)
