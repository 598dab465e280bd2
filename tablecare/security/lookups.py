"""Parameterized customer lookups that bind user input as values to prevent SQL injection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, like, lit, when

from tablecare.functions.text import ascii_lower, parse_integer
from tablecare.operators.joins import lookup_join

_CUSTOMER_BY_ID = "SELECT customer_id, first_name, last_name FROM {customers} WHERE customer_id = :customer_id"


def find_customer(customers: DataFrame, customer_id: int) -> DataFrame:
    """Look up a customer by ID with a parameterized query. The result is empty if there is no match."""
    return customers.sparkSession.sql(
        _CUSTOMER_BY_ID, {"customer_id": customer_id}, customers=customers
    )


def answer_lookups(statements: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve all logged lookups in one join, rejecting arguments that are not plain 64-bit integers."""
    lookups = statements.filter(isnotnull("argument"))
    parsed = lookups.select(
        "statement_id", parse_integer(col("argument")).alias("customer_id")
    )
    names = customers.select(
        "customer_id", "first_name", "last_name", lit(True).alias("is_known")
    )
    outcome = (
        when(isnull("customer_id"), "rejected")
        .when(col("is_known"), "found")
        .otherwise("not_found")
    )
    joined = lookup_join(parsed.distinct(), names, ["customer_id"], skewed_like=parsed)
    return joined.select(
        "statement_id",
        outcome.alias("outcome"),
        "customer_id",
        "first_name",
        "last_name",
    )


@dataclass(frozen=True)
class CustomerSearch:
    """Criteria for finding customers with non-null names by company or email. Only % and _ are special in patterns."""

    countries: Sequence[str] = ("USA", "UK", "Germany")
    excluded_regions: Sequence[str] = ("Unknown", "")
    excluded_store: int = 1
    created_from: date = date(2020, 1, 1)
    excluded_last_name: str = "O'%"
    company_in_any_case: str = "%market%"
    email: str = "%@example_org"

    def condition(self) -> Column:
        """Build the filter condition with every value as a typed literal. Nulls never satisfy a predicate."""
        company_matches = like(
            ascii_lower(col("company_name")),
            ascii_lower(_escape_like_pattern(self.company_in_any_case)),
        )
        return (
            col("country").isin(*self.countries)
            & ~col("region").isin(*self.excluded_regions)
            & (col("store_id") != self.excluded_store)
            & (col("create_date") >= self.created_from)
            & isnotnull("first_name")
            & ~like("last_name", _escape_like_pattern(self.excluded_last_name))
            & (company_matches | like("email", _escape_like_pattern(self.email)))
        )


def _escape_like_pattern(pattern: str) -> Column:
    """Escape backslashes in a LIKE pattern so that they match literally."""
    return lit(pattern.replace("\\", "\\\\"))
