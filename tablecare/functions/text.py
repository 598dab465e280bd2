"""Matching, recoding and strict parsing of user-entered text."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    when,
)

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"

# Captures up to three decimal places; further digits cannot affect rounding to the nearest cent.
_AMOUNT_PATTERN = r"\A *+(-?[0-9]{1,9})(?:(\.[0-9]{1,3}+)[0-9]*+)? *+\z"

# The minimal substring that every email address contains. Matching one character before the '@', rather than
# the whole local part, keeps the search linear on long texts.
_EMAIL_CORE_PATTERN = r"[A-Za-z0-9._-]@[A-Za-z0-9.-]+[.][A-Za-z]{2}"


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that non-ASCII letters are never folded to ASCII ones."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def recode(value: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving all others unchanged."""
    if not mapping:
        return value
    replacements = create_map(*[lit(text) for pair in mapping.items() for text in pair])
    return coalesce(try_element_at(replacements, value), value)


def is_integer_text(text: Column) -> Column:
    """Check whether the text is an optional sign followed by ASCII digits, ignoring leading and trailing spaces."""
    return text.rlike(_INTEGER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse a plain integer that fits in 64 bits. Return null for any other text."""
    return when(is_integer_text(text), trim(text).try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse a plain number below one billion, rounded to the cent. Return null for text such as '12,50' or '1e4'."""
    digits = regexp_replace(text, _AMOUNT_PATTERN, "$1$2")
    return when(text.rlike(_AMOUNT_PATTERN), digits.try_cast("decimal(12,2)"))


def contains_email(text: Column) -> Column:
    """Check whether the text contains a plaintext email address."""
    return text.contains("@") & text.rlike(_EMAIL_CORE_PATTERN)
