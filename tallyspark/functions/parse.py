"""Strict field parsers for delimited text lines.

Each parser returns null for text that is not a valid value, so a caller
can quarantine the line instead of failing the job or guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by decimal digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# A number as written in observation files (sign, digits, fraction).
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def fields(line: Column, separator_regex: str) -> Column:
    """Split ``line`` on a separator regex, keeping empty fields."""
    return F.split(line, separator_regex, -1)


def field(parts: Column, index: int) -> Column:
    """The 0-based ``index``-th field, or null when the line is shorter."""
    return F.get(parts, index)


def parse_long(text: Column) -> Column:
    """64-bit integer from strict integer text, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """32-bit integer from strict integer text, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal from plain decimal text, else null."""
    return F.when(text.rlike(DECIMAL_TEXT),
                  text.try_cast(f"decimal({precision},{scale})"))


def parse_number(text: Column) -> Column:
    """Double from plain number text, else null."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
