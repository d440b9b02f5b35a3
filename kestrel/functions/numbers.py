"""Strict number parsing for text inputs.

Java's ``Double.parseDouble`` also accepts ``NaN``, ``Infinity``, hex floats
and type suffixes; text formats here allow only finite decimal numbers with an
optional exponent, so the check is a regular expression plus a finiteness test
on the cast value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_FULL = "^" + DECIMAL + r"\z"


def is_finite(x: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_decimal(text: Column) -> Column:
    """The double value of ``text`` when it is a finite decimal, else NULL."""
    value = F.when(text.rlike(DECIMAL_FULL), text.cast("double"))
    return F.when(is_finite(value), value)
