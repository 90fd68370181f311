"""Recognising numbers in text and testing doubles for finiteness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign, digits with at most one decimal point and at least one
# digit, then an optional exponent. Words, nan, inf, hex, type suffixes such as 1d,
# underscores, a Unicode minus and thousands separators are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space, Unicode spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space, including Unicode spaces."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_finite(col: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return (col.isNotNull() & ~F.isnan(col)
            & (col != F.lit(float("inf"))) & (col != F.lit(float("-inf"))))


def parse_number(text: Column, trimmed: bool = False) -> Column:
    """The double written in ``text``, or NULL when it is not a plain decimal number.

    The pattern guards the cast because Spark's own cast also accepts forms such as
    ``1d`` and ``0x1p3``. Values that overflow a double become NULL.
    """
    t = text if trimmed else trim_space(text)
    value = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & is_finite(value), value)
