"""Parsing of the feed's text columns into typed values.

The feed delivers numbers and dates as free text. These expressions decide what
counts as a number or a date and what a bad value turns into. They stay inside
whole-stage codegen: regular expressions and casts, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number with optional surrounding white space: sign, digits,
# optional fraction, optional exponent. Words, currency signs, NaN and
# infinities do not match.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# The leading ten characters of a sale date must look like yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

DEFAULT_QUANTITY = 1
DEFAULT_UNIT_PRICE = 0.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str) -> Column:
    """The finite double written by `text`, or NULL when it is not a number.

    The pattern admits only decimal notation (no NaN, infinity or suffixes);
    Spark's cast trims the same surrounding white space the pattern allows.
    A value that overflows to infinity is not finite and gives NULL.
    """
    text = _col(text)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def coerce_quantity(text: Column | str) -> Column:
    """Whole units: the number truncated toward zero, else 1."""
    return F.coalesce(parse_number(text).try_cast("bigint"), F.lit(DEFAULT_QUANTITY).cast("bigint"))


def coerce_unit_price(text: Column | str) -> Column:
    """The price as a double, not rounded; 0 when missing or unparsable."""
    return F.coalesce(parse_number(text), F.lit(DEFAULT_UNIT_PRICE))


def parse_sale_date(text: Column | str) -> Column:
    """The real calendar date written by the first ten characters as
    yyyy-MM-dd, ignoring any time part after them; NULL otherwise."""
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(ISO_DATE_PATTERN), head.try_cast("date"))


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit_price as a double, in cents rounded half to even, as
    DECIMAL(18,2). The double product is rounded, so 1 x 1.015 gives 1.01."""
    cents = F.rint(_col(quantity).cast("double") * _col(unit_price) * F.lit(100.0))
    return (cents.try_cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)")


def round_cents(value: Column) -> Column:
    """Round a decimal to cents, half away from zero."""
    return F.round(value, 2).cast("decimal(28,2)")
