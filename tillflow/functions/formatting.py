"""Display text for the dashboard: currency, thousands separators, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def currency_text(value: Column | str) -> Column:
    """'$' and the amount with comma thousands separators and two decimals;
    'N/A' for NULL. 1234567.5 gives '$1,234,567.50'."""
    return F.coalesce(F.concat(F.lit("$"), F.format_number(_col(value), 2)), F.lit(NOT_AVAILABLE))


def integer_text(value: Column | str) -> Column:
    """The integer with comma thousands separators; 'N/A' for NULL."""
    return F.coalesce(F.format_number(_col(value), 0), F.lit(NOT_AVAILABLE))


def label_text(value: Column | str) -> Column:
    """The label as stored, or 'N/A' when it is NULL or empty."""
    return F.coalesce(F.nullif(_col(value), F.lit("")), F.lit(NOT_AVAILABLE))
