"""Canonical forms of labels, for matching spellings that differ only by case,
surrounding white space or Unicode composition.

Spark has no Unicode normalisation expression, so NFC runs in a vectorised
pandas UDF. Callers apply it to distinct values only, never per fact row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


@F.pandas_udf(StringType())
def fold_label(values: pd.Series) -> pd.Series:
    """Surrounding white space removed, lower-cased and NFC-normalised."""
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip().lower()))


def folded(c: Column | str) -> Column:
    return fold_label(F.col(c) if isinstance(c, str) else c)
