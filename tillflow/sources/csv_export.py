"""CSV export of a table that reads back into exactly the same rows.

Text is written unchanged: no white-space trimming, quotes doubled inside
quoted fields, line breaks kept inside quotes (so reading back uses multi-line
parsing). Timestamps carry microseconds and their UTC offset, dates are
yyyy-MM-dd, and decimals are written as plain numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}

# On write, NULL is an unquoted empty field and an empty string a quoted one
# (""). On read, the NULL marker is a text no field holds, so only an
# unquoted empty field becomes NULL and "" stays an empty string.
_WRITE_ONLY = {"nullValue": "", "emptyValue": '""'}
_READ_ONLY = {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with one header line each."""
    df.write.mode("errorifexists").options(**_OPTIONS).options(**_WRITE_ONLY).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported folder back with an explicit schema."""
    return spark.read.schema(schema).options(**_OPTIONS).options(**_READ_ONLY).csv(path)
