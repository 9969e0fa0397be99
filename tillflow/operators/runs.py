"""Operations views over the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import utc_date


def failed_runs(log: DataFrame) -> DataFrame:
    """Failed runs with the first line of their error and its full length."""
    msg = F.col("error_message")
    return (
        log.where(F.col("status") == "FAILED")
        .select(
            "run_id",
            "run_date",
            "records_processed",
            F.substring_index(msg, "\n", 1).alias("error_head"),
            F.char_length(msg).cast("int").alias("error_chars"),
        )
        .orderBy(F.desc("run_date"))
    )


def run_history_stats(log: DataFrame) -> DataFrame:
    """Runs, rows handled and run times per UTC day and status."""
    return log.groupBy(utc_date("run_date").alias("run_day"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.sum("records_processed").cast("bigint").alias("records_processed"),
        F.sum("records_inserted").cast("bigint").alias("records_inserted"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
    )
