"""Landing batches: files grouped by the UTC date they arrived on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import utc_date


def with_batch_date(rows: DataFrame, landed_col: str = "landed_at") -> DataFrame:
    """Tag each landed row with its batch: the UTC date of its file's arrival."""
    return rows.withColumn("batch_date", utc_date(landed_col))


def batch_table(rows: DataFrame, landed_col: str = "landed_at") -> DataFrame:
    """One row per batch: batch_date, batch_ts (its latest arrival) and version 1, 2, ... in date order."""
    per_day = with_batch_date(rows.select(landed_col), landed_col).groupBy("batch_date").agg(
        F.max(landed_col).alias("batch_ts")
    )
    # The window runs over one row per day, not over data rows.
    return per_day.withColumn("version", F.row_number().over(Window.orderBy("batch_date")).cast("bigint"))


def attach_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Join the batch version and time onto rows already tagged with batch_date."""
    return rows.join(batches, "batch_date")
