"""How monthly revenue changed after the month was closed, as late and repeated rows came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import all_present, month_start, month_start_ts, utc_date
from starmart.operators.batches import with_batch_date
from starmart.operators.dimensions import cents
from starmart.schemas import GEO
from starmart.sources.tables import read_transactions


def restatements(rows: DataFrame) -> DataFrame:
    """One row for each country, month and batch that brought orders of the month after its close.

    A month closes with the batch of the next month's first day, which still brings the last day's orders.
    Needs landed rows; those without an order time or a full location belong to no month or country.
    The running sums go over one row for each batch, not over orders.
    """
    known = with_batch_date(rows).where(all_present(GEO.attributes) & F.col("order_datetime").isNotNull())
    batches = known.groupBy("country", month_start(utc_date("order_datetime")).alias("first_day"), "batch_date").agg(
        F.count(F.lit(1)).alias("orders_added"), F.sum(cents("total_amount")).alias("amount"))
    late = F.col("batch_date") > F.add_months("first_day", 1)
    month = Window.partitionBy("country", "first_day")
    so_far = month.orderBy("batch_date")
    summed = batches.select(
        "country", month_start_ts("first_day").alias("month"), "batch_date", "orders_added", late.alias("late"),
        F.sum(F.when(~late, F.col("amount"))).over(month).cast("double").alias("revenue_at_close"),
        F.sum("amount").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).cast("double").alias("revenue_before"),
        F.sum("amount").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("revenue_after"))
    return summed.where("late").drop("late")


def monthly_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each country's monthly revenue after the month was closed."""
    return restatements(read_transactions(spark, data_dir))


# ---- reference SQL (DuckDB, over the landed feed registered as raw_transactions) ---------

MONTHLY_SALES_RESTATEMENTS_SQL = """
WITH sales AS (
  SELECT country, date_trunc('month', timezone('UTC', order_datetime)) AS month, CAST(timezone('UTC', landed_at) AS DATE) AS batch_date,
    CAST(total_amount AS DECIMAL(18, 2)) AS amount
  FROM raw_transactions
  WHERE order_datetime IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
),
late AS (
  SELECT country, month, batch_date, COUNT(*) AS orders_added FROM sales
  WHERE batch_date > month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT country, CAST(month AS TIMESTAMP) AS month, late.batch_date, ANY_VALUE(orders_added) AS orders_added,
  CAST(SUM(amount) FILTER (s.batch_date <= month + INTERVAL 1 MONTH) AS DOUBLE) AS revenue_at_close,
  CAST(SUM(amount) FILTER (s.batch_date < late.batch_date) AS DOUBLE) AS revenue_before,
  CAST(SUM(amount) FILTER (s.batch_date <= late.batch_date) AS DOUBLE) AS revenue_after
FROM late JOIN (SELECT country, month, batch_date, amount FROM sales) s USING (country, month)
GROUP BY country, month, late.batch_date
"""
