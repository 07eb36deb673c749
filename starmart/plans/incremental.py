"""The monthly sales summary maintained batch by batch.

Every batch adds rows to three stored tables, under its own number:

* ``grain``: its facts reduced to (month, country, customer) with order count and revenue;
* ``firsts``: the earliest order date it holds of each of its customers;
* ``summary``: the report rows of the country-months that it changed.

Those are the country-months it adds facts to, and those where a customer buys whose first order
moved to or from the first day of a month (a late row can move it). They are recomputed from the
grain of their months. Nothing stored is rewritten: a country-month's current row is that of the
latest batch, and a batch applied again replaces only its own rows by equal ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import all_present, growth_pct, money, month_start, month_start_ts, utc_date
from starmart.operators.batches import with_batch_date
from starmart.session import new_run_dir
from starmart.sources.tables import read_transactions
from starmart.schemas import CUSTOMER, GEO

_CUST = "cust STRUCT<full_name: STRING, marital_status: STRING, gender: STRING, birthdate: DATE>"
TABLES = {
    "grain": f"country STRING, {_CUST}, n BIGINT, rev DOUBLE, batch INT, month DATE",
    "firsts": f"{_CUST}, first_date DATE, batch INT",
    "summary": "country STRING, month DATE, order_count BIGINT, new_customers BIGINT, total_revenue DOUBLE, batch INT",
}


def _cust() -> F.Column:
    return F.when(all_present(CUSTOMER.attributes), F.struct(*CUSTOMER.attributes))


def batch_grain(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A batch of landed rows as (grain rows of located facts, per-customer earliest date)."""
    f = rows.select("*", utc_date("order_datetime").alias("order_date"), _cust().alias("cust"))
    grain = f.where(all_present(GEO.attributes)).groupBy(
        "country", month_start("order_date").alias("month"), "cust").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("total_amount")).alias("rev"))
    firsts = f.where(F.col("cust").isNotNull()).groupBy("cust").agg(F.min("order_date").alias("first_date"))
    return grain, firsts


def summarize(grain: DataFrame, firsts: DataFrame) -> DataFrame:
    """Report rows (without growth) for the country-months present in ``grain``."""
    g = grain.join(firsts, "cust", "left")
    new = F.when(F.col("month").isNotNull() & F.col("cust").isNotNull() & (F.dayofmonth("first_date") == 1), F.col("cust"))
    return g.groupBy("country", "month").agg(
        F.sum("n").cast("bigint").alias("order_count"), F.count_distinct(new).alias("new_customers"),
        F.sum("rev").alias("total_revenue"))


def with_growth(rows: DataFrame) -> DataFrame:
    prev = F.lag("total_revenue").over(Window.partitionBy("country").orderBy(F.col("month").asc_nulls_first()))
    return rows.select("country", month_start_ts("month").alias("month"), "order_count", "new_customers",
                       "total_revenue", growth_pct("total_revenue", prev).alias("revenue_mom_growth"))


def _table(spark: SparkSession, state: str, name: str, up_to: int) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(f"{state}/{name}").where(F.col("batch") <= up_to)


def _add(rows: DataFrame, state: str, name: str, batch: int, *parts: str) -> None:
    (rows.withColumn("batch", F.lit(batch)).hint("rebalance").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch", *parts).parquet(f"{state}/{name}"))


def _starts_month(date: str) -> F.Column:
    return F.coalesce(F.dayofmonth(date) == 1, F.lit(False))


def apply_batch(rows: DataFrame, state: str, batch: int) -> None:
    """Add one batch of landed rows, numbered upwards, to the summary stored at ``state``."""
    spark = rows.sparkSession
    for name, part in zip(("grain", "firsts"), batch_grain(rows)):
        _add(part, state, name, batch, *(["month"] if name == "grain" else []))
    grain, firsts = _table(spark, state, "grain", batch), _table(spark, state, "firsts", batch)
    own = firsts.where(F.col("batch") == batch).select("cust", F.col("first_date").alias("_own"))
    before = firsts.where(F.col("batch") < batch).join(own.select("cust"), "cust", "left_semi") \
        .groupBy("cust").agg(F.min("first_date").alias("_before"))
    moved = own.join(before, "cust").withColumn("_now", F.least("_own", "_before")) \
        .where(_starts_month("_now") != _starts_month("_before"))
    touched = grain.where(F.col("batch") == batch).select("country", "month").unionByName(
        grain.join(moved, "cust", "left_semi").select("country", "month")).distinct()
    months = [r.month for r in touched.select("month").distinct().collect()]  # calendar months, not data rows
    read = grain.where(F.col("month").isin([m for m in months if m]) | (F.col("month").isNull() & F.lit(None in months)))
    g, t = read.alias("g"), touched.alias("t")
    same = F.col("g.country").eqNullSafe(F.col("t.country")) & F.col("g.month").eqNullSafe(F.col("t.month"))
    redone = summarize(g.join(t, same, "left_semi"), firsts.groupBy("cust").agg(F.min("first_date").alias("first_date")))
    _add(redone, state, "summary", batch)


def stored_summary(spark: SparkSession, state: str, up_to: int) -> DataFrame:
    """The monthly sales report as it stood after a batch."""
    measures = F.struct("order_count", "new_customers", "total_revenue")
    current = _table(spark, state, "summary", up_to).groupBy("country", "month").agg(F.max_by(measures, "batch").alias("_row"))
    return with_growth(current.select("country", "month", "_row.*")).orderBy(
        F.col("country").asc_nulls_first(), F.col("month").asc_nulls_first())


def incremental_monthly_sales_refresh(spark: SparkSession, data_dir: str, incremental_batches: int = 3) -> DataFrame:
    """The monthly sales summary after the last batch, kept up to date batch by batch.

    All batches but the last ``incremental_batches``, and the first at least, are applied as one initial
    load; then each remaining batch is applied by itself, in date order.
    """
    rows = with_batch_date(read_transactions(spark, data_dir))
    dates = [r.batch_date for r in rows.select("batch_date").distinct().orderBy("batch_date").collect()]
    later = dates[max(1, len(dates) - incremental_batches):]
    state = new_run_dir(spark, "monthly_sales")
    apply_batch(rows.where(F.col("batch_date") < F.lit(later[0])) if later else rows, state, 0)
    for batch, date in enumerate(later, start=1):
        apply_batch(rows.where(F.col("batch_date") == F.lit(date)), state, batch)
    return stored_summary(spark, state, len(later))
