"""Taking the facts of landing files back out of a loaded warehouse.

Files are withdrawn when they turn out to be wrong, for example because they repeat an earlier delivery. The
facts to withdraw are first set aside under the number of the run, so a run that was broken off can be repeated
whatever it had done already. Only the partitions that hold such facts are written again, product prices
are corrected by subtracting from the running sums, and the report views follow from the tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dimensions import add_product_sums, cents, product_sums, selling_price
from starmart.plans.refresh import STORED_FACTS, Run, show_tables

SET_ASIDE = STORED_FACTS + ", withdrawn_by BIGINT"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _set_aside(run: Run, files: DataFrame) -> DataFrame:
    """The facts of the files, those taken out by an earlier attempt at this run included."""
    path = f"{run.root}/gold/withdrawn_facts"
    run.spark.createDataFrame([], SET_ASIDE).write.mode("ignore").partitionBy("withdrawn_by").parquet(path)
    earlier = run.spark.read.schema(SET_ASIDE).parquet(path).where(F.col("withdrawn_by") == run.number)
    found = run.facts().join(files.select("source_file").distinct(), "source_file", "left_semi")
    (found.join(earlier.select("order_id"), "order_id", "left_anti").withColumn("withdrawn_by", F.lit(run.number).cast("bigint"))
     .write.mode("append").partitionBy("withdrawn_by").parquet(path))
    return run.spark.read.schema(SET_ASIDE).parquet(path).where(F.col("withdrawn_by") == run.number).drop("withdrawn_by")


def _in_days(days: set[dt.date | None]) -> Column:
    """A filter that the scan can turn into a list of partitions."""
    return F.col("order_date").isin([day for day in days if day]) | (F.col("order_date").isNull() & F.lit(None in days))


def _rewrite(run: Run, gone: DataFrame, parts: set[tuple[dt.date | None, int]]) -> None:
    """Write the partitions that lose facts again; the others keep their files."""
    inside = reduce(Column.__or__, [F.col("order_date").eqNullSafe(F.lit(day)) & (F.col("run_id") == number) for day, number in parts])
    kept = run.facts().where(_in_days({day for day, _ in parts}) & inside).join(gone.select("order_id"), "order_id", "left_anti")
    kept = run.write(kept, "gold/facts_kept")
    table = f"{run.root}/gold/fact_order"
    (kept.hint("rebalance", "order_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_date", "run_id").parquet(table))
    left = {tuple(r) for r in kept.select("order_date", "run_id").distinct().collect()}  # days and runs, not facts
    for day, number in parts - left:
        kept.drop("order_date", "run_id").limit(0).write.mode("overwrite").parquet(f"{table}/order_date={day or NO_DATE}/run_id={number}")


def _reprice(run: Run, gone: DataFrame) -> None:
    """Take the facts out of the running sums and price their products anew; a product without sales has no price."""
    less = product_sums(gone)
    less = less.select("product_key", *[(-F.col(c)).alias(c) for c in less.columns[1:]])
    sums = run.write(add_product_sums(run.before("gold/product_sums").unionByName(less)), "gold/product_sums")
    prices = sums.join(less, "product_key", "left_semi").select(
        F.col("product_key").alias("product_id"), selling_price(F.col("amount"), F.col("quantity")).alias("_price"), F.lit(True).alias("_priced"))
    products = run.before("gold/dim_products")
    cost = F.when(F.col("_priced"), F.col("_price")).otherwise(F.col("product_cost"))
    run.write(products.join(prices, "product_id", "left").withColumn("product_cost", cost).select(products.columns), "gold/dim_products")


def _by_day(run: Run, gone: DataFrame, days: set[dt.date | None]) -> DataFrame:
    columns = ["order_date", "total_amount"]
    rows = run.facts().where(_in_days(days)).select(*columns, F.lit(True).alias("stays")).union(gone.select(*columns, F.lit(False)))
    amount = cents("total_amount")
    return rows.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("facts_before"), F.count_if("stays").alias("facts_after"),
        F.sum(amount).cast("double").alias("amount_before"), F.sum(F.when(F.col("stays"), amount)).cast("double").alias("amount_after"))


def withdraw_files(spark: SparkSession, root: str, files: DataFrame, run: int) -> DataFrame:
    """Take the facts of the landing files in ``files`` (source_file) out of the warehouse at ``root``.

    ``run`` is numbered like the refreshes, above the latest one. Returns, for each order_date that lost facts,
    how many facts it had and has, and their amounts. Files without facts, also because they were withdrawn
    before, change nothing. Bronze rows and dimension members stay.
    """
    this = Run.begin(spark, root, run)
    gone = _set_aside(this, files)
    parts = {tuple(r) for r in gone.select("order_date", "run_id").distinct().collect()}  # days and runs, not facts
    days = {day for day, _ in parts}
    if parts:
        _reprice(this, gone)
        _rewrite(this, gone, parts)
        this.complete(this.previous.last_order_id)
        show_tables(spark, root)
    return this.write(_by_day(this, gone, days), "gold/withdrawals")
