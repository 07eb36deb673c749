"""The customer demographics report kept up to date batch by batch.

What is stored does not depend on the reporting date: each batch adds its orders and revenue by country and
buyer, under its own number. Ages are worked out when the report is read, so a later date moves every customer
to their age group at that date, whether or not they have bought since. Facts are read once, in their own batch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import age_from, age_group, all_present, money, pct
from starmart.operators.batches import attach_batches, batch_table, with_batch_date
from starmart.plans.reports import CUSTOMER_DEMOGRAPHICS_SQL
from starmart.schemas import CUSTOMER, GEO
from starmart.session import new_run_dir
from starmart.sources.tables import read_transactions

BUYERS = ("country STRING, buyer STRUCT<full_name: STRING, marital_status: STRING, gender: STRING, birthdate: DATE>, "
          "orders BIGINT, revenue DOUBLE, batch BIGINT")
REPORT_DATES = (dt.date(2024, 6, 30), dt.date(2025, 1, 1))


def add_batches(rows: DataFrame, state: str) -> None:
    """Add landed rows with their ``batch`` number to the buyers stored at ``state``.

    Each batch has a partition of its own: several added at once give the same as one after the other, and a
    batch added again replaces what it had stored. Facts without a full location are in no report. Those
    without a full customer count for their country only, and have a null buyer.
    """
    buyer = F.when(all_present(CUSTOMER.attributes), F.struct(*CUSTOMER.attributes))
    buyers = rows.where(all_present(GEO.attributes)).groupBy("batch", "country", buyer.alias("buyer")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(money("total_amount")).alias("revenue"))
    (buyers.hint("rebalance", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(state))


def stored_demographics(spark: SparkSession, state: str, as_of: dt.date, up_to: int | None = None) -> DataFrame:
    """The demographics report at a reporting date, over all stored batches or those up to one."""
    stored = spark.read.schema(BUYERS).parquet(state)
    buyers = (stored if up_to is None else stored.where(F.col("batch") <= up_to)).groupBy("country", "buyer").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    totals = buyers.groupBy("country").agg(F.sum("revenue").alias("country_revenue"))
    groups = buyers.where(F.col("buyer").isNotNull()).groupBy(
        "country", age_group(age_from("buyer.birthdate", as_of)).alias("age_group"), F.col("buyer.gender").alias("gender")).agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("orders").alias("order_count"), F.sum("revenue").alias("total_revenue"))
    return groups.join(totals, "country").select(
        "country", "age_group", "gender", "customer_count", "order_count", "total_revenue",
        pct("total_revenue", "country_revenue").alias("revenue_pct_share"))


def incremental_demographics_refresh(spark: SparkSession, data_dir: str, single_batches: int = 3) -> DataFrame:
    """The demographics report at two dates after the last batch.

    The history is added in one go; then the last ``single_batches`` are added one by one, the last one twice.
    """
    landed = with_batch_date(read_transactions(spark, data_dir))
    batches = batch_table(landed)
    rows = attach_batches(landed, batches).withColumnRenamed("version", "batch")
    last = batches.count()
    state = new_run_dir(spark, "demographics") + "/buyers"
    add_batches(rows.where(F.col("batch") <= last - single_batches), state)
    for batch in [*range(max(1, last - single_batches + 1), last + 1), last]:
        add_batches(rows.where(F.col("batch") == batch), state)
    return reduce(DataFrame.union, [stored_demographics(spark, state, as_of).select(F.lit(as_of).alias("as_of"), "*") for as_of in REPORT_DATES])


# ---- reference SQL (DuckDB, over the landed feed registered as raw_transactions) ---------

INCREMENTAL_DEMOGRAPHICS_SQL = " UNION ALL ".join(
    f"SELECT DATE '{as_of}' AS as_of, report.* FROM ({CUSTOMER_DEMOGRAPHICS_SQL.replace('2024 -', f'{as_of.year} -')}) report" for as_of in REPORT_DATES)
