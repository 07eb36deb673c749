"""Products that customers buy together, for recommendations and shelf planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import all_present, utc_date
from starmart.schemas import CUSTOMER
from starmart.sources.tables import read_transactions

BASKET = [*CUSTOMER.attributes, "order_date"]
#: Rows whose baskets one task pairs up, so that its memory does not grow with the feed.
ROWS_PER_TASK = 250_000


def companions(rows: DataFrame, top: int = 10, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """For every product, the ``top`` others that share the most baskets with it.

    A basket is what one customer ordered on one UTC day; letter case of product codes is ignored.
    ``lift`` compares how often the companion is in the product's baskets with how often it is in any.
    """
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // rows_per_task))
    items = (rows.withColumn("order_date", utc_date("order_datetime")).where(all_present([*BASKET, "product_code"]))
             .select(*BASKET, F.upper("product_code").alias("product_code")).repartition(tasks, *BASKET).distinct())
    in_baskets = items.groupBy("product_code").agg(F.count(F.lit(1)).alias("_baskets"))
    total = items.select(*BASKET).distinct().count()  # one number reaches the driver
    others = items.withColumnRenamed("product_code", "companion_code")
    shared = (items.join(others, BASKET).where("product_code <> companion_code")
              .groupBy("product_code", "companion_code").agg(F.count(F.lit(1)).alias("shared_baskets")))
    ranking = Window.partitionBy("product_code").orderBy(F.col("shared_baskets").desc(), "companion_code")
    best = shared.withColumn("companion_rank", F.row_number().over(ranking)).where(F.col("companion_rank") <= top)
    share = F.col("shared_baskets") / F.col("_baskets")
    companion = in_baskets.select(F.col("product_code").alias("companion_code"), F.col("_baskets").alias("_theirs"))
    return best.join(in_baskets, "product_code").join(companion, "companion_code").select(
        "product_code", "companion_rank", "companion_code", "shared_baskets", share.alias("basket_share"),
        (share / (F.col("_theirs") / F.lit(total))).alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often bought with each product by one customer on one day."""
    return companions(read_transactions(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT full_name || '|' || marital_status || '|' || gender || '|' || birthdate || '|' ||
         CAST(timezone('UTC', order_datetime) AS DATE) AS basket, upper(product_code) AS code
  FROM raw_transactions
  WHERE full_name IS NOT NULL AND marital_status IS NOT NULL AND gender IS NOT NULL AND birthdate IS NOT NULL
    AND order_datetime IS NOT NULL AND product_code IS NOT NULL),
n AS (SELECT code, count(*) AS baskets FROM items GROUP BY code),
pairs AS (
  SELECT a.code AS code, b.code AS other, count(*) AS shared
  FROM items a JOIN items b ON a.basket = b.basket AND a.code <> b.code GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY shared DESC, other) AS place FROM pairs)
SELECT r.code, place, other, shared, shared / n.baskets,
       shared / n.baskets / (o.baskets / (SELECT count(DISTINCT basket) FROM items))
FROM ranked r JOIN n ON r.code = n.code JOIN n o ON r.other = o.code WHERE place <= 10
"""
