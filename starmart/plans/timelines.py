"""How members changed over time: a person's marital status and a product's price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import all_present
from starmart.operators.batches import batch_table, with_batch_date
from starmart.operators.dimensions import cents, selling_price
from starmart.schemas import PRODUCT
from starmart.sources.tables import read_transactions

PERSON = ["full_name", "gender", "birthdate"]


def status_periods(rows: DataFrame) -> DataFrame:
    """Each person's marital status with the period in which it held.

    A person is a complete (full_name, gender, birthdate). Orders are the sightings: where those of
    one instant disagree, the smallest status counts. Successive sightings of one status are a
    period, which ends where the next begins. The order of arrival and repeats make no difference.
    """
    seen = (rows.where(all_present([*PERSON, "marital_status", "order_datetime"]))
            .groupBy(*PERSON, "order_datetime").agg(F.min(F.lower("marital_status")).alias("marital_status")))
    person = Window.partitionBy(*PERSON).orderBy("order_datetime")
    starts = seen.withColumn("_before", F.lag("marital_status").over(person)) \
        .where(~F.col("marital_status").eqNullSafe(F.col("_before")))
    following = F.lead("order_datetime").over(person)
    return starts.select(*PERSON, F.col("order_datetime").alias("valid_from"), following.alias("valid_to"),
                         "marital_status", following.isNull().alias("is_current"))


def customer_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history-keeping customer dimension: one row per person and period of one marital status."""
    return status_periods(read_transactions(spark, data_dir))


def price_periods(rows: DataFrame) -> DataFrame:
    """Each product member's average selling price as it stood after every batch that held it.

    The feed is first reduced to a row per batch and member; the running sums go over those rows.
    A member with a NULL attribute has no facts of its own and so no price.
    """
    attributes = list(PRODUCT.attributes)
    sums = with_batch_date(rows).groupBy("batch_date", *attributes).agg(
        F.sum(cents("total_amount")).alias("_amount"), F.sum("total_quantity").alias("_quantity"))
    member = Window.partitionBy(*attributes).orderBy("batch_date")
    so_far = member.rowsBetween(Window.unboundedPreceding, 0)
    price = selling_price(F.sum("_amount").over(so_far), F.sum("_quantity").over(so_far))
    return sums.join(batch_table(rows), "batch_date").select(
        *attributes, F.col("batch_ts").alias("valid_from"), F.lead("batch_ts").over(member).alias("valid_to"),
        F.when(all_present(attributes), price).alias("product_cost"))


def gold_product_prices_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product prices after each batch; only products in a batch get a new price."""
    return price_periods(read_transactions(spark, data_dir))


CUSTOMER_STATUS_HISTORY_SQL = """
WITH seen AS (
  SELECT full_name, gender, birthdate, order_datetime, min(lower(marital_status)) AS status
  FROM raw_transactions
  WHERE full_name IS NOT NULL AND gender IS NOT NULL AND birthdate IS NOT NULL
    AND marital_status IS NOT NULL AND order_datetime IS NOT NULL
  GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN status = lag(status) OVER w THEN 0 ELSE 1 END AS starts
  FROM seen WINDOW w AS (PARTITION BY full_name, gender, birthdate ORDER BY order_datetime)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY full_name, gender, birthdate ORDER BY order_datetime) AS period FROM marked),
periods AS (
  SELECT full_name, gender, birthdate, period, min(order_datetime) AS valid_from, min(status) AS status
  FROM numbered GROUP BY ALL)
SELECT full_name, gender, birthdate, valid_from, lead(valid_from) OVER w AS valid_to, status,
       lead(valid_from) OVER w IS NULL
FROM periods WINDOW w AS (PARTITION BY full_name, gender, birthdate ORDER BY period)
"""

GOLD_PRODUCT_PRICES_HISTORY_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS batch FROM raw_transactions),
times AS (SELECT batch, max(landed_at) AS ts FROM r GROUP BY batch),
members AS (SELECT DISTINCT batch, product_code, name, brand, category FROM r),
sums AS (
  SELECT m.batch, m.product_code, m.name, m.brand, m.category,
         sum(CAST(round(CAST(r.total_amount AS DOUBLE) * 100) AS HUGEINT)) AS cents, sum(r.total_quantity) AS units
  FROM members m LEFT JOIN r ON r.batch <= m.batch AND r.product_code = m.product_code AND r.name = m.name
    AND r.brand = m.brand AND r.category = m.category
  GROUP BY ALL)
SELECT product_code, name, brand, category, ts,
       lead(ts) OVER (PARTITION BY product_code, name, brand, category ORDER BY s.batch),
       CASE WHEN units <> 0 THEN
         sign(cents) * sign(units) * ((2 * abs(cents) + abs(units)) // (2 * abs(units))) / 100.0 END
FROM sums s JOIN times t ON s.batch = t.batch
"""
