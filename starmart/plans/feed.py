"""The landed feed as facts: each row with its UTC order day and the completeness of its tuples.

A fact's customer, product or location is its attribute tuple, compared exactly, and exists
only when no field of the tuple is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import all_present, money, month_start, utc_date
from starmart.schemas import CUSTOMER, GEO, PRODUCT
from starmart.sources.tables import read_transactions

CUSTOMER_COLS = list(CUSTOMER.attributes)
PRODUCT_COLS = list(PRODUCT.attributes)
GEO_COLS = list(GEO.attributes)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with order_date, month (DATE), amount (DOUBLE) and has_* tuple flags."""
    rows = read_transactions(spark, data_dir)
    return rows.select(
        "*",
        utc_date("order_datetime").alias("order_date"),
        month_start(utc_date("order_datetime")).alias("month"),
        money("total_amount").alias("amount"),
        all_present(CUSTOMER_COLS).alias("has_customer"),
        all_present(PRODUCT_COLS).alias("has_product"),
        all_present(GEO_COLS).alias("has_location"),
    )


def customer_struct() -> F.Column:
    return F.struct(*CUSTOMER_COLS)


def product_struct() -> F.Column:
    return F.struct(*PRODUCT_COLS)


# SQL fragment for the same derived columns, for the DuckDB reference queries.
FACTS_SQL = """
  SELECT *,
    CAST(timezone('UTC', order_datetime) AS DATE) AS order_date,
    CAST(date_trunc('month', CAST(timezone('UTC', order_datetime) AS DATE)) AS DATE) AS month,
    CAST(total_amount AS DOUBLE) AS amount,
    (full_name IS NOT NULL AND marital_status IS NOT NULL AND gender IS NOT NULL AND birthdate IS NOT NULL) AS has_customer,
    (product_code IS NOT NULL AND name IS NOT NULL AND brand IS NOT NULL AND category IS NOT NULL) AS has_product,
    (address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL) AS has_location
  FROM raw_transactions
"""



def age_group_sql(age: str) -> str:
    """SQL for the four age bands of an age expression."""
    return (f"CASE WHEN {age} < 18 THEN 'Teens' WHEN {age} < 35 THEN 'Young Adults' "
            f"WHEN {age} < 50 THEN 'Middle-Aged Adults' ELSE 'Senior Adults' END")
