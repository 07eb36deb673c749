"""Gold enrichment of the silver dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import age_from, age_group, first_name, last_name, round2


def enrich_customers(silver: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Gold customer rows: name parts, age and age band from silver rows (key customer_key)."""
    age = age_from("birthdate", as_of)
    return silver.select(
        F.col("customer_key").alias("customer_id"),
        first_name("full_name").alias("first_name"), last_name("full_name").alias("last_name"),
        "marital_status", "gender", "birthdate",
        age.alias("age"), age_group(age).alias("age_group"), "updated_at")


def cents(amount: str) -> Column:
    """A FLOAT amount of money as an exact decimal, so that sums do not depend on their order."""
    return F.col(amount).cast("decimal(18,2)")


def selling_price(amount: Column, quantity: Column) -> Column:
    """Summed amount by summed quantity, rounded half up to two decimals; NULL when either is NULL or the quantity 0."""
    return round2(F.try_divide(amount, quantity.cast("decimal(19,0)"))).cast("float")


def product_sums(facts: DataFrame) -> DataFrame:
    """Amount and quantity sold per product_key, and how many facts had one; facts without a product are left out."""
    return facts.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum(cents("total_amount")).alias("amount"), F.count("total_amount").alias("amounts"),
        F.sum("total_quantity").alias("quantity"), F.count("total_quantity").alias("quantities"))


def add_product_sums(sums: DataFrame) -> DataFrame:
    """One row per product from several. Rows with negative values take facts back out, without a trace of them."""
    added = sums.groupBy("product_key").agg(*[F.sum(c).alias(c) for c in ("amount", "amounts", "quantity", "quantities")])
    return added.select(
        "product_key", F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(28,2)").alias("amount"), "amounts",
        F.when(F.col("quantities") > 0, F.col("quantity")).alias("quantity"), "quantities")


def enrich_products(silver: DataFrame, sums: DataFrame) -> DataFrame:
    """Gold product rows: upper-cased code and average price, from silver rows and ``product_sums``.

    Negative lines count as they are.
    """
    return silver.join(sums, "product_key", "left").select(
        F.col("product_key").alias("product_id"), F.upper("product_code").alias("product_code"),
        "name", "brand", "category", selling_price(F.col("amount"), F.col("quantity")).alias("product_cost"), "updated_at")
