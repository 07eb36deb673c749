"""How likely each customer is to order again soon, learned from earlier months of the feed.

The same question is asked at earlier dates, whose answers are known by now: of the customers who
had ordered as often and as recently as this one, how many came back within the period? Those
shares are counts over a small grid, so a rerun gives the same values and nothing is fitted on one machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import all_present
from starmart.sources.tables import read_transactions

PERSON = ["full_name", "gender", "birthdate"]
AS_OF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
PERIOD = dt.timedelta(days=30)
LOOK_BACK = dt.timedelta(days=90)
EARLIER_DATES = 2
PRIOR_CUSTOMERS = 10
LEVELS = 32


def _level(n: Column) -> Column:
    """0 for 0, 1 for 1 and 2, 2 for 3 to 6, and so on: each level is twice as wide as the one before."""
    return F.least(F.floor(F.log2(F.greatest(n, F.lit(0)) + 1)), F.lit(LEVELS - 1)).cast("int")


def _at(date: dt.datetime) -> Column:
    """What was known of a customer at a date, and whether an order followed within the period."""
    time, start = F.col("order_datetime"), F.lit(date)
    last = F.max(F.when(time < start, time))
    return F.struct(
        F.count_if(time < start).alias("orders_before"), last.alias("last_order_at"),
        _level(F.count_if((time < start) & (time >= F.lit(date - LOOK_BACK)))).alias("recent"),
        _level(F.floor((F.unix_timestamp(start) - F.unix_timestamp(last)) / 86400)).alias("idle"),
        (F.count_if((time >= start) & (time < F.lit(date + PERIOD))) > 0).alias("again"))


def purchase_propensity(transactions: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every customer with an order before ``as_of``, and the learned chance of another within the period.

    A customer is a name, gender and birthdate, all known. The chance depends on orders before
    ``as_of`` alone. Shares of few customers are drawn towards those of equally frequent buyers, and
    these towards the share of all; without any earlier orders to learn from the chance is 0.5.
    """
    dates = [as_of - n * PERIOD for n in range(EARLIER_DATES + 1)]
    people = transactions.where(all_present(PERSON)).groupBy(*PERSON).agg(*[_at(date).alias(f"at_{n}") for n, date in enumerate(dates)])
    people = people.where("at_0.orders_before > 0")
    known = people.select(F.explode(F.array(*[f"at_{n}" for n in range(1, len(dates))])).alias("past")).where("past.orders_before > 0")
    seen = known.groupBy("past.recent", "past.idle").agg(F.count("*").alias("n"), F.count_if("past.again").alias("y"))

    grid = transactions.sparkSession.range(LEVELS * LEVELS).select(
        F.floor(F.col("id") / LEVELS).cast("int").alias("recent"), (F.col("id") % LEVELS).cast("int").alias("idle"))
    share = F.lit(0.5)
    for among in (Window.partitionBy(), Window.partitionBy("recent"), Window.partitionBy("recent", "idle")):
        share = (F.coalesce(F.sum("y").over(among), F.lit(0)) + share * PRIOR_CUSTOMERS) / (F.coalesce(F.sum("n").over(among), F.lit(0)) + PRIOR_CUSTOMERS)
    chances = grid.join(seen, ["recent", "idle"], "left").select("recent", "idle", share.alias("purchase_probability"))
    return people.select(*PERSON, "at_0.*").join(chances, ["recent", "idle"]).select(
        *PERSON, "orders_before", "last_order_at", F.col("again").alias("ordered_again"), "purchase_probability")


def customer_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of every customer of the feed to order again within 30 days."""
    return purchase_propensity(read_transactions(spark, data_dir))
