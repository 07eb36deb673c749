"""The two published report views over the gold star schema, and their variants.

* customer demographics: revenue, customers and orders by country, age band and gender,
  with each group's share of its country's revenue;
* monthly sales: orders, new customers, revenue and month-over-month growth by country.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import growth_pct, money, month_start, month_start_ts, pct
from starmart.plans.star import AS_OF, Star

DEMOGRAPHICS_VIEW = "view_customer_demographic"
MONTHLY_SALES_VIEW = "view_monthly_sales_summary"


def _with_country(facts: DataFrame, dim_geo: DataFrame) -> DataFrame:
    # Inner join: facts without a location key leave the reports.
    return facts.join(dim_geo.select("geo_key", "country"), "geo_key").where(F.col("country").isNotNull())


def country_totals(facts: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Per country: distinct customers, facts and revenue (all facts, with or without a customer)."""
    return _with_country(facts, dim_geo).groupBy("country").agg(
        F.count_distinct("customer_key").alias("total_customers"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(money("total_amount")).alias("total_sales"))


def customer_demographics(facts: DataFrame, dim_customers: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Revenue share of each (country, age_group, gender) within its country.

    The denominator sums every fact of the country, so facts without a customer lower the
    shares, which then total under 100. order_count is a plain count: fact ids are unique.
    """
    located = _with_country(facts, dim_geo)
    totals = located.groupBy("country").agg(F.sum(money("total_amount")).alias("_country_revenue"))
    groups = located.join(dim_customers.select(F.col("customer_id").alias("customer_key"), "age_group", "gender"),
                          "customer_key") \
        .groupBy("country", "age_group", "gender").agg(
            F.count_distinct("customer_key").alias("customer_count"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum(money("total_amount")).alias("total_revenue"))
    return groups.join(totals, "country").select(
        "country", "age_group", "gender", "customer_count", "order_count", "total_revenue",
        pct("total_revenue", "_country_revenue").alias("revenue_pct_share"),
    ).orderBy(F.col("country").asc_nulls_first(), F.col("revenue_pct_share").desc_nulls_last())


def customer_first_dates(facts: DataFrame) -> DataFrame:
    """Each keyed customer's earliest non-NULL order date, over all facts at any location."""
    return facts.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"))


def monthly_sales(facts: DataFrame, dim_geo: DataFrame, rule: str = "first_day") -> DataFrame:
    """Orders, new customers, revenue and growth by country and month.

    ``rule='first_day'`` counts as new, in every month they buy, the customers whose first
    order fell on the first day of a month. ``rule='first_month'`` counts a customer as new
    only in the month of their first order. Growth compares with the country's previous row
    that had sales. The facts are reduced to (country, month, customer) once, and every
    measure is taken from that grain.
    """
    located = _with_country(facts, dim_geo).withColumn("month", month_start("order_date"))
    grain = located.groupBy("country", "month", "customer_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(money("total_amount")).alias("_rev"))
    first = customer_first_dates(facts)
    g = grain.join(first, "customer_key", "left")
    if rule == "first_day":
        is_new = F.dayofmonth("first_order_date") == 1
    elif rule == "first_month":
        is_new = month_start("first_order_date") == F.col("month")
    else:
        raise ValueError(f"unknown new-customer rule {rule!r}")
    new_flag = F.when(F.col("month").isNotNull() & F.col("customer_key").isNotNull() & is_new, F.col("customer_key"))
    monthly = g.groupBy("country", "month").agg(
        F.sum("_n").alias("order_count"), F.count_distinct(new_flag).alias("new_customers"),
        F.sum("_rev").alias("total_revenue"))
    prev = F.lag("total_revenue").over(Window.partitionBy("country").orderBy(F.col("month").asc_nulls_first()))
    return monthly.select(
        "country", month_start_ts("month").alias("month"), F.col("order_count").cast("bigint").alias("order_count"),
        F.col("new_customers").cast("bigint").alias("new_customers"), "total_revenue",
        growth_pct("total_revenue", prev).alias("revenue_mom_growth"),
    ).orderBy(F.col("country").asc_nulls_first(), F.col("month").asc_nulls_first())


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a report queryable by name for the session and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


# The same two reports as stored views over the gold tables.
STORED_VIEWS = {
    f"gold.{DEMOGRAPHICS_VIEW}": """
WITH sales AS (
  SELECT country, customer_key, CAST(total_amount AS DOUBLE) AS amount
  FROM gold.fact_order JOIN gold.dim_geo USING (geo_key) WHERE country IS NOT NULL),
revenue AS (SELECT country, sum(amount) AS country_revenue FROM sales GROUP BY country),
buyers AS (
  SELECT country, age_group, gender, count(DISTINCT customer_key) AS customer_count, count(*) AS order_count,
         sum(amount) AS total_revenue
  FROM sales JOIN gold.dim_customers ON customer_id = customer_key GROUP BY country, age_group, gender)
SELECT country, age_group, gender, customer_count, order_count, total_revenue,
       round(try_divide(100.0D * total_revenue, country_revenue), 2) AS revenue_pct_share
FROM buyers JOIN revenue USING (country)
ORDER BY country, revenue_pct_share DESC NULLS LAST""",
    f"gold.{MONTHLY_SALES_VIEW}": """
WITH spending AS (
  SELECT country, trunc(order_date, 'month') AS first_day, customer_key, count(*) AS orders,
         sum(CAST(total_amount AS DOUBLE)) AS amount
  FROM gold.fact_order JOIN gold.dim_geo USING (geo_key) WHERE country IS NOT NULL
  GROUP BY country, trunc(order_date, 'month'), customer_key),
starters AS (
  SELECT customer_key AS starter FROM gold.fact_order WHERE customer_key IS NOT NULL
  GROUP BY customer_key HAVING day(min(order_date)) = 1),
months AS (
  SELECT country, first_day, sum(orders) AS order_count,
         count(DISTINCT CASE WHEN first_day IS NOT NULL THEN starter END) AS new_customers, sum(amount) AS total_revenue
  FROM spending LEFT JOIN starters ON customer_key = starter GROUP BY country, first_day),
followed AS (
  SELECT *, lag(total_revenue) OVER (PARTITION BY country ORDER BY first_day NULLS FIRST) AS before FROM months)
SELECT country, timestamp_micros(unix_date(first_day) * 86400000000L) AS month, order_count, new_customers, total_revenue,
       round(try_divide(100.0D * (total_revenue - before), before), 2) AS revenue_mom_growth
FROM followed ORDER BY country, month NULLS FIRST""",
}


# ---- jobs -------------------------------------------------------------------------------

def customer_demographics_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The demographics report over the gold tables, published as a view."""
    star = Star.load(spark, data_dir, as_of)
    report = customer_demographics(star.facts(), star.dim_customers(), star.dim_geo())
    return publish_view(report, DEMOGRAPHICS_VIEW)


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sales report (first-day-of-month new-customer rule), published as a view."""
    star = Star.load(spark, data_dir)
    return publish_view(monthly_sales(star.facts(), star.dim_geo()), MONTHLY_SALES_VIEW)


def monthly_sales_first_month_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sales report with customers new only in the month of their first purchase."""
    star = Star.load(spark, data_dir)
    return monthly_sales(star.facts(), star.dim_geo(), rule="first_month")


def country_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country customers, orders and revenue: the denominator of the demographic shares."""
    star = Star.load(spark, data_dir)
    return country_totals(star.facts(), star.dim_geo())


def monthly_sales_calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per country against the immediately preceding calendar month."""
    star = Star.load(spark, data_dir)
    located = _with_country(star.facts(), star.dim_geo()).where(F.col("order_date").isNotNull())
    monthly = located.groupBy("country", month_start("order_date").alias("month")).agg(
        F.sum(money("total_amount")).alias("total_revenue"))
    previous = monthly.select("country", F.add_months("month", 1).alias("month"),
                              F.col("total_revenue").alias("previous_month_revenue"))
    return monthly.join(previous, ["country", "month"], "left").select(
        "country", "month", "total_revenue", "previous_month_revenue",
        growth_pct("total_revenue", "previous_month_revenue").alias("revenue_mom_growth"),
    ).orderBy("country", "month")


# ---- reference SQL (DuckDB, over the landed feed registered as raw_transactions) ---------

_LOCATED_FACTS_SQL = """
WITH f AS (
  SELECT *, CAST(timezone('UTC', order_datetime) AS DATE) AS order_date,
    CAST(total_amount AS DOUBLE) AS amount,
    (full_name IS NOT NULL AND marital_status IS NOT NULL AND gender IS NOT NULL AND birthdate IS NOT NULL) AS has_customer,
    (address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL) AS has_location
  FROM raw_transactions
)"""

CUSTOMER_DEMOGRAPHICS_SQL = _LOCATED_FACTS_SQL + """,
country_rev AS (SELECT country, SUM(amount) AS rev FROM f WHERE has_location GROUP BY country),
g AS (
  SELECT country,
    CASE WHEN age < 18 THEN 'Teens' WHEN age < 35 THEN 'Young Adults'
         WHEN age < 50 THEN 'Middle-Aged Adults' ELSE 'Senior Adults' END AS age_group,
    gender, COUNT(DISTINCT (full_name, marital_status, gender, birthdate)) AS customer_count,
    COUNT(*) AS order_count, SUM(amount) AS total_revenue
  FROM (SELECT *, 2024 - CAST(year(birthdate) AS INTEGER) AS age FROM f WHERE has_location AND has_customer)
  GROUP BY 1, 2, 3
)
SELECT g.country, g.age_group, g.gender, g.customer_count, g.order_count, g.total_revenue,
  ROUND(100 * g.total_revenue / NULLIF(c.rev, 0), 2) AS revenue_pct_share
FROM g JOIN country_rev c USING (country)
ORDER BY g.country, revenue_pct_share DESC
"""

_MONTHLY_SQL = _LOCATED_FACTS_SQL + """,
firsts AS (
  SELECT full_name, marital_status, gender, birthdate, MIN(order_date) AS first_order_date
  FROM f WHERE has_customer GROUP BY 1, 2, 3, 4
),
located AS (
  SELECT f.*, date_trunc('month', f.order_date) AS m, x.first_order_date
  FROM f LEFT JOIN firsts x
    ON f.has_customer AND f.full_name = x.full_name AND f.marital_status = x.marital_status
   AND f.gender = x.gender AND f.birthdate = x.birthdate
  WHERE f.has_location
),
monthly AS (
  SELECT country, m, COUNT(*) AS order_count,
    COUNT(DISTINCT CASE WHEN m IS NOT NULL AND has_customer AND {rule}
                        THEN (full_name, marital_status, gender, birthdate) END) AS new_customers,
    SUM(amount) AS total_revenue
  FROM located GROUP BY 1, 2
)
SELECT country, CAST(m AS TIMESTAMP) AS month, order_count, new_customers, total_revenue,
  ROUND(100 * (total_revenue - LAG(total_revenue) OVER w) / NULLIF(LAG(total_revenue) OVER w, 0), 2) AS revenue_mom_growth
FROM monthly
WINDOW w AS (PARTITION BY country ORDER BY m NULLS FIRST)
ORDER BY country, m NULLS FIRST
"""

MONTHLY_SALES_SQL = _MONTHLY_SQL.replace("{rule}", "day(first_order_date) = 1")
MONTHLY_SALES_FIRST_MONTH_SQL = _MONTHLY_SQL.replace("{rule}", "date_trunc('month', first_order_date) = m")

COUNTRY_SALES_TOTALS_SQL = _LOCATED_FACTS_SQL + """
SELECT country,
  COUNT(DISTINCT CASE WHEN has_customer THEN (full_name, marital_status, gender, birthdate) END) AS total_customers,
  COUNT(*) AS total_orders, SUM(amount) AS total_sales
FROM f WHERE has_location GROUP BY country
"""

MONTHLY_SALES_CALENDAR_GROWTH_SQL = _LOCATED_FACTS_SQL + """,
monthly AS (
  SELECT country, CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(amount) AS total_revenue
  FROM f WHERE has_location AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.country, a.month, a.total_revenue, b.total_revenue AS previous_month_revenue,
  ROUND(100 * (a.total_revenue - b.total_revenue) / NULLIF(b.total_revenue, 0), 2) AS revenue_mom_growth
FROM monthly a LEFT JOIN monthly b
  ON a.country = b.country AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
ORDER BY a.country, a.month
"""
