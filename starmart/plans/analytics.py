"""Sales analytics over the landed feed: customers, products, places and time.

Facts are all landed rows, repeats and redelivered files included; tuples are compared
exactly and exist only when complete (see ``starmart.plans.feed``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import age_from, age_group, growth_pct, iso_weekday, pct, round2, utc_hour
from starmart.operators.ranking import count_below
from starmart.plans.feed import (
    CUSTOMER_COLS, FACTS_SQL, GEO_COLS, PRODUCT_COLS, age_group_sql, customer_struct, facts, product_struct,
)
from starmart.plans.star import AS_OF


def _first_orders(f: DataFrame) -> DataFrame:
    return f.where("has_customer").groupBy(*CUSTOMER_COLS).agg(
        F.min("order_date").alias("first_order_date"), F.count(F.lit(1)).alias("fact_count"))


def customer_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first order date and whether it fell on the first day of a month."""
    first = _first_orders(facts(spark, data_dir))
    return first.select(*CUSTOMER_COLS, "first_order_date",
                        (F.dayofmonth("first_order_date") == 1).alias("on_month_start"), "fact_count")


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers acquired per month of first order, with the running total."""
    first = _first_orders(facts(spark, data_dir)).where(F.col("first_order_date").isNotNull())
    monthly = first.groupBy(F.trunc("first_order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    return monthly.select("month", "new_customers",
                          F.sum("new_customers").over(running).cast("bigint").alias("cumulative_customers"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers of each first-order-month cohort in every later month."""
    f = facts(spark, data_dir).where("has_customer AND order_date IS NOT NULL")
    active = f.select(*CUSTOMER_COLS, "month").distinct()  # one row per customer and active month
    per_customer = Window.partitionBy(*CUSTOMER_COLS)  # rows per customer: its active months
    tagged = active.withColumn("cohort_month", F.min("month").over(per_customer))
    sizes = tagged.where(F.col("month") == F.col("cohort_month")).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    counts = tagged.groupBy("cohort_month", F.col("month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers", "cohort_size", pct("active_customers", "cohort_size").alias("retention_pct"))


def daily_revenue(f: DataFrame) -> DataFrame:
    """Orders, units and revenue per (country, order_date) over located, timed facts."""
    return f.where("has_location AND order_date IS NOT NULL").groupBy("country", "order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("amount").alias("total_revenue"))


def daily_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per country and UTC order day."""
    return daily_revenue(facts(spark, data_dir))


def moving_average_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's daily revenue with a trailing seven-calendar-day sum and average."""
    daily = daily_revenue(facts(spark, data_dir))
    days = Window.partitionBy("country").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return daily.select(
        "country", "order_date", "total_revenue",
        F.sum("total_revenue").over(days).alias("revenue_7d"),
        (F.sum("total_revenue").over(days) / F.lit(7.0)).alias("avg_7d"),
        F.count(F.lit(1)).over(days).cast("int").alias("days_with_sales_7d"))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units by category and month, with growth over the category's previous month with sales."""
    f = facts(spark, data_dir).where("has_product AND order_date IS NOT NULL")
    monthly = f.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("amount").alias("total_revenue"))
    prev = F.lag("total_revenue").over(Window.partitionBy("category").orderBy("month"))
    return monthly.select("*", growth_pct("total_revenue", prev).alias("revenue_growth"))


def top_products_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest revenue in each country."""
    f = facts(spark, data_dir).where("has_product AND has_location")
    per = f.groupBy("country", *PRODUCT_COLS).agg(
        F.sum("amount").alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
    order = Window.partitionBy("country").orderBy(
        F.col("total_revenue").desc_nulls_last(), *[F.col(c).asc() for c in PRODUCT_COLS])
    ranked = per.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("country", "rank", *PRODUCT_COLS, "total_revenue", "order_count")


def _lifetime(f: DataFrame) -> DataFrame:
    return f.where("has_customer").groupBy(*CUSTOMER_COLS).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_revenue"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.min("order_datetime").alias("first_order_at"), F.max("order_datetime").alias("last_order_at"),
        F.count_distinct("order_date").alias("active_days"), F.count_distinct("country").alias("country_count"))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, revenue, units, first and last order, active days, countries."""
    return _lifetime(facts(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer.

    score = 1 + floor(5 * w / n), w the number of customers strictly worse on the measure,
    so ties share a score. w comes from a distributed rank, not a single-task window.
    """
    f = facts(spark, data_dir)
    base = f.where("has_customer").groupBy(*CUSTOMER_COLS).agg(
        F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("monetary")).where(F.col("_last").isNotNull())
    base = base.withColumn("recency_days", F.datediff(F.lit(as_of), "_last").cast("int")) \
               .withColumn("_neg_recency", -F.col("recency_days"))
    n = base.count()  # one scalar
    ranked = count_below(count_below(count_below(base, "_neg_recency", "_wr"), "frequency", "_wf"), "monetary", "_wm")
    score = lambda w: (F.lit(1) + F.floor(F.lit(5) * F.col(w) / F.lit(max(n, 1)))).cast("int")
    return ranked.select(*CUSTOMER_COLS, "recency_days", "frequency", "monetary",
                         score("_wr").alias("r_score"), score("_wf").alias("f_score"), score("_wm").alias("m_score"))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each country's customers who ordered at two or more distinct times there."""
    f = facts(spark, data_dir).where("has_customer AND has_location")
    per = f.groupBy("country", *CUSTOMER_COLS).agg(F.count_distinct("order_datetime").alias("_times"))
    out = per.groupBy("country").agg(F.count(F.lit(1)).alias("customers"),
                                     F.count(F.when(F.col("_times") >= 2, 1)).alias("repeat_customers"))
    return out.select("country", "customers", "repeat_customers", pct("repeat_customers", "customers").alias("repeat_rate"))


def demographic_category_mix(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How each age group's spending splits across product categories."""
    f = facts(spark, data_dir).where("has_customer AND has_product")
    f = f.withColumn("age_group", age_group(age_from("birthdate", as_of)))
    mix = f.groupBy("age_group", "category").agg(
        F.count_distinct(customer_struct()).alias("customer_count"), F.sum("amount").alias("total_revenue"))
    group_total = F.sum("total_revenue").over(Window.partitionBy("age_group"))  # rows: categories of the group
    return mix.select("age_group", "category", "customer_count", "total_revenue",
                      pct("total_revenue", group_total).alias("revenue_share"))


def location_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location ranked within its country by revenue; ties share a rank."""
    f = facts(spark, data_dir).where("has_location")
    per = f.groupBy(*GEO_COLS).agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_revenue"))
    order = Window.partitionBy("country").orderBy(F.col("total_revenue").desc_nulls_last())
    return per.withColumn("revenue_rank", F.rank().over(order).cast("int"))


def revenue_rollup_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders at city, state, country and grand-total level."""
    f = facts(spark, data_dir).where("has_location")
    r = f.rollup("country", "state", "city").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_revenue"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state")
             .when(F.col("_gid") == 3, "country").otherwise("total"))
    return r.select(level.alias("level"), "country", "state", "city", "order_count", "total_revenue")


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of ordered quantities within each category."""
    f = facts(spark, data_dir).where("has_product AND total_quantity IS NOT NULL")
    d = f.groupBy("category", "total_quantity").agg(F.count(F.lit(1)).alias("fact_count"))
    total = F.sum("fact_count").over(Window.partitionBy("category"))  # rows: quantities of the category
    return d.select("category", "total_quantity", "fact_count", pct("fact_count", total).alias("share_pct"))


def brand_share_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's revenue and share of its category's revenue."""
    f = facts(spark, data_dir).where("has_product")
    b = f.groupBy("category", "brand").agg(
        F.count_distinct(product_struct()).alias("product_count"), F.sum("amount").alias("total_revenue"))
    total = F.sum("total_revenue").over(Window.partitionBy("category"))  # rows: brands of the category
    return b.select("category", "brand", "product_count", "total_revenue", pct("total_revenue", total).alias("revenue_share"))


def customer_order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each customer's successive distinct order days."""
    f = facts(spark, data_dir).where("has_customer AND order_date IS NOT NULL")
    days = f.select(*CUSTOMER_COLS, "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy(*CUSTOMER_COLS).orderBy("order_date")))
    per = days.withColumn("_gap", gap).groupBy(*CUSTOMER_COLS).agg(
        F.count(F.lit(1)).alias("order_days"), F.min("order_date").alias("_d1"), F.max("order_date").alias("_dn"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    return per.where(F.col("order_days") >= 2).select(
        *CUSTOMER_COLS, "order_days",
        (F.datediff("_dn", "_d1") / (F.col("order_days") - 1)).cast("double").alias("mean_gap_days"), "max_gap_days")


def product_monthly_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average selling price per product and month, with the change over its previous month with sales."""
    f = facts(spark, data_dir).where("has_product AND order_date IS NOT NULL")
    m = f.groupBy(*PRODUCT_COLS, "month").agg(
        F.sum("total_quantity").cast("bigint").alias("units"), F.sum("amount").alias("revenue"))
    m = m.withColumn("avg_price", round2(F.try_divide("revenue", F.col("units").cast("double"))))
    prev = F.lag("avg_price").over(Window.partitionBy(*PRODUCT_COLS).orderBy("month"))
    return m.select(*PRODUCT_COLS, "month", "units", "revenue", "avg_price",
                    growth_pct("avg_price", prev).alias("price_change_pct"))


def revenue_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue by ISO weekday and UTC hour of day."""
    f = facts(spark, data_dir).where("order_datetime IS NOT NULL")
    return f.groupBy(iso_weekday("order_date").alias("weekday"), utc_hour("order_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_revenue"), F.avg("amount").alias("avg_amount"))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue split between customers in their first month and returning customers."""
    f = facts(spark, data_dir).where("has_customer AND order_date IS NOT NULL")
    by_month = f.groupBy(*CUSTOMER_COLS, "month").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_rev"))
    first = F.min("month").over(Window.partitionBy(*CUSTOMER_COLS))  # rows per customer: its active months
    typed = by_month.withColumn("customer_type", F.when(F.col("month") == first, "new").otherwise("returning"))
    return typed.groupBy("month", "customer_type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_n").cast("bigint").alias("order_count"),
        F.sum("_rev").alias("total_revenue"))


def revenue_pivot_age_gender(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Revenue per (country, age group) with one column per gender."""
    f = facts(spark, data_dir).where("has_customer AND has_location")
    f = f.withColumn("age_group", age_group(age_from("birthdate", as_of)))
    by = lambda g: F.sum(F.when(F.col("gender") == g, F.col("amount")))
    return f.groupBy("country", "age_group").agg(
        by("Male").alias("male_revenue"), by("Female").alias("female_revenue"), by("Other").alias("other_revenue"),
        F.sum("amount").alias("total_revenue"))


def approx_distinct_customers_by_country_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact facts and HyperLogLog-estimated distinct customers per country and month."""
    f = facts(spark, data_dir).where("has_customer AND has_location AND order_date IS NOT NULL")
    return f.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("exact_orders"),
        F.approx_count_distinct(customer_struct(), rsd).cast("double").alias("approx_customers"))


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category."""
    f = facts(spark, data_dir).where("has_product AND total_amount IS NOT NULL")
    q = f.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_amounts"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("category", "n_amounts", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ---- reference SQL (DuckDB, over the landed feed registered as raw_transactions) ---------

_F = "WITH f AS (" + FACTS_SQL + ")\n"
_CUST = "full_name, marital_status, gender, birthdate"
_PROD = "product_code, name, brand, category"
_GEO = "address, city, state, country"

CUSTOMER_FIRST_ORDERS_SQL = _F + f"""
SELECT {_CUST}, MIN(order_date) AS first_order_date, day(MIN(order_date)) = 1 AS on_month_start, COUNT(*) AS fact_count
FROM f WHERE has_customer GROUP BY ALL
"""

NEW_CUSTOMERS_BY_MONTH_SQL = _F + f""",
firsts AS (SELECT {_CUST}, MIN(order_date) AS d FROM f WHERE has_customer GROUP BY ALL),
m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS new_customers FROM firsts WHERE d IS NOT NULL GROUP BY 1)
SELECT month, new_customers, CAST(SUM(new_customers) OVER (ORDER BY month) AS BIGINT) AS cumulative_customers FROM m
"""

COHORT_RETENTION_SQL = _F + f""",
act AS (SELECT DISTINCT {_CUST}, month FROM f WHERE has_customer AND order_date IS NOT NULL),
coh AS (SELECT {_CUST}, MIN(month) AS cohort_month FROM act GROUP BY ALL),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM coh GROUP BY 1),
cnt AS (
  SELECT c.cohort_month, a.month AS activity_month, COUNT(*) AS active_customers
  FROM act a JOIN coh c USING (full_name, marital_status, gender, birthdate) GROUP BY 1, 2
)
SELECT cohort_month, activity_month,
  CAST(datediff('month', cohort_month, activity_month) AS INTEGER) AS months_since,
  active_customers, cohort_size, ROUND(100.0 * active_customers / cohort_size, 2) AS retention_pct
FROM cnt JOIN sizes USING (cohort_month)
"""

DAILY_REVENUE_BY_COUNTRY_SQL = _F + """
SELECT country, order_date, COUNT(*) AS order_count, CAST(SUM(total_quantity) AS BIGINT) AS total_quantity,
  SUM(amount) AS total_revenue
FROM f WHERE has_location AND order_date IS NOT NULL GROUP BY 1, 2
"""

MOVING_AVERAGE_DAILY_REVENUE_SQL = _F + """,
d AS (SELECT country, order_date, SUM(amount) AS total_revenue FROM f
      WHERE has_location AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT country, order_date, total_revenue,
  SUM(total_revenue) OVER w AS revenue_7d, SUM(total_revenue) OVER w / 7.0 AS avg_7d,
  CAST(COUNT(*) OVER w AS INTEGER) AS days_with_sales_7d
FROM d WINDOW w AS (PARTITION BY country ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

CATEGORY_MONTHLY_REVENUE_SQL = _F + """,
m AS (SELECT category, month, COUNT(*) AS order_count, CAST(SUM(total_quantity) AS BIGINT) AS total_quantity,
      SUM(amount) AS total_revenue FROM f WHERE has_product AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT *, ROUND(100 * (total_revenue - LAG(total_revenue) OVER w) / NULLIF(LAG(total_revenue) OVER w, 0), 2) AS revenue_growth
FROM m WINDOW w AS (PARTITION BY category ORDER BY month)
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = _F + f""",
p AS (SELECT country, {_PROD}, SUM(amount) AS total_revenue, COUNT(*) AS order_count
      FROM f WHERE has_product AND has_location GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS LAST,
        product_code, name, brand, category) AS INTEGER) AS rank FROM p)
SELECT country, rank, {_PROD}, total_revenue, order_count FROM r WHERE rank <= 10
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = _F + f"""
SELECT {_CUST}, COUNT(*) AS order_count, SUM(amount) AS total_revenue, CAST(SUM(total_quantity) AS BIGINT) AS total_quantity,
  MIN(order_datetime) AS first_order_at, MAX(order_datetime) AS last_order_at,
  COUNT(DISTINCT order_date) AS active_days, COUNT(DISTINCT country) AS country_count
FROM f WHERE has_customer GROUP BY ALL
"""

RFM_SCORES_SQL = _F + f""",
b AS (SELECT {_CUST}, CAST(DATE '2024-06-30' - MAX(order_date) AS INTEGER) AS recency_days,
        COUNT(*) AS frequency, COALESCE(SUM(amount), 0) AS monetary
      FROM f WHERE has_customer GROUP BY ALL HAVING MAX(order_date) IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM b)
SELECT {_CUST}, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM b, n
"""

REPEAT_PURCHASE_RATE_SQL = _F + f""",
p AS (SELECT country, {_CUST}, COUNT(DISTINCT order_datetime) AS t FROM f WHERE has_customer AND has_location GROUP BY ALL)
SELECT country, COUNT(*) AS customers, COUNT(*) FILTER (WHERE t >= 2) AS repeat_customers,
  ROUND(100.0 * COUNT(*) FILTER (WHERE t >= 2) / COUNT(*), 2) AS repeat_rate
FROM p GROUP BY country
"""

DEMOGRAPHIC_CATEGORY_MIX_SQL = _F + f""",
a AS (SELECT *, {age_group_sql("(2024 - CAST(year(birthdate) AS INTEGER))")} AS age_group
      FROM f WHERE has_customer AND has_product),
m AS (SELECT age_group, category, COUNT(DISTINCT ({_CUST})) AS customer_count, SUM(amount) AS total_revenue FROM a GROUP BY 1, 2)
SELECT *, ROUND(100 * total_revenue / NULLIF(SUM(total_revenue) OVER (PARTITION BY age_group), 0), 2) AS revenue_share FROM m
"""

LOCATION_REVENUE_RANK_SQL = _F + f""",
l AS (SELECT {_GEO}, COUNT(*) AS order_count, SUM(amount) AS total_revenue FROM f WHERE has_location GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM l
"""

REVENUE_ROLLUP_GEO_SQL = _F + """
SELECT CASE GROUPING(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS level,
  country, state, city, COUNT(*) AS order_count, SUM(amount) AS total_revenue
FROM f WHERE has_location GROUP BY ROLLUP (country, state, city)
"""

BASKET_SIZE_DISTRIBUTION_SQL = _F + """,
d AS (SELECT category, total_quantity, COUNT(*) AS fact_count FROM f
      WHERE has_product AND total_quantity IS NOT NULL GROUP BY 1, 2)
SELECT *, ROUND(100.0 * fact_count / SUM(fact_count) OVER (PARTITION BY category), 2) AS share_pct FROM d
"""

BRAND_SHARE_WITHIN_CATEGORY_SQL = _F + f""",
b AS (SELECT category, brand, COUNT(DISTINCT ({_PROD})) AS product_count, SUM(amount) AS total_revenue
      FROM f WHERE has_product GROUP BY 1, 2)
SELECT *, ROUND(100 * total_revenue / NULLIF(SUM(total_revenue) OVER (PARTITION BY category), 0), 2) AS revenue_share FROM b
"""

CUSTOMER_ORDER_INTERVALS_SQL = _F + f""",
d AS (SELECT DISTINCT {_CUST}, order_date FROM f WHERE has_customer AND order_date IS NOT NULL),
g AS (SELECT *, order_date - LAG(order_date) OVER (PARTITION BY {_CUST} ORDER BY order_date) AS gap FROM d)
SELECT {_CUST}, COUNT(*) AS order_days, CAST((MAX(order_date) - MIN(order_date)) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days,
  CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY ALL HAVING COUNT(*) >= 2
"""

PRODUCT_MONTHLY_SELLING_PRICE_SQL = _F + f""",
m AS (SELECT {_PROD}, month, CAST(SUM(total_quantity) AS BIGINT) AS units, SUM(amount) AS revenue
      FROM f WHERE has_product AND order_date IS NOT NULL GROUP BY ALL),
p AS (SELECT *, ROUND(revenue / NULLIF(units, 0), 2) AS avg_price FROM m)
SELECT *, ROUND(100 * (avg_price - LAG(avg_price) OVER w) / NULLIF(LAG(avg_price) OVER w, 0), 2) AS price_change_pct
FROM p WINDOW w AS (PARTITION BY {_PROD} ORDER BY month)
"""

REVENUE_BY_WEEKDAY_HOUR_SQL = _F + """
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(hour(timezone('UTC', order_datetime)) AS INTEGER) AS hour,
  COUNT(*) AS order_count, SUM(amount) AS total_revenue, AVG(amount) AS avg_amount
FROM f WHERE order_datetime IS NOT NULL GROUP BY 1, 2
"""

NEW_VS_RETURNING_REVENUE_SQL = _F + f""",
c AS (SELECT *, MIN(month) OVER (PARTITION BY {_CUST}) AS first_month FROM f WHERE has_customer AND order_date IS NOT NULL)
SELECT month, CASE WHEN month = first_month THEN 'new' ELSE 'returning' END AS customer_type,
  COUNT(DISTINCT ({_CUST})) AS customers, COUNT(*) AS order_count, SUM(amount) AS total_revenue
FROM c GROUP BY 1, 2
"""

REVENUE_PIVOT_AGE_GENDER_SQL = _F + f""",
a AS (SELECT *, {age_group_sql("(2024 - CAST(year(birthdate) AS INTEGER))")} AS age_group
      FROM f WHERE has_customer AND has_location)
SELECT country, age_group,
  SUM(amount) FILTER (WHERE gender = 'Male') AS male_revenue,
  SUM(amount) FILTER (WHERE gender = 'Female') AS female_revenue,
  SUM(amount) FILTER (WHERE gender = 'Other') AS other_revenue,
  SUM(amount) AS total_revenue
FROM a GROUP BY 1, 2
"""
