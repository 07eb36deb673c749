"""Warehouse load jobs: member extraction, audited merges, change feed, facts and gold enrichment.

Each job rebuilds its table from the whole landed feed, batch semantics included: batches
are the files grouped by the UTC date they landed on, applied in date order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.changes import FLOOR_MARK, changes_since, high_water_mark, rebuild_from_changes, snapshot_as_of
from starmart.functions import any_null, pct, utc_date
from starmart.operators.facts import compact_partitions, partition_profile, write_fact_partitions
from starmart.plans.star import AS_OF, Star
from starmart.schemas import CUSTOMER, GEO, PRODUCT
from starmart.session import new_run_dir


def extract_customer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key map of customer members (full_name, marital_status, gender, birthdate)."""
    return Star.load(spark, data_dir).keymap(CUSTOMER)


def extract_product_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key map of product members (product_code, name, brand, category)."""
    return Star.load(spark, data_dir).keymap(PRODUCT)


def extract_geo_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key map of location members (address, city, state, country)."""
    return Star.load(spark, data_dir).keymap(GEO)


def upsert_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audited silver customer table after every batch has been merged."""
    return Star.load(spark, data_dir).snapshot(CUSTOMER)


def upsert_silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audited silver product table after every batch has been merged."""
    return Star.load(spark, data_dir).snapshot(PRODUCT)


def upsert_gold_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audited gold location dimension after every batch has been merged."""
    return Star.load(spark, data_dir).dim_geo()


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver customer merge's change rows, tagged with commit version and time."""
    return Star.load(spark, data_dir).changes(CUSTOMER)


def product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver product merge's change rows, tagged with commit version and time."""
    return Star.load(spark, data_dir).changes(PRODUCT)


def _version_time(star: Star, version: int) -> dt.datetime:
    batch = star.batches.where(F.col("version") == version)
    if batch.isEmpty():
        raise ValueError(f"there is no commit version {version}")
    return high_water_mark(batch, "batch_ts")


def customer_changes_since(spark: SparkSession, data_dir: str, mark: dt.datetime | None = None,
                           mark_version: int | None = 100) -> DataFrame:
    """Customer change rows from a high-water mark on, latest per key.

    The mark defaults to the commit time of version 100; with neither it is the 1900 floor.
    """
    star = Star.load(spark, data_dir)
    if mark is None and mark_version is not None:
        mark = _version_time(star, mark_version)
    if mark is None:
        mark = FLOOR_MARK
    return changes_since(star.changes(CUSTOMER), mark, CUSTOMER.key)


def rebuild_customers_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver customer table restored from its change rows alone."""
    return rebuild_from_changes(Star.load(spark, data_dir).changes(CUSTOMER), CUSTOMER.key)


def customers_as_of_version(spark: SparkSession, data_dir: str, version: int = 100) -> DataFrame:
    """The silver customer table as it stood after commit ``version``, read from the change feed."""
    return snapshot_as_of(Star.load(spark, data_dir).changes(CUSTOMER), CUSTOMER.key, version)


def refresh_gold_customers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The gold customer dimension: name parts, age and age band for every member."""
    return Star.load(spark, data_dir, as_of).dim_customers()


def refresh_gold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold product dimension: upper-cased codes priced from their whole order history."""
    return Star.load(spark, data_dir).dim_products()


def _written_facts(spark: SparkSession, facts: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(spark, label) + "/fact_order"
    write_fact_partitions(facts, path)
    return spark.read.parquet(path).select(*facts.columns)


def load_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-partitioned order fact table; NULL-containing tuples get NULL keys."""
    return _written_facts(spark, Star.load(spark, data_dir).facts(), "fact_order")


def load_fact_order_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with NULL-safe key lookups: every fact reaches its members."""
    return _written_facts(spark, Star.load(spark, data_dir).facts(null_safe=True), "fact_order_null_safe")


def compact_fact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in many small files per day, compact it, and profile each partition."""
    run = new_run_dir(spark, "compaction")
    facts = Star.load(spark, data_dir).facts()
    facts.write.partitionBy("order_date").parquet(f"{run}/generation=1")
    compacted = compact_partitions(spark, f"{run}/generation=1", f"{run}/generation=2")
    return partition_profile(compacted).drop("_checksum")


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: bronze rows and revenue against the facts loaded from them."""
    star = Star.load(spark, data_dir)
    cents = lambda c: F.col(c).cast("decimal(20,2)")  # amounts are cents; sum them exactly
    bronze = star.tagged.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.sum(cents("total_amount")).alias("_b_amount"))
    facts = star.facts(with_batch=True).groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum(cents("total_amount")).alias("_f_amount"))
    j = bronze.join(facts, "batch_date", "full_outer")
    same = lambda a, b: F.coalesce(F.col(a).eqNullSafe(F.col(b)), F.lit(False))
    return j.select(
        "batch_date",
        F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"), F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.col("_b_amount").cast("double").alias("bronze_amount"), F.col("_f_amount").cast("double").alias("fact_amount"),
        (F.coalesce(F.col("bronze_rows"), F.lit(0)) == F.coalesce(F.col("fact_rows"), F.lit(0)))
        .__and__(same("_b_amount", "_f_amount")).alias("balanced"))


def unkeyed_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts left without a key per dimension because an attribute was NULL, and their revenue."""
    rows = Star.load(spark, data_dir).rows
    aggs = [F.count(F.lit(1)).alias("_all")]
    for d in (CUSTOMER, PRODUCT, GEO):
        miss = any_null(d.attributes)
        aggs += [F.count(F.when(miss, 1)).alias(f"{d.name}_rows"),
                 F.sum(F.when(miss, F.col("total_amount").cast("double"))).alias(f"{d.name}_rev")]
    totals = rows.agg(*aggs)
    labels = {"customer": "customer", "product": "product", "geo": "location"}
    stacked = F.explode(F.array(*[
        F.struct(F.lit(labels[d.name]).alias("dimension"), F.col(f"{d.name}_rows").alias("unkeyed_rows"),
                 F.col(f"{d.name}_rev").alias("unkeyed_revenue")) for d in (CUSTOMER, PRODUCT, GEO)]))
    out = totals.select("_all", stacked.alias("s")).select("s.*", "_all")
    return out.select("dimension", "unkeyed_rows", "unkeyed_revenue", pct("unkeyed_rows", "_all").alias("share_pct"))


def partitions_touched_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each landing batch, the order-date partitions it adds rows to."""
    tagged = Star.load(spark, data_dir).tagged.withColumn("order_date", utc_date("order_datetime"))
    return tagged.groupBy("batch_date", "order_date").agg(F.count(F.lit(1)).alias("row_count")).select(
        "batch_date", "order_date", "row_count",
        F.when(F.col("order_date").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.datediff("batch_date", "order_date") > 1).alias("is_late"))


# ---- reference SQL (DuckDB, over the landed feed registered as raw_transactions) ---------

UNKEYED_FACT_ROWS_SQL = """
WITH t AS (SELECT COUNT(*) AS n FROM raw_transactions),
u AS (
  SELECT 'customer' AS dimension,
    COUNT(*) FILTER (WHERE full_name IS NULL OR marital_status IS NULL OR gender IS NULL OR birthdate IS NULL) AS unkeyed_rows,
    SUM(CAST(total_amount AS DOUBLE)) FILTER (WHERE full_name IS NULL OR marital_status IS NULL OR gender IS NULL OR birthdate IS NULL) AS unkeyed_revenue
  FROM raw_transactions
  UNION ALL
  SELECT 'product',
    COUNT(*) FILTER (WHERE product_code IS NULL OR name IS NULL OR brand IS NULL OR category IS NULL),
    SUM(CAST(total_amount AS DOUBLE)) FILTER (WHERE product_code IS NULL OR name IS NULL OR brand IS NULL OR category IS NULL)
  FROM raw_transactions
  UNION ALL
  SELECT 'location',
    COUNT(*) FILTER (WHERE address IS NULL OR city IS NULL OR state IS NULL OR country IS NULL),
    SUM(CAST(total_amount AS DOUBLE)) FILTER (WHERE address IS NULL OR city IS NULL OR state IS NULL OR country IS NULL)
  FROM raw_transactions
)
SELECT dimension, unkeyed_rows, unkeyed_revenue, ROUND(100.0 * unkeyed_rows / n, 2) AS share_pct FROM u, t
"""

PARTITIONS_TOUCHED_BY_BATCH_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS batch_date,
                  CAST(timezone('UTC', order_datetime) AS DATE) AS order_date FROM raw_transactions)
SELECT batch_date, order_date, COUNT(*) AS row_count,
  CASE WHEN order_date IS NULL THEN NULL ELSE batch_date - order_date > 1 END AS is_late
FROM r GROUP BY 1, 2
"""

# Key maps: members numbered in order of (first batch date, tuple), NULLs first, binary order.
_KEY_MAP_SQL = """
WITH m AS (
  SELECT {cols}, MIN(CAST(timezone('UTC', landed_at) AS DATE)) AS first_batch
  FROM raw_transactions GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY first_batch, {order}) AS BIGINT) AS {key}, {cols} FROM m
"""


def _key_map_sql(dim) -> str:
    cols = ", ".join(dim.attributes)
    order = ", ".join(f"{c} NULLS FIRST" for c in dim.attributes)
    return _KEY_MAP_SQL.format(cols=cols, order=order, key=dim.key)


EXTRACT_CUSTOMER_MEMBERS_SQL = _key_map_sql(CUSTOMER)
EXTRACT_PRODUCT_MEMBERS_SQL = _key_map_sql(PRODUCT)
EXTRACT_GEO_MEMBERS_SQL = _key_map_sql(GEO)

_SNAPSHOT_SQL = """
WITH b AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS batch_date, MAX(landed_at) AS batch_ts
           FROM raw_transactions GROUP BY 1),
p AS (SELECT DISTINCT {cols}, CAST(timezone('UTC', landed_at) AS DATE) AS batch_date FROM raw_transactions),
k AS ({keymap})
SELECT k.{key}, {kcols}, MIN(b.batch_ts) AS created_at, MAX(b.batch_ts) AS updated_at
FROM p JOIN b USING (batch_date) JOIN k ON {match}
GROUP BY ALL
"""


def _snapshot_sql(dim) -> str:
    return _SNAPSHOT_SQL.format(
        cols=", ".join(dim.attributes), keymap=_key_map_sql(dim), key=dim.key,
        kcols=", ".join(f"k.{c}" for c in dim.attributes),
        match=" AND ".join(f"p.{c} IS NOT DISTINCT FROM k.{c}" for c in dim.attributes))


UPSERT_SILVER_CUSTOMERS_SQL = _snapshot_sql(CUSTOMER)
UPSERT_SILVER_PRODUCTS_SQL = _snapshot_sql(PRODUCT)
UPSERT_GOLD_GEO_SQL = _snapshot_sql(GEO)
