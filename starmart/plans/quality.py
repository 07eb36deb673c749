"""Feed-quality checks: invalid rows, repeats, redeliveries, lateness, spelling splits, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import all_present, utc_date
from starmart.schemas import BRONZE_COLUMNS, LANDED_COLUMNS, LANDED_SCHEMA
from starmart.session import new_run_dir
from starmart.sources.tables import read_table, read_transactions

_MICROS_PER_HOUR = 3_600_000_000


def validation_reason() -> F.Column:
    """The first order check a landed row fails, or NULL when it passes them all."""
    return (F.when(F.col("order_datetime").isNull(), "missing_order_time")
            .when(F.col("order_datetime") > F.col("landed_at"), "future_order_time")
            .when(F.col("total_quantity").isNull() | (F.col("total_quantity") <= 0), "bad_quantity")
            .when(F.col("total_amount").isNull() | (F.col("total_amount") < 0), "bad_amount"))


def split_valid(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write failing rows (with reason) to ``path/quarantine`` and passing rows to ``path/valid``."""
    tagged = rows.withColumn("reason", validation_reason())
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{path}/quarantine")
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{path}/valid")
    spark = rows.sparkSession
    return spark.read.parquet(f"{path}/valid"), spark.read.parquet(f"{path}/quarantine")


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows failing basic order checks, each with the first rule it breaks."""
    _, quarantine = split_valid(read_transactions(spark, data_dir), new_run_dir(spark, "validated"))
    return quarantine.select(*LANDED_COLUMNS, "reason")


def duplicate_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once, identical in all 18 columns, with their copy count."""
    rows = read_transactions(spark, data_dir)
    return rows.groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def _row_hash(cols: list[str], salt: str) -> F.Column:
    # Hash each column with its position first, so (x, NULL) and (NULL, x) differ.
    return F.xxhash64(F.lit(salt), *[F.xxhash64(F.lit(i), F.col(c)) for i, c in enumerate(cols)])


def repeated_files(rows: DataFrame) -> DataFrame:
    """Files whose rows, as a multiset on the 16 bronze columns, repeat an earlier file's.

    A file's content is summarised by its row count and two independent 64-bit sums of row
    hashes (an order-independent multiset signature); files sharing it are one content.
    """
    sig = rows.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("row_count"),
        F.sum(_row_hash(BRONZE_COLUMNS, "a").cast("decimal(38,0)")).alias("_h1"),
        F.sum(_row_hash(BRONZE_COLUMNS, "b").cast("decimal(38,0)")).alias("_h2"))
    same = Window.partitionBy("row_count", "_h1", "_h2").orderBy("landed_at", "source_file")  # files per content
    ranked = sig.select("*", F.row_number().over(same).alias("_rn"),
                        F.first("source_file").over(same).alias("original_file"),
                        F.first("landed_at").over(same).alias("original_landed_at"))
    return ranked.where("_rn > 1").select("source_file", "landed_at", "original_file", "original_landed_at", "row_count")


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing files that repeat an earlier one."""
    return repeated_files(read_transactions(spark, data_dir))


def late_arriving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows landing more than 48 hours after the order, and the worst delay."""
    rows = read_transactions(spark, data_dir)
    delay = F.unix_micros("landed_at") - F.unix_micros("order_datetime")
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(delay > F.lit(48 * _MICROS_PER_HOUR), 1)).alias("late_rows"),
        (F.max(delay) / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours"),
        utc_date(F.min("order_datetime")).alias("earliest_order_date"))


def file_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: arrival time, rows, order-time range and revenue."""
    rows = read_transactions(spark, data_dir)
    return rows.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("row_count"),
        F.min("order_datetime").alias("min_order_datetime"), F.max("order_datetime").alias("max_order_datetime"),
        F.count(F.when(F.col("order_datetime").isNull(), 1)).alias("null_time_rows"),
        F.sum(F.col("total_amount").cast("double")).alias("total_amount"))


def product_code_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes spelled in several letter cases."""
    rows = read_transactions(spark, data_dir).where(F.col("product_code").isNotNull())
    return rows.groupBy(F.upper("product_code").alias("code_upper")).agg(
        F.count_distinct("product_code").alias("spellings"), F.count(F.lit(1)).alias("fact_count")
    ).where("spellings >= 2")


def marital_status_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers (name, gender, birthdate) seen under two or more marital statuses."""
    person = ["full_name", "gender", "birthdate"]
    rows = read_transactions(spark, data_dir).where(all_present(person) & F.col("marital_status").isNotNull())
    timed = F.when(F.col("order_datetime").isNotNull(), F.struct("order_datetime", "marital_status"))
    per = rows.groupBy(*person).agg(
        F.array_sort(F.collect_set("marital_status")).alias("statuses"), F.min(timed).alias("_first"))
    return per.where(F.size("statuses") >= 2).select(
        *person, F.size("statuses").cast("bigint").alias("status_count"), "statuses",
        F.col("_first.marital_status").alias("first_status"))


def profile_landing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the feed: rows, NULLs, exact distinct values and text lengths.

    The table is unpivoted to (column, value) pairs so that all 18 exact distinct counts
    come from one grouped aggregation with map-side combining.
    """
    rows = read_transactions(spark, data_dir)
    strings = {f.name for f in LANDED_SCHEMA.fields if f.dataType.simpleString() == "string"}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 (F.char_length(c) if c in strings else F.lit(None).cast("int")).alias("len"))
        for i, c in enumerate(LANDED_COLUMNS)]))
    long = rows.select(pairs.alias("p")).select("p.*")
    per_value = long.groupBy("pos", "column_name", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("len").alias("_len"))
    out = per_value.groupBy("pos", "column_name").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("_len").cast("int").alias("min_length"), F.max("_len").cast("int").alias("max_length"))
    return out.orderBy("pos").select("column_name", F.col("row_count").cast("bigint"),
                                     F.col("null_count").cast("bigint"), F.col("distinct_count").cast("bigint"),
                                     "min_length", "max_length")


def orphan_generator_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generator orders whose product, location or customer id matches no row."""
    orders = read_table(spark, data_dir, "src_orders").select("order_id", "product_id", "location_id", "customer_id")
    out = orders
    for dim, id_col in (("src_products", "product_id"), ("src_locations", "location_id"), ("src_customers", "customer_id")):
        ids = read_table(spark, data_dir, dim).select(F.col(id_col).alias(f"_m_{id_col}"))
        out = out.join(ids, out[id_col] == ids[f"_m_{id_col}"], "left")
    flags = [F.col(f"_m_{c}").isNull().alias(n) for c, n in
             (("product_id", "missing_product"), ("location_id", "missing_location"), ("customer_id", "missing_customer"))]
    return out.select("order_id", *flags).where("missing_product OR missing_location OR missing_customer")


# ---- reference SQL (DuckDB, over the landed feed registered as raw_transactions) ---------

_ALL18 = ", ".join(LANDED_COLUMNS)

VALIDATE_TRANSACTIONS_SQL = f"""
SELECT * FROM (
  SELECT {_ALL18},
    CASE WHEN order_datetime IS NULL THEN 'missing_order_time'
         WHEN order_datetime > landed_at THEN 'future_order_time'
         WHEN total_quantity IS NULL OR total_quantity <= 0 THEN 'bad_quantity'
         WHEN total_amount IS NULL OR total_amount < 0 THEN 'bad_amount' END AS reason
  FROM raw_transactions) WHERE reason IS NOT NULL
"""

DUPLICATE_TRANSACTION_ROWS_SQL = f"""
SELECT {_ALL18}, COUNT(*) AS copies FROM raw_transactions GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_ARRIVING_ROWS_SQL = """
SELECT source_file, COUNT(*) AS row_count,
  COUNT(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(order_datetime) > 48 * 3600000000) AS late_rows,
  MAX(epoch_us(landed_at) - epoch_us(order_datetime)) / 3600000000.0 AS max_delay_hours,
  CAST(timezone('UTC', MIN(order_datetime)) AS DATE) AS earliest_order_date
FROM raw_transactions GROUP BY source_file
"""

FILE_ARRIVAL_AUDIT_SQL = """
SELECT source_file, MAX(landed_at) AS landed_at, COUNT(*) AS row_count,
  MIN(order_datetime) AS min_order_datetime, MAX(order_datetime) AS max_order_datetime,
  COUNT(*) FILTER (WHERE order_datetime IS NULL) AS null_time_rows, SUM(CAST(total_amount AS DOUBLE)) AS total_amount
FROM raw_transactions GROUP BY source_file
"""

PRODUCT_CODE_CASE_CONFLICTS_SQL = """
SELECT upper(product_code) AS code_upper, COUNT(DISTINCT product_code) AS spellings, COUNT(*) AS fact_count
FROM raw_transactions WHERE product_code IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT product_code) >= 2
"""

MARITAL_STATUS_SPLITS_SQL = """
SELECT full_name, gender, birthdate, COUNT(DISTINCT marital_status) AS status_count,
  list_sort(list_distinct(list(marital_status))) AS statuses,
  arg_min(marital_status, (order_datetime, marital_status)) FILTER (WHERE order_datetime IS NOT NULL) AS first_status
FROM raw_transactions
WHERE full_name IS NOT NULL AND gender IS NOT NULL AND birthdate IS NOT NULL AND marital_status IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT marital_status) >= 2
"""

ORPHAN_GENERATOR_ORDERS_SQL = """
SELECT o.order_id, p.product_id IS NULL AS missing_product, l.location_id IS NULL AS missing_location,
  c.customer_id IS NULL AS missing_customer
FROM src_orders o
LEFT JOIN src_products p ON o.product_id = p.product_id
LEFT JOIN src_locations l ON o.location_id = l.location_id
LEFT JOIN src_customers c ON o.customer_id = c.customer_id
WHERE p.product_id IS NULL OR l.location_id IS NULL OR c.customer_id IS NULL
"""

PROFILE_LANDING_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_count, "
    + (f"CAST(MIN(length({c})) AS INTEGER) AS min_length, CAST(MAX(length({c})) AS INTEGER) AS max_length "
       if f.dataType.simpleString() == "string" else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length ")
    + "FROM raw_transactions"
    for c, f in zip(LANDED_COLUMNS, LANDED_SCHEMA.fields))
