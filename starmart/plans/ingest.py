"""From the order producer's tables to landing files: denormalize, export CSV, land as Parquet."""

from __future__ import annotations

import datetime as dt
import urllib.parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import parse_utc_timestamp, utc_date
from starmart.schemas import BRONZE_COLUMNS, BRONZE_FIELDS
from starmart.session import new_run_dir
from starmart.sources.csv_export import read_export_csv, write_single_csv
from starmart.sources.csv_lines import parse_lines
from starmart.sources.generate import generate_transactions
from starmart.sources.tables import read_table



def denormalize(orders: DataFrame, customers: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner-join orders to their product, location and customer into the 16-column layout.

    Orders with an unmatched id are dropped. The producer's dimensions do not grow with order
    volume; adaptive execution broadcasts them while they fit and splits a hot id otherwise.
    """
    j = (orders.join(products, "product_id").join(locations, "location_id").join(customers, "customer_id"))
    return j.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        parse_utc_timestamp(F.col("order_datetime").cast("string")).alias("order_datetime"),
        "product_code", "name", "brand", "category",
        F.col("total_quantity").cast("int").alias("total_quantity"), F.col("total_amount").cast("float").alias("total_amount"),
        "address", "city", "state", "country", "full_name", "marital_status", "gender",
        F.to_date(F.col("birthdate").cast("string"), "yyyy-MM-dd").alias("birthdate"))


def _producer_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t) for t in ("src_orders", "src_customers", "src_products", "src_locations")]


def denormalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's orders as flat transactions."""
    return denormalize(*_producer_tables(spark, data_dir))


def export_csv(rows: DataFrame, folder: str) -> str:
    """Export flat transactions as one headered CSV named '<earliest order date>_transactions.csv'."""
    start = rows.agg(F.min(utc_date("order_datetime"))).first()[0]  # one scalar
    name = f"{start.isoformat() if start else 'undated'}_transactions.csv"
    return write_single_csv(rows, folder, name)


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized orders as one CSV export file and return the file read back."""
    path = export_csv(denormalize_orders(spark, data_dir), new_run_dir(spark, "raw"))
    return read_export_csv(spark, path)


def generate_transactions_export(spark: SparkSession, data_dir: str, seed: int = 42,
                                 start: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Generate seeded transactions sized like the producer's tables, export them, read them back.

    The generated batch has as many orders as src_orders and as many members per dimension as
    src_customers, so its size follows the given data.
    """
    n_orders = read_table(spark, data_dir, "src_orders").count()
    n_dim = read_table(spark, data_dir, "src_customers").count()
    g = generate_transactions(spark, n_orders, max(n_dim, 1), start, seed, as_of=start)
    rows = denormalize(g["src_orders"], g["src_customers"], g["src_products"], g["src_locations"])
    return read_export_csv(spark, export_csv(rows, new_run_dir(spark, "generated")))


LANDING = "line_no INT, " + ", ".join(f"{n} {t.simpleString()}" for n, t in BRONZE_FIELDS) + ", source_file STRING"
QUARANTINE = "line_no INT, line STRING, reason STRING, file_name STRING"


def _emptied(spark: SparkSession, path: str, schema: str, column: str, files: DataFrame, filled: DataFrame) -> list[str]:
    """The folders with rows of converted files that have none any more."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(column).parquet(path)
    old = spark.read.schema(schema).parquet(path).select(F.col(column).alias("file_name"), F.col("_metadata.file_path").alias("file"))
    found = old.join(files, "file_name", "left_semi").join(filled, "file_name", "left_anti").select("file").distinct().collect()
    return sorted({urllib.parse.unquote(r.file).rsplit("/", 1)[0] for r in found})


def land_lines(lines: DataFrame, landing: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Convert CSV lines to typed landing Parquet, one partition per source file.

    Accepted lines go to ``landing`` partitioned by source_file and rejected ones to
    ``quarantine``; both replace only the partitions of the files converted, so converting the
    same file again adds no rows, and a corrected file leaves nothing of its earlier version.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines)
    accepted = parsed.where(F.col("reason").isNull()).select(
        F.col("file_name").alias("source_file"), "line_no", *BRONZE_COLUMNS)
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    files = lines.select("file_name").distinct()
    emptied = [(folder, schema, column) for path, schema, column, kept in ((landing, LANDING, "source_file", F.col("reason").isNull()),
                                                                           (quarantine, QUARANTINE, "file_name", F.col("reason").isNotNull()))
               for folder in _emptied(spark, path, schema, column, files, parsed.where(kept).select("file_name").distinct())]
    (rejected.hint("rebalance", "file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(quarantine))
    (accepted.hint("rebalance", "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(landing))
    for folder, schema, column in emptied:  # an overwrite by partition leaves those that get no rows
        spark.createDataFrame([], schema).drop(column).write.mode("overwrite").parquet(folder)
    return spark.read.schema(LANDING).parquet(landing), spark.read.schema(QUARANTINE).parquet(quarantine)


def reprocess_quarantine(spark: SparkSession, landing: str, quarantine: str, remaining: str) -> tuple[DataFrame, DataFrame]:
    """Land the quarantined lines that parse once foreign number and date forms are accepted.

    They are added to their files in ``landing``, and the lines that still fail are written to
    ``remaining``, the next quarantine. Lines landed by an earlier or broken-off run are not landed
    again. Returns the recovered rows and the remaining lines.
    """
    parsed = parse_lines(spark.read.schema(QUARANTINE).parquet(quarantine), foreign=True)
    recovered = parsed.where(F.col("reason").isNull()).select(
        "line_no", *BRONZE_COLUMNS, F.col("file_name").alias("source_file"))
    landed = spark.read.schema(LANDING).parquet(landing).select("source_file", "line_no")
    (recovered.join(landed, ["source_file", "line_no"], "left_anti").hint("rebalance", "source_file")
     .write.mode("append").partitionBy("source_file").parquet(landing))
    (parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
     .hint("rebalance", "file_name").write.partitionBy("file_name").parquet(remaining))
    return recovered, spark.read.schema(QUARANTINE).parquet(remaining)


def _landed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    run = new_run_dir(spark, "landing")
    return land_lines(read_table(spark, data_dir, "csv_export_lines"), f"{run}/landing", f"{run}/quarantine")


def land_csv_as_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landing rows for every accepted CSV line, with its source file and line number."""
    landed, _ = _landed(spark, data_dir)
    return landed.select("source_file", "line_no", *BRONZE_COLUMNS)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected CSV line with the first reason it fails."""
    _, rejected = _landed(spark, data_dir)
    return rejected.select("file_name", "line_no", "line", "reason")


def reprocess_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined CSV lines that are landed once foreign number and date forms are accepted."""
    run = new_run_dir(spark, "landing")
    land_lines(read_table(spark, data_dir, "csv_export_lines"), f"{run}/landing", f"{run}/quarantine")
    recovered, _ = reprocess_quarantine(spark, f"{run}/landing", f"{run}/quarantine", f"{run}/remaining")
    return recovered.select("source_file", "line_no", *BRONZE_COLUMNS)
