"""From a folder of raw CSV exports to the warehouse: land the new files, then refresh every layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dimensions import cents
from starmart.plans.ingest import LANDING, QUARANTINE, land_lines
from starmart.plans.refresh import refresh
from starmart.plans.withdraw import withdraw_files
from starmart.schemas import BRONZE_COLUMNS
from starmart.session import new_run_dir
from starmart.sources.csv_lines import parse_lines, read_csv_lines


def load_csv_folder(spark: SparkSession, folder: str, root: str, run: int, as_of: dt.date | None = None) -> int:
    """Land the files of ``folder`` and refresh the warehouse at ``root``; returns the number of rows it took.

    Typed rows go to ``<root>/landing`` and rejected lines to ``<root>/quarantine``. A file that was
    landed before is left out, so offering it again adds nothing.
    """
    landing = f"{root}/landing"
    spark.createDataFrame([], LANDING).write.mode("ignore").partitionBy("source_file").parquet(landing)
    landed = spark.read.schema(LANDING).parquet(landing).select(F.col("source_file").alias("file_name")).distinct()
    land_lines(read_csv_lines(spark, folder).join(landed, "file_name", "left_anti"), landing, f"{root}/quarantine")
    return refresh(spark, root, landing, run, as_of)


def _profile(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """For each file its landed and quarantined lines, the landed amount, and a sum of hashes that tells versions apart."""
    content = F.xxhash64("line_no", *[F.struct(c) for c in BRONZE_COLUMNS]).cast("decimal(38,0)")
    parts = accepted.select("file_name", F.lit(1).alias("landed"), cents("total_amount").alias("amount"), content.alias("content")).union(
        rejected.select("file_name", F.lit(0), F.lit(None), F.xxhash64("line_no", "line", "reason").cast("decimal(38,0)")))
    return parts.groupBy("file_name").agg(
        F.sum("landed").alias("landed"), F.sum(1 - F.col("landed")).alias("quarantined"),
        F.sum("amount").cast("double").alias("amount"), F.sum("content").alias("content"))


def replace_files(spark: SparkSession, lines: DataFrame, root: str, run: int, as_of: dt.date | None = None) -> DataFrame:
    """Take in corrected versions of files that were loaded before, as (file_name, line_no, line).

    Files that equal their loaded version are left alone. The facts of the others are withdrawn in run ``run``,
    their landed rows and quarantined lines are replaced, and run ``run + 1`` loads the new ones. That order
    lets a broken-off replacement be repeated. Bronze keeps the rows of both versions. Returns what each
    replaced file had landed and quarantined, and has now.
    """
    landing, quarantine, copies = f"{root}/landing", f"{root}/quarantine", new_run_dir(spark, "replaced")
    landed = spark.read.schema(LANDING).parquet(landing).withColumnRenamed("source_file", "file_name")
    parsed = parse_lines(lines)
    new = _profile(parsed.where("reason IS NULL"), parsed.where("reason IS NOT NULL"))
    old = _profile(landed, spark.read.schema(QUARANTINE).parquet(quarantine))
    both = lines.select("file_name").distinct().join(old, "file_name").alias("old").join(new.alias("new"), "file_name", "left")
    changed = both.where(~F.col("old.content").eqNullSafe(F.col("new.content"))).select("file_name", *[
        F.coalesce(f"{side}.{c}", F.lit(0)).alias(f"{c}_{when}") if c != "amount" else F.col(f"{side}.{c}").alias(f"{c}_{when}")
        for c in ("landed", "quarantined", "amount") for side, when in (("old", "before"), ("new", "after"))])
    changed.write.parquet(f"{copies}/changed")
    changed = spark.read.schema(changed.schema).parquet(f"{copies}/changed")

    files = landed.select("file_name", F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("source_file"))
    withdraw_files(spark, root, files.join(changed, "file_name", "left_semi"), run)
    land_lines(lines.join(changed, "file_name", "left_semi"), landing, quarantine)
    refresh(spark, root, landing, run + 1, as_of)
    return changed
