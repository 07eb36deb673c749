"""Batch reads of the tables the warehouse starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import LANDED_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed transaction feed: 16 bronze columns plus source_file and landed_at."""
    return read_table(spark, data_dir, "raw_transactions").select(*LANDED_COLUMNS)
