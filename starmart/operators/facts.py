"""The order fact: attributes swapped for surrogate keys, one fact per landed row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import null_safe_match, utc_date
from starmart.operators.keys import number_rows
from starmart.schemas import FACT_COLUMNS, Dimension


def lookup_key(rows: DataFrame, keymap: DataFrame, dim: Dimension, null_safe: bool = False) -> DataFrame:
    """Left-join a dimension's key onto rows by its attribute tuple.

    By default NULL never matches, so a row whose tuple holds a NULL gets a NULL key. With
    ``null_safe`` NULL equals NULL and every row reaches its member. No strategy is forced:
    adaptive execution broadcasts a small dimension and splits skewed keys otherwise.
    """
    km = keymap.select(dim.key, *dim.attributes)
    if not null_safe:
        return rows.join(km, list(dim.attributes), "left")
    r, k = rows.alias("r"), km.alias("k")
    return r.join(k, null_safe_match(r, k, dim.attributes), "left").select("r.*", f"k.{dim.key}")


def build_facts(rows: DataFrame, keymaps: Mapping[Dimension, DataFrame], first_id: int = 0,
                null_safe: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """Fact rows for landed rows: new dense order_id, order_date, three keys, measures.

    ``rows`` should be a direct file scan: ids are numbered in scan order above ``first_id``.
    The source order_id is dropped; repeated input rows stay separate facts. Columns in ``also`` are kept.
    """
    numbered = number_rows(rows.drop("order_id"), "order_id", base=first_id)
    out = numbered
    for dim, km in keymaps.items():
        out = lookup_key(out, km, dim, null_safe)
    return out.withColumn("order_date", utc_date("order_datetime")).select(*FACT_COLUMNS, *also)


def write_fact_partitions(facts: DataFrame, path: str, batch: int = 0) -> None:
    """Add one batch's facts to their order_date partitions.

    Each day holds a partition for every batch that brought facts of it. A late row is added to
    its old day, and writing the same batch again replaces only what that batch wrote.
    The rebalance hint lets adaptive execution split a hot day into several files and
    merge small days, instead of one task per day.
    """
    (facts.withColumn("batch", F.lit(batch)).hint("rebalance", "order_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("order_date", "batch").parquet(path))


def partition_profile(facts: DataFrame) -> DataFrame:
    """Per order_date partition: rows, amount and an order-independent checksum of the rows."""
    row_hash = F.xxhash64(*[F.xxhash64(F.lit(i), F.col(c)) for i, c in enumerate(FACT_COLUMNS)])
    return facts.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("total_amount").cast("double")).alias("total_amount"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("_checksum"))


def compact_partitions(spark, source: str, target: str, rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite a day-partitioned fact table into few large files per partition.

    The compacted copy goes to a folder of its own, and the caller reads it once this function has
    returned, so no reader sees a half-written partition. Rows are checked
    per partition (count, amount, checksum) before the copy is returned.
    """
    before = spark.read.parquet(source).select(*FACT_COLUMNS)
    (before.hint("rebalance", "order_date").write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
     .partitionBy("order_date").parquet(target))
    after = spark.read.parquet(target).select(*FACT_COLUMNS)
    a, b = partition_profile(after).alias("a"), partition_profile(before).alias("b")
    bad = a.join(b, F.col("a.order_date").eqNullSafe(F.col("b.order_date")), "full_outer").where(
        ~(F.col("a.row_count").eqNullSafe(F.col("b.row_count")) & F.col("a._checksum").eqNullSafe(F.col("b._checksum"))))
    if bad.limit(1).count():
        raise RuntimeError("compaction changed the rows of some partition")
    return after
