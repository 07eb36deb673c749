"""Surrogate keys: dense BIGINT numbers assigned without a single-task window.

A global ``row_number`` runs on one task. Instead the rows are range-partitioned on
the numbering order and sorted within partitions; each partition then numbers its
rows locally and adds the row count of all earlier partitions. The per-partition
counts are one row per partition, so broadcasting them is bounded by the partition
count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import null_safe_match
from starmart.session import new_run_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, key: str, order_cols: Sequence[str] | None = None,
                base: int | Column = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` = base + 1 .. base + n.

    With ``order_cols`` (a total order over distinct rows) the numbering follows that
    order and is the same on every run and partitioning. Without it, rows are numbered
    in scan order, which is stable only when ``df`` reads files directly. Ordered rows are
    written once: counting and numbering must see the same partitions, or keys could repeat.
    """
    if order_cols:
        df = df.repartitionByRange(_partitions(df, num_partitions), *_order(order_cols)) \
               .sortWithinPartitions(*_order(order_cols))
    tagged = df.withColumn("_row_id", F.monotonically_increasing_id())
    if order_cols:
        path = new_run_dir(df.sparkSession, "numbering")
        tagged.write.mode("overwrite").parquet(path)
        tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    part = F.shiftright("_row_id", _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    start = base if isinstance(base, Column) else F.lit(base)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), part == offsets["_part"])
        .withColumn(key, (start + F.col("_offset") + local + F.lit(1)).cast("bigint"))
        .drop("_row_id", "_part", "_offset")
    )


def first_seen_keys(rows: DataFrame, attributes: Sequence[str], key: str,
                    batch_col: str = "batch_date") -> DataFrame:
    """Key map for members of all batches at once.

    A member is a distinct attribute tuple (NULL equal to NULL). Members are numbered in
    order of (first batch holding them, tuple), so every member first seen in a later batch
    gets a larger key than all members of earlier batches, exactly as numbering batch by
    batch above the current maximum would.
    """
    members = rows.groupBy(*attributes).agg(F.min(batch_col).alias("_first_batch"))
    keyed = number_rows(members, key, ["_first_batch", *attributes])
    return keyed.select(key, *attributes, F.col("_first_batch").alias("first_batch"))


def assign_keys(staged: DataFrame, existing: DataFrame, attributes: Sequence[str], key: str) -> DataFrame:
    """Keys for one batch's distinct members: reuse existing keys, number new members above the maximum.

    ``existing`` is the key map so far (``key`` plus the attributes). Returns the batch's
    members with their keys. Matching is NULL-safe, so a member with a NULL field keeps its key.
    The members are written once, as the batch they come from is many times larger.
    """
    m, e = staged.select(*attributes).distinct().alias("m"), existing.withColumn("_known", F.lit(True)).alias("e")
    matched = m.join(e, null_safe_match(m, e, attributes), "left").select(f"e.{key}", *[f"m.{c}" for c in attributes], "_known")
    path = new_run_dir(staged.sparkSession, "members")
    matched.write.mode("overwrite").parquet(path)
    members = staged.sparkSession.read.schema(matched.schema).parquet(path)
    top = existing.agg(F.max(key)).first()[0] or 0  # one scalar reaches the driver
    numbered = number_rows(members.where("_known IS NULL").select(*attributes), key, list(attributes), base=int(top))
    return members.where("_known").select(key, *attributes).unionByName(numbered.select(key, *attributes))
