"""Global ranks without a single-task window.

``count_below`` gives every row the number of rows with a strictly smaller value. Rows are
first reduced to distinct values with their counts, so a value shared by a third of the
rows is one row. The distinct values are then cut into buckets at approximate quantiles
(the driver sees only the bucket bounds), ranked by a window inside each bucket, and
offset by the counts of all lower buckets (one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_below(df: DataFrame, col: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out`` = number of rows of ``df`` whose ``col`` is strictly smaller (NULLs are ignored).

    There are as many buckets as shuffle partitions unless ``buckets`` says otherwise.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in values.approxQuantile(col, probs, 0.001) if b is not None))
    if bounds:
        arr = F.array(*[F.lit(b).cast(values.schema[col].dataType) for b in bounds])
        bucket = F.aggregate(arr, F.lit(0), lambda acc, b: acc + F.when(b <= F.col(col), 1).otherwise(0))
    else:
        bucket = F.lit(0)
    v = values.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    v = v.withColumn("_below_in_bucket", F.coalesce(F.sum("_cnt").over(within), F.lit(0)))
    sizes = v.groupBy("_bucket").agg(F.sum("_cnt").alias("_size"))
    lower = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(lower), F.lit(0)).alias("_offset"))
    ranked = v.join(F.broadcast(offsets), "_bucket").select(
        col, (F.col("_offset") + F.col("_below_in_bucket")).cast("bigint").alias(out))
    return df.join(ranked, col, "left")
