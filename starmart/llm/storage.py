"""Tables written once to the cluster's shared folder, so that later steps read instead of recompute."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.session import shared_dir


#: Removes the shuffle files of a query when it ends, instead of some time later.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(table: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``table``, written as Parquet below ``spark.checkpoint.dir`` and read back.

    It cuts the lineage: a lost executor costs only a re-read, and the shuffle files behind the table
    go at once. The folder is new for each call and is removed when the Python process ends.
    """
    spark = table.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    atexit.register(_remove, spark, path)
    return spark.read.schema(table.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    if context._jsc is not None:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or that with underscores behind it if ``table`` has such a column already."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name += "_"
    return name
