"""Writing and reading headered CSV export files in the raw feed's text layout."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import parse_utc_timestamp, utc_date
from starmart.schemas import BRONZE_COLUMNS

_MICROS_PER_SECOND = 1_000_000


def unpadded_time_text(ts: str | Column) -> Column:
    """'yyyy-MM-dd H:m:s' in UTC, hour, minute and second without zero padding."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.pmod(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_SECOND)), F.lit(86_400))
    hms = F.concat_ws(":", (secs / 3600).cast("int").cast("string"),
                      (F.pmod(secs, 3600) / 60).cast("int").cast("string"), F.pmod(secs, 60).cast("string"))
    return F.concat(F.date_format(utc_date(c), "yyyy-MM-dd"), F.lit(" "), hms)


def to_export_text(rows: DataFrame) -> DataFrame:
    """The 16 bronze columns rendered as the export's text fields."""
    return rows.select(
        F.col("order_id").cast("string").alias("order_id"),
        unpadded_time_text("order_datetime").alias("order_datetime"),
        "product_code", "name", "brand", "category",
        F.col("total_quantity").cast("string").alias("total_quantity"),
        F.col("total_amount").cast("decimal(18,2)").cast("string").alias("total_amount"),
        "address", "city", "state", "country", "full_name", "marital_status", "gender",
        F.date_format("birthdate", "yyyy-MM-dd").alias("birthdate"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _join_files(spark: SparkSession, first_line: str, parts: list, target) -> None:
    """One file of a first line and all parts: the file system links them together if it can, else their bytes are copied."""
    jvm = spark.sparkContext._jvm
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    links = fs.hasPathCapability(target, "fs.capability.paths.concat")
    out = fs.create(target, True)
    try:
        out.write(bytearray(f"{first_line}\n".encode()))
        for part in [] if links else parts:
            source = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    if links and parts:
        paths = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            paths[i] = part
        fs.concat(target, paths)


def write_single_csv(rows: DataFrame, folder: str, file_name: str) -> str:
    """Write rows as one headered CSV file ``folder/file_name``, replacing an earlier one.

    Many tasks write parts of the file, which are then joined. The file is made beside the target and
    renamed into place.
    """
    spark = rows.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:8]}"
    (to_export_text(rows).write.mode("overwrite")
     .option("header", False).option("quote", '"').option("escape", '"').option("emptyValue", '""').option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(staging))
    fs, staged, jvm = _fs(spark, staging)
    parts = sorted((s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    whole = jvm.org.apache.hadoop.fs.Path(staged, "whole")
    _join_files(spark, ",".join(BRONZE_COLUMNS), parts, whole)
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(whole, target, options)  # replaces the file of an earlier export
    fs.delete(staged, True)  # the staging folder made above
    return f"{folder.rstrip('/')}/{file_name}"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The CSV records of files as text (``record``), without each file's first one, the header.

    Many tasks read a large file in blocks. A record goes on in the next line, maybe in the next block,
    as long as the number of quotes since the file's start is odd.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        F.pmod(F.length(F.regexp_replace("value", '[^"]+', "")), F.lit(2)).alias("odd"))
    so_far = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each block
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd")).select(
        "file", "block", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("before"))
    before = F.col("before") + F.sum("odd").over(so_far)
    counted = lines.join(F.broadcast(blocks.withColumnRenamed("odd", "_in_block")), ["file", "block"]).select(
        "file", "block", "place", "line", (F.pmod(before, F.lit(2)) == 1).alias("goes_on"),
        (F.pmod(before - F.col("odd"), F.lit(2)) == 0).alias("begins"))
    first = lines.groupBy("file").agg(F.min(F.struct("block", "place"))["place"].alias("place"))
    single = counted.where("begins AND NOT goes_on AND line <> ''").select("file", "place", F.col("line").alias("record"))
    # The few records of several lines are put together. Lines at a block's start can belong to one begun in an earlier block.
    pieces = counted.where("goes_on OR NOT begins").withColumn("start", F.last(F.when(F.col("begins"), F.col("place")), True).over(so_far))
    begun = pieces.groupBy("file", "block").agg(F.max(F.struct("place", "start"))["start"].alias("start")).select(
        "file", "block", F.last("start", True).over(earlier).alias("_begun"))
    several = (pieces.join(begun, ["file", "block"]).groupBy("file", F.coalesce("start", "_begun").alias("place"))
               .agg(F.array_sort(F.collect_list(F.struct("block", "place", "line")))["line"].alias("_lines"))
               .select("file", "place", F.array_join("_lines", "\n").alias("record")))
    return single.unionByName(several).join(F.broadcast(first), ["file", "place"], "left_anti").select("record")


def read_export_csv(spark: SparkSession, path: str, order_id_type: str = "bigint") -> DataFrame:
    """Read export files back with the bronze types; times are parsed as UTC."""
    raw = read_records(spark, path).select(F.from_csv("record", ", ".join(f"{c} STRING" for c in BRONZE_COLUMNS), {
        "quote": '"', "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}).alias("r")).select("r.*")
    return raw.select(
        F.col("order_id").cast(order_id_type).alias("order_id"),
        parse_utc_timestamp("order_datetime").alias("order_datetime"),
        "product_code", "name", "brand", "category",
        F.col("total_quantity").cast("int").alias("total_quantity"),
        F.col("total_amount").cast("float").alias("total_amount"),
        "address", "city", "state", "country", "full_name", "marital_status", "gender",
        F.to_date("birthdate", "yyyy-MM-dd").alias("birthdate"))
