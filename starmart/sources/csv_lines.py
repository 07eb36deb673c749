"""Parsing raw CSV export lines into typed bronze rows, or the reason a line is rejected.

Each line is parsed on its own with built-in regular-expression functions, so the work stays
inside the JVM and splits across any number of tasks. Rules: a trailing carriage return is
removed; header and empty lines are skipped; fields split on commas; a field that starts with
a double quote runs to its closing quote (doubled quotes mean one quote) and may hold commas;
an unclosed quote runs to the line's end; an empty unquoted field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import parse_utc_timestamp
from starmart.schemas import BRONZE_COLUMNS, BRONZE_FIELDS
from starmart.session import new_run_dir

HEADER = ",".join(BRONZE_COLUMNS)

# One match per field of a line with a comma put before it: a quoted field (possibly unclosed, possibly followed by stray text) or
# a run of non-commas. Possessive quantifiers keep long fields from deep regex backtracking.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*|[^,]*)'
_QUOTED_BODY = r'^"((?:[^"]++|"")*+)'
_AFTER_CLOSE = r'^"(?:[^"]++|"")*+"(.*)$'

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Rejection reasons, checked in this order after the field count.
REASON_COLUMNS = [
    ("order_id", "bad_order_id"), ("order_datetime", "bad_order_datetime"),
    ("total_quantity", "bad_quantity"), ("total_amount", "bad_amount"), ("birthdate", "bad_birthdate"),
]


# Number and date forms of other countries that some exports hold, each with the same value in the feed's own form.
FOREIGN_FORMS = {
    "total_quantity": [(r"^N/A$", "")],
    "total_amount": [(r"^\$(?=.)", ""), (r"^([+-]?[0-9]*),([0-9]*)$", "$1.$2")],
    "order_datetime": [(r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$", "$3-$2-$1 $4:$5:0")],
    "birthdate": [(r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2")],
}


def _unquote(field: Column) -> Column:
    body = F.replace(F.regexp_extract(field, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_extract(field, _AFTER_CLOSE, 1)
    return (F.when(field.startswith('"'), F.concat(body, rest))
            .when(field == F.lit(""), F.lit(None).cast("string"))
            .otherwise(field))


def _typed(text: Column, name: str) -> tuple[Column, Column]:
    """(typed value, parses) for one field's text; empty text is NULL and parses."""
    t = F.nullif(text, F.lit(""))
    if name in ("order_id", "total_quantity"):
        value = F.when(t.rlike(INT_PATTERN), t.try_cast("int"))
    elif name == "total_amount":
        value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))
    elif name == "order_datetime":
        value = F.when(t.rlike(DATETIME_PATTERN), parse_utc_timestamp(t))
    elif name == "birthdate":
        value = F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    else:
        return text, F.lit(True)
    return value, t.isNull() | value.isNotNull()


def _computed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``name`` = expr behind a generator, so that later projections referencing it many
    times read the value instead of re-evaluating the expression."""
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def parse_lines(lines: DataFrame, foreign: bool = False) -> DataFrame:
    """Parse (file_name, line_no, line) rows; ``foreign`` also accepts the forms in ``FOREIGN_FORMS``.

    Returns one row per data line (header and empty lines dropped) with ``reason`` (NULL when
    the line is accepted) and the 16 typed bronze columns.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    # Parsing is CPU-bound: a small table with fewer scan tasks than cores is spread over them first.
    # Lines carry their own file and number.
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores)
    base = lines.select("file_name", "line_no", "line", text.alias("_text")) \
        .where((F.col("_text") != F.lit(HEADER)) & (F.col("_text") != F.lit("")))
    fields = _computed_once(base, F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(FIELD_PATTERN), 1), "_f")
    values = _computed_once(fields, F.transform("_f", _unquote), "_v")
    typed_cols, ok = [], {}
    for i, (name, _) in enumerate(BRONZE_FIELDS):
        field = F.get(F.col("_v"), i)
        for pattern, own in FOREIGN_FORMS.get(name, []) if foreign else []:
            field = F.regexp_replace(field, pattern, own)
        value, parses = _typed(field, name)
        typed_cols.append(value.alias(name))
        ok[name] = parses
    reason = F.when(F.size("_f") != F.lit(len(BRONZE_FIELDS)), F.lit("field_count"))
    for name, label in REASON_COLUMNS:
        reason = reason.when(~ok[name], F.lit(label))
    return values.select("file_name", "line_no", "line", reason.alias("reason"), *typed_cols)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV export files as (file_name, line_no, line), one row per line of each file.

    Many tasks read a large file in blocks. A line's number is its place in its block after the lines of
    the file's earlier blocks; the lines are written once with their places, then numbered from that copy.
    ``file_name`` is the file's name with that of its folder.
    """
    placed = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    copy = f"{new_run_dir(spark, 'lines')}/placed"
    placed.write.parquet(copy)
    placed = spark.read.schema(placed.schema).parquet(copy)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return placed.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")
