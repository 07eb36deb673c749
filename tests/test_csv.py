"""The CSV line parser against a plain-Python reading of the same rules."""

import datetime as dt
import re

from pyspark.sql import functions as F

from starmart.plans.ingest import csv_quarantine, land_csv_as_parquet, land_lines, reprocess_quarantine
from starmart.schemas import BRONZE_COLUMNS
from starmart.sources.csv_lines import HEADER, parse_lines, read_csv_lines
from starmart.sources.tables import read_table


def split_fields(text):
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    buf.append('"'); j += 2
                elif text[j] == '"':
                    j += 1; break
                else:
                    buf.append(text[j]); j += 1
            k = text.find(",", j)
            k = n if k < 0 else k
            fields.append("".join(buf) + text[j:k]); i = k
        else:
            k = text.find(",", i)
            k = n if k < 0 else k
            fields.append(text[i:k] if k > i else None); i = k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def _int(t):
    return re.fullmatch(r"[+-]?[0-9]+", t) is not None and -2**31 <= int(t) < 2**31


def _ts(t):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", t)
    if not m:
        return False
    try:
        dt.datetime(*map(int, m.groups()))
        return True
    except ValueError:
        return False


def _date(t):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return False
    try:
        dt.date.fromisoformat(t)
        return True
    except ValueError:
        return False


CHECKS = [("order_id", _int, "bad_order_id"), ("order_datetime", _ts, "bad_order_datetime"),
          ("total_quantity", _int, "bad_quantity"),
          ("total_amount", lambda t: re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", t) is not None, "bad_amount"),
          ("birthdate", _date, "bad_birthdate")]


def reason(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == HEADER or text == "":
        return "skip"
    f = split_fields(text)
    if len(f) != 16:
        return "field_count"
    for col, ok, label in CHECKS:
        v = f[BRONZE_COLUMNS.index(col)]
        if v not in (None, "") and not ok(v):
            return label
    return None


def test_parser_agrees_with_plain_reading(spark, sf001):
    lines = read_table(spark, sf001, "csv_export_lines")
    got = {(r.file_name, r.line_no): r.reason for r in parse_lines(lines).collect()}
    want = {}
    for r in lines.collect():
        why = reason(r.line)
        if why != "skip":
            want[(r.file_name, r.line_no)] = why
    assert got == want


def test_odd_lines(spark):
    # Made-up lines for the test: quoted commas, doubled quotes, an unclosed quote, a CR, bad values.
    good = '7,2024-4-3 7:5:9,abc-00001,"lamp, ""big""",Acme,Furniture,2,12.5,"1 Main St, Apt 2",Lyon,Rhone,France,Ann Lee,Single,Female,1990-12-31\r'
    rows = [("f.csv", 1, HEADER), ("f.csv", 2, good), ("f.csv", 3, ""),
            ("f.csv", 4, good.replace("12.5", "$12.50")), ("f.csv", 5, good.replace("2024-4-3", "2024-2-30")),
            ("f.csv", 6, '8,2024-4-3 7:5:9,"unclosed, field'), ("f.csv", 7, good.replace(",2,12.5", ",N/A,12.5")),
            ("f.csv", 8, good.replace("1990-12-31", "12/31/1990")), ("f.csv", 9, good.replace(",2,12.5", ",,12.5"))]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")
    out = {r.line_no: r for r in parse_lines(lines).collect()}
    assert sorted(out) == [2, 4, 5, 6, 7, 8, 9]
    assert out[2].reason is None and out[2].name == 'lamp, "big"' and out[2].address == "1 Main St, Apt 2"
    assert out[2].order_datetime == dt.datetime(2024, 4, 3, 7, 5, 9) and abs(out[2].total_amount - 12.5) < 1e-6
    assert [out[i].reason for i in (4, 5, 6, 7, 8, 9)] == [
        "bad_amount", "bad_order_datetime", "field_count", "bad_quantity", "bad_birthdate", None]
    assert out[9].total_quantity is None


def test_landing_and_quarantine_partition_every_line(spark, sf001):
    landed = land_csv_as_parquet(spark, sf001)
    rejected = csv_quarantine(spark, sf001)
    lines = read_table(spark, sf001, "csv_export_lines")
    data = lines.where((F.regexp_replace("line", "\r$", "") != HEADER) & (F.regexp_replace("line", "\r$", "") != ""))
    assert landed.count() + rejected.count() == data.count()
    assert landed.join(rejected, (landed.source_file == rejected.file_name) & (landed.line_no == rejected.line_no)).count() == 0


def test_quarantined_lines_are_landed_once(spark, tmp_path):
    good = "1,2024-4-3 7:5:9,abc-00001,lamp,Acme,Toys,1,2.5,1 Main St,Lyon,Rhone,France,Ann Lee,Single,Female,1990-12-31"
    lines = [  # made up for the test
        good, good.replace(",1,2.5,", ",N/A,$2.5,"), good.replace("2.5", '"$12,50"'),
        good.replace("2024-4-3 7:5:9", "30/01/2024 10:05").replace("1990-12-31", "12/31/1990"),
        good.replace("2024-4-3 7:5:9", "2024-02-30 1:1:1"), good.replace("1990-12-31", "31/12/1990"), "1,2024-4-3 7:5:9",
        good.replace("2.5", "$")]
    rows = spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines, 2)], "file_name string, line_no int, line string")
    landing, first, second, third = (str(tmp_path / n) for n in ("landing", "first", "second", "third"))
    land_lines(rows, landing, first)
    recovered, remaining = reprocess_quarantine(spark, landing, first, second)
    got = {r.line_no: r for r in recovered.collect()}
    assert sorted(got) == [3, 4, 5]
    assert (got[3].total_quantity, got[3].total_amount, got[4].total_amount) == (None, 2.5, 12.5)
    assert (str(got[5].order_datetime), str(got[5].birthdate)) == ("2024-01-30 10:05:00", "1990-12-31")
    assert sorted(r.line_no for r in remaining.collect()) == [6, 7, 8, 9]
    for quarantine, after in ((second, third), (first, str(tmp_path / "again"))):  # nothing new, and a broken-off run again
        reprocess_quarantine(spark, landing, quarantine, after)
        assert sorted(r.line_no for r in spark.read.parquet(landing).collect()) == [2, 3, 4, 5]


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, tmp_path):
    texts = {"a.csv": [f"line {i}" for i in range(500)], "b.csv": ["x\r", "", "y"]}
    (tmp_path / "raw").mkdir()
    for name, lines in texts.items():
        (tmp_path / "raw" / name).write_bytes("\n".join(lines).encode())
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "700b")
    try:
        rows = read_csv_lines(spark, str(tmp_path / "raw")).collect()
    finally:
        spark.conf.set(setting, before)
    want = [(f"raw/{name}", i, line) for name, lines in texts.items() for i, line in enumerate(lines, start=1)]
    assert sorted((r.file_name, r.line_no, r.line) for r in rows) == want


def test_corrected_file_leaves_nothing_of_its_earlier_version(spark, tmp_path):
    """Made-up files: one loses its only bad line, one its only good line, one is not delivered again."""
    good = "1,2024-4-3 7:5:9,abc-00001,lamp,Acme,Toys,1,2.5,1 Main St,Lyon,Rhone,France,Ann Lee,Single,Female,1990-12-31"
    header = ",".join(BRONZE_COLUMNS)
    versions = [
        {"raw/a 1.csv": [header, good, "cut,short"], "raw/b=2.csv": [header, good], "raw/c.csv": [header, good, "cut"]},
        {"raw/a 1.csv": [header, good], "raw/b=2.csv": [header, "cut,short"]}]
    for files in versions:
        rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
        landed, rejected = land_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"),
                                      str(tmp_path / "landing"), str(tmp_path / "quarantine"))
    assert sorted((r.source_file, r.line_no) for r in landed.collect()) == [("raw/a 1.csv", 2), ("raw/c.csv", 2)]
    assert sorted((r.file_name, r.line_no) for r in rejected.collect()) == [("raw/b=2.csv", 2), ("raw/c.csv", 3)]
