"""CSV exports written and read in parts by many tasks."""

import datetime as dt

from starmart.plans.ingest import denormalize, export_csv
from starmart.schemas import BRONZE_COLUMNS
from starmart.sources.csv_export import read_export_csv, read_records
from starmart.sources.generate import generate_transactions

SCHEMA = ("order_id BIGINT, order_datetime TIMESTAMP, product_code STRING, name STRING, brand STRING, category STRING, "
          "total_quantity INT, total_amount FLOAT, address STRING, city STRING, state STRING, country STRING, full_name STRING, "
          "marital_status STRING, gender STRING, birthdate DATE")


def _rows(n):
    streets = ["1 Main St", 'a "b", c', "two\nlines", 'x\n"\n\n"y', "é", None, " spaced ", "return\rhere"]
    return [(i, dt.datetime(2024, 4, 1, 7, 5, 9), "abc-00001", "lamp", "Acme", "Toys", 1, 2.5, streets[i % len(streets)], None,
             "Rhone", "France", "Ann Lee", "Single", "Female", dt.date(1990, 12, 31)) for i in range(n)]


def test_export_is_read_in_blocks_and_keeps_fields_with_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame(_rows(400), SCHEMA).repartition(5)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "900b")
    try:
        for _ in range(2):  # the second export replaces the first
            path = export_csv(rows, str(tmp_path))
        got = read_export_csv(spark, path)
        assert got.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == _rows(400)
        assert read_records(spark, path).count() == 400
    finally:
        spark.conf.set(setting, before)
    text = open(path, newline="").read()
    assert path.endswith("/2024-04-01_transactions.csv") and text.startswith(",".join(BRONZE_COLUMNS) + "\n")
    assert text.count("order_id") == 1 and [p.name for p in tmp_path.glob("[!.]*")] == ["2024-04-01_transactions.csv"]


def test_generated_export_is_written_by_several_tasks(spark, tmp_path):
    tables = generate_transactions(spark, 300, 20, dt.date(2024, 4, 1), 42)
    rows = denormalize(*[tables[t] for t in ("src_orders", "src_customers", "src_products", "src_locations")]).repartition(4, "order_id")
    got = read_export_csv(spark, export_csv(rows, str(tmp_path)))
    assert got.exceptAll(rows).isEmpty() and got.count() == 300
