"""Small hand-built feeds with awkward rows: NULLs, one-word names, titles, case variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import LANDED_SCHEMA

UTC = dt.timezone.utc


def _row(order_id, ts, code, name, brand, cat, qty, amount, addr, city, state, country, full, status, gender, birth,
         source, landed):
    return (order_id, dt.datetime.fromisoformat(ts).replace(tzinfo=UTC), code, name, brand, cat, qty, amount, addr,
            city, state, country, full, status, gender, dt.date.fromisoformat(birth) if birth else None, source,
            dt.datetime.fromisoformat(landed).replace(tzinfo=UTC))


B1 = ("landing/2024-04-22_transactions_001.parquet", "2024-04-22 01:00:00")
B2 = ("landing/2024-06-04_transactions_001.parquet", "2024-06-04 01:00:00")
HOME = ("1 Main St, Apt 2", "Lyon", "Rhone", "France")
LAMP = ("abc-00001", "lamp", "Acme", "Furniture")

EDGE_ROWS = [
    _row(1, "2024-04-01 07:05:09", *LAMP, 2, 100.0, *HOME, "Ann Lee", "Single", "Female", "1990-12-31", *B1),
    _row(2, "2024-04-15 10:00:00", *LAMP, 3, 50.0, *HOME, "Dr. Bo Chen", "Married", "Male", "1974-01-01", *B1),
    _row(3, "2024-04-20 23:59:59", "ABC-00001", "lamp", "Acme", "Furniture", 1, 50.0, *HOME, "Cy", "Divorced", "Other",
         "2007-06-01", *B1),
    _row(4, "2024-04-21 00:00:00", "xyz-00002", "kite", "Zed", "Toys", 0, 200.0, *HOME, "Di Ray", "Single", "Female",
         None, *B1),
    _row(1, "2024-06-03 09:00:00", *LAMP, 5, 300.0, *HOME, "Ann Lee", "Single", "Female", "1990-12-31", *B2),
    _row(1, "2024-06-03 09:30:00", *LAMP, 1, 30.0, "9 Sol Ave", "Vigo", "Galicia", "Spain", "Al Abe", "Married", "Male",
         "1989-07-01", *B2),
]


def edge_feed(spark: SparkSession) -> DataFrame:
    """Two batches: the second reuses a customer, adds one, and repeats a source order id."""
    return spark.createDataFrame(EDGE_ROWS, LANDED_SCHEMA)
