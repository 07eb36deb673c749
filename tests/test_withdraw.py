"""Withdrawn files leave a warehouse as if they had never been loaded."""

import glob
import os

from pyspark.sql import functions as F

from starmart.plans import raw_files, withdraw
from starmart.plans.ingest import land_lines
from starmart.plans.quality import repeated_files
from starmart.plans.refresh import refresh
from starmart.plans.reports import DEMOGRAPHICS_VIEW, MONTHLY_SALES_VIEW, customer_demographics, monthly_sales
from starmart.plans.star import AS_OF, Star
from starmart.schemas import BRONZE_COLUMNS, PRODUCT
from tests.fixtures import edge_feed


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(root):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/gold/fact_order/*/*/*.parquet")}


def _is_like(spark, feed):
    star = Star(feed)
    facts = star.facts()
    prices = ["name", "brand", "category", "product_code", "product_cost"]
    assert set(_rows(star.dim_products().select(prices))) <= set(_rows(spark.table("gold.dim_products").select(prices)))
    assert _rows(spark.table(f"gold.{MONTHLY_SALES_VIEW}")) == _rows(monthly_sales(facts, star.dim_geo()))
    assert _rows(spark.table(f"gold.{DEMOGRAPHICS_VIEW}")) == _rows(customer_demographics(facts, star.dim_customers(), star.dim_geo()))


def test_a_repeated_file_is_taken_back_out(spark, tmp_path, monkeypatch):
    root, landing = str(tmp_path / "warehouse"), str(tmp_path / "landing")
    feed = edge_feed(spark)
    first, second = (feed.where(F.month("landed_at") == month) for month in (4, 6))
    undated = second.withColumn("order_datetime", F.lit(None).cast("timestamp")).withColumn("total_amount", F.lit(None).cast("float")).limit(1)
    for run, arrivals in enumerate(([first, undated], [second, first]), start=1):
        for rows in arrivals:
            rows.select(*BRONZE_COLUMNS).coalesce(1).write.mode("append").parquet(landing)
        refresh(spark, root, landing, run, AS_OF)
    repeated = repeated_files(spark.table("bronze.transactions_raw"))
    assert repeated.count() == 1
    facts, files = _rows(spark.table("gold.fact_order").drop("run_id")), _files(root)

    with monkeypatch.context() as broken:  # an attempt that ends before its tables are shown
        broken.setattr(withdraw.Run, "complete", lambda *_: 1 / 0)
        try:
            withdraw.withdraw_files(spark, root, repeated, 3)
        except ZeroDivisionError:
            pass
    found = withdraw.withdraw_files(spark, root, repeated, 3).orderBy("order_date").collect()
    assert [(r.order_date.day, r.facts_before, r.facts_after, r.amount_before, r.amount_after) for r in found] == [
        (1, 2, 1, 200.0, 100.0), (15, 2, 1, 100.0, 50.0), (20, 2, 1, 100.0, 50.0), (21, 2, 1, 400.0, 200.0)]
    left = _rows(spark.table("gold.fact_order").drop("run_id"))
    assert len(left) == 7 and set(left) < set(facts)
    untouched = {f: t for f, t in files.items() if "run_id=1" in f or "order_date=2024-06" in f}
    assert len(untouched) == 6 and untouched.items() <= _files(root).items()
    _is_like(spark, feed.unionByName(undated))

    assert withdraw.withdraw_files(spark, root, repeated, 4).count() == 0
    assert _rows(spark.table("gold.fact_order").drop("run_id")) == left

    everything = spark.table("bronze.transactions_raw").select("source_file")
    assert withdraw.withdraw_files(spark, root, everything, 4).where("facts_after > 0 OR amount_after IS NOT NULL").count() == 0
    assert spark.table("gold.fact_order").count() == 0
    assert spark.table("gold.dim_products").where("product_cost IS NOT NULL").count() == 0
    second.select(*BRONZE_COLUMNS).coalesce(1).write.mode("append").parquet(landing)
    assert refresh(spark, root, landing, 5, AS_OF) == 2
    assert spark.table("gold.fact_order").agg(F.min("order_id")).first()[0] > len(facts)
    assert spark.table("gold.dim_products").where("product_cost IS NOT NULL").select(*PRODUCT.attributes[1:]).count() == 1


def test_corrected_files_replace_what_was_loaded(spark, tmp_path):
    """Made-up CSV files: one is corrected, one loses all its good lines, one stays."""
    def line(order, amount, day=3):
        return f"{order},2024-4-{day} 7:5:9,abc-00001,lamp,Acme,Toys,1,{amount},1 Main St,Lyon,Rhone,France,Ann Lee,Single,Female,1990-12-31"

    def lines(files):
        rows = [(name, i + 2, text) for name, texts in files.items() for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "file_name string, line_no int, line string")

    root = str(tmp_path)
    loaded = {"raw/a.csv": [line(1, 10.0), line(2, 20.0, 4), "cut"], "raw/b.csv": [line(1, 40.0)], "raw/c.csv": [line(1, 80.0)]}
    land_lines(lines(loaded), f"{root}/landing", f"{root}/quarantine")
    refresh(spark, root, f"{root}/landing", 1, AS_OF)
    corrected = lines({"raw/a.csv": [line(1, 11.0)], "raw/b.csv": ["cut"], "raw/c.csv": [line(1, 80.0)]})
    found = raw_files.replace_files(spark, corrected, root, 2, AS_OF).orderBy("file_name")
    assert [tuple(r) for r in found.collect()] == [("raw/a.csv", 2, 1, 1, 0, 30.0, 11.0), ("raw/b.csv", 1, 0, 0, 1, 40.0, None)]
    amounts = sorted(r.total_amount for r in spark.table("gold.fact_order").collect())
    assert amounts == [11.0, 80.0]
    assert spark.table("gold.dim_products").first().product_cost == 45.5
    assert raw_files.replace_files(spark, corrected, root, 4, AS_OF).count() == 0
    assert sorted(r.total_amount for r in spark.table("gold.fact_order").collect()) == amounts
