"""Feeds of any number of batches, late facts and clock zones give the same warehouse."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from starmart.operators.changes import high_water_mark
from starmart.operators.facts import write_fact_partitions
from starmart.operators.keys import number_rows
from starmart.plans.incremental import apply_batch, incremental_monthly_sales_refresh, stored_summary
from starmart.plans.reports import monthly_sales, monthly_sales_report
from starmart.plans.star import Star
from starmart.sources.csv_lines import parse_lines
from tests.fixtures import edge_feed


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_incremental_summary_equals_the_full_report(spark, tmp_path, batches):
    feed = edge_feed(spark)
    feed = feed.where(F.month("landed_at") == 4) if batches == 1 else feed
    if batches == 4:
        feed = feed.withColumn("landed_at", F.col("landed_at") + F.expr("make_interval(0, 0, 0, total_quantity % 2)"))
    feed.write.parquet(str(tmp_path / "raw_transactions.parquet"))
    want = sorted(map(str, monthly_sales_report(spark, str(tmp_path)).collect()))
    assert sorted(map(str, incremental_monthly_sales_refresh(spark, str(tmp_path)).collect())) == want != []


def test_summary_after_every_batch_and_repeats(spark, tmp_path):
    """A late order on the first of a month makes an earlier customer new, also in months without new facts."""
    feed = edge_feed(spark)
    late = feed.where("full_name = 'Dr. Bo Chen'").withColumn("order_datetime", F.expr("timestamp'2024-03-01 12:00:00'"))
    parts, state = [feed.where(F.month("landed_at") == 4), feed.where(F.month("landed_at") == 6), late], str(tmp_path / "state")

    def report(rows):
        star = Star(rows)
        return sorted(map(str, monthly_sales(star.facts(), star.dim_geo()).collect()))

    wants = [report(parts[0]), report(feed), report(feed.unionByName(late))]
    assert len({str(w) for w in wants}) == 3
    for batch in (0, 1, 2, 2, 1):
        apply_batch(parts[batch], state, batch)
        assert sorted(map(str, stored_summary(spark, state, batch).collect())) == wants[batch]
    assert sorted(map(str, stored_summary(spark, state, 2).collect())) == wants[2]


def test_late_facts_join_their_day_and_a_batch_can_be_written_again(spark, tmp_path):
    types = "order_id BIGINT, order_date DATE"
    day = dt.date(2024, 4, 1)
    path = str(tmp_path / "facts")
    for batch, ids in ((1, [1, 2]), (2, [3]), (2, [3])):
        write_fact_partitions(spark.createDataFrame([(i, day) for i in ids], types), path, batch)
    assert sorted(r.order_id for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_keys_are_unique_without_reused_exchanges(spark):
    rows = spark.range(20_000).select((F.xxhash64("id") % 1_000_003).alias("v")).distinct()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        keys = [r.key for r in number_rows(rows, "key", ["v"], num_partitions=16).orderBy("v").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert keys == list(range(1, len(keys) + 1))


def test_high_water_mark_does_not_depend_on_the_clock_zone(spark):
    table = spark.sql("SELECT timestamp_micros(1714521600123456) AS updated_at")
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    try:
        mark = high_water_mark(table)
        assert mark == dt.datetime(2024, 5, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)
        assert table.where(F.col("updated_at") == F.lit(mark)).count() == 1
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_csv_line_with_an_empty_first_field_is_accepted(spark):
    line = ',2024-4-3 7:5:9,abc-00001,lamp,Acme,Toys,1,2.5,"1 Main St, Apt 2",Lyon,Rhone,France,Ann Lee,Single,Female,1990-12-31'
    row = parse_lines(spark.createDataFrame([("f", 2, line)], "file_name string, line_no int, line string")).first()
    assert (row.reason, row.order_id, row.product_code, row.address) == (None, None, "abc-00001", "1 Main St, Apt 2")
