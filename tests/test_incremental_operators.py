"""The batch-by-batch operators agree with the one-pass backfill."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.batches import batch_table, with_batch_date
from starmart.operators.changes import changes_since, high_water_mark, rebuild_from_changes
from starmart.operators.keys import assign_keys
from starmart.operators.upsert import upsert_audited
from starmart.plans.star import Star
from starmart.schemas import CUSTOMER
from starmart.sources.tables import read_transactions

SILVER = ("customer_key BIGINT, full_name STRING, marital_status STRING, gender STRING, birthdate DATE, "
          "created_at TIMESTAMP, updated_at TIMESTAMP")


def _replay(spark, rows, n_batches):
    tagged = with_batch_date(rows)
    batches = batch_table(rows).orderBy("version").collect()[:n_batches]
    silver = spark.createDataFrame([], SILVER)
    feeds = []
    for b in batches:
        batch = tagged.where(F.col("batch_date") == F.lit(b.batch_date))
        staged = assign_keys(batch, silver.select(CUSTOMER.key, *CUSTOMER.attributes), CUSTOMER.attributes, CUSTOMER.key)
        silver, changes = upsert_audited(silver, staged, CUSTOMER.key, CUSTOMER.attributes, F.lit(b.batch_ts), b.version)
        silver = spark.createDataFrame(silver.collect(), SILVER)
        feeds.append(changes.collect())
    return silver, [r for f in feeds for r in f], batches


def test_batch_by_batch_merge_matches_backfill(spark, sf0001):
    rows = read_transactions(spark, sf0001)
    silver, feed, batches = _replay(spark, rows, 4)
    last = batches[-1].batch_date
    star = Star(rows.where(F.col("landed_at") < F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time(),
                                                                            dt.timezone.utc))))
    want = {tuple(r) for r in star.snapshot(CUSTOMER).collect()}
    got = {tuple(r) for r in silver.collect()}
    assert got == want
    want_feed = sorted(tuple(r) for r in star.changes(CUSTOMER).collect())
    assert sorted(tuple(r) for r in feed) == want_feed


def test_keys_are_stable_and_increase_by_batch(spark, sf0001):
    rows = read_transactions(spark, sf0001)
    silver, _, _ = _replay(spark, rows, 3)
    snap = silver.collect()
    assert len({r.customer_key for r in snap}) == len(snap)
    by_created = sorted(snap, key=lambda r: r.customer_key)
    assert [r.created_at for r in by_created] == sorted(r.created_at for r in by_created)


def test_replaying_a_batch_changes_nothing(spark, sf0001):
    rows = read_transactions(spark, sf0001)
    tagged = with_batch_date(rows)
    b = batch_table(rows).orderBy("version").first()
    batch = tagged.where(F.col("batch_date") == F.lit(b.batch_date))
    empty = spark.createDataFrame([], SILVER)
    staged = assign_keys(batch, empty.select(CUSTOMER.key, *CUSTOMER.attributes), CUSTOMER.attributes, CUSTOMER.key)
    once, _ = upsert_audited(empty, staged, CUSTOMER.key, CUSTOMER.attributes, F.lit(b.batch_ts), 1)
    once = spark.createDataFrame(once.collect(), SILVER)
    again_keys = assign_keys(batch, once.select(CUSTOMER.key, *CUSTOMER.attributes), CUSTOMER.attributes, CUSTOMER.key)
    twice, _ = upsert_audited(once, again_keys, CUSTOMER.key, CUSTOMER.attributes, F.lit(b.batch_ts), 1)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_change_feed_rebuilds_snapshot_and_lagging_consumer(spark, sf0001):
    star = Star.load(spark, sf0001)
    feed = star.changes(CUSTOMER)
    assert sorted(map(tuple, rebuild_from_changes(feed, CUSTOMER.key).collect())) == \
        sorted(map(tuple, star.snapshot(CUSTOMER).collect()))
    empty = spark.createDataFrame([], SILVER)
    mark = high_water_mark(empty)
    assert mark.year == 1900
    caught_up = changes_since(feed, mark, CUSTOMER.key)
    assert caught_up.count() == caught_up.select(CUSTOMER.key).distinct().count() == star.snapshot(CUSTOMER).count()


def test_members_are_taken_from_their_batch_once(spark, tmp_path):
    members = "full_name STRING, marital_status STRING, gender STRING, birthdate DATE"
    born = dt.date(1990, 12, 31)
    ann, bo, cy = ("Ann Lee", None, "Female", born), ("Bo Chen", "Single", "Male", born), ("Cy Diaz", "Single", None, None)
    spark.createDataFrame([cy, ann, bo, ann, bo], members).write.parquet(str(tmp_path / "batch"))
    known = spark.createDataFrame([(7, *ann), (9, "Di Fox", "Single", "Female", born)], f"customer_key BIGINT, {members}")
    staged = assign_keys(spark.read.parquet(str(tmp_path / "batch")), known, CUSTOMER.attributes, CUSTOMER.key)
    assert {tuple(r) for r in staged.collect()} == {(7, *ann), (10, *bo), (11, *cy)}
    assert not [f for f in staged.inputFiles() if "/batch/" in f]  # later steps no longer read the whole batch
