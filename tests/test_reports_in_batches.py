"""Reports kept batch by batch, and what changes after a month is closed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import demographics, restatements
from starmart.plans.reports import customer_demographics
from starmart.plans.star import Star
from tests.compare import assert_matches, duck
from tests.fixtures import edge_feed

CASES = [
    (demographics.incremental_demographics_refresh, demographics.INCREMENTAL_DEMOGRAPHICS_SQL),
    (restatements.monthly_sales_restatements, restatements.MONTHLY_SALES_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck(data_dir), sql)


def test_demographics_after_every_batch_at_any_date(spark, tmp_path):
    feed = edge_feed(spark)
    parts, state = [feed.where(F.month("landed_at") == month) for month in (4, 6)], str(tmp_path / "buyers")
    ages = set()
    for batch, so_far in ((1, parts[0]), (2, feed), (2, feed), (1, feed)):
        demographics.add_batches(parts[batch - 1].withColumn("batch", F.lit(batch).cast("long")), state)
        for as_of in (dt.date(2024, 6, 30), dt.date(2040, 1, 1)):
            star = Star(so_far, as_of)
            want = sorted(map(str, customer_demographics(star.facts(), star.dim_customers(), star.dim_geo()).collect()))
            assert sorted(map(str, demographics.stored_demographics(spark, state, as_of).collect())) == want != []
            ages.add(str(want))
    assert len(ages) == 4
    assert demographics.stored_demographics(spark, state, dt.date(2024, 6, 30), up_to=1).agg(F.sum("order_count")).first()[0] == 3
