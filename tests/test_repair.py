"""Gaps in landed rows are filled; rows without a gap are not moved for it."""

from starmart.plans.repair import fill_incomplete
from tests.fixtures import EDGE_ROWS, edge_feed
from starmart.schemas import LANDED_COLUMNS, LANDED_SCHEMA


def test_only_rows_with_gaps_are_joined(spark):
    gap = dict(zip(LANDED_COLUMNS, EDGE_ROWS[0])) | {"city": None, "gender": None}
    out = fill_incomplete(edge_feed(spark).union(spark.createDataFrame([tuple(gap.values())], LANDED_SCHEMA)))
    rows = out.collect()
    assert len(rows) == len(EDGE_ROWS) + 1
    assert [(r.city, r.gender) for r in rows if r.location_filled and r.customer_filled] == [("Lyon", "Female")]
    assert sum(r.location_filled or r.customer_filled or r.product_filled for r in rows) == 1
    plan = out._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Join" not in plan.children().last().toString()
