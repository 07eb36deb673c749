import datetime as dt

from pyspark.sql import functions as F

from starmart.plans.reports import customer_demographics, monthly_sales
from starmart.plans.star import Star
from starmart.schemas import CUSTOMER, PRODUCT
from tests.fixtures import edge_feed


def _star(spark):
    return Star(edge_feed(spark), dt.date(2024, 6, 30))


def test_customer_keys_names_and_ages(spark):
    rows = {r.customer_id: r for r in _star(spark).dim_customers().collect()}
    assert [(k, rows[k].first_name, rows[k].last_name, rows[k].age, rows[k].age_group) for k in sorted(rows)] == [
        (1, "Ann", "Lee", 34, "Young Adults"),
        (2, "Cy", None, 17, "Teens"),
        (3, "Di", "Ray", None, "Senior Adults"),
        (4, "Dr.", "Bo", 50, "Senior Adults"),
        (5, "Al", "Abe", 35, "Middle-Aged Adults"),
    ]


def test_customer_change_feed_counts(spark):
    changes = _star(spark).changes(CUSTOMER).groupBy("_commit_version", "_change_type").count().collect()
    got = {(r._commit_version, r._change_type): r["count"] for r in changes}
    assert got == {(1, "insert"): 4, (2, "insert"): 1, (2, "update_preimage"): 1, (2, "update_postimage"): 1}


def test_product_cost(spark):
    star = _star(spark)
    rows = {r.product_id: (r.product_code, r.product_cost) for r in star.dim_products().collect()}
    assert rows[1] == ("ABC-00001", 50.0)
    assert rows[2][0] == "ABC-00001" and abs(rows[2][1] - 43.64) < 1e-4
    assert rows[3] == ("XYZ-00002", None)
    batch1 = Star(edge_feed(spark).where(F.col("landed_at") < F.lit(dt.datetime(2024, 5, 1))))
    assert {r.product_id: r.product_cost for r in batch1.dim_products().collect()}[2] == 30.0


def test_demographics_shares(spark):
    star = _star(spark)
    got = {(r.country, r.age_group, r.gender): (r.customer_count, r.order_count, r.total_revenue, r.revenue_pct_share)
           for r in customer_demographics(star.facts(), star.dim_customers(), star.dim_geo()).collect()}
    assert got == {
        ("France", "Young Adults", "Female"): (1, 2, 400.0, 57.14),
        ("France", "Senior Adults", "Male"): (1, 1, 50.0, 7.14),
        ("France", "Teens", "Other"): (1, 1, 50.0, 7.14),
        ("Spain", "Middle-Aged Adults", "Male"): (1, 1, 30.0, 100.0),
    }


def test_monthly_sales_both_rules(spark):
    star = _star(spark)
    facts, geo = star.facts(), star.dim_geo()
    first_day = [(r.country, r.month.date(), r.order_count, r.new_customers, r.total_revenue, r.revenue_mom_growth)
                 for r in monthly_sales(facts, geo).collect()]
    assert first_day == [
        ("France", dt.date(2024, 4, 1), 4, 1, 400.0, None),
        ("France", dt.date(2024, 6, 1), 1, 1, 300.0, -25.0),
        ("Spain", dt.date(2024, 6, 1), 1, 0, 30.0, None),
    ]
    first_month = [r.new_customers for r in monthly_sales(facts, geo, rule="first_month").collect()]
    assert first_month == [3, 0, 1]


def test_facts_keep_every_row_and_null_keys(spark):
    facts = _star(spark).facts().collect()
    assert len(facts) == 6 and len({f.order_id for f in facts}) == 6
    assert sum(1 for f in facts if f.customer_key is None) == 1
    safe = _star(spark).facts(null_safe=True).collect()
    assert all(f.customer_key is not None for f in safe)


def test_product_members_keep_case(spark):
    keys = {r.product_code: r.product_key for r in _star(spark).keymap(PRODUCT).collect()}
    assert keys == {"ABC-00001": 1, "abc-00001": 2, "xyz-00002": 3}
