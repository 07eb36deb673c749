import datetime as dt

from pyspark.sql import functions as F

from starmart.plans.propensity import AS_OF, customer_purchase_propensity, purchase_propensity
from starmart.sources.tables import read_transactions

SCHEMA = "full_name string, gender string, birthdate date, order_datetime timestamp"


def _orders(spark, *rows):
    born = dt.date(1990, 1, 1)
    return spark.createDataFrame([(name, "F", born, AS_OF + dt.timedelta(days=days) if days is not None else None) for name, days in rows], SCHEMA)


def test_facts_of_each_customer(spark):
    table = _orders(spark, ("a", -1), ("a", -1), ("a", 0), ("b", -40), ("b", 30), ("c", 2), ("d", None), (None, -3), ("e", -200), ("e", 29.9))
    rows = {r.full_name: r for r in purchase_propensity(table).collect()}
    assert {k: (r.orders_before, r.ordered_again) for k, r in rows.items()} == {"a": (2, True), "b": (1, False), "e": (1, True)}
    assert all(0 <= r.purchase_probability <= 1 for r in rows.values())
    assert purchase_propensity(table.limit(0)).count() == 0


def test_shares_follow_what_happened_before(spark):
    # One order 45 days before as_of, which is 15 days before the first earlier date; half of them came back then.
    table = _orders(spark, *[(f"p{i}", -45) for i in range(40)], *[(f"p{i}", -10) for i in range(20)], ("new", -15))
    rows = {r.full_name: r.purchase_probability for r in purchase_propensity(table).collect()}
    share = 0.5
    for _ in range(3):
        share = (20 + 10 * share) / (40 + 10)
    assert abs(rows["new"] - share) < 1e-12


def test_better_than_one_share_for_all_and_blind_to_the_future(spark, sf001):
    rows = customer_purchase_propensity(spark, sf001).collect()
    share = sum(r.ordered_again for r in rows) / len(rows)
    error = sum((r.purchase_probability - r.ordered_again) ** 2 for r in rows) / len(rows)
    assert error < 0.9 * share * (1 - share)
    past = purchase_propensity(read_transactions(spark, sf001).where(F.col("order_datetime") < F.lit(AS_OF))).collect()
    key = lambda r: (r.full_name, r.gender, r.birthdate, r.purchase_probability)
    assert sorted(map(key, past)) == sorted(map(key, rows))
