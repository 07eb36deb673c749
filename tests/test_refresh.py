"""A warehouse refreshed arrival by arrival shows exactly its current rows by name."""

import pytest
from pyspark.sql import functions as F

from starmart.plans.refresh import create_layers, refresh
from starmart.plans.reports import DEMOGRAPHICS_VIEW, MONTHLY_SALES_VIEW, customer_demographics, monthly_sales
from starmart.plans.star import AS_OF, Star
from starmart.schemas import BRONZE_COLUMNS, CUSTOMER, PRODUCT, WAREHOUSE_TABLES
from tests.fixtures import edge_feed

ALL = {"bronze.transactions_raw": 6, "bronze.customer_raw": 2, "bronze.product_raw": 1, "bronze.geo_raw": 2,
       "silver.dim_customer_raw": 5, "silver.dim_products_raw": 3, "gold.dim_geo": 2, "gold.dim_customers": 5,
       "gold.dim_products": 3, "gold.fact_order": 6}


def _counts(session):
    return {f"{layer}.{name}": session.table(f"{layer}.{name}").count() for layer, name, _, _ in WAREHOUSE_TABLES}


def _rows(df):
    return sorted(map(str, df.collect()))


def test_two_arrivals_by_name(spark, tmp_path):
    root, landing = str(tmp_path / "warehouse"), str(tmp_path / "landing")
    feed = edge_feed(spark)
    for run, month in ((1, 4), (2, 6)):
        feed.where(F.month("landed_at") == month).select(*BRONZE_COLUMNS).coalesce(1).write.mode("append").parquet(landing)
        assert refresh(spark, root, landing, run, AS_OF) == (4, 2)[run - 1]
    assert _counts(spark) == ALL
    orders = spark.table("gold.fact_order").select("order_id").orderBy("order_id").collect()
    assert [r.order_id for r in orders] == [1, 2, 3, 4, 5, 6]

    refresh(spark, root, landing, 2, AS_OF)  # the latest run again
    create_layers(spark, root)
    assert _counts(spark.newSession()) == ALL

    star = Star(feed)
    facts = star.facts()
    attributes = list(PRODUCT.attributes[1:]) + ["product_code", "product_cost"]
    assert _rows(spark.table("gold.dim_products").select(*attributes)) == _rows(star.dim_products().select(*attributes))
    assert _rows(spark.table("silver.dim_customer_raw").select(*CUSTOMER.columns)) == \
        _rows(star.snapshot(CUSTOMER).select(*CUSTOMER.columns))
    views = spark.newSession()
    assert _rows(views.table(f"gold.{MONTHLY_SALES_VIEW}")) == _rows(monthly_sales(facts, star.dim_geo()))
    assert _rows(views.table(f"gold.{DEMOGRAPHICS_VIEW}")) == \
        _rows(customer_demographics(facts, star.dim_customers(), star.dim_geo()))

    with pytest.raises(ValueError, match="cannot be repeated"):
        refresh(spark, root, landing, 1, AS_OF)
