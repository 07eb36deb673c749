import pytest

from starmart.plans import analytics as A
from starmart.plans import baskets, repair, timelines
from starmart.plans import quality as Q
from starmart.plans import warehouse as W
from tests.compare import assert_matches, duck

CASES = [
    (A.customer_first_orders, A.CUSTOMER_FIRST_ORDERS_SQL),
    (A.new_customers_by_month, A.NEW_CUSTOMERS_BY_MONTH_SQL),
    (A.cohort_retention, A.COHORT_RETENTION_SQL),
    (A.daily_revenue_by_country, A.DAILY_REVENUE_BY_COUNTRY_SQL),
    (A.moving_average_daily_revenue, A.MOVING_AVERAGE_DAILY_REVENUE_SQL),
    (A.category_monthly_revenue, A.CATEGORY_MONTHLY_REVENUE_SQL),
    (A.top_products_by_country, A.TOP_PRODUCTS_BY_COUNTRY_SQL),
    (A.customer_lifetime_summary, A.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (A.rfm_scores, A.RFM_SCORES_SQL),
    (A.repeat_purchase_rate, A.REPEAT_PURCHASE_RATE_SQL),
    (A.demographic_category_mix, A.DEMOGRAPHIC_CATEGORY_MIX_SQL),
    (A.location_revenue_rank, A.LOCATION_REVENUE_RANK_SQL),
    (A.revenue_rollup_geo, A.REVENUE_ROLLUP_GEO_SQL),
    (A.basket_size_distribution, A.BASKET_SIZE_DISTRIBUTION_SQL),
    (A.brand_share_within_category, A.BRAND_SHARE_WITHIN_CATEGORY_SQL),
    (A.customer_order_intervals, A.CUSTOMER_ORDER_INTERVALS_SQL),
    (A.product_monthly_selling_price, A.PRODUCT_MONTHLY_SELLING_PRICE_SQL),
    (A.revenue_by_weekday_hour, A.REVENUE_BY_WEEKDAY_HOUR_SQL),
    (A.new_vs_returning_revenue, A.NEW_VS_RETURNING_REVENUE_SQL),
    (A.revenue_pivot_age_gender, A.REVENUE_PIVOT_AGE_GENDER_SQL),
    (Q.validate_transactions, Q.VALIDATE_TRANSACTIONS_SQL),
    (Q.duplicate_transaction_rows, Q.DUPLICATE_TRANSACTION_ROWS_SQL),
    (Q.late_arriving_rows, Q.LATE_ARRIVING_ROWS_SQL),
    (Q.file_arrival_audit, Q.FILE_ARRIVAL_AUDIT_SQL),
    (Q.product_code_case_conflicts, Q.PRODUCT_CODE_CASE_CONFLICTS_SQL),
    (Q.marital_status_splits, Q.MARITAL_STATUS_SPLITS_SQL),
    (Q.orphan_generator_orders, Q.ORPHAN_GENERATOR_ORDERS_SQL),
    (Q.profile_landing_columns, Q.PROFILE_LANDING_COLUMNS_SQL),
    (timelines.customer_status_history, timelines.CUSTOMER_STATUS_HISTORY_SQL),
    (timelines.gold_product_prices_history, timelines.GOLD_PRODUCT_PRICES_HISTORY_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (repair.repair_incomplete_transactions, repair.REPAIR_INCOMPLETE_TRANSACTIONS_SQL),
    (W.unkeyed_fact_rows, W.UNKEYED_FACT_ROWS_SQL),
    (W.partitions_touched_by_batch, W.PARTITIONS_TOUCHED_BY_BATCH_SQL),
    (W.extract_customer_members, W.EXTRACT_CUSTOMER_MEMBERS_SQL),
    (W.extract_product_members, W.EXTRACT_PRODUCT_MEMBERS_SQL),
    (W.extract_geo_members, W.EXTRACT_GEO_MEMBERS_SQL),
    (W.upsert_silver_customers, W.UPSERT_SILVER_CUSTOMERS_SQL),
    (W.upsert_silver_products, W.UPSERT_SILVER_PRODUCTS_SQL),
    (W.upsert_gold_geo, W.UPSERT_GOLD_GEO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck(data_dir), sql)


def test_baskets_are_paired_by_more_tasks_when_there_are_more_rows(spark):
    rows = spark.range(300).selectExpr(
        "concat('Customer ', id div 3) AS full_name", "'Single' AS marital_status", "'Female' AS gender", "DATE'1990-12-31' AS birthdate",
        "TIMESTAMP'2024-05-01 08:00:00' AS order_datetime", "concat('code-', id % 3) AS product_code")
    got = baskets.companions(rows, rows_per_task=10)
    assert ", 30), REPARTITION_BY_NUM" in got._jdf.queryExecution().toString()
    assert sorted((r.product_code, r.companion_rank, r.shared_baskets) for r in got.collect()) == [
        (f"CODE-{i}", rank, 100) for i in range(3) for rank in (1, 2)]
