import pytest

from starmart.plans import reports
from tests.compare import assert_matches, duck

CASES = [
    (reports.customer_demographics_report, reports.CUSTOMER_DEMOGRAPHICS_SQL),
    (reports.monthly_sales_report, reports.MONTHLY_SALES_SQL),
    (reports.monthly_sales_first_month_rule, reports.MONTHLY_SALES_FIRST_MONTH_SQL),
    (reports.country_sales_totals, reports.COUNTRY_SALES_TOTALS_SQL),
    (reports.monthly_sales_calendar_growth, reports.MONTHLY_SALES_CALENDAR_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck(data_dir), sql)


def test_reports_are_ordered(spark, sf001):
    rows = reports.monthly_sales_report(spark, sf001).collect()
    keys = [(r.country, r.month is not None, r.month) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or 0))
