import pytest

from shopframe.plans import journal_reports, reports, reports_sql
from oracle import assert_same, duck

CASES = [
    (reports.revenue_report, reports_sql.REVENUE_REPORT_SQL, True),
    (reports.revenue_report_cte, reports_sql.REVENUE_REPORT_CTE_SQL, True),
    (reports.customer_period_revenue, reports_sql.CUSTOMER_PERIOD_REVENUE_SQL, False),
    (reports.revenue_threshold, reports_sql.REVENUE_THRESHOLD_SQL, False),
    (reports.top_product_per_customer, reports_sql.TOP_PRODUCT_PER_CUSTOMER_SQL, False),
    (reports.accepted_events_per_customer, reports_sql.ACCEPTED_EVENTS_PER_CUSTOMER_SQL, False),
    (reports.top_line_per_customer, reports_sql.TOP_LINE_PER_CUSTOMER_SQL, False),
    (reports.revenue_by_category_month, reports_sql.REVENUE_BY_CATEGORY_MONTH_SQL, False),
    (reports.order_status_summary, reports_sql.ORDER_STATUS_SUMMARY_SQL, False),
    (reports.customer_retention, reports_sql.CUSTOMER_RETENTION_SQL, False),
    (journal_reports.order_step_times, journal_reports.ORDER_STEP_TIMES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, job, sql, ordered, folder):
    import os
    from conftest import data_root

    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), duck(d), sql, ordered=ordered)


def test_original_and_rewritten_reports_differ(spark, sf001):
    a = reports.revenue_report(spark, sf001).collect()
    b = reports.revenue_report_cte(spark, sf001).collect()
    assert a and b
    assert [tuple(r) for r in a] != [tuple(r) for r in b]
