"""Physical-plan properties the jobs rely on at scale."""

import pytest

from shopframe.plans import catalog, json_jobs, orders, placement, quality, reports


def _plan(df, mode="formatted"):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode)
    )


READ_ONLY_JOBS = [
    reports.revenue_report, reports.revenue_report_cte, reports.customer_period_revenue,
    reports.top_line_per_customer, reports.approx_period_buyers, catalog.search_ranked, catalog.build_postings,
    catalog.product_json_fields, orders.orders_with_events, json_jobs.json_types, quality.conformance_report,
    placement.validate_orders, placement.normalize_baskets,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001), "extended")
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_period_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(reports.revenue_report(spark, sf0001))
    assert "GreaterThanOrEqual(paid_at,2026-05-01" in plan and "LessThan(paid_at,2026-06-01" in plan
    assert "ReadSchema: struct<id:bigint,customer_id:bigint,payment_status:string,paid_at:timestamp>" in plan


def test_price_range_is_pushed(spark, sf0001):
    plan = _plan(catalog.products_in_price_range(spark, sf0001))
    assert "GreaterThanOrEqual(price,1000.00)" in plan and "LessThanOrEqual(price,10000.00)" in plan


def test_top_line_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(reports.top_line_per_customer(spark, sf0001), "simple")
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and plan.index("Exchange hashpartitioning(customer_id") < plan.rindex("Partial")
    assert partial >= 0


def test_keyset_page_is_a_top_k(spark, sf0001):
    plan = _plan(catalog.price_keyset_page(spark, sf0001), "simple")
    assert "TakeOrderedAndProject" in plan


def test_sequential_ids_range_partition_and_broadcast_offsets(spark, monkeypatch):
    from shopframe.operators import ids

    staged = {}
    real_stage = ids.stage

    def keep(df, name):
        staged[name] = df
        return real_stage(df, name)

    monkeypatch.setattr(ids, "stage", keep)
    df = spark.range(40).withColumnRenamed("id", "k")
    out = ids.sequential_ids(df, "k", "id", rows_per_bucket=10)
    assert "rangepartitioning(k" in _plan(staged["sequential_ids"], "simple")
    plan = _plan(out, "simple")
    assert "BroadcastHashJoin" in plan
    # The only window runs over the per-partition counts, inside the broadcast side.
    assert plan.count("Window [") == 1 and plan.index("BroadcastExchange") < plan.index("Window [")
    assert sorted((r.k, r.id) for r in out.collect()) == [(k, k + 1) for k in range(40)]
