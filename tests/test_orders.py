import os
from decimal import Decimal

import pytest

import reference_models as ref
from conftest import data_root
from oracle import assert_same, duck
from shopframe.plans import orders
from shopframe.sources.tables import Shop

FOLDERS = ["sf0.01", "odd"]

LINE_TOTAL = """try_cast(round(cast(quantity as decimal(10,0)) * unit_price
                 * (100 - coalesce(discount_percent, 0)) * 0.01, 2) as decimal(12,2))"""

ORDER_SQL = {
    "paid_orders": """select id, order_number, status, payment_status, total_amount from store_orders
                      where lower(strip_accents(status)) = 'paid'""",
    "latest_paid_orders": """select id, order_number, status, created_at from store_orders
                             where lower(strip_accents(status)) = 'paid'
                             order by created_at desc, id desc limit 10""",
    "customers_by_email_domain": """select id, full_name, email from store_customers
                                    where lower(strip_accents(email)) like '%example.com'""",
    "orders_with_customers": """select o.id, o.order_number, c.full_name, o.status, o.total_amount
                                from store_orders o join store_customers c on c.id = o.customer_id order by o.id""",
    "orders_without_events": """select id, order_number, status, payment_status, created_at from store_orders o
                                where not exists (select 1 from store_order_events e where e.order_id = o.id)""",
    "latest_order_lines": f"""select id, order_id, product_id, quantity, unit_price, {LINE_TOTAL} as line_total
                              from store_order_items order by id desc limit 5""",
    "line_totals": f"select id, {LINE_TOTAL} as line_total from store_order_items",
    "apply_defaults": """select id, coalesce(discount_percent, 0)::decimal(5,2) as discount_percent,
                         discount_percent is null as defaulted from store_order_items""",
    "loyalty_points": """select customer_id, count(*)::bigint as orders, sum(floor(total_amount / 100))::bigint as points
                         from store_orders group by customer_id""",
    "order_numbers": "select id, 'ORD-' || lpad(id::varchar, 10, '0') as order_number from store_orders",
    "recompute_order_totals": f"""
        with s as (select order_id, sum({LINE_TOTAL}) as t from store_order_items group by order_id)
        select o.id, o.total_amount as old_total, coalesce(s.t, o.total_amount)::decimal(22,2) as total_amount,
               coalesce(s.t, o.total_amount) <> o.total_amount as changed
        from store_orders o left join s on s.order_id = o.id""",
}


@pytest.mark.parametrize("name", sorted(ORDER_SQL))
@pytest.mark.parametrize("folder", FOLDERS)
def test_order_jobs_match_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    sql = ORDER_SQL[name]
    ordered = "order by" in sql and "limit" in sql or name == "orders_with_customers"
    assert_same(getattr(orders, name)(spark, d), duck(d), sql, ordered=ordered)


def test_line_total_examples(spark):
    df = spark.createDataFrame(
        [(1, 1, Decimal("0.25"), Decimal("50.00")), (2, 0, Decimal("10.00"), None),
         (3, 2, Decimal("10.00"), Decimal("150.00")), (4, 65535, Decimal("99999999.99"), None)],
        "id long, quantity int, unit_price decimal(10,2), discount_percent decimal(5,2)",
    )
    got = {r.id: r.line_total for r in orders.with_line_totals(df).collect()}
    assert got == {1: Decimal("0.13"), 2: Decimal("0.00"), 3: Decimal("-10.00"), 4: None}
    for q, p, d in [(1, Decimal("0.25"), Decimal("50.00")), (3, Decimal("19.99"), Decimal("33.33"))]:
        assert ref.line_total(q, p, d) is not None


def test_loyalty_points_floor_per_order(spark):
    df = spark.createDataFrame([(1, 7, Decimal("150.00")), (2, 7, Decimal("150.00"))],
                               "id long, customer_id long, total_amount decimal(12,2)")
    from shopframe.functions.money import loyalty_points
    from pyspark.sql import functions as F

    assert df.agg(F.sum(loyalty_points(F.col("total_amount")))).first()[0] == 2


def test_delivery_windows(spark):
    df = spark.createDataFrame(
        [(1, "10:00:00", "14:30:00"), (2, "14:00:00", "10:00:00"), (3, "10:00:00", None), (4, "25:61:00", "11:00:00"),
         (5, "838:59:59", "839:00:00"), (6, "09:00:00", "09:00:00")],
        "id long, delivery_time_from string, delivery_time_to string",
    ).selectExpr("*", "cast(null as date) as delivery_date")
    got = {r.id: (r.window_minutes, r.window_ok, r.time_from is not None, r.time_to is not None)
           for r in orders.delivery_window_columns(df).collect()}
    assert got == {1: (270, True, True, True), 2: (-240, False, True, True), 3: (None, True, True, False),
                   4: (None, True, False, True), 5: (None, True, True, False), 6: (0, False, True, True)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_orders_with_events_keeps_orders_without_events(spark, folder):
    d = os.path.join(data_root(), folder)
    rows = orders.orders_with_events(spark, d).collect()
    con = duck(d)
    want = con.execute("""
        select o.id, e.id from store_orders o
        left join (select distinct id, order_id from store_order_events) e on e.order_id = o.id""").fetchall()
    assert sorted((r.order_id, r.event_id) for r in rows) == sorted(want, key=lambda x: (x[0], x[1] is not None, x[1] or 0)) or \
        sorted([(r.order_id, r.event_id or -1) for r in rows]) == sorted([(a, b if b is not None else -1) for a, b in want])
    keys = [(r.order_id, -1 if r.event_id is None else r.event_id) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_history_covers_every_customer(spark, folder):
    d = os.path.join(data_root(), folder)
    shop = Shop(spark, d)
    known = {r.id for r in shop.customers.select("id").collect()}
    of = {}
    for r in shop.orders.select("id", "customer_id").collect():
        if r.customer_id in known:
            of.setdefault(r.customer_id, []).append(r.id)
    history = orders.customer_order_history(spark, d)
    rows = history.collect()
    assert {(r.customer_id, r.position, r.order_id) for r in rows} == {(c, i, o) for c, ids in of.items() for i, o in enumerate(sorted(ids), 1)}
    listed = {o for ids in of.values() for o in ids}
    assert len(rows) == len(listed)
    for table, column in ((shop.items, "lines"), (shop.events, "events")):
        want = sorted((r.order_id, r.id) for r in table.select("order_id", "id").collect() if r.order_id in listed)
        assert [(r.order_id, x.id) for r in sorted(rows, key=lambda r: r.order_id) for x in r[column]] == want
    largest = max(of, key=lambda c: len(of[c]))
    assert [r.order_id for r in orders.history_page(history, largest, 2, 3).collect()] == sorted(of[largest])[1:3]
