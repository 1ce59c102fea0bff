"""Payments, delivery times, merged accounts and products bought together, against plain models."""

import os
import re
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

import reference_models as ref
from conftest import data_root
from oracle import assert_same, duck
from shop_rows import customer, event, line, order, product, table
from shopframe.operators.median import middle_values
from shopframe.plans import journal_reports, mutations, offers
from shopframe.sources.tables import Shop

FOLDERS = ["sf0.01", "odd"]


def _shop(spark, folder):
    return Shop(spark, os.path.join(data_root(), folder))


def amount(payload):
    doc = ref.Doc(payload)
    value = ref.at(doc.value, "$.amount") if doc.clean_object else None
    if isinstance(value, bool) or not isinstance(value, (int, float, str)) or (isinstance(value, str) and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value, re.ASCII)):
        return None
    cents = Decimal(value.text if isinstance(value, ref.Float) else str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return cents if abs(cents) < 10**10 else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_payments_equal_a_plain_model(spark, folder):
    shop = _shop(spark, folder)
    odd = ['{"amount": 1.005}', '{"amount": -2.5e1}', '{"amount": "-1.005"}', '{"amount": "1e3"}', '{"amount": " 1"}', '{"amount": 10000000000}', '{"amount": null}',
           '{"amount": 1, "amount": 2}', '[1]', '{"amount": true}', '{"amount": "١"}', '{"amount": 9999999999.99} x', None]
    extra = table(spark, "store_order_events", [event(10**9 + i, order_id=10**9 + i // 3, payload=p, event_type="PAÍD") for i, p in enumerate(odd)])
    events = shop.events_raw.unionByName(extra)
    want = {o.id: [True, 0, 0, Decimal(0), o.total_amount if ref.fold(o.payment_status or "") in ("paid", "refunded") else Decimal(0)]
            for o in shop.orders.select("id", "payment_status", "total_amount").collect()}
    for e in {e.id: e for e in events.select("id", "order_id", "event_type", "payload").collect()}.values():
        if ref.fold(e.event_type or "") == "paid":
            entry, cents = want.setdefault(e.order_id, [False, 0, 0, Decimal(0), Decimal(0)]), amount(e.payload)
            entry[1] += 1
            entry[2] += cents is None
            entry[3] += cents or 0
    rows = journal_reports.reconciled_payments(shop.orders, events).collect()
    assert len(rows) == len(want)
    for r in rows:
        known, payments, unreadable, paid, due = want[r.order_id]
        assert tuple(r)[1:] == (known, payments, unreadable, paid, due or 0, paid - (due or 0)), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_times_equal_a_plain_model(spark, folder):
    shop = _shop(spark, folder)
    first = defaultdict(dict)
    for e in shop.events_raw.select("order_id", "event_type", F.unix_micros("created_at").alias("t"), F.trunc("created_at", "month").alias("m")).collect():
        kind = ref.fold(e.event_type or "")
        if kind in ("shipped", "delivered"):
            first[e.order_id][kind] = min(first[e.order_id].get(kind, (e.t, e.m)), (e.t, e.m))
    groups = defaultdict(list)
    for o in shop.orders.select("id", "delivery_details").collect():
        if "shipped" in first[o.id]:
            doc = ref.Doc(o.delivery_details)
            company = ref.at(doc.value, "$.courier.company") if doc.is_object else None
            start, end = first[o.id]["shipped"], first[o.id].get("delivered")
            groups[company if isinstance(company, str) else None, start[1]].append(end and end[0] - start[0])
    rows = journal_reports.delivery_times(shop.orders, shop.events_raw).collect()
    assert len(rows) == len(groups)
    for r in rows:
        times = groups[r.courier, r.month]
        done = [t for t in times if t is not None]
        assert (r.shipped_orders, r.delivered_orders) == (len(times), len(done))
        assert r.median_hours == (pytest.approx(statistics.median(done) / 3.6e9) if done else None)


def test_medians_of_uneven_groups(spark):
    hot = spark.range(20_000).select(F.lit("hot").alias("a"), F.lit(None).cast("int").alias("b"), ((F.xxhash64("id") % 10**13)).alias("v"))
    small = spark.createDataFrame([("x", 1, 5), ("x", 1, None), (None, None, -7), (None, None, 4), ("y", 2, 3), ("y", 2, 3), ("y", 2, 9), ("z", 3, None)], "a string, b int, v long")
    rows = hot.union(small)
    groups = defaultdict(list)
    for r in rows.filter("v is not null").collect():
        groups[r.a, r.b].append(r.v)
    want = {k: (statistics.median_low(v), statistics.median_high(v)) for k, v in groups.items()}
    assert {(r.a, r.b): (r.lower, r.upper) for r in middle_values(rows, ["a", "b"], "v").collect()} == want
    assert middle_values(small.filter("v is null"), ["a"], "v").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_accounts(spark, folder):
    shop = _shop(spark, folder)
    customers, orders = shop.customers.select("id", "email", "loyalty_points").collect(), shop.orders.select("id", "customer_id").collect()
    kept, of = {}, {}
    for c in sorted(customers, key=lambda c: c.id):
        of[c.id] = kept.setdefault(ref.fold(c.email), c.id)
    want = {k: [0, 0, 0] for k in of.values()}
    for c in customers:
        want[of[c.id]][0] += c.id != of[c.id]
        want[of[c.id]][1] += c.loyalty_points
    for o in orders:
        if o.customer_id in of:
            want[of[o.customer_id]][2] += 1
    report, tables = mutations.merge_accounts(shop.customers, shop.orders)
    assert {r.id: [r.merged_accounts, r.loyalty_points, r.orders_count] for r in report.collect()} == want
    assert {o.id: o.customer_id for o in tables["orders"].select("id", "customer_id").collect()} == {o.id: of.get(o.customer_id, o.customer_id) for o in orders}
    again, _ = mutations.merge_accounts(tables["customers"], tables["orders"])
    assert again.filter("merged_accounts > 0").isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_bought_together(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same(offers.products_bought_together(spark, path), duck(path), offers.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_all_pairs_of_a_very_large_order(spark):
    large = spark.range(5000).select(F.lit(1).cast("bigint").alias("order_id"), F.col("id").alias("product_id"))
    rest = spark.range(3000).select((F.col("id") % 500 + 2).alias("order_id"), (F.col("id") % 7).alias("product_id"))
    orders = spark.range(1, 502).toDF("id")
    pairs = offers.bought_together(large.union(rest), orders, spark.range(5000))
    count, total, most, wrong = pairs.agg(F.count("*"), F.sum("orders_together"), F.max("orders_together"), F.count_if(F.expr("product_id >= other_product_id"))).first()
    small = defaultdict(set)
    for i in range(3000):
        small[i % 500].add(i % 7)
    assert count == 5000 * 4999 // 2 and wrong == 0
    assert total == count + sum(len(s) * (len(s) - 1) // 2 for s in small.values())
