"""Cancelled orders and erased customers, against plain models."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import reference_models as ref
from conftest import data_root
from shop_rows import customer, event, line, order, product, write_shop
from shopframe.plans import mutations
from shopframe.sources.sinks import stage
from shopframe.sources.tables import Shop

FOLDERS = ["sf0.01", "odd"]
LIMIT = dt.datetime(2026, 6, 17)


def _shop(spark, folder):
    return Shop(spark, os.path.join(data_root(), folder))


def _next(shop, tables):
    """The shop as its next job finds it."""
    after = Shop(shop.spark, shop.data_dir)
    names = {"order_events": "events_raw", "order_items": "items"}
    for name in ("customers", "products", "orders", "order_items", "order_events"):
        attribute = names.get(name, name)
        setattr(after, attribute, stage(tables[name], "next_version") if name in tables else getattr(shop, attribute))
    return after


def _cancelled(shop):
    gone = {o.id: o for o in shop.orders.collect()
            if ref.fold(o.status or "") == "new" and ref.fold(o.payment_status or "") == "waiting" and o.created_at < LIMIT}
    stock, points = Counter(), Counter()
    for i in shop.items.collect():
        if i.order_id in gone:
            stock[i.product_id] += max(i.quantity, 0)
    for o in gone.values():
        points[o.customer_id] += max(int(o.total_amount // 100), 0)
    rows = {("orders", i): (None, None) for i in gone}
    for p in shop.products.select("id", "stock_quantity").collect():
        rows["products", p.id] = p.stock_quantity, p.stock_quantity + stock[p.id]
    for c in shop.customers.select("id", "loyalty_points").collect():
        rows["customers", c.id] = c.loyalty_points, max(0, c.loyalty_points - points[c.id]) if points[c.id] else c.loyalty_points
    return {k: v for k, v in rows.items() if k[0] == "orders" or v[0] != v[1]}


def _check_cancelling(shop):
    want = _cancelled(shop)
    changes, tables = mutations.cancel_unpaid(shop)
    assert {(r.table, r.id): (r.before, r.after) for r in changes.collect()} == want
    after = _next(shop, tables)
    gone = {i for table, i in want if table == "orders"}
    for table, column in (("products", "stock_quantity"), ("customers", "loyalty_points")):
        old = {r.id: r[column] for r in getattr(shop, table).collect()}
        assert {r.id: r[column] for r in getattr(after, table).collect()} == old | {i: v[1] for (t, i), v in want.items() if t == table}
    statuses = {o.id: o.status for o in shop.orders.select("id", "status").collect()}
    assert {o.id: o.status for o in after.orders.select("id", "status").collect()} == statuses | dict.fromkeys(gone, "cancelled")
    last = shop.events_raw.agg(F.max("id")).first()[0]
    added = after.events_raw.filter(F.col("id") > last).select("id", "order_id", "event_type", F.col("created_at").cast("string")).collect()
    assert {e.order_id for e in added} == gone and len({e.id for e in added}) == len(added) == len(gone)
    assert {tuple(e)[2:] for e in added} <= {("cancelled", "2026-07-01 00:00:00")}
    assert after.events_raw.count() == shop.events_raw.count() + len(gone)
    again, _ = mutations.cancel_unpaid(after)
    assert again.isEmpty()
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_unpaid_orders_are_cancelled_once(spark, folder):
    assert _check_cancelling(_shop(spark, folder))


def test_what_cancelling_gives_back(spark, tmp_path):
    old = LIMIT - dt.timedelta(microseconds=1)
    folder = write_shop(
        spark, tmp_path, store_customers=[customer(1), customer(2, loyalty_points=0), customer(3, loyalty_points=500)], store_products=[product(1), product(2)],
        store_orders=[
            order(1, created_at=old, status="NEW", payment_status="Wáiting", total_amount=Decimal("499.99")), order(2, created_at=LIMIT, total_amount=Decimal(900)),
            order(3, created_at=old, status="new ", total_amount=Decimal(900)), order(4, created_at=old, customer_id=2, total_amount=Decimal(900)),
            order(5, created_at=old, customer_id=3, total_amount=Decimal(-900)), order(6, created_at=old, customer_id=99)],
        store_order_items=[line(1), line(2), line(3, quantity=-4), line(4, product_id=2, quantity=0), line(5, product_id=98), line(6, order_id=2)])
    assert _check_cancelling(Shop(spark, folder)) == {
        **{("orders", i): (None, None) for i in (1, 4, 5, 6)}, ("products", 1): (5, 9), ("customers", 1): (10, 6)}
    assert mutations.cancel_unpaid_orders(spark, folder).count() == mutations.cancel_unpaid_orders(spark, folder).count() == 6


def _object(text, keep):
    doc = ref.Doc(text)
    return {k: v for k, v in doc.value.items() if keep(k)} if doc.is_object else {}


def _check_erasing(shop):
    gone = {c.id for c in shop.customers.collect() if not c.is_active}
    orders = {o.id: o for o in shop.orders.collect()}
    of = {o.id: o.customer_id for o in orders.values() if o.customer_id in gone}
    events = shop.events_raw.collect()
    seen = defaultdict(set)
    for e in events:
        if e.order_id in of:
            seen[of[e.order_id]].add(e.id)
    owned = Counter(of.values())
    report, tables = mutations.erase_customers(shop.customers, shop.orders, shop.events_raw)
    assert sorted(map(tuple, report.collect())) == sorted((i, f"erased-{i}@shop.invalid", "erased", owned[i], len(seen[i])) for i in gone)
    after = _next(shop, tables)

    before = {c.id: c for c in shop.customers.collect()}
    for c in after.customers.collect():
        wanted = before.pop(c.id).asDict()
        if c.id in gone:
            wanted |= dict(email=f"erased-{c.id}@shop.invalid", full_name="erased", phone=None, birth_date=None, preferences="{}")
        assert c.asDict() == wanted
    for o in after.orders.collect():
        wanted, got = orders.pop(o.id).asDict(), o.asDict()
        if o.id in of:
            assert json.loads(got.pop("delivery_details")) == _object(wanted.pop("delivery_details"), lambda k: k in ("city", "courier", "delivery_type"))
            wanted["customer_comment"] = None
        assert got == wanted
    assert not before and not orders

    def known(e, erase):
        row = e.asDict()
        if e.order_id in of:
            row["payload"] = json.dumps(_object(e.payload, lambda k: not erase or k != "text"), sort_keys=True)
            row["source_ip"] = None
        return tuple(map(str, row.values()))

    written = after.events_raw.collect()
    assert Counter(known(e, False) for e in written) == Counter(known(e, True) for e in events)
    assert all(e.source_ip is None for e in written if e.order_id in of)
    again, same = mutations.erase_customers(after.customers, after.orders, after.events_raw)
    assert same["orders"].exceptAll(after.orders).isEmpty() and same["customers"].exceptAll(after.customers).isEmpty()
    assert same["order_events"].exceptAll(after.events_raw).isEmpty() and sorted(again.collect()) == sorted(report.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_inactive_customers_are_erased(spark, folder):
    _check_erasing(_shop(spark, folder))


def test_odd_documents_of_erased_customers(spark, tmp_path):
    # Made-up people and places.
    details = ['{"city": null, "street": "A"}', '{"city": "A", "city": "B", "courier": {"company": "C", "tracking": null}}', '["city"]', '{"city": 1', '{"City": "A"}', "null"]
    payloads = ['{"text": "call me", "amount": 1.50}', '{"amount": "5.00", "note": {"text": "kept"}}', '{"text": 1, "text": null}', '"text"', "{", '{"a": null}']
    folder = write_shop(
        spark, tmp_path, store_customers=[customer(1, is_active=False, phone="1"), customer(2), customer(3, is_active=False)],
        store_orders=[order(i, delivery_details=d, customer_comment="ring twice") for i, d in enumerate(details)] + [order(50, customer_id=2, delivery_details="{")],
        store_order_events=[event(i, payload=p) for i, p in enumerate(payloads)] * 2 + [event(60, order_id=50, payload="{"), event(61, order_id=77)])
    _check_erasing(Shop(spark, folder))
    assert {r.id: tuple(r)[3:] for r in mutations.erase_inactive_customers(spark, folder).collect()} == {1: (6, 6), 3: (0, 0)}
