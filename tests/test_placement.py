import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import reference_models as ref
from conftest import data_root
from shopframe.operators.allocation import allocate
from shopframe.plans import placement
from shopframe.plans.orders import order_history
from shopframe.sources import sinks
from shopframe.sources.tables import Shop

FOLDERS = ["sf0.01", "odd"]


def _shop(spark, folder):
    return Shop(spark, os.path.join(data_root(), folder))


def _model(shop):
    """Serial placement of every request, as the stored procedure would do it one call at a time."""
    customers = {r.id: r.is_active for r in shop.customers.select("id", "is_active").collect()}
    stock = {r.id: r.stock_quantity for r in shop.products.select("id", "stock_quantity").collect()}
    opening = dict(stock)
    reasons, baskets = {}, {}
    for r in shop.requests.collect():
        ok, sums = ref.baskets(r.items)
        baskets[r.request_id] = sums
        details = ref.Doc(r.delivery_details)
        if r.customer_comment is not None and len(r.customer_comment) > 500:
            reason = placement.COMMENT_TOO_LONG
        elif not ok:
            reason = placement.NOT_AN_ARRAY
        elif any(q > 65535 for q in sums.values()):
            reason = placement.QUANTITY_OUT_OF_RANGE
        elif not sums:
            reason = placement.EMPTY
        elif not customers.get(r.customer_id, False):
            reason = placement.NO_CUSTOMER
        elif any(p not in opening for p in sums):
            reason = placement.NO_PRODUCT
        elif any(q > opening[p] for p, q in sums.items()):
            reason = placement.NO_STOCK
        elif not details.is_object:
            reason = placement.BAD_DETAILS
        else:
            reason = None
        reasons[r.request_id] = reason
    accepted = {}
    for rid in sorted(reasons):
        if reasons[rid] not in (None, placement.NO_STOCK):
            continue
        fits = all(q <= stock[p] for p, q in baskets[rid].items())
        if fits:
            for p, q in baskets[rid].items():
                stock[p] -= q
        accepted[rid] = fits
    return reasons, baskets, accepted, stock


@pytest.mark.parametrize("folder", FOLDERS)
def test_baskets_validation_and_allocation_equal_serial_model(spark, folder):
    shop = _shop(spark, folder)
    reasons, baskets, accepted, _ = _model(shop)
    got_lines = {(r.request_id, r.product_id): r.quantity for r in placement.normalized_baskets(shop.requests).collect()}
    want_lines = {
        (rid, p): q for rid, sums in baskets.items() if not any(v > 65535 for v in sums.values())
        for p, q in sums.items()
    }
    assert got_lines == want_lines
    got_reasons = {r.request_id: r.reason for r in placement.validation(shop.requests, shop.customers, shop.products).collect()}
    assert got_reasons == reasons
    got = {r.request_id: r.accepted for r in placement.allocation(shop.requests, shop.customers, shop.products).collect()}
    assert got == accepted


@pytest.mark.parametrize("folder", FOLDERS)
def test_stock_reports_equal_the_summed_baskets(spark, folder):
    shop = _shop(spark, folder)
    stock = {r.id: r.stock_quantity for r in shop.products.select("id", "stock_quantity").collect()}
    lines = {}
    for r in shop.requests.select("request_id", "items").collect():
        sums = ref.baskets(r["items"])[1]
        if all(q <= 65535 for q in sums.values()):
            lines |= {(r.request_id, p): q for p, q in sums.items()}
    demand = dict.fromkeys(stock, 0)
    for (_, p), q in lines.items():
        if p in demand:
            demand[p] += q
    want = {}
    for p, n in stock.items():
        changed = 0 < demand[p] <= n
        want[p] = (n, demand[p], changed, n - demand[p] if changed else n)
    got = placement.decrement_stock(spark, shop.data_dir).collect()
    assert len(got) == len(want) and {r.id: tuple(r)[1:] for r in got} == want
    short = sorted((r, p, q, stock[p]) for (r, p), q in lines.items() if p in stock and q > stock[p])
    assert short and sorted(map(tuple, placement.short_stock_lines(spark, shop.data_dir).collect())) == short


def test_allocation_under_contention(spark):
    # Stock 5 with requests for 4, 3 and 1: serial placement accepts the first and the third.
    lines = spark.createDataFrame(
        [(1, 7, 4, 5), (2, 7, 3, 5), (3, 7, 1, 5), (4, 8, 2, 2), (4, 7, 1, 5), (5, 8, 1, 2)],
        "request_id long, product_id long, quantity long, stock long",
    )
    got = {r.request_id: r.accepted for r in allocate(lines).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_allocation_with_clustered_request_ids_and_small_chunks(spark):
    # Twenty requests with ids packed near zero plus three far away, over two products:
    # with tiny chunks the running sums span many chunks and must still match serial placement.
    stock = {7: 9, 8: 4}
    ids = list(range(1, 21)) + [10**15, 10**15 + 5, 10**15 + 9]
    rows = []
    for i, rid in enumerate(ids):
        rows.append((rid, 7, 1 + i % 3, stock[7]))
        if i % 2:
            rows.append((rid, 8, 1 + i % 2, stock[8]))
    left, want = dict(stock), {}
    for rid in sorted(ids):
        basket = {p: q for r, p, q, _ in rows if r == rid}
        want[rid] = all(q <= left[p] for p, q in basket.items())
        if want[rid]:
            for p, q in basket.items():
                left[p] -= q
    lines = spark.createDataFrame(rows, "request_id long, product_id long, quantity long, stock long")
    got = {r.request_id: r.accepted for r in allocate(lines, rows_per_chunk=2).collect()}
    assert got == want


def test_place_orders_outputs(spark, sf001):
    shop = _shop(spark, "sf0.01")
    reasons, baskets, accepted, stock_after = _model(shop)
    out = placement.placement(shop)
    receipts = {r.request_id: r for r in out["receipts"].collect()}
    assert set(receipts) == set(reasons)
    prices = {r.id: r.price for r in shop.products.select("id", "price").collect()}
    max_order = max(r.id for r in shop.orders.select("id").collect())
    existing_numbers = {r.order_number for r in shop.orders.select("order_number").collect()}
    ids, numbers = [], []
    for rid in sorted(receipts):
        r = receipts[rid]
        if accepted.get(rid):
            assert r.error is None
            total = sum(Decimal(q) * prices[p] for p, q in baskets[rid].items()).quantize(Decimal("0.01"))
            assert r.total_amount == total
            ids.append(r.order_id)
            numbers.append(r.order_number)
        else:
            assert r.order_id is None and r.order_number is None
            assert r.error == (reasons[rid] or placement.NO_STOCK)
    assert ids == sorted(ids) and ids[0] > max_order and len(set(ids)) == len(ids)
    assert len(set(numbers)) == len(numbers) and not (set(numbers) & existing_numbers)
    assert all(n.startswith("ORD-") and len(n) == 14 for n in numbers)
    new_stock = {r.id: r.stock_quantity for r in out["products"].collect()}
    assert new_stock == stock_after
    assert out["order_events"].count() == len(ids)
    assert out["order_items"].count() == sum(len(baskets[rid]) for rid, ok in accepted.items() if ok)
    # Ids continue above the current maxima in the order serial inserts would take them.
    assert ids == list(range(max_order + 1, max_order + 1 + len(ids)))
    by_order = {receipts[rid].order_id: rid for rid in receipts if receipts[rid].order_id is not None}
    max_line = max(r.id for r in shop.items.select("id").collect())
    want_lines = [(o, p, baskets[by_order[o]][p]) for o in sorted(by_order) for p in sorted(baskets[by_order[o]])]
    got_lines = sorted((r.id, r.order_id, r.product_id, r.quantity) for r in out["order_items"].collect())
    assert got_lines == [(max_line + 1 + i, *line) for i, line in enumerate(want_lines)]
    max_event = max(r.id for r in shop.events_raw.select("id").collect())
    got_events = sorted((r.id, r.order_id) for r in out["order_events"].collect())
    assert got_events == [(max_event + 1 + i, o) for i, o in enumerate(sorted(by_order))]


def test_placement_rerun_gives_the_same_receipts(spark, sf0001):
    shop = _shop(spark, "sf0.001")
    first = sorted(tuple(r) for r in placement.placement(shop)["receipts"].collect())
    second = sorted(tuple(r) for r in placement.placement(shop)["receipts"].collect())
    assert first == second


def test_basket_numbers_are_judged_as_written(spark):
    # Baskets made up for the test.
    products = ["5", "5.0", '"7"', '"7\\n"', "-5", '"-5"', "5e0", "true", "null"]
    quantities = ["1.4999999", "0.4999999", "2.5", '"3"', '"3.0"', "70000", "-1"]
    items = [f'[{{"product_id": {p}, "quantity": 1}}]' for p in products]
    items += [f'[{{"product_id": 1, "quantity": {q}}}]' for q in quantities]
    df = spark.createDataFrame(list(enumerate(items)), "request_id long, items string")
    got = {(r.request_id, r.product_id, r.quantity) for r in placement.normalized_baskets(df).collect()}
    assert got == {(i, p, q) for i, text in enumerate(items) for p, q in ref.baskets(text)[1].items()}
    assert {(r, p) for r, p, _ in got if r < len(products)} == {(0, 5), (2, 7), (4, -5)}


def test_a_second_run_places_nothing_and_later_jobs_see_the_first(spark, sf0001):
    receipts = {r.request_id: r for r in placement.place_orders(spark, sf0001).collect()}
    version = placement.placed_shop(spark, sf0001).version
    assert {r.request_id: r for r in placement.place_orders(spark, sf0001).collect()} == receipts
    before, after = Shop(spark, sf0001), placement.placed_shop(spark, sf0001)
    assert after.version == version

    placed = {r.order_id for r in receipts.values() if r.order_id is not None}
    assert placed
    for name in ("customers", "products", "orders", "items", "events_raw"):
        assert getattr(after, name).dtypes == getattr(before, name).dtypes
    ids = lambda table: {r.id for r in table.select("id").collect()}
    assert ids(after.orders) - ids(before.orders) == placed
    added = after.events_raw.filter(F.col("order_id").isin(placed)).collect()
    assert len(added) == len(placed) and {r.source_ip for r in added} == {placement.PLACED_FROM}

    sold = {r.product_id: r.n for r in after.items.filter(F.col("order_id").isin(placed)).groupBy("product_id").agg(F.sum("quantity").alias("n")).collect()}
    stock = {r.id: r.stock_quantity for r in before.products.select("id", "stock_quantity").collect()}
    want = {(i, n, sold.get(i, 0), n - sold.get(i, 0)) for i, n in stock.items() if n - sold.get(i, 0) < 20}
    assert {(r.id, r.stock_before, r.reserved, r.stock_after) for r in placement.stock_after_placement(spark, sf0001).collect()} == want

    order = after.orders.filter(F.col("id") == min(placed)).first()
    mine = order_history(after).filter(F.col("order_id") == order.id).first()
    assert mine.lines and sum(x.line_total for x in mine.lines) == order.total_amount
    assert [x.event_type for x in mine.events] == [placement.PLACED_EVENT]


def test_a_version_without_its_manifest_is_never_read(spark, sf0001):
    products = Shop(spark, sf0001).products
    table = products.select("id")
    broken = table.select(F.raise_error(F.lit("stopped")).cast("int").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        sinks.publish(spark, "half_written", {"first": table, "second": broken}, "k")
    assert sinks.newest_version(spark, "half_written", "k") is None
    old = sinks.publish(spark, "half_written", {"first": table}, "k")["first"]
    new = sinks.publish(spark, "half_written", {"first": table}, "k")["first"]
    assert old != new and new.endswith(sinks.newest_version(spark, "half_written", "k").rsplit("/", 1)[1] + "/first")
    assert sinks.newest_version(spark, "half_written", "other") is None
