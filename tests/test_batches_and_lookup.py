"""Strict loads, deliveries added to loaded tables, reading back placed orders, and looking up single orders."""

import datetime as dt
import os
import re
from decimal import Decimal

from conftest import data_root
from shop_rows import customer, event, line, order, table, write_shop
from shopframe.plans import  lookup, placement
from shopframe.sources.sinks import publish
from shopframe.sources.tables import Shop


def test_placed_orders_are_read_back_whole(spark):
    folder = os.path.join(data_root(), "odd")
    rows = placement.placement_readback(spark, folder).collect()
    assert {r["request_id"] for r in rows} == {r["request_id"] for r in placement.place_orders(spark, folder).filter("error is null").collect()}
    for r in rows:
        assert r["status"] == "new" and r["events_count"] == 1 and r["total_amount"] == r["lines_total"] == r["event_total"]
    assert rows


def test_lookup_reads_only_folders_that_can_hold_the_order(spark, tmp_path):
    orders = [order(i, customer_id=i % 7) for i in range(1, 200)] + [order(300, order_number="ÓRD-0000000005"), order(301, order_number="x é")]
    lines = [line(i, order_id=i % 100) for i in range(400)] + [line(900, order_id=5, quantity=None)]
    events = [event(i // 2, order_id=i % 100) for i in range(300)]
    shop = Shop(spark, write_shop(spark, tmp_path, store_orders=orders, store_order_items=lines, store_order_events=events, store_customers=[customer(i) for i in range(1, 6)]))
    outputs, partition_by = lookup.lookup_layout(shop, folder_rows=20)
    version = os.path.dirname(publish(spark, "lookup_test", outputs, "made_up", partition_by)["orders"])
    asked = ["ord-0000000005", "ORD-0000000006", "none", "X E"]
    found = lookup.opened_orders(spark, version, asked)
    got = {(r["asked"], r["order_id"]): r for r in found.collect()}
    assert set(got) == {(asked[0], 5), (asked[0], 300), (asked[1], 6), ("none", None), ("X E", 301)}
    five = got[asked[0], 5]
    held = [e for e in events if e["order_id"] == 5]
    assert five["lines_count"] == 5 and five["lines_total"] == Decimal("20.00") and five["events_count"] == len({e["id"] for e in held})
    assert five["customer_email"] == "p5@shop.test" and got[asked[1], 6]["customer_email"] is None and got["none", None]["lines_count"] is None
    assert got[asked[0], 300]["lines_total"] == 0 and got[asked[0], 300]["last_event_at"] is None
    plan = found._jdf.queryExecution().optimizedPlan().toString() + found._jdf.queryExecution().sparkPlan().toString()
    scans = re.findall(r"FileScan parquet [^\n]*PartitionFilters: \[([^\]]*folder#[^\]]*)\]", plan)
    assert len(scans) >= 4, plan  # orders, customers, lines and events
    assert all(re.search(r"folder#\d+ (IN|INSET|=) ", s) for s in scans), scans
    for name in ("orders", "order_items", "order_events"):
        assert len({re.search("folder=(-?[0-9]+)", f)[1] for f in spark.read.parquet(f"{version}/{name}").inputFiles()}) > 4
