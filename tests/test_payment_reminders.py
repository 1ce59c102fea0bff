"""Reminders for unpaid orders, against a plain model, whatever the order and the batches in which events arrive."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

import reference_models as ref
from conftest import data_root
from shop_rows import event, table
from shopframe.streaming import reminders
from shopframe.streaming.journal import event_feed

DAY = dt.timedelta(hours=24)
START = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)


def _want(events):
    ordered, settled = {}, {}
    for e in events:
        kind = ref.fold(e["event_type"] or "")
        group = ordered if kind == "created" else settled if kind in ("paid", "access_granted", "cancelled") else {}
        group[e["order_id"]] = min(group.get(e["order_id"], e["created_at"]), e["created_at"])
    last = max(e["created_at"] for e in events)
    return {(i, at) for i, at in ordered.items() if at + DAY <= last and not (i in settled and settled[i] < at + DAY)}


def _standing(df):
    rows = df.collect()
    assert all(r.deadline == r.ordered_at + DAY for r in rows)
    found = {(r.order_id, r.ordered_at.replace(tzinfo=dt.timezone.utc)) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reminders_equal_a_plain_model(spark, folder):
    path = os.path.join(data_root(), folder)
    events = pq.read_table(os.path.join(path, "store_order_events.parquet")).to_pylist()
    want = _want(events)
    assert want and _standing(reminders.payment_reminders_stream(spark, path)) == want
    assert _standing(reminders.payment_reminders_stream(spark, path)) == want


def test_reminders_are_issued_on_the_way_and_withdrawn(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reminders, "ORDERS_PER_SPAN", 3)
    at = lambda hours: START + dt.timedelta(hours=hours)
    arrivals = [  # made-up events, one list for each arrival
        [event(1, order_id=1, event_type="created", created_at=at(0)), event(2, order_id=2, event_type="CREATED", created_at=at(1)),
         event(3, order_id=5, event_type="created", created_at=at(2)), event(4, order_id=6, created_at=at(3))],
        [event(5, order_id=9, event_type="comment", created_at=at(24))],  # exactly the deadline of order 1
        [event(6, order_id=9, event_type="comment", created_at=at(40)), event(7, order_id=2, event_type="paid ", created_at=at(3))],
        [event(8, order_id=1, created_at=at(5)), event(9, order_id=5, event_type="Cancelled", created_at=at(26)), event(3, order_id=5, event_type="created", created_at=at(2))],
        [event(10, order_id=2, event_type="created", created_at=at(0)), event(11, order_id=6, event_type="created", created_at=at(4)), event(12, order_id=7, event_type="created", created_at=at(39))],
    ]
    folder, state = tmp_path / "store_order_events.parquet", tempfile.mkdtemp(prefix="shopframe-stream-")
    folder.mkdir()
    standing, so_far = [], []
    for i, rows in enumerate(arrivals):
        so_far += rows
        table(spark, "store_order_events", rows).coalesce(1).write.parquet(str(tmp_path / f"arrival-{i}"))
        part, = (tmp_path / f"arrival-{i}").glob("*.parquet")
        (folder / f"{i}.parquet").write_bytes(part.read_bytes())
        found = _standing(reminders.payment_reminders(spark, event_feed(spark, str(tmp_path)), state))
        assert found == _want(so_far)
        standing.append({i for i, _ in found})
    assert standing == [set(), {1}, {1, 2, 5}, {2, 5}, {2, 5}]
    sent = spark.read.parquet(f"{state}/notices").select("batch", "order_id", "due").collect()
    # Order 2 is reminded again, since an earlier order time came to light.
    assert sorted(map(tuple, sent)) == [(1, 1, True), (2, 2, True), (2, 5, True), (3, 1, False), (4, 2, True)]
    whole = reminders.payment_reminders(spark, event_feed(spark, str(tmp_path)), tempfile.mkdtemp(prefix="shopframe-stream-"))
    assert _standing(whole) == _want(so_far)
