import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import reference_models as ref
from conftest import data_root
from shopframe.operators.ids import sequential_ids
from shopframe.plans import imports, layout, mutations, reports
from shopframe.session import fresh_dir
from shopframe.sources import text_files
from shopframe.sources.tables import Shop
from shopframe.streaming import journal

FOLDERS = ["sf0.01", "odd"]


def _shop(spark, folder):
    return Shop(spark, os.path.join(data_root(), folder))


def _csv_folder(spark, folder):
    """Write the staged CSV lines back out as files, as the import tool received them."""
    lines = _shop(spark, folder).csv_lines.collect()
    out = tempfile.mkdtemp(prefix="shopframe-csv-")
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, items in by_file.items():
        with open(os.path.join(out, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(items)))
    return out, lines


def _parse(line):
    fields = line.split(",")
    email = fields[0]
    city = fields[1] if len(fields) > 1 else None
    if city is not None:
        city = city.rstrip("\r")
        if city == "\\N":
            city = None
    return email, city


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_load_and_import(spark, folder):
    path, lines = _csv_folder(spark, folder)
    def key(t):
        return tuple("\0" if v is None else v for v in t)

    want_all = sorted(((r.file_name.split(".")[0],) + _parse(r.line) for r in lines), key=key)
    got_all = sorted((tuple(r) for r in imports.import_by_file(text_files.read_lines(spark, path)).collect()), key=key)
    assert got_all == want_all
    want_users = sorted((_parse(r.line) for r in lines if r.file_name.split(".")[0] == "load_data_users"), key=key)
    got_users = sorted((tuple(r) for r in imports.load_users(text_files.read_lines(spark, path)).collect()), key=key)
    assert got_users == want_users
    data_dir = os.path.join(data_root(), folder)
    assert sorted((tuple(r) for r in imports.import_csv_by_file(spark, data_dir).collect()), key=key) == want_all
    assert sorted((tuple(r) for r in imports.load_users_csv(spark, data_dir).collect()), key=key) == want_users


def test_file_names_of_digits_stay_text(spark):
    # Lines made up for the test.
    df = spark.createDataFrame([("007.csv", "a@x.com,Omsk\r"), ("2026.csv", "b@x.com")], "file_name string, line string")
    lines = text_files.read_named_lines(spark, text_files.write_lines(df, fresh_dir(spark, "digit_names")))
    got = imports.import_by_file(lines)
    assert sorted(map(tuple, got.collect()), key=str) == [("007", "a@x.com", "Omsk"), ("2026", "b@x.com", None)]


def test_csv_edge_lines(spark):
    # Lines made up for the test: CRLF endings, \N before CR, empty city, quotes, extra fields, no comma.
    lines = ["a@x.com,Москва\r", "b@x.com,\\N\r", "c@x.com,", 'd@x.com,"Kazan"', "e@x.com, Perm,extra", "f@x.com\r"]
    df = spark.createDataFrame([("load_data_users.1.csv", i + 1, s) for i, s in enumerate(lines)],
                               "file_name string, line_no long, line string")
    got = [(r.email, r.city) for r in imports.imported_users(df).orderBy("line_no").collect()]
    assert got == [_parse(s) for s in lines]


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_imported_users(spark, folder):
    shop = _shop(spark, folder)
    customers = [(r.id, r.email) for r in shop.customers.select("id", "email").collect()]
    want = set()
    for r in shop.csv_lines.collect():
        email, _ = _parse(r.line)
        for cid, cemail in customers:
            if cemail is not None and ref.fold(email) == ref.fold(cemail):
                want.add((r.file_name, r.line_no, email, cid))
    got = {tuple(r) for r in imports.match_users(shop.csv_lines, shop.customers).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_ingest_matches_batch_and_survives_restart(spark, folder):
    d = os.path.join(data_root(), folder)
    shop = _shop(spark, folder)
    state = tempfile.mkdtemp(prefix="shopframe-stream-")
    first = journal.ingest_journal(spark, journal.event_feed(spark, d), state)
    ids = [r.id for r in first.select("id").collect()]
    assert len(ids) == len(set(ids))
    want = {r.id for r in shop.events.collect() if ref.Doc(r.payload).clean_object}
    assert set(ids) == want
    again = journal.ingest_journal(spark, journal.event_feed(spark, d), state)
    assert sorted(r.id for r in again.select("id").collect()) == sorted(ids)

    counts = {r.order_id: (r.accepted_events, r.first_accepted_at, r.last_accepted_at)
              for r in journal.accepted_counts(spark, journal.event_feed(spark, d),
                                               tempfile.mkdtemp(prefix="shopframe-stream-")).collect()}
    model = {}
    for r in shop.events.collect():
        if ref.fold(r.event_type) in ("paid", "access_granted"):
            n, lo, hi = model.get(r.order_id, (0, r.created_at, r.created_at))
            model[r.order_id] = (n + 1, min(lo, r.created_at), max(hi, r.created_at))
    assert counts == model


def test_streams_read_a_replaced_event_file_again(spark, sf0001, tmp_path):
    events = pq.read_table(os.path.join(sf0001, "store_order_events.parquet"))
    half = events.num_rows // 2
    file = tmp_path / "store_order_events.parquet"
    for part in (events.slice(0, half), events.slice(half), events):
        pq.write_table(part, file)
        fresh = journal.event_feed(spark, str(tmp_path))
        for job, run in ((journal.event_journal_stream_ingest, journal.ingest_journal), (journal.accepted_event_counts_stream, journal.accepted_counts)):
            want = sorted(map(str, run(spark, fresh, tempfile.mkdtemp(prefix="shopframe-stream-")).collect()))
            assert want and sorted(map(str, job(spark, str(tmp_path)).collect())) == want
            assert sorted(map(str, job(spark, str(tmp_path)).collect())) == want


def test_streams_resume_when_files_are_added(spark, sf0001, tmp_path):
    events = pq.read_table(os.path.join(sf0001, "store_order_events.parquet"))
    half = events.num_rows // 2
    folder = tmp_path / "store_order_events.parquet"
    folder.mkdir()
    states = set()
    for name, part in (("a", events.slice(0, half)), ("b", events.slice(half))):
        pq.write_table(part, folder / f"{name}.parquet")
        got = journal.event_journal_stream_ingest(spark, str(tmp_path))
        states.add(got.inputFiles()[0].split("/journal/")[0])
    whole = journal.event_journal_stream_ingest(spark, sf0001)
    assert len(states) == 1 and sorted(r.id for r in got.collect()) == sorted(r.id for r in whole.collect())


def test_streams_take_many_small_files_in_few_batches(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "IDS_PER_SPAN", 100)
    events = pq.read_table(os.path.join(sf0001, "store_order_events.parquet"))
    folder = tmp_path / "store_order_events.parquet"
    folder.mkdir()
    size = -(-events.num_rows // 50)
    for i in range(50):
        pq.write_table(events.slice(i * size, size), folder / f"{i:02}.parquet")
    whole = sum(f.stat().st_size for f in folder.iterdir())
    for run in (journal.ingest_journal, journal.accepted_counts):
        want = sorted(map(str, run(spark, journal.event_feed(spark, sf0001), tempfile.mkdtemp(prefix="shopframe-stream-")).collect()))
        for batch_bytes, most in ((journal.BATCH_BYTES, 1), (whole // 3, 5)):
            state = tempfile.mkdtemp(prefix="shopframe-stream-")
            got = run(spark, journal.event_feed(spark, str(tmp_path), batch_bytes=batch_bytes), state)
            assert want and sorted(map(str, got.collect())) == want
            commits = [f for f in os.listdir(os.path.join(state, "checkpoint", "commits")) if f.isdigit()]
            assert 1 <= len(commits) <= most


def test_sequential_ids_across_buckets(spark):
    df = spark.createDataFrame([(k,) for k in [5, 1, 99, 1000, 7, 42, 43, 10**12]], "k long")
    got = {r.k: r.id for r in sequential_ids(df, "k", "id", 100, rows_per_bucket=2).collect()}
    assert got == {k: 101 + i for i, k in enumerate(sorted(got))}


def test_sequential_ids_clustered_and_composite_keys(spark):
    # Most keys are packed near zero and one is far away, so equal-width ranges would
    # put nearly every row into one range; ids must still follow the full key order.
    rows = [(o, p) for o in [3, 1, 2, 10**15] for p in [9, -4, 0, 7]] + [(5, 1)]
    df = spark.createDataFrame(rows, "o long, p long").repartition(3)
    start = spark.createDataFrame([(40,)], "m long")
    numbered = sequential_ids(df, ["o", "p"], "id", start, rows_per_bucket=3)
    got = {(r.o, r.p): r.id for r in numbered.collect()}
    assert got == {k: 41 + i for i, k in enumerate(sorted(rows))}
    assert sequential_ids(df.limit(0), "o", "id").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_delete_and_rekey_policies(spark, folder):
    shop = _shop(spark, folder)
    actions, tables = mutations.delete_with_policy(shop)
    acts = {(r.table, r.id): r.action for r in actions.collect()}
    orders = shop.orders.collect()
    gone = {o.id for o in orders if ref.fold(o.status) == "cancelled"}
    assert {i for (t, i), a in acts.items() if t == "store_orders"} == gone
    kept_customers = {o.customer_id for o in orders if o.id not in gone}
    for c in shop.customers.filter("not is_active").collect():
        assert acts[("store_customers", c.id)] == ("blocked" if c.id in kept_customers else "deleted")
    assert tables["orders"].count() == len(orders) - len(gone)
    changed, next_tables = mutations.rekey_customers(shop)
    inactive = {c.id for c in shop.customers.filter("not is_active").collect()}
    assert {r.id for r in changed.collect()} == {o.id for o in orders if o.customer_id in inactive}
    assert all(r.new_customer_id == r.old_customer_id + 10**15 for r in changed.collect())
    assert next_tables["orders"].count() == len(orders)


def test_clustered_layout_keeps_rows(spark, sf001):
    shop = _shop(spark, "sf0.01")
    got = layout.write_clustered_tables(spark, sf001)
    assert got.exceptAll(shop.orders).count() == 0 and shop.orders.exceptAll(got).count() == 0


def test_approx_buyers_within_error_and_exact_when_small(spark, odd):
    shop = Shop(spark, odd)
    got = {(r.category, r.month): r.buyers for r in reports.period_buyers_frame(shop).collect()}
    exact = {
        (r.category, r.month): r.n
        for r in shop.orders.filter("paid_at is not null and lower(payment_status) = 'paid'")
        .select(F.col("id").alias("order_id"), "customer_id", F.date_trunc("month", "paid_at").alias("month"))
        .join(shop.items.select("order_id", "product_id"), "order_id")
        .join(shop.products.select(F.col("id").alias("product_id"), F.lower(F.trim("category")).alias("category")),
              "product_id")
        .groupBy("category", "month").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n
