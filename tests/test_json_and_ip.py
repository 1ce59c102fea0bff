import json
import os

import pytest
from pyspark.sql import functions as F

import reference_models as ref
from conftest import data_root
from shopframe.functions import json as js
from shopframe.plans import catalog, json_jobs, orders
from shopframe.sources.tables import Shop

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    return os.path.join(data_root(), name)


def test_kind_of_edge_documents(spark):
    docs = [
        '{"a":1}', ' [1, 2] ', '"x"', "12", "-0.5", "1e3", "true", "null", '{"a":1,"a":2}',
        '{"a":1', '{"a":1} x', "{'a':1}", "", "NaN", '{"a":[1,{"b":2}]}]', '1] x [2', '{"a":"}"}',
        '{"k":"va\\"l"} ', "[]", "{}", "1 2", "1 .5", '"a" "b"', " 12\n", "- 1", "tr ue",
    ]
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    got = [r.k for r in df.select(js.kind(F.col("t")).alias("k")).collect()]
    assert got == [ref.kind(d) for d in docs]


def test_numbers_keep_their_spelling(spark):
    text = '{"lat": 63.4260, "s": "a \\"1.50\\" -2", "n": {"x": -1.0e+3}, "list": [1.5, "2"], "none": null, "yes": true, "lat2":5}'
    t, paths = F.col("t"), ["lat", "s", "n.x", "list", "none", "yes", "lat2", "absent"]
    df = spark.createDataFrame([(text,)], "t string").select(js.document(t).alias("d"), js.parse_as_written(t).alias("w"))
    got = df.select(*[js.text_at(F.col("d"), F.col("w"), f"$.{p}").alias(p.replace(".", "_")) for p in paths]).first()
    assert list(got) == ["63.4260", 'a "1.50" -2', "-1.0e+3", '[1.5,"2"]', "null", "true", "5", None]


def test_repeated_keys_at_any_depth(spark):
    docs = ['{"a":1,"b":{"c":1,"c":2}}', '{"a":{"b":1},"c":{"b":1}}', '{"a":1,"a":1}', '[{"x":1},{"x":2}]',
            '{"a":1} x', '{"a":1}{"b":2}', ' {"a":1}  ', '{"a":[1,2]}]', ' {"a":"x:y","b":"}"} ',
            '{"a":1.50,"b":1e3,"c":-0,"d":12345678901234567890123}', '{"a":{"b":[{"c":1,"c":1}]}}',
            '{"b":1,"a":2}', '{"a":"\\u00e9\\"","a2":null}', '{}', '{"a":1', 'null', '"{}"']
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    got = [r.c for r in df.select(js.is_clean_object(F.col("t")).alias("c")).collect()]
    assert got == [ref.Doc(d).clean_object for d in docs]


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_types_match_strict_parser(spark, folder):
    shop = Shop(spark, _folder(folder))
    got = {(r.table, r.id, r.column): r.json_type for r in json_jobs.json_kinds(shop).collect()}
    want = {}
    for table, df, key, col in [
        ("store_customers", shop.customers, "id", "preferences"),
        ("store_products", shop.products, "id", "attributes"),
        ("store_orders", shop.orders, "id", "delivery_details"),
        ("store_order_events", shop.events_raw, "id", "payload"),
        ("order_requests", shop.requests, "request_id", "items"),
        ("order_requests", shop.requests, "request_id", "delivery_details"),
    ]:
        for r in df.select(key, col).collect():
            if r[1] is not None:
                want[(table, r[0], col)] = ref.kind(r[1])
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_json_columns(spark, folder):
    products = Shop(spark, _folder(folder)).products
    raw = {r.id: r.attributes for r in products.select("id", "attributes").collect()}
    fields = {r.id: r for r in catalog.json_fields(products).collect()}
    props = {r.id: r.search_properties for r in catalog.search_properties(products).collect()}
    for pid, text in raw.items():
        d = ref.Doc(text)
        v = d.value if d.is_object else ref._MISSING
        get = (lambda p: ref.at(v, p)) if d.is_object else (lambda p: ref._MISSING)
        assert fields[pid].indexed_color == ref.text_of(get("$.color"))
        assert fields[pid].width_mm == ref.text_of(get("$.dimensions.width_mm"))
        feats = get("$.features")
        import json

        assert (None if fields[pid].features is None else json.loads(fields[pid].features)) == (
            None if feats is ref._MISSING else feats
        )
        if not d.is_object:
            assert props[pid] is None
        else:
            parts = [ref.text_of(get(p)) for p in catalog.SEARCH_PROPERTY_PATHS]
            assert props[pid] == " ".join(p for p in parts if p is not None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_with_feature_and_substring_search(spark, folder):
    products = Shop(spark, _folder(folder)).products
    rows = products.select("id", "title", "description", "attributes").collect()
    want_feature, want_search = set(), set()

    def strings(v):
        if isinstance(v, str):
            yield v
        elif isinstance(v, list):
            for x in v:
                yield from strings(x)
        elif isinstance(v, dict):
            for x in v.values():
                yield from strings(x)

    for r in rows:
        d = ref.Doc(r.attributes)
        if d.is_object:
            f = d.value.get("features", ref._MISSING)
            if f == "mechanical" or (isinstance(f, list) and "mechanical" in f):
                want_feature.add(r.id)
        texts = [ref.fold(t) for t in (r.title, r.description) if t is not None]
        if any("mechanical" in t for t in texts) or (d.is_object and "mechanical" in set(strings(d.value))):
            want_search.add(r.id)
    assert {r.id for r in catalog.with_feature(products).collect()} == want_feature
    assert {r.id for r in catalog.substring_search(products).collect()} == want_search


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivered_to_city_and_favorites(spark, folder):
    shop = Shop(spark, _folder(folder))
    want = {}
    for r in shop.orders.select("id", "delivery_details").collect():
        d = ref.Doc(r.delivery_details)
        if d.is_object and ref.text_of(ref.at(d.value, "$.city")) == "Moscow":
            want[r.id] = (ref.text_of(ref.at(d.value, "$.courier.company")),
                          ref.text_of(ref.at(d.value, "$.coordinates.lat")))
    got = {r.id: (r.courier_company, r.latitude) for r in json_jobs.delivered_to_city(shop.orders).collect()}
    assert got == want

    want_fav = []
    for r in shop.customers.select("id", "preferences").collect():
        d = ref.Doc(r.preferences)
        if d.is_object and isinstance(d.value.get("favorite_categories"), list):
            for i, e in enumerate(d.value["favorite_categories"]):
                want_fav.append((r.id, i + 1, ref.text_of(e)))
    got_fav = [(r.customer_id, r.ordinal, r.category) for r in json_jobs.favorites(shop.customers).collect()]
    assert sorted(got_fav) == sorted(want_fav)


def test_add_favorite_category_is_idempotent(spark, sf001):
    import json

    customers = Shop(spark, sf001).customers
    once = json_jobs.with_favorite(customers, "books").cache()
    twice = json_jobs.with_favorite(once.drop("changed"), "books")
    assert twice.filter("changed").count() == 0
    for r in once.join(customers.select("id", F.col("preferences").alias("old")), "id").collect():
        d = ref.Doc(r.old)
        expect = (
            d.clean_object and isinstance(d.value.get("favorite_categories"), list)
            and "books" not in [x for x in d.value["favorite_categories"] if isinstance(x, str)]
        )
        assert r.changed == expect
        if expect:
            new = json.loads(r.preferences)
            assert new["favorite_categories"] == d.value["favorite_categories"] + ["books"]
            assert {k: v for k, v in new.items() if k != "favorite_categories"} == {
                k: v for k, v in d.value.items() if k != "favorite_categories"
            }
        else:
            assert r.preferences == r.old


ADDRESSES = [
    "10.0.0.1", "255.255.255.255", "0.0.0.0", "999.12.0.1", "1.2.3", "01.2.3.4", "not-an-ip", "", None,
    "::", "::1", "1::", "2001:db8::1", "2001:DB8:0:0:1:0:0:1", "2001:db8:0:0:1::1", "::ffff:10.0.3.4",
    "::ffff:a00:304", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9",
    "1::2::3", ":::", "12345::", "1:0:0:2:0:0:0:3", "1:0:0:2:0:0:3:4", "::1.2.3.4", "fe80::1%eth0",
    "0:0:0:0:0:0:0:0", "2001:0db8:0000:0000:0000:ff00:0042:8329", "1:2:3:4:5:6:1.2.3.4",
]


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_addresses_round_trip(spark, folder):
    shop = Shop(spark, _folder(folder))
    enc = {r.id: (r.source_ip, r.packed) for r in orders.encode_event_ips(spark, _folder(folder)).collect()}
    dec = {r.id: r.source_ip for r in orders.decode_event_ips(spark, _folder(folder)).collect()}
    assert set(enc) == set(dec) == {r.id for r in shop.events_raw.select("id").distinct().collect()}
    for i, (text, packed) in enc.items():
        assert (None if packed is None else bytes(packed)) == ref.pack_ip(text)
        assert dec[i] == ref.render_ip(ref.pack_ip(text))
        if dec[i] is not None:
            assert ref.pack_ip(dec[i]) == bytes(packed)


def test_json_checked_append_is_idempotent(spark, sf001):
    shop = Shop(spark, sf001)
    new = json_jobs.json_checked_events(shop.orders, shop.events).cache()
    max_id = shop.events_raw.agg(F.max("id")).first()[0]
    ids = [r.id for r in new.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > max_id
    assert new.count() == shop.orders.count() - shop.events.filter("lower(event_type) = 'json_checked'").select(
        "order_id").distinct().join(shop.orders.select(F.col("id").alias("order_id")), "order_id").count()
    journal = shop.events.unionByName(new.withColumn("source_ip", F.lit(None).cast("string")))
    assert json_jobs.json_checked_events(shop.orders, journal).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_journal_export_keeps_every_event_readable(spark, folder):
    shop = Shop(spark, _folder(folder))
    got = json_jobs.event_journal_export(spark, shop.data_dir).collect()
    events = {r.id: r for r in shop.events.collect()}
    assert [r.id for r in got] == sorted(events)
    for r in got:
        event, doc = events[r.id], ref.Doc(events[r.id].payload)
        assert (r.event_type, r.source_ip) == (event.event_type, ref.render_ip(ref.pack_ip(event.source_ip)))
        assert (r.payload is None) == (not doc.valid)
        if doc.valid:
            assert json.loads(r.payload) == doc.value
            assert "\n" in r.payload or not (isinstance(doc.value, dict) and doc.value)
