import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import reference_models as ref
from conftest import data_root
from shopframe.functions import text
from shopframe.plans import quality as q
from shopframe.sources.tables import Shop

FOLDERS = ["sf0.01", "odd"]


def _tables(spark, folder):
    return q.raw_tables(Shop(spark, os.path.join(data_root(), folder)))


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _ci(s):
    return ref.fold(s)


def _time_ok(t):
    import re

    m = re.fullmatch(r"([0-9]{1,3}):([0-5][0-9]):([0-5][0-9])", t)
    return bool(m) and int(m.group(1)) <= 838


def _model_types(t):
    out = set()
    for r in _rows(t["customers"]):
        for col, n in (("public_code", 12), ("email", 320), ("phone", 11), ("full_name", 160)):
            if r[col] is not None and len(r[col]) > n:
                out.add(("store_customers", r["id"], f"type:{col}"))
        if r["loyalty_points"] is not None and not 0 <= r["loyalty_points"] <= 4294967295:
            out.add(("store_customers", r["id"], "type:loyalty_points"))
        if r["rating"] is not None and not 0 <= r["rating"] <= 255:
            out.add(("store_customers", r["id"], "type:rating"))
    for r in _rows(t["products"]):
        for col, n in (("sku", 32), ("title", 160)):
            if r[col] is not None and len(r[col]) > n:
                out.add(("store_products", r["id"], f"type:{col}"))
        if r["description"] is not None and len(r["description"].encode("utf-8")) > 65535:
            out.add(("store_products", r["id"], "type:description"))
        if r["stock_quantity"] is not None and not 0 <= r["stock_quantity"] <= 4294967295:
            out.add(("store_products", r["id"], "type:stock_quantity"))
        if r["weight_grams"] is not None and not 0 <= r["weight_grams"] <= 16777215:
            out.add(("store_products", r["id"], "type:weight_grams"))
        y = r["manufactured_year"]
        if y is not None and y != 0 and not 1901 <= y <= 2155:
            out.add(("store_products", r["id"], "type:manufactured_year"))
    for r in _rows(t["orders"]):
        for col, n in (("order_number", 14), ("customer_comment", 500)):
            if r[col] is not None and len(r[col]) > n:
                out.add(("store_orders", r["id"], f"type:{col}"))
        for col in ("delivery_time_from", "delivery_time_to"):
            if r[col] is not None and not _time_ok(r[col]):
                out.add(("store_orders", r["id"], f"type:{col}"))
    for r in _rows(t["order_items"]):
        if r["quantity"] is not None and not 0 <= r["quantity"] <= 65535:
            out.add(("store_order_items", r["id"], "type:quantity"))
    for r in _rows(t["order_events"]):
        if r["event_type"] is not None and len(r["event_type"]) > 40:
            out.add(("store_order_events", r["id"], "type:event_type"))
    return out


def _secs(t):
    if t is None or not _time_ok(t):
        return None
    h, m, s = map(int, t.split(":"))
    return h * 3600 + m * 60 + s


def _model_checks(t):
    out = set()

    def obj(table, r, col):
        if r[col] is not None and not ref.Doc(r[col]).clean_object:
            out.add((table, r["id"], f"check:{col}"))

    for r in _rows(t["customers"]):
        if r["rating"] is not None and r["rating"] > 5:
            out.add(("store_customers", r["id"], "check:rating"))
        obj("store_customers", r, "preferences")
    for r in _rows(t["products"]):
        if r["price"] is not None and r["price"] < 0:
            out.add(("store_products", r["id"], "check:price"))
        if r["stock_quantity"] is not None and r["stock_quantity"] < 0:
            out.add(("store_products", r["id"], "check:stock_quantity"))
        obj("store_products", r, "attributes")
    for r in _rows(t["orders"]):
        if r["total_amount"] is not None and r["total_amount"] < 0:
            out.add(("store_orders", r["id"], "check:total_amount"))
        a, b = _secs(r["delivery_time_from"]), _secs(r["delivery_time_to"])
        if a is not None and b is not None and b <= a:
            out.add(("store_orders", r["id"], "check:delivery_window"))
        obj("store_orders", r, "delivery_details")
    for r in _rows(t["order_items"]):
        if r["quantity"] is not None and r["quantity"] <= 0:
            out.add(("store_order_items", r["id"], "check:quantity"))
        if r["unit_price"] is not None and r["unit_price"] < 0:
            out.add(("store_order_items", r["id"], "check:unit_price"))
        d = r["discount_percent"]
        if d is not None and not 0 <= d <= 100:
            out.add(("store_order_items", r["id"], "check:discount_percent"))
    for r in _rows(t["order_events"]):
        obj("store_order_events", r, "payload")
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_type_and_check_rules(spark, folder):
    t = _tables(spark, folder)
    got_types = [tuple(r) for r in q.rule_report(t, q.type_rules()).collect()]
    assert len(got_types) == len(set(got_types))
    assert set(got_types) == _model_types(t)
    got_checks = [tuple(r) for r in q.rule_report(t, q.check_rules_by_table()).collect()]
    assert len(got_checks) == len(set(got_checks))
    assert set(got_checks) == _model_checks(t)


@pytest.mark.parametrize("folder", FOLDERS)
def test_not_null_and_foreign_keys(spark, folder):
    t = _tables(spark, folder)
    want = set()
    for table, cols in q.REQUIRED.items():
        for r in _rows(t[table]):
            for c in cols:
                if r[c] is None:
                    want.add((q.SOURCE[table], r["id"], f"not_null:{c}"))
    assert {tuple(r) for r in q.rule_report(t, q.not_null_rules()).collect()} == want
    ids = {name: {r["id"] for r in _rows(t[name])} for name in t}
    want_fk = set()
    for child, col, parent in q.FOREIGN_KEYS:
        for r in _rows(t[child]):
            if r[col] is not None and r[col] not in ids[parent]:
                want_fk.add((q.SOURCE[child], r["id"], f"foreign_key:{col}", r[col]))
    got = [tuple(r) for r in q.foreign_key_report(t).collect()]
    assert len(got) == len(set(got)) and set(got) == want_fk


@pytest.mark.parametrize("folder", FOLDERS)
def test_unique_keys(spark, folder):
    t = _tables(spark, folder)
    want = {}
    for table, keys in q.UNIQUE_KEYS.items():
        rows = _rows(t[table])
        for name, cols, collated in keys:
            groups = defaultdict(list)
            for r in rows:
                if any(r[c] is None for c in cols):
                    continue
                k = tuple(_ci(r[c]) if collated else r[c] for c in cols)
                groups[k].append(r)
            for members in groups.values():
                if len(members) > 1:
                    first = min(members, key=lambda r: r["id"])
                    shown = ",".join(str(first[c]) for c in cols)
                    want[(q.SOURCE[table], name, shown)] = (len(members), sorted(r["id"] for r in members))
    got = {(r.table, r.key, r.key_value): (r.rows, list(r.ids)) for r in q.unique_report(t).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_enum_and_set_conformance(spark, folder):
    t = _tables(spark, folder)
    got = {(r.table, r.id, r.column): (r.member, r.position, r.known) for r in q.enum_report(t).collect()}
    want = {}
    for table, col, members in q.ENUMS:
        for r in _rows(t[table]):
            if r[col] is None:
                continue
            hit = [m for m in members if _ci(r[col]) == m]
            want[(q.SOURCE[table], r["id"], col)] = (
                (hit[0], members.index(hit[0]) + 1, True) if hit else (None, None, False)
            )
    assert got == want
    got_sets = {r.id: (list(r.members), list(r.unknown)) for r in q.set_report(t["products"]).collect()}
    want_sets = {}
    for r in _rows(t["products"]):
        if r["tags"] is None:
            continue
        pieces = [p for p in r["tags"].split(",") if p != ""]
        members = [m for m in q.TAGS if any(_ci(p) == m for p in pieces)]
        unknown = []
        for p in pieces:
            if not any(_ci(p) == m for m in q.TAGS) and p not in unknown:
                unknown.append(p)
        want_sets[r["id"]] = (members, unknown)
    assert got_sets == want_sets


def test_conformance_report_is_the_union(spark, odd):
    t = q.raw_tables(Shop(spark, odd))
    report = [tuple(r) for r in q.full_report(t).collect()]
    assert len(report) == len(set(report))
    parts = set(_model_types(t)) | _model_checks(t)
    parts |= {tuple(r) for r in q.rule_report(t, q.not_null_rules()).collect()}
    parts |= {(r.table, r.id, r.rule) for r in q.foreign_key_report(t).collect()}
    for r in q.unique_report(t).collect():
        parts |= {(r.table, i, f"unique:{r.key}") for i in list(r.ids)[1:]}
    parts |= {(r.table, r.id, f"enum:{r.column}") for r in q.enum_report(t).collect() if not r.known}
    parts |= {("store_products", r.id, "set:tags") for r in q.set_report(t["products"]).collect() if r.unknown}
    assert set(report) == parts
    with pytest.raises(q.NonConformingData):
        q.assert_conformant(q.full_report(t))


def test_repeated_rows_are_reported_without_gathering_their_ids(spark, sf0001):
    t = q.raw_tables(Shop(spark, sf0001))
    rows = t["products"].orderBy("id").limit(4).collect()
    products = spark.createDataFrame(rows, t["products"].schema)
    first, *others = sorted(r.id for r in rows)
    one_sku = products.withColumn("sku", F.lit("same"))
    for table, want in ((one_sku, set(others)), (one_sku.union(one_sku.filter(F.col("id") == first)), {first, *others})):
        report = q.full_report({**t, "products": table})
        assert {r.id for r in report.filter("rule = 'unique:sku'").collect()} == want
    assert "collect_list" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_conformance_report_reads_each_table_once(spark, odd):
    reads = spark.sparkContext.accumulator(0)
    t = q.raw_tables(Shop(spark, odd))

    def counted(df):
        def passed(batches):
            for batch in batches:
                reads.add(batch.num_rows)
                yield batch
        return df.mapInArrow(passed, df.schema)

    rows = sum(df.count() for df in t.values())
    assert not q.full_report({name: counted(df) for name, df in t.items()}).isEmpty()
    assert reads.value == rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _held_by_collation(rows):
    """What ``shared_keys`` must find, by grouping under the collation itself."""
    groups = rows.dropna().groupBy(text.ci_ai("word").alias("word")).agg(F.collect_list("id").alias("ids")).collect()
    return {(i, min(g["ids"])) for g in groups if len(g["ids"]) > 1 for i in g["ids"]}


def test_shared_text_keys_follow_the_collation(spark):
    words = ["Ab-1", "aB-1", "áb-1", "STRASSE", "straße", "Ждём", "жДЕМ", "x\u0001", "X", "alone", None, "ﬁn", "FIN", "", "é", "É", "one ", "one", "K", "k"]
    rows = spark.createDataFrame(list(enumerate(words)), "id long, word string")
    expected = _held_by_collation(rows)
    assert {(0, 0), (1, 0), (2, 0), (3, 3), (4, 3), (5, 5), (6, 5), (14, 14), (15, 14)} <= expected
    assert {tuple(r) for r in q.shared_keys(rows, [text.ci_ai("word")]).collect()} == expected


def test_plain_texts_are_equal_under_the_collation_when_their_lower_case_is(spark):
    letters = [chr(c) for c in range(32, 127)]
    words = spark.createDataFrame([(a + b,) for a in letters for b in ["", *letters]], "word string")
    assert words.filter(text.is_plain("word")).count() == 95 * 96
    assert words.select(F.lower("word")).distinct().count() == words.select(text.ci_ai("word")).distinct().count()
    assert words.groupBy(F.lower("word").alias("w")).agg(F.count_distinct(text.ci_ai("word")).alias("n")).filter("n > 1").isEmpty()


def test_plain_text_keys_are_not_sorted_under_the_collation(spark, monkeypatch):
    plans, stage = {}, q.stage
    monkeypatch.setattr(q, "stage", lambda df, name: plans.update({name: _plan(df)}) or stage(df, name))
    rows = spark.createDataFrame([(1, "Ab"), (2, "aB"), (3, "c")], "id long, word string")
    assert {tuple(r) for r in q.shared_keys(rows, [text.ci_ai("word")]).collect()} == {(1, 1), (2, 1)}
    assert "HashAggregate" in plans["shared_keys"] and "SortAggregate" not in plans["shared_keys"]


def test_rules_are_compiled_not_interpreted(spark):
    rules = [("check:low", F.col("id") < 2), ("check:none", F.lit(None).cast("boolean")), ("check:odd", F.col("id") % 2 == 1)]
    named = spark.range(4).select("id", q.violated(rules).alias("broken"))
    assert {r["id"]: r["broken"] for r in named.collect()} == {0: ["check:low"], 1: ["check:low", "check:odd"], 2: [], 3: ["check:odd"]}
    assert "lambda" not in _plan(named)
