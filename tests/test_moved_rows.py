"""What the loads, the quality report and the journal export write and move between tasks: only what they must."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import reference_models as ref
from shop_rows import  table
from shopframe.functions import json as js
from shopframe.operators.prefix import exclusive_running_sums
from shopframe.plans import json_jobs, placement, quality
from shopframe.sources.tables import Shop


@pytest.fixture
def small_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "4k")
    yield
    spark.conf.set(name, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_export_sorts_payloads_before_it_parses_them(spark, sf001):
    plan = _plan(json_jobs.journal_export(Shop(spark, sf001).events_raw))
    assert "parseJson" in plan and "parseJson" not in plan[plan.index("Exchange rangepartitioning"):]


def test_clean_objects_whose_print_differs_in_length(spark):
    docs = [
        '{"a":1,"a":1e9}', '{"b":1e20,"a":1,"a":2}', '{"a": [ 1E5,2],"a":3}', '{"a":"\\u0001","b":1,"b":2}', '{"a":1.50}', '{"a":1} 2',
        '{"a b": "c  d" }', '{"a":"1","b":{"c":1,"c":2}}', '{"a":0.00000001}', '{"a":"x:1e5"}', '{"a":"é\\/"}', '{}', '{"a":1}{}',
    ]
    got = [r.c for r in spark.createDataFrame([(d,) for d in docs], "t string").select(js.is_clean_object(F.col("t")).alias("c")).collect()]
    assert got == [ref.Doc(d).clean_object for d in docs]


def test_placed_requests_are_not_sent_to_every_task(spark, sf001):
    placed = placement.placed_shop(spark, sf001)
    assert "BroadcastExchange" not in _plan(placement.placed_orders(placed))
    assert "BroadcastExchange" not in _plan(placement.placement(placed)["receipts"])
    lines = spark.createDataFrame([(1, 1, 2), (1, 2, 3)], "product_id long, request_id long, quantity int")
    assert "BroadcastExchange" not in _plan(exclusive_running_sums(lines, "product_id", "request_id", {"before": "quantity"}))


def test_plain_objects_are_checked_without_parsing(spark):
    # Made-up documents; the parser has to decide on all but the first five.
    plain = ['{}', '{"a":"é","b":[1,-2.50,null]}', '{ "a" : {"b":{"c":true}} }', '{"a":": ","b":2}', '{"a":{"a":1}}']
    other = ['{"a":1}{}', '{"a":1,}', '{"a":01}', '{"a":"\\u0001"}', '{"a":1e5}', '[1]', '{"a":1234567890123456}', '{"a":"b"c}', '{"a":{"b":{"c":{"d":1}}}}', None]
    rows = spark.createDataFrame([(d,) for d in plain + other], "t string")
    t = F.col("t")
    assert [r[0] for r in rows.select(js._is_plain_object(t)).collect()] == [True] * len(plain) + [False] * len(other)
    got = [r[0] for r in rows.filter("t is not null").select(js.is_clean_object(t)).collect()]
    assert got == [ref.Doc(d).clean_object for d in plain + other[:-1]]
