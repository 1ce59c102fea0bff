"""Reports from the event journal: payments and deliveries held against the orders, and the steps from event to event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions import json as js
from shopframe.functions import text
from shopframe.operators.median import middle_places, middle_values, values_at
from shopframe.sources.sinks import stage
from shopframe.sources.tables import Shop

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
MICROS_PER_HOUR = 3_600_000_000

#: The steps report for DuckDB, over a view of the raw event table.
ORDER_STEP_TIMES_SQL = """
with events as (
    select distinct id, order_id, lower(trim(event_type, ' ')) as type, created_at from store_order_events
),
steps as (
    select order_id, type as from_type, lead(type) over o as to_type, epoch_us(lead(created_at) over o) - epoch_us(created_at) as micros
    from events window o as (partition by order_id order by created_at, id)
),
ranked as (
    select *, row_number() over (partition by from_type, to_type order by micros) as place, count(*) over (partition by from_type, to_type) as n from steps
)
select from_type, to_type, count(*)::bigint as steps_count, count(distinct order_id)::bigint as orders_count,
       avg(micros) filter (where place in ((n + 1) // 2, n // 2 + 1)) / 3600000000 as median_hours,
       min(micros) filter (where 20 * place >= 19 * n) / 3600000000 as slow_hours
from ranked group by 1, 2
"""


def reported_amount(payload: Column) -> Column:
    """The amount of a payment event in cents exactly, or NULL if it can't be read.

    It is a JSON number, or a string with nothing but a plain number, in an object that repeats no key.
    """
    doc = js.object_document(payload)
    kind = js.type_at(doc, "$.amount")
    written = F.try_variant_get(js.parse_as_written(payload), "$.amount", "string")
    number = kind.rlike("INT|DECIMAL|DOUBLE|FLOAT") | ((kind == "STRING") & written.rlike(PLAIN_NUMBER))
    # Rounding looks at 24 places; the rest of the 38 digits holds more than an amount can have.
    return F.when(js.is_clean_object(payload) & number, F.round(written.try_cast("decimal(38,24)"), 2).try_cast("decimal(12,2)"))


def reconciled_payments(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per order or paid order id: what the journal says was paid, what the order owes, and the difference.

    Both sides are summed first and then joined in full, so orders without payments and payments without an order stay.
    An event counts once however often it was delivered.
    """
    paid = events.filter(text.equals("event_type", "paid")).dropDuplicates(["id"]).select("order_id", reported_amount(F.col("payload")).alias("amount"))
    paid = paid.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.count_if(F.col("amount").isNull()).alias("unreadable"), F.sum("amount").alias("paid_amount"))
    owes = F.coalesce(text.is_in("payment_status", ("paid", "refunded")), F.lit(False))
    due = orders.select(F.col("id").alias("order_id"), F.when(owes, F.col("total_amount")).alias("due_amount"), F.lit(True).alias("known"))
    paid_amount = F.coalesce("paid_amount", F.lit(0)).cast("decimal(22,2)")
    due_amount = F.coalesce("due_amount", F.lit(0)).cast("decimal(12,2)")
    return due.join(paid, "order_id", "full").select(
        "order_id", F.coalesce("known", F.lit(False)).alias("known"),
        *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("payments", "unreadable")),
        paid_amount.alias("paid_amount"), due_amount.alias("due_amount"), (paid_amount - due_amount).cast("decimal(22,2)").alias("difference"))


def delivery_times(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per courier company and month of shipping: orders shipped, orders delivered and the median of the hours between."""
    first = lambda kind: F.min(F.when(text.equals("event_type", kind), F.col("created_at")))
    times = events.filter(text.is_in("event_type", ("shipped", "delivered"))).groupBy("order_id").agg(
        first("shipped").alias("shipped_at"), first("delivered").alias("delivered_at")).filter("shipped_at is not null")
    doc = js.object_document(F.col("delivery_details"))
    courier = F.when(js.is_string_at(doc, "$.courier.company"), F.try_variant_get(doc, "$.courier.company", "string"))
    shipped = orders.select(F.col("id").alias("order_id"), courier.alias("courier")).join(times, "order_id").select(
        "courier", F.trunc("shipped_at", "month").alias("month"), (F.unix_micros("delivered_at") - F.unix_micros("shipped_at")).alias("micros"))
    keys = ["courier", "month"]
    counts = shipped.groupBy(*keys).agg(F.count("*").alias("shipped_orders"), F.count("micros").alias("delivered_orders"))
    medians = middle_values(shipped, keys, "micros")
    same = counts["courier"].eqNullSafe(medians["courier"]) & (counts["month"] == medians["month"])
    hours = (F.col("lower") + F.col("upper")) / 2 / MICROS_PER_HOUR
    return counts.join(medians, same, "left").select(counts["courier"], counts["month"], "shipped_orders", "delivered_orders", hours.cast("double").alias("median_hours"))


def event_steps(events: DataFrame) -> DataFrame:
    """(order_id, from_type, to_type, micros) from each event to the next one of its order; the last one leads to NULL.

    Events follow each other by time, then id. They are put in order within each hour, and the hours of an order are then
    joined by their first and last events, so that an order with very many events is sorted by many tasks.
    """
    event = F.struct("created_at", "id", F.lower(F.trim("event_type")).alias("type"))
    hourly = events.select("order_id", F.date_trunc("hour", "created_at").alias("hour"), event.alias("event"))
    within = hourly.withColumn("next", F.lead("event").over(Window.partitionBy("order_id", "hour").orderBy("event"))).filter("next is not null")
    ends = hourly.groupBy("order_id", "hour").agg(F.min("event").alias("first"), F.max("event").alias("event"))
    between = ends.withColumn("next", F.lead("first").over(Window.partitionBy("order_id").orderBy("hour")))
    return within.select("order_id", "event", "next").union(between.select("order_id", "event", "next")).select(
        "order_id", F.col("event.type").alias("from_type"), F.col("next.type").alias("to_type"),
        (F.unix_micros("next.created_at") - F.unix_micros("event.created_at")).alias("micros"))


def step_times(events: DataFrame) -> DataFrame:
    """Per kind of step between two events: steps, orders, and the hours that the middle step and all but the slowest 5 % take."""
    keys = ["from_type", "to_type"]
    steps = stage(event_steps(events), "event_steps")
    counts = steps.groupBy(*keys, "order_id").agg(F.count("*").alias("n")).groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("steps_count"), F.count("*").alias("orders_count"))
    times = values_at(steps, keys, "micros", middle_places() | {"slow": F.floor((19 * F.col("_n") + 19) / 20) - 1})
    same = counts["from_type"].eqNullSafe(times["from_type"]) & counts["to_type"].eqNullSafe(times["to_type"])
    return counts.join(times, same, "left").select(
        *[counts[k] for k in keys], "steps_count", "orders_count",
        ((F.col("lower") + F.col("upper")) / 2 / MICROS_PER_HOUR).alias("median_hours"), (F.col("slow") / MICROS_PER_HOUR).alias("slow_hours"))


# Jobs over a data folder --------------------------------------------------------------


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments in the journal against what each order owes."""
    shop = Shop(spark, data_dir)
    return reconciled_payments(shop.orders, shop.events_raw)


def courier_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each courier takes, by month of shipping."""
    shop = Shop(spark, data_dir)
    return delivery_times(shop.orders, shop.events_raw)


def order_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how long orders wait between two events of the journal."""
    return step_times(Shop(spark, data_dir).events)
