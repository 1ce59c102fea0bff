"""JSON queries and guarded JSON writes over the shop tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions import ip, text
from shopframe.functions import json as js
from shopframe.operators.ids import sequential_ids
from shopframe.operators.tables import absent_rows, once_per_id, update_where
from shopframe.plans import catalog
from shopframe.plans.orders import events_with_addresses
from shopframe.sources.sinks import publish, read_published
from shopframe.sources.tables import Shop

CHECKED_AS_OF = dt.datetime(2026, 7, 1)
CHECKED_EVENT = "json_checked"
CHECKED_SOURCE_IP = "10.10.0.5"
def _ipv4_hex(address: str) -> str:
    return "".join(f"{int(part):02x}" for part in address.split("."))


CHECKED_PAYLOAD = {
    "checked_by": "sql/json_examples.sql",
    "fields": ["delivery_details.city", "products.attributes.color"],
}


def delivered_to_city(orders: DataFrame, city: str = "Moscow") -> DataFrame:
    """Orders whose delivery city text equals ``city`` exactly (case, accents and script count)."""
    doc, written = F.col("_doc"), F.col("_written")
    return (
        orders.withColumn("_doc", js.object_document(F.col("delivery_details")))
        .withColumn("_written", js.parse_as_written(F.col("delivery_details")))
        .withColumn("city", js.text_at(doc, written, "$.city"))
        .filter(F.col("city") == F.lit(city))
        .select(
            "id", "order_number", "city",
            js.text_at(doc, written, "$.courier.company").alias("courier_company"),
            js.text_at(doc, written, "$.coordinates.lat").alias("latitude"),
        )
    )


def json_kinds(shop: Shop) -> DataFrame:
    """(table, id, column, json_type) for every non-NULL JSON value of the shop and request tables."""
    sources = [
        (shop.customers, "store_customers", "id", "preferences"),
        (shop.products, "store_products", "id", "attributes"),
        (shop.orders, "store_orders", "id", "delivery_details"),
        (shop.events, "store_order_events", "id", "payload"),
        (shop.requests, "order_requests", "request_id", "items"),
        (shop.requests, "order_requests", "request_id", "delivery_details"),
    ]
    parts = [
        df.filter(F.col(column).isNotNull()).select(
            F.lit(table).alias("table"), F.col(key).alias("id"), F.lit(column).alias("column"),
            js.kind(F.col(column)).alias("json_type"),
        )
        for df, table, key, column in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _element_text(v):
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


def favorites(customers: DataFrame) -> DataFrame:
    """One row per element of each customer's favourite-category array."""
    doc = F.col("_doc")
    return (
        customers.withColumn("_doc", js.object_document(F.col("preferences")))
        .select(
            F.col("id").alias("customer_id"), "full_name",
            F.posexplode(js.elements(doc, "$.favorite_categories")).alias("pos", "v"),
        )
        .select("customer_id", "full_name", (F.col("pos") + 1).cast("int").alias("ordinal"),
                _element_text(F.col("v")).alias("category"))
    )


def with_favorite(customers: DataFrame, category: str) -> DataFrame:
    """Customers with ``category`` appended to their favourites where absent; adds ``changed``.

    Only clean objects (valid, no repeated keys) whose favourites are an array
    are touched; every other key and value is kept. Applying it twice changes nothing.
    """
    prefs = F.col("preferences")
    doc = F.col("_doc")
    changed = (
        js.is_clean_object(prefs)
        & js.is_array_at(doc, "$.favorite_categories")
        & ~js.array_holds_string(doc, "$.favorite_categories", category)
    )
    entries = doc.cast("map<string,variant>")
    appended = F.array_append(
        js.elements(doc, "$.favorite_categories"), F.parse_json(F.lit(json.dumps(category)))
    )
    updated = F.to_json(
        F.map_concat(
            F.map_filter(entries, lambda k, v: k != F.lit("favorite_categories")),
            F.create_map(F.lit("favorite_categories"), F.parse_json(F.to_json(appended))),
        )
    )
    staged = customers.withColumn("_doc", js.object_document(prefs)).withColumn(
        "changed", F.coalesce(changed, F.lit(False))
    )
    return update_where(staged, F.col("changed"), {"preferences": updated}).drop("_doc")


def json_checked_events(orders: DataFrame, events: DataFrame, as_of=CHECKED_AS_OF) -> DataFrame:
    """One new json_checked event per order that has none, with ids above every existing event id."""
    checked = events.filter(text.equals("event_type", CHECKED_EVENT)).select("order_id")
    missing = absent_rows(checked, orders.select(F.col("id").alias("order_id")), ["order_id"])
    max_id = events.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    numbered = sequential_ids(missing, "order_id", "id", max_id)
    return numbered.select(
        "id",
        "order_id",
        F.lit(CHECKED_EVENT).alias("event_type"),
        F.unhex(F.lit(_ipv4_hex(CHECKED_SOURCE_IP))).alias("source_ip"),
        F.lit(json.dumps(CHECKED_PAYLOAD, separators=(",", ":"))).alias("payload"),
        F.to_timestamp(F.lit(as_of.isoformat(sep=" "))).alias("created_at"),
    )


def journal_export(events: DataFrame) -> DataFrame:
    """The journal with readable addresses and indented payloads, in id order.

    Rows are put in order first: sorting reads them twice, and would otherwise parse and print every payload twice.
    """
    ordered = events.select("id", "event_type", "source_ip", "payload").orderBy("id")
    doc = F.col("_doc")
    pretty = F.when(
        F.schema_of_variant(doc).startswith("OBJECT"),
        F.to_json(doc.cast("map<string,variant>"), {"pretty": "true"}),
    ).when(
        F.schema_of_variant(doc).startswith("ARRAY"),
        F.to_json(doc.cast("array<variant>"), {"pretty": "true"}),
    ).otherwise(F.to_json(doc))
    return (
        events_with_addresses(ordered)
        .withColumn("_doc", js.document(F.col("payload")))
        .select("id", "event_type", "source_ip", pretty.alias("payload"))
    )


# Jobs over a data folder --------------------------------------------------------------


def orders_delivered_to_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered to Moscow, with courier company and latitude."""
    return delivered_to_city(Shop(spark, data_dir).orders)


def json_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON kind of every JSON value in the shop and request tables."""
    return json_kinds(Shop(spark, data_dir))


def favorite_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' favourite categories, one row per array element."""
    return favorites(Shop(spark, data_dir).customers)


def add_favorite_category(spark: SparkSession, data_dir: str, category: str = "books") -> DataFrame:
    """Append a favourite category where absent and write the next customer table version."""
    customers = with_favorite(Shop(spark, data_dir).customers, category)
    paths = publish(spark, "add_favorite_category", {"customers": customers.drop("changed"),
                                                      "changes": customers.select("id", "changed")})
    written = read_published(spark, paths["customers"]).select("id", "preferences")
    return read_published(spark, paths["changes"]).join(written, "id").select("id", "changed", "preferences")


def log_json_checked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one json_checked event per order lacking one; returns the appended rows."""
    shop = Shop(spark, data_dir)
    new = json_checked_events(shop.orders, shop.events)
    journal = (
        ip.with_packed(shop.events, "source_ip", "_packed")
        .withColumn("source_ip", F.col("_packed"))
        .drop("_packed")
        .unionByName(new)
    )
    paths = publish(spark, "log_json_checked_events", {"appended": new, "order_events": journal})
    return read_published(spark, paths["appended"])


def event_journal_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable journal export, also written as JSON-lines text files."""
    export = journal_export(once_per_id(Shop(spark, data_dir).events_raw))
    from shopframe.session import fresh_dir

    path = fresh_dir(spark, "event_journal_export")
    export.select(F.to_json(F.struct("*")).alias("value")).write.text(path)
    return (
        spark.read.text(path)
        .orderBy(F.get_json_object("value", "$.id").cast("bigint"))
        .select(F.from_json("value", "id bigint, event_type string, source_ip string, payload string").alias("r"))
        .select("r.*")
    )


def run_json_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON exercise run: two guarded writes, then five JSON reads over the changed data.

    Returns one row per read query with its row count.
    """
    shop = Shop(spark, data_dir)
    customers = with_favorite(shop.customers, "books").drop("changed")
    new_events = json_checked_events(shop.orders, shop.events)
    paths = publish(spark, "run_json_examples", {"customers": customers, "order_events_appended": new_events})
    customers_v2 = read_published(spark, paths["customers"])
    reads = {
        "product_json_fields": catalog.json_fields(shop.products),
        "orders_delivered_to_city": delivered_to_city(shop.orders),
        "favorite_categories": favorites(customers_v2),
        "products_with_feature": catalog.with_feature(shop.products),
        "event_journal_export": journal_export(
            shop.events.unionByName(
                ip.with_rendered(read_published(spark, paths["order_events_appended"]), "source_ip", "_text")
                .withColumn("source_ip", F.col("_text"))
                .drop("_text")
            )
        ),
    }
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("query"), "rows") for name, df in reads.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
