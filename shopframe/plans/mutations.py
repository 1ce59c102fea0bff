"""Table mutations under the schema's referential policies, as next table versions.

Parquet tables are not updated in place: a mutation computes the next version
of each affected table and publishes them together.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions import json as js
from shopframe.functions import text
from shopframe.operators.ids import sequential_ids
from shopframe.plans.quality import SOURCE
from shopframe.sources.sinks import folder_key, publish, read_published, stage
from shopframe.sources.tables import Shop

REKEY_OFFSET = 10**15
#: The time at which unpaid orders are cancelled, and how long they were given.
CANCEL_AS_OF, TIME_TO_PAY = dt.datetime(2026, 7, 1), dt.timedelta(days=14)
#: What an order keeps of its delivery details when its customer is erased.
KEPT_DETAILS = ("city", "courier", "delivery_type")


def _rows(df: DataFrame, table: str, action: str) -> DataFrame:
    return df.select(F.lit(SOURCE[table]).alias("table"), "id", F.lit(action).alias("action"))


def delete_with_policy(shop: Shop) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete cancelled orders (cascading to lines and events), inactive customers and
    out-of-stock products, unless still referenced. Returns (actions, next tables)."""
    orders, items, events = shop.orders, shop.items, shop.events
    gone_orders = orders.filter(text.equals("status", "cancelled")).select("id")
    kept_orders = orders.join(gone_orders, "id", "left_anti")
    gone_items = items.join(gone_orders.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
    kept_items = items.join(gone_orders.withColumnRenamed("id", "order_id"), "order_id", "left_anti")
    gone_events = events.join(gone_orders.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
    kept_events = shop.events_raw.join(gone_orders.withColumnRenamed("id", "order_id"), "order_id", "left_anti")

    asked_customers = shop.customers.filter(~F.col("is_active")).select("id")
    referenced_customers = kept_orders.select(F.col("customer_id").alias("id")).distinct()
    blocked_customers = asked_customers.join(referenced_customers, "id", "left_semi")
    deleted_customers = asked_customers.join(referenced_customers, "id", "left_anti")

    asked_products = shop.products.filter(F.col("stock_quantity") == 0).select("id")
    referenced_products = kept_items.select(F.col("product_id").alias("id")).distinct()
    blocked_products = asked_products.join(referenced_products, "id", "left_semi")
    deleted_products = asked_products.join(referenced_products, "id", "left_anti")

    actions = (
        _rows(gone_orders, "orders", "deleted")
        .unionByName(_rows(gone_items, "order_items", "deleted"))
        .unionByName(_rows(gone_events, "order_events", "deleted"))
        .unionByName(_rows(deleted_customers, "customers", "deleted"))
        .unionByName(_rows(blocked_customers, "customers", "blocked"))
        .unionByName(_rows(deleted_products, "products", "deleted"))
        .unionByName(_rows(blocked_products, "products", "blocked"))
    )
    tables = {
        "customers": shop.customers.join(deleted_customers, "id", "left_anti"),
        "products": shop.products.join(deleted_products, "id", "left_anti"),
        "orders": kept_orders,
        "order_items": kept_items,
        "order_events": kept_events,
    }
    return actions, tables


def rekey_customers(shop: Shop, offset: int = REKEY_OFFSET) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Move every inactive customer to id + offset and carry the change into orders."""
    mapping = shop.customers.filter(~F.col("is_active")).select(
        F.col("id").alias("old_id"), (F.col("id") + F.lit(offset)).alias("new_id")
    )
    changed = shop.orders.join(mapping, F.col("customer_id") == F.col("old_id")).select(
        "id", F.col("old_id").alias("old_customer_id"), F.col("new_id").alias("new_customer_id")
    )
    customers = shop.customers.join(mapping, F.col("id") == F.col("old_id"), "left").withColumn(
        "id", F.coalesce(F.col("new_id"), F.col("id"))
    ).drop("old_id", "new_id")
    orders = shop.orders.join(mapping, F.col("customer_id") == F.col("old_id"), "left").withColumn(
        "customer_id", F.coalesce(F.col("new_id"), F.col("customer_id"))
    ).drop("old_id", "new_id")
    return changed, {"customers": customers, "orders": orders}


def merge_accounts(customers: DataFrame, orders: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fold accounts whose emails are equal under the shop collation into the one with the lowest id.

    Returns a row per kept account and the next versions of both tables. The kept account gets all points and orders;
    its other columns stay. Accounts without an email are nobody's duplicate.
    """
    kept = customers.filter("email is not null").groupBy(text.ci_ai("email").alias("address")).agg(F.min("id").alias("kept_id"))
    accounts = stage(
        customers.select("id", text.ci_ai("email").alias("address"), "loyalty_points").join(kept, "address", "left")
        .select("id", F.coalesce("kept_id", "id").alias("kept_id"), "loyalty_points"), "merged_accounts")
    owned = orders.groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("orders"))
    sums = accounts.join(owned, "id", "left").groupBy(F.col("kept_id").alias("id")).agg(
        (F.count("*") - 1).alias("merged_accounts"), F.sum("loyalty_points").cast("bigint").alias("points"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders_count"))
    sums = stage(sums, "account_sums")
    next_customers = customers.join(sums.select("id", "points"), "id").withColumn("loyalty_points", F.col("points")).select(customers.columns)
    moved = accounts.filter("id != kept_id").select(F.col("id").alias("customer_id"), "kept_id")
    next_orders = orders.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(orders.columns)
    report = next_customers.select("id", "email").join(sums, "id").select(
        "id", "email", "merged_accounts", F.col("points").alias("loyalty_points"), "orders_count")
    return report, {"customers": next_customers, "orders": next_orders}


def cancel_unpaid(shop: Shop, as_of: dt.datetime = CANCEL_AS_OF, time_to_pay: dt.timedelta = TIME_TO_PAY) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cancel new orders that still wait for payment ``time_to_pay`` after they were placed.

    Their products get the ordered quantities back and their customers lose the points of these orders, down to 0. Returns
    the changed rows (table, id, and the stock or points before and after) and the next versions of the four tables. A
    cancelled order is no longer new, so cancelling again on the next versions changes nothing.
    """
    late = F.col("created_at") < F.lit(as_of - time_to_pay).cast("timestamp_ntz")
    unpaid = text.equals("status", "new") & text.equals("payment_status", "waiting") & late
    cancelled = stage(shop.orders.filter(unpaid).select("id", "customer_id", "total_amount"), "cancelled_orders")
    ids = cancelled.select(F.col("id").alias("order_id"))

    returned = shop.items.join(ids, "order_id", "left_semi").groupBy(F.col("product_id").alias("id")).agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("change"))
    lost = cancelled.groupBy(F.col("customer_id").alias("id")).agg(
        F.sum(F.floor(F.greatest("total_amount", F.lit(0)) / 100)).cast("bigint").alias("change"))
    stock = shop.products.select("id", F.col("stock_quantity").alias("before")).join(returned.filter("change > 0"), "id")
    points = shop.customers.select("id", F.col("loyalty_points").alias("before")).join(lost.filter("change > 0"), "id")
    stock = stock.select("id", "before", (F.col("before") + F.col("change")).alias("after"))
    points = points.select("id", "before", F.greatest(F.col("before") - F.col("change"), F.lit(0)).alias("after")).filter("before != after")
    none = F.lit(None).cast("bigint")
    changes = stage(
        cancelled.select(F.lit("orders").alias("table"), "id", none.alias("before"), none.alias("after"))
        .unionByName(stock.withColumn("table", F.lit("products"))).unionByName(points.withColumn("table", F.lit("customers"))), "cancellation_changes")

    def changed(rows: DataFrame, table: str, column: str) -> DataFrame:
        after = changes.filter(F.col("table") == table).select("id", "after")
        return rows.join(after, "id", "left").withColumn(column, F.coalesce("after", column)).select(rows.columns)

    orders = shop.orders.join(cancelled.select("id", F.lit("cancelled").alias("_status")), "id", "left")
    last_id = shop.events_raw.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id"))
    events = sequential_ids(ids, "order_id", "id", last_id).select(
        "id", "order_id", F.lit("cancelled").alias("event_type"), F.lit(None).cast("string").alias("source_ip"),
        F.lit(json.dumps({"actor": "system", "status": "cancelled"})).alias("payload"),
        F.lit(as_of.replace(tzinfo=dt.timezone.utc)).alias("created_at"))
    return changes, {
        "customers": changed(shop.customers, "customers", "loyalty_points"),
        "products": changed(shop.products, "products", "stock_quantity"),
        "orders": orders.withColumn("status", F.coalesce("_status", "status")).select(shop.orders.columns),
        "order_events": shop.events_raw.unionByName(events),
    }


def erase_customers(customers: DataFrame, orders: DataFrame, events: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Erase the personal data of inactive customers, in their own row, their orders and the events of these orders.

    All rows stay, with what orders and reports need. Returns a row per erased customer and the next versions of the tables.
    Erasing again on the next versions changes nothing. An event without a text keeps its payload as written.
    """
    erased = ~F.coalesce("is_active", F.lit(True))
    next_customers = customers.withColumns({
        "email": F.when(erased, F.concat(F.lit("erased-"), F.col("id"), F.lit("@shop.invalid"))).otherwise(F.col("email")),
        "full_name": F.when(erased, "erased").otherwise(F.col("full_name")),
        "phone": F.when(~erased, F.col("phone")),
        "birth_date": F.when(~erased, F.col("birth_date")),
        "preferences": F.when(erased, "{}").otherwise(F.col("preferences")),
    })
    gone = customers.filter(erased).select(F.col("id").alias("customer_id"))
    owned = stage(orders.join(gone, "customer_id").select(F.col("id").alias("order_id"), "customer_id"), "erased_orders")
    marks = owned.select("order_id", F.lit(True).alias("_erased"))

    def cleaned(rows: DataFrame, key: str, columns: dict) -> DataFrame:
        marked = rows.join(marks, rows[key] == marks["order_id"], "left").select(*[rows[c] for c in rows.columns], "_erased")
        return marked.withColumns({c: F.when(F.col("_erased"), v).otherwise(F.col(c)) for c, v in columns.items()}).select(rows.columns)

    payload = F.col("payload")
    has_text = F.map_contains_key(js.object_document(payload).cast("map<string,variant>"), "text")
    next_orders = cleaned(orders, "id", {
        "customer_comment": F.lit(None), "delivery_details": js.filtered_object(F.col("delivery_details"), lambda key: key.isin(*KEPT_DETAILS))})
    next_events = cleaned(events, "order_id", {
        "source_ip": F.lit(None),
        "payload": F.when(js.is_clean_object(payload) & ~has_text, payload).otherwise(js.filtered_object(payload, lambda key: key != "text"))})

    per_order = events.select("id", "order_id").distinct().groupBy("order_id").agg(F.count("*").alias("events"))
    sums = owned.join(per_order, "order_id", "left").groupBy(F.col("customer_id").alias("id")).agg(
        F.count("*").alias("orders_cleaned"), F.sum("events").alias("events_cleaned"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders_cleaned", "events_cleaned")]
    report = next_customers.filter(erased).select("id", "email", "full_name").join(sums, "id", "left").select("id", "email", "full_name", *counts)
    return report, {"customers": next_customers, "orders": next_orders, "order_events": next_events}


# Jobs over a data folder --------------------------------------------------------------


def delete_orders_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete policy and publish the next versions of all five tables."""
    actions, tables = delete_with_policy(Shop(spark, data_dir))
    paths = publish(spark, "delete_orders_cascade", {**tables, "actions": actions})
    return read_published(spark, paths["actions"])


def rekey_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key inactive customers and publish customers and orders with the new ids."""
    changed, tables = rekey_customers(Shop(spark, data_dir))
    paths = publish(spark, "rekey_cascade", {**tables, "changed_orders": changed})
    return read_published(spark, paths["changed_orders"])


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accounts that share an email and publish customers and orders without the duplicates."""
    shop = Shop(spark, data_dir)
    report, tables = merge_accounts(shop.customers, shop.orders)
    paths = publish(spark, "merge_duplicate_customers", {**tables, "merged_customers": report})
    return read_published(spark, paths["merged_customers"])


def cancel_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel orders not paid within two weeks and publish the tables with their stock and points given back.

    The tables of the data folder stay as they are, so a run after a stop starts from the same stock and points.
    """
    changes, tables = cancel_unpaid(Shop(spark, data_dir))
    paths = publish(spark, "cancel_unpaid_orders", {**tables, "changes": changes}, folder_key(data_dir))
    return read_published(spark, paths["changes"]).select("table", "id", "before", "after")


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the personal data of inactive customers and publish customers, orders and journal without it."""
    shop = Shop(spark, data_dir)
    report, tables = erase_customers(shop.customers, shop.orders, shop.events_raw)
    paths = publish(spark, "erase_inactive_customers", {**tables, "erased_customers": report}, folder_key(data_dir))
    return read_published(spark, paths["erased_customers"])
