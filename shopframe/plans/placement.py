"""Batch order placement: a table of placement requests becomes orders, as if placed one by one.

Steps, each a DataFrame job:

1. ``normalized_baskets`` expands each request's JSON basket into one line per product.
2. ``validation`` gives each request its first failing rule against opening stock.
3. ``allocation`` (see ``shopframe.operators.allocation``) decides, for requests that
   only fail on stock or not at all, which ones the serial procedure would accept.
4. ``placement`` derives new orders, lines, stock, loyalty points, journal events,
   receipts and rejections from those decisions and publishes them together.

Tables with a row for each request, order or customer are joined with the hint ``merge``: their files
are small next to their rows in memory, so Spark would collect them and send them to every task.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions import ip
from shopframe.functions import json as js
from shopframe.functions.money import line_total, loyalty_points
from shopframe.operators.allocation import allocate
from shopframe.operators.ids import sequential_ids
from shopframe.operators.prefix import exclusive_running_sums
from shopframe.plans.orders import order_number
from shopframe.sources.sinks import inputs_key, newest_version, publish, read_published, stage
from shopframe.operators.tables import SHOP_DEFAULTS, with_defaults
from shopframe.sources.tables import RAW_SCHEMAS, Shop

MAX_LINE_QUANTITY = 65_535
MAX_COMMENT = 500
PLACED_AS_OF = dt.datetime(2026, 7, 1)
PLACED_EVENT = "created_by_procedure"
PLACED_FROM = "127.0.0.1"
PLACED_BY = "create_order_transaction"
PLACEMENT_JOB = "place_orders"

# Rejection messages, in the order the rules are checked.
COMMENT_TOO_LONG = "Customer comment is too long"
NOT_AN_ARRAY = "Order items must be a JSON array"
QUANTITY_OUT_OF_RANGE = "Order item quantity is out of range"
EMPTY = "Order items are empty"
NO_CUSTOMER = "Customer was not found or inactive"
NO_PRODUCT = "Some products were not found"
NO_STOCK = "Not enough products in stock"
BAD_DETAILS = "Delivery details must be a JSON object"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _integer(kind: str, text: str) -> Column:
    """A JSON integer or a string of digits as bigint; NULL for anything else, 5.0 included.

    ``text`` holds the value as written, which tells 5.0 from 5.
    """
    k, t = F.col(kind), F.col(text)
    number = (k.isin(*_INTEGER_KINDS) | k.startswith("DECIMAL")) & t.rlike(r"^-?[0-9]+\z")
    return F.when(number | ((k == "STRING") & t.rlike(r"^[0-9]+\z")), t.try_cast("bigint"))


def _quantity(value: str, kind: str, text: str) -> Column:
    """A JSON number rounded half away from zero, or a digit string; NULL if negative, too large or another type."""
    v, k, t = F.col(value), F.col(kind), F.col(text)
    number = (
        F.when(k.isin(*_INTEGER_KINDS) | k.startswith("DECIMAL"), F.round(F.try_variant_get(v, "$", "decimal(38,33)"), 0))
        .when(k.isin("DOUBLE", "FLOAT"), F.round(F.try_variant_get(v, "$", "double"), 0).try_cast("decimal(38,0)"))
        .when((k == "STRING") & t.rlike(r"^[0-9]+\z"), t.try_cast("decimal(38,0)"))
    )
    return F.when((number >= 0) & (number <= MAX_LINE_QUANTITY), number.cast("int"))


def basket_elements(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Basket elements (request_id, product_id, quantity) and per request whether items is one JSON array.

    Each intermediate value is its own column, computed once per element.
    """
    parsed = requests.select(
        "request_id", js.document(F.col("items")).alias("_doc"), js.parse_as_written(F.col("items")).alias("_written")
    ).withColumn(
        "items_ok", F.coalesce(F.schema_of_variant(F.col("_doc")).startswith("ARRAY"), F.lit(False))
    )
    elements = (
        parsed.filter("items_ok")
        .select("request_id", F.col("_doc").cast("array<variant>").alias("e"), F.col("_written").cast("array<variant>").alias("w"))
        .select("request_id", F.inline(F.arrays_zip("e", "w")))
        .withColumn("_obj", F.when(F.schema_of_variant(F.col("e")).startswith("OBJECT"), F.col("e")))
        .withColumn("_pv", F.try_variant_get(F.col("_obj"), "$.product_id", "variant"))
        .withColumn("_qv", F.try_variant_get(F.col("_obj"), "$.quantity", "variant"))
        .withColumn("_pk", F.schema_of_variant(F.col("_pv")))
        .withColumn("_qk", F.schema_of_variant(F.col("_qv")))
        .withColumn("_pt", F.try_variant_get(F.col("w"), "$.product_id", "string"))
        .withColumn("_qt", F.try_variant_get(F.col("_qv"), "$", "string"))
    )
    return elements.select(
        "request_id",
        _integer("_pk", "_pt").alias("product_id"),
        _quantity("_qv", "_qk", "_qt").alias("quantity"),
    ), parsed.select("request_id", "items_ok")


def basket_sums(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (request, product) summed quantities, and per request (items_ok, overflow, lines)."""
    elements, status = basket_elements(requests)
    sums = (
        elements.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") != 0))
        .groupBy("request_id", "product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    per_request = sums.groupBy("request_id").agg(
        F.max(F.col("quantity") > MAX_LINE_QUANTITY).alias("overflow"), F.count("*").alias("lines")
    )
    summary = status.join(per_request.hint("merge"), "request_id", "left").select(
        "request_id", "items_ok",
        F.coalesce(F.col("overflow"), F.lit(False)).alias("overflow"),
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
    )
    return sums, summary


def normalized_baskets(requests: DataFrame) -> DataFrame:
    """One line per (request, product) with summed quantity; overflowing requests give no lines."""
    return Baskets(requests).lines


class Baskets:
    """Basket facts of one set of requests, parsed once and shared by every step."""

    def __init__(self, requests: DataFrame, materialise: bool = False):
        sums, summary = basket_sums(requests)
        if materialise:
            sums, summary = stage(sums, "basket_sums"), stage(summary, "basket_summary")
        self.requests = requests
        self.sums = sums
        self.summary = summary

    @property
    def lines(self) -> DataFrame:
        """normalize_baskets: lines of requests whose sums all fit the quantity type."""
        ok = self.summary.filter(~F.col("overflow")).select("request_id")
        return self.sums.join(ok.hint("merge"), "request_id", "left_semi").select(
            "request_id", "product_id", F.col("quantity").cast("int")
        )


def validation(requests: DataFrame, customers: DataFrame, products: DataFrame,
               baskets: Baskets | None = None) -> DataFrame:
    """request_id, reason: the first failing rule, or NULL."""
    baskets = baskets or Baskets(requests)
    stock = products.select(F.col("id").alias("product_id"), F.col("stock_quantity").alias("stock"))
    line_flags = (
        baskets.lines.join(stock, "product_id", "left")
        .groupBy("request_id")
        .agg(
            F.max(F.col("stock").isNull()).alias("missing_product"),
            F.max(F.coalesce(F.col("quantity") > F.col("stock"), F.lit(False))).alias("short"),
        )
    )
    active = customers.select(F.col("id").alias("customer_id"), F.col("is_active").alias("_active"))
    r = (
        requests.join(baskets.summary.hint("merge"), "request_id", "left")
        .join(line_flags.hint("merge"), "request_id", "left")
        .join(active.hint("merge"), "customer_id", "left")
    )
    reason = (
        F.when(F.char_length("customer_comment") > MAX_COMMENT, COMMENT_TOO_LONG)
        .when(~F.col("items_ok"), NOT_AN_ARRAY)
        .when(F.col("overflow"), QUANTITY_OUT_OF_RANGE)
        .when(F.col("lines") == 0, EMPTY)
        .when(~F.coalesce(F.col("_active"), F.lit(False)), NO_CUSTOMER)
        .when(F.col("missing_product"), NO_PRODUCT)
        .when(F.col("short"), NO_STOCK)
        .when(~js.is_object(F.col("delivery_details")), BAD_DETAILS)
    )
    return r.select("request_id", reason.alias("reason"))


def allocation(requests: DataFrame, customers: DataFrame, products: DataFrame,
               baskets: Baskets | None = None, reasons: DataFrame | None = None) -> DataFrame:
    """request_id, accepted for every request that fails on stock alone or not at all."""
    baskets = baskets or Baskets(requests, materialise=True)
    reasons = reasons if reasons is not None else validation(requests, customers, products, baskets)
    considered = reasons.filter(F.col("reason").isNull() | (F.col("reason") == NO_STOCK))
    lines = (
        baskets.lines
        .join(considered.select("request_id").hint("merge"), "request_id", "left_semi")
        .join(products.select(F.col("id").alias("product_id"), F.col("stock_quantity").alias("stock")), "product_id")
    )
    return allocate(lines)


def _unique_numbers(new_orders: DataFrame, existing: DataFrame, max_rounds: int = 20) -> DataFrame:
    """order_number per new order: derived from the id, re-derived by hashing when it collides.

    Numbers must differ from existing ones and from each other. Collisions are
    rare, so each extra round touches only the few rows still colliding.
    """
    taken = existing.select("order_number").distinct()
    pending = new_orders.withColumn("order_number", order_number(F.col("order_id")))
    settled = None
    for attempt in range(1, max_rounds + 1):
        clash_existing = pending.join(taken.hint("merge"), "order_number", "left_semi").select("order_id")
        dup = pending.groupBy("order_number").agg(F.min("order_id").alias("keep"), F.count("*").alias("n"))
        clash_self = pending.join(dup.filter("n > 1").hint("merge"), "order_number").filter(
            F.col("order_id") != F.col("keep")
        ).select("order_id")
        clashes = stage(clash_existing.unionByName(clash_self).distinct(), "number_clashes")
        ok = pending.join(clashes, "order_id", "left_anti")
        settled = ok if settled is None else settled.unionByName(ok)
        if clashes.limit(1).count() == 0:
            return settled
        taken = taken.unionByName(ok.select("order_number"))
        digits = F.lpad(F.pmod(F.xxhash64(F.col("order_id"), F.lit(attempt)), F.lit(10**10)).cast("string"), 10, "0")
        pending = new_orders.join(clashes, "order_id", "left_semi").withColumn(
            "order_number", F.concat(F.lit("ORD-"), digits)
        )
    raise RuntimeError("could not derive distinct order numbers")


def placement(shop: Shop, as_of: dt.datetime = PLACED_AS_OF) -> dict[str, DataFrame]:
    """Every output of one placement run, derived from the same materialised decisions."""
    requests, customers, products = shop.requests, shop.customers, shop.products
    facts = Baskets(requests, materialise=True)
    reasons = stage(validation(requests, customers, products, facts), "reasons")
    decided = stage(allocation(requests, customers, products, facts, reasons), "decisions")
    baskets = facts.lines
    accepted = decided.filter("accepted").select("request_id")
    price = products.select(F.col("id").alias("product_id"), "price")
    lines = baskets.join(accepted.hint("merge"), "request_id", "left_semi").join(price, "product_id")
    totals = lines.groupBy("request_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("_sum"), F.count("*").alias("items_count")
    ).withColumn("total_amount", F.round(F.col("_sum"), 2).try_cast("decimal(12,2)"))
    max_order = shop.orders.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    numbered = sequential_ids(totals, "request_id", "order_id", max_order)
    numbered = stage(numbered.join(
        _unique_numbers(numbered.select("order_id"), shop.orders).hint("merge"), "order_id"
    ), "numbered")

    receipts = (
        reasons.join(decided.hint("merge"), "request_id", "left")
        .join(numbered.select("request_id", "order_id", "order_number", "total_amount").hint("merge"), "request_id", "left")
        .select(
            "request_id", "order_id", "order_number", "total_amount",
            F.when(F.col("order_id").isNull(), F.coalesce(F.col("reason"), F.lit(NO_STOCK))).alias("error"),
        )
    )
    created = F.to_timestamp(F.lit(as_of.isoformat(sep=" ")))
    # Placed orders start as new and waiting, created now: the table's declared defaults.
    new_orders = with_defaults(
        numbered.join(requests.hint("merge"), "request_id").select(
            F.col("order_id").alias("id"), "order_number", "customer_id", "total_amount",
            "delivery_details", "customer_comment",
        ),
        RAW_SCHEMAS["store_orders"], SHOP_DEFAULTS["store_orders"], as_of,
    )
    max_line = shop.items.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    # Line ids follow order id, then product id: each order's first id comes from a running
    # sum of the line counts of earlier orders (chunked, so no single task sums them all);
    # within an order the lines are ranked by product, and they all came from one basket.
    lines_before = exclusive_running_sums(
        numbered.select("order_id", "items_count").withColumn("_all", F.lit(0)),
        "_all", "order_id", {"_before": "items_count"},
    ).select("order_id", "_before")
    new_lines = (
        lines.join(numbered.select("request_id", "order_id").hint("merge"), "request_id")
        .join(lines_before.hint("merge"), "order_id")
        .crossJoin(F.broadcast(max_line.select(F.col("m").cast("bigint").alias("_base"))))  # one row
        .withColumn("id", (
            F.col("_base") + F.col("_before")
            + F.row_number().over(Window.partitionBy("order_id").orderBy("product_id"))
        ).cast("bigint"))
        .select("id", "order_id", "product_id", "quantity", F.col("price").alias("unit_price"))
    )
    new_lines = with_defaults(new_lines, RAW_SCHEMAS["store_order_items"], SHOP_DEFAULTS["store_order_items"], as_of)
    demand = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    new_products = products.join(demand.withColumnRenamed("product_id", "id"), "id", "left").withColumn(
        "stock_quantity", F.col("stock_quantity") - F.coalesce(F.col("_taken"), F.lit(0))
    ).drop("_taken")
    earned = new_orders.groupBy("customer_id").agg(F.sum(loyalty_points(F.col("total_amount"))).alias("_earned"))
    new_customers = customers.join(earned.withColumnRenamed("customer_id", "id").hint("merge"), "id", "left").withColumn(
        "loyalty_points", F.col("loyalty_points") + F.coalesce(F.col("_earned"), F.lit(0))
    ).drop("_earned")
    max_event = shop.events_raw.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    payload = F.to_json(F.struct(
        F.lit(PLACED_BY).alias("actor"), F.col("items_count"), F.col("total_amount"),
    ))
    new_events = sequential_ids(numbered.select("order_id", "items_count", "total_amount"), "order_id", "id", max_event).select(
        "id", "order_id", F.lit(PLACED_EVENT).alias("event_type"),
        F.unhex(F.lit("".join(f"{int(p):02x}" for p in PLACED_FROM.split(".")))).alias("source_ip"),
        payload.alias("payload"), created.alias("created_at"),
    )
    rejections = receipts.filter(F.col("error").isNotNull()).select("request_id", "error")
    return {
        "receipts": receipts,
        "orders": new_orders,
        "order_items": new_lines,
        "products": new_products,
        "customers": new_customers,
        "order_events": new_events,
        "rejections": rejections,
    }


@dataclass
class PlacedShop(Shop):
    """The shop tables as one published placement left them."""

    version: str

    def output(self, name: str) -> DataFrame:
        return read_published(self.spark, f"{self.version}/{name}")

    def _read(self, name: str) -> DataFrame:
        before, output = super()._read(name), name.removeprefix("store_")
        if output in ("products", "customers"):
            return self.output(output).select(before.columns)
        if output in ("orders", "order_items"):
            return before.unionByName(self.output(output).select(before.columns))
        if output == "order_events":
            added = ip.with_rendered(self.output(output), "source_ip", "_text").withColumn("source_ip", F.col("_text"))
            return before.unionByName(added.select(before.columns))
        return before


def placed_shop(spark: SparkSession, data_dir: str, as_of: dt.datetime = PLACED_AS_OF) -> PlacedShop:
    """The shop after its requests are placed: by an earlier run over the same files, or else now."""
    shop = Shop(spark, data_dir)
    key = inputs_key(shop.requests, shop.customers, shop.products, shop.orders, shop.items, shop.events_raw,
                     parameters=f"{data_dir.rstrip('/')} {as_of.isoformat()}")
    if newest_version(spark, PLACEMENT_JOB, key) is None:
        publish(spark, PLACEMENT_JOB, placement(shop, as_of), key)
    return PlacedShop(spark, data_dir, newest_version(spark, PLACEMENT_JOB, key))


def low_stock(before: DataFrame, after: DataFrame, placed_lines: DataFrame, reorder_level: int = 20) -> DataFrame:
    """Products of ``after`` with less stock than ``reorder_level``, their stock in ``before`` and what ``placed_lines`` took."""
    reserved = placed_lines.groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("reserved"))
    return (
        after.filter(F.col("stock_quantity") < reorder_level)
        .select("id", "sku", "title", F.col("stock_quantity").alias("stock_after"))
        .join(before.select("id", F.col("stock_quantity").alias("stock_before")), "id")
        .join(reserved, "id", "left")
        .select("id", "sku", "title", "stock_before", F.coalesce("reserved", F.lit(0)).cast("bigint").alias("reserved"), "stock_after")
    )


def placed_orders(placed: PlacedShop) -> DataFrame:
    """Each order that a placement added, with its lines and journal entry as they were published.

    Only what this placement wrote counts, so older lines and events that carry the same order id by mistake are left out.
    """
    total = line_total(F.col("quantity"), F.col("unit_price"), F.col("discount_percent"))
    lines = placed.output("order_items").groupBy("order_id").agg(
        F.count("*").alias("lines_count"), F.sum("quantity").cast("bigint").alias("units"), F.sum(total).cast("decimal(22,2)").alias("lines_total"))
    amount = F.try_variant_get(F.try_parse_json("payload"), "$.total_amount", "decimal(12,2)")
    events = placed.output("order_events").groupBy("order_id").agg(F.count("*").alias("events_count"), F.max(amount).alias("event_total"))
    orders = placed.output("orders").select(F.col("id").alias("order_id"), "customer_id", "status", "total_amount")
    none = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return (
        placed.output("receipts").filter("order_id is not null").select("request_id", "order_id")
        .join(orders.hint("merge"), "order_id").join(lines.hint("merge"), "order_id", "left").join(events.hint("merge"), "order_id", "left")
        .select("request_id", "order_id", "customer_id", "status", "total_amount", none("lines_count"), none("units"), "lines_total", none("events_count"), "event_total")
    )


# Jobs over a data folder --------------------------------------------------------------


def normalize_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement baskets, one line per request and product."""
    return normalized_baskets(Shop(spark, data_dir).requests)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each placement request's first failing rule against opening stock."""
    shop = Shop(spark, data_dir)
    return validation(shop.requests, shop.customers, shop.products)


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial-equivalent all-or-nothing stock allocation to placement requests."""
    shop = Shop(spark, data_dir)
    return allocation(shop.requests, shop.customers, shop.products)


def place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every request, publish all outputs together, and return the receipts.

    A run over the same input files returns the receipts of the first one and places nothing again.
    """
    return placed_shop(spark, data_dir).output("receipts")


def stock_after_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to reorder: placing all requests leaves fewer than 20 of them in stock."""
    after = placed_shop(spark, data_dir)
    return low_stock(Shop(spark, data_dir).products, after.products, after.output("order_items"))


def placement_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders of the latest finished placement, read back from what it published."""
    return placed_orders(placed_shop(spark, data_dir))


def decrement_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded stock decrement by total basket demand, with the changed flag."""
    shop = Shop(spark, data_dir)
    demand = normalized_baskets(shop.requests).groupBy("product_id").agg(F.sum("quantity").alias("demand"))
    return (
        shop.products.select("id", F.col("stock_quantity").alias("stock_before"))
        .join(demand.withColumnRenamed("product_id", "id"), "id", "left")
        .withColumn("demand", F.coalesce(F.col("demand"), F.lit(0)).cast("bigint"))
        .withColumn("changed", (F.col("demand") > 0) & (F.col("stock_before") >= F.col("demand")))
        .withColumn(
            "stock_after",
            F.when(F.col("changed"), F.col("stock_before") - F.col("demand")).otherwise(F.col("stock_before")),
        )
        .select("id", "stock_before", "demand", "changed", "stock_after")
    )


def short_stock_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lines asking for more than the product's current stock."""
    shop = Shop(spark, data_dir)
    baskets = normalized_baskets(shop.requests)
    stock = shop.products.select(F.col("id").alias("_pid"), "stock_quantity")
    # An equi-join with a residual inequality across both sides.
    short = (baskets["product_id"] == stock["_pid"]) & (baskets["quantity"] > stock["stock_quantity"])
    return baskets.join(stock, short).select("request_id", "product_id", "quantity", "stock_quantity")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential order ids for all placement requests, above the largest order id."""
    shop = Shop(spark, data_dir)
    max_order = shop.orders.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    return sequential_ids(shop.requests.select("request_id"), "request_id", "order_id", max_order)
