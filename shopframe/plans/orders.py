"""Order listings, order-line figures and per-order derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions import ip, text, times
from shopframe.functions.money import line_total, loyalty_points as points_of
from shopframe.operators.prefix import chunk_column, exclusive_running_sums
from shopframe.sources.sinks import publish, read_published
from shopframe.sources.tables import Shop

#: Orders numbered by one task at a time, so that a customer with very many orders is spread over several.
POSITIONS_PER_CHUNK = 10_000


def with_line_totals(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "line_total", line_total(F.col("quantity"), F.col("unit_price"), F.col("discount_percent"))
    )


def in_status(orders: DataFrame, status: str) -> DataFrame:
    return orders.filter(text.equals("status", status))


def newest(orders: DataFrame, status: str, k: int) -> DataFrame:
    """The ``k`` newest orders in ``status`` (a top-k: no full sort)."""
    return (
        in_status(orders, status)
        .select("id", "order_number", "status", "created_at")
        .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
        .limit(k)
    )


def order_number(order_id: Column) -> Column:
    """'ORD-' and the id left-padded with zeros to 10 digits (longer ids keep all digits)."""
    digits = order_id.cast("string")
    return F.concat(F.lit("ORD-"), F.when(F.length(digits) >= 10, digits).otherwise(F.lpad(digits, 10, "0")))


def events_with_addresses(events: DataFrame) -> DataFrame:
    """Events with ``source_ip`` replaced by its canonical text (NULL when missing or invalid)."""
    return ip.with_canonical(events, "source_ip", "_canonical").withColumn("source_ip", F.col("_canonical")).drop(
        "_canonical"
    )


def orders_and_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Every order with each of its events, or one row of NULL event columns when it has none."""
    ev = events_with_addresses(events).select(
        "order_id", F.col("id").alias("event_id"), "event_type", "source_ip"
    )
    return (
        orders.select(F.col("id").alias("order_id"), "order_number", "status")
        .join(ev, "order_id", "left")
        .orderBy("order_id", F.col("event_id").asc_nulls_first())
    )


def order_history(shop: Shop) -> DataFrame:
    """Every order of a known customer, with its lines and its events as arrays in id order.

    ``position`` numbers a customer's orders by id from 1. Orders without lines or events have empty arrays.
    """
    names = shop.customers.select(F.col("id").alias("customer_id"), "full_name")
    listed = shop.orders.select(
        "customer_id", F.col("id").alias("order_id"), "order_number", "status", "total_amount", "created_at"
    ).join(names, "customer_id").withColumn("_one", F.lit(1))
    numbered = exclusive_running_sums(
        listed, "customer_id", "order_id", {"_before": "_one"}, chunk_column(listed, "order_id", POSITIONS_PER_CHUNK))
    titles = shop.products.select(F.col("id").alias("product_id"), "title")
    lines = with_line_totals(shop.items).join(titles, "product_id", "left").groupBy("order_id").agg(F.sort_array(
        F.collect_list(F.struct("id", "product_id", "title", "quantity", "unit_price", "line_total"))).alias("lines"))
    events = events_with_addresses(shop.events).groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "event_type", "source_ip", "created_at"))).alias("events"))
    return numbered.join(lines, "order_id", "left").join(events, "order_id", "left").select(
        "customer_id", (F.col("_before") + 1).cast("bigint").alias("position"), "full_name", "order_id", "order_number",
        "status", "total_amount", "created_at",
        F.coalesce("lines", F.array()).alias("lines"), F.coalesce("events", F.array()).alias("events"))


def history_page(history: DataFrame, customer_id: int, first: int, last: int) -> DataFrame:
    """One customer's orders from position ``first`` to ``last``; a published history is read only where they lie."""
    return history.filter((F.col("customer_id") == customer_id) & F.col("position").between(first, last)).orderBy("position")


def delivery_window_columns(orders: DataFrame) -> DataFrame:
    start = times.time_seconds(F.col("delivery_time_from"))
    end = times.time_seconds(F.col("delivery_time_to"))
    both = start.isNotNull() & end.isNotNull()
    return orders.select(
        "id",
        "delivery_date",
        times.time_interval(F.col("delivery_time_from")).alias("time_from"),
        times.time_interval(F.col("delivery_time_to")).alias("time_to"),
        F.when(both, F.floor((end - start) / 60)).cast("bigint").alias("window_minutes"),
        F.when(both, end > start).otherwise(F.lit(True)).alias("window_ok"),
    )


def recomputed_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's total as the sum of its line totals; the stored total where there is none."""
    sums = (
        with_line_totals(items)
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("lines_total"))
    )
    return (
        orders.select("id", F.col("total_amount").alias("old_total"))
        .join(sums.withColumnRenamed("order_id", "id"), "id", "left")
        .select(
            "id",
            "old_total",
            F.coalesce(F.col("lines_total"), F.col("old_total")).cast("decimal(22,2)").alias("total_amount"),
        )
        .withColumn("changed", F.col("total_amount") != F.col("old_total"))
    )


# Jobs over a data folder --------------------------------------------------------------


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in status paid, ready for packing."""
    return in_status(Shop(spark, data_dir).orders, "paid").select(
        "id", "order_number", "status", "payment_status", "total_amount"
    )


def latest_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest paid orders, for the packing desk."""
    return newest(Shop(spark, data_dir).orders, "paid", 10)


def customers_by_email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose email ends with example.com (shop collation)."""
    return Shop(spark, data_dir).customers.filter(text.ends_with("email", "example.com")).select(
        "id", "full_name", "email"
    )


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admin order list with customer names; orders of unknown customers are left out."""
    shop = Shop(spark, data_dir)
    names = shop.customers.select(F.col("id").alias("customer_id"), "full_name")
    return (
        shop.orders.join(names, "customer_id")
        .select("id", "order_number", "full_name", "status", "total_amount")
        .orderBy("id")
    )


def orders_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their journal events and readable addresses, orders without events kept."""
    shop = Shop(spark, data_dir)
    return orders_and_events(shop.orders, shop.events)


def orders_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no journal event at all."""
    shop = Shop(spark, data_dir)
    return shop.orders.join(
        shop.events_raw.select(F.col("order_id").alias("id")), "id", "left_anti"
    ).select("id", "order_number", "status", "payment_status", "created_at")


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five order lines with the highest ids, with their totals."""
    items = Shop(spark, data_dir).items
    return (
        with_line_totals(items)
        .select("id", "order_id", "product_id", "quantity", "unit_price", "line_total")
        .orderBy(F.col("id").desc())
        .limit(5)
    )


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line's generated total."""
    return with_line_totals(Shop(spark, data_dir).items).select("id", "line_total")


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line discount with its default 0.00 applied where it was omitted."""
    items = Shop(spark, data_dir).items
    return items.select(
        "id",
        F.coalesce(F.col("discount_percent"), F.lit(0).cast("decimal(5,2)")).alias("discount_percent"),
        F.col("discount_percent").isNull().alias("defaulted"),
    )


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per customer: floor(total / 100) per order, summed."""
    return (
        Shop(spark, data_dir)
        .orders.groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.sum(points_of(F.col("total_amount"))).cast("bigint").alias("points"))
    )


def order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible order numbers derived from order ids."""
    return Shop(spark, data_dir).orders.select("id", order_number(F.col("id")).alias("order_number"))


def delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed delivery windows with completeness and order checks."""
    return delivery_window_columns(Shop(spark, data_dir).orders)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order history of all customers, laid out by customer and position; returns it as written."""
    history = order_history(Shop(spark, data_dir))
    page = ["customer_id", "position"]
    paths = publish(spark, "customer_order_history", {"history": history.repartitionByRange(*page).sortWithinPartitions(*page)})
    return read_published(spark, paths["history"])


def recompute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals recomputed from their lines."""
    shop = Shop(spark, data_dir)
    return recomputed_totals(shop.orders, shop.items)


def encode_event_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event source addresses packed to 4 or 16 bytes."""
    events = Shop(spark, data_dir).events.select("id", "source_ip")
    return ip.with_packed(events, "source_ip", "packed")


def decode_event_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed event source addresses rendered as canonical text."""
    events = Shop(spark, data_dir).events.select("id", "source_ip")
    return events_with_addresses(events)
