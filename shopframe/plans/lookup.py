"""Opening single orders by number from tables laid out for it.

Each table is split into folders by a hash of the key it is looked up by. A lookup names the folders of its keys, so
Spark lists and reads those alone, however long the order history is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions import text
from shopframe.functions.money import line_total
from shopframe.sources.sinks import inputs_key, newest_version, publish, read_published
from shopframe.sources.tables import Shop

LOOKUP_JOB = "order_lookup"
#: Rows that a folder holds on average.
FOLDER_ROWS = 2_000_000
#: Keys up to which their folders are named one by one; a longer list of keys is looked up in all folders.
NAMED_KEYS = 10_000
ASKED_NUMBERS = ("ORD-0000009973", "ord-0000058244", "ORD-0007202352", "ORD-2026-0001")
#: Folder of numbers that hold other characters than printable ASCII; any number may equal one of these.
OTHER_SIGNS = -1


def _folder(key: Column, folders: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(folders) if isinstance(folders, int) else folders).cast("int")


def _number_folder(number: Column, folders: int) -> Column:
    """Numbers of printable ASCII are equal under the shop collation exactly if they are in lower case."""
    return F.when(number.rlike(r"^[ -~]*\z"), _folder(F.lower(number), folders)).otherwise(OTHER_SIGNS)


def lookup_layout(shop: Shop, folder_rows: int = FOLDER_ROWS) -> tuple[dict[str, DataFrame], dict[str, list[str]]]:
    """Orders by number, customers by id, lines and events by order, and the number of folders of each table."""
    items = shop.items.select("order_id", line_total(F.col("quantity"), F.col("unit_price"), F.col("discount_percent")).alias("line_total"))
    tables = {
        "orders": (shop.orders.select("id", "order_number", "customer_id", "status", "payment_status", "total_amount"), "order_number"),
        "customers": (shop.customers.select("id", "email"), "id"),
        "order_items": (items, "order_id"),
        "order_events": (shop.events_raw.select("order_id", "id", "created_at"), "order_id"),
    }
    outputs, counts = {}, []
    for name, (df, key) in tables.items():
        folders = max(1, -(-df.count() // folder_rows))
        counts.append((name, folders))
        folder = _number_folder(F.col(key), folders) if name == "orders" else _folder(F.col(key), folders)
        # By range, so that a folder with a very frequent key is written by several tasks.
        outputs[name] = df.withColumn("folder", F.coalesce(folder, F.lit(OTHER_SIGNS))).repartitionByRange("folder", *df.columns)
    partition_by = {name: ["folder"] for name in outputs}
    outputs["folders"] = shop.spark.createDataFrame(counts, "table string, folders int").coalesce(1)
    return outputs, partition_by


def _holding(spark: SparkSession, version: str, table: str, folders: int, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of a table whose ``key`` is in ``wanted``, read from the folders of these keys."""
    rows = spark.read.parquet(f"{version}/{table}")
    some = [r[0] for r in wanted.select(_folder(F.col(key), folders)).limit(NAMED_KEYS + 1).collect()]
    named = rows.filter(F.col("folder").isin(sorted({s for s in some if s is not None}))) if len(some) <= NAMED_KEYS else rows
    return named.join(wanted, key, "left_semi")


def opened_orders(spark: SparkSession, version: str, asked: Sequence[str]) -> DataFrame:
    """A row per ``asked`` number and order with an equal number under the shop collation, or one row with nulls."""
    folders = {r["table"]: r["folders"] for r in read_published(spark, f"{version}/folders").collect()}
    numbers = spark.createDataFrame([(a,) for a in dict.fromkeys(asked)], "asked string")
    places = {r[0] for r in numbers.select(_number_folder(F.col("asked"), folders["orders"])).collect()}
    orders = spark.read.parquet(f"{version}/orders")
    if OTHER_SIGNS not in places:  # else any number may be equal
        orders = orders.filter(F.col("folder").isin(sorted({*places, OTHER_SIGNS})))
    found = numbers.join(orders, text.ci_ai("asked") == text.ci_ai("order_number")).drop("folder").withColumnRenamed("id", "order_id")
    ids = found.select("order_id").distinct()
    customers = _holding(spark, version, "customers", folders["customers"], "id", found.select(F.col("customer_id").alias("id")).distinct())
    lines = _holding(spark, version, "order_items", folders["order_items"], "order_id", ids).groupBy("order_id").agg(
        F.count("*").alias("lines_count"), F.sum("line_total").alias("lines_total"))
    events = _holding(spark, version, "order_events", folders["order_events"], "order_id", ids).groupBy("order_id").agg(
        F.count_distinct("id").alias("events_count"), F.max("created_at").alias("last_event_at"))
    present = lambda name, kind: F.when(F.col("order_id").isNotNull(), F.coalesce(name, F.lit(0))).cast(kind).alias(name)
    full = (
        found.join(customers.select(F.col("id").alias("customer_id"), F.col("email").alias("customer_email")), "customer_id", "left")
        .join(lines, "order_id", "left").join(events, "order_id", "left"))
    return numbers.join(full, "asked", "left").select(
        "asked", "order_id", "order_number", "customer_email", "status", "payment_status", "total_amount",
        present("lines_count", "bigint"), present("lines_total", "decimal(22,2)"), present("events_count", "bigint"), "last_event_at")


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders whose numbers customers quoted; the layout is written once for the same input files."""
    shop = Shop(spark, data_dir)
    key = inputs_key(shop.orders, shop.customers, shop.items, shop.events_raw, parameters=data_dir.rstrip("/"))
    if newest_version(spark, LOOKUP_JOB, key) is None:
        outputs, partition_by = lookup_layout(shop)
        publish(spark, LOOKUP_JOB, outputs, key, partition_by)
    return opened_orders(spark, newest_version(spark, LOOKUP_JOB, key), ASKED_NUMBERS)
