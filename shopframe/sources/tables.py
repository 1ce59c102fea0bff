"""Declared schemas of the raw shop tables and typed readers.

Every table is read with an explicit schema, never inferred, so a file whose
columns drift fails at read time instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopframe.session import configure

RAW_SCHEMAS: dict[str, T.StructType] = {
    "store_customers": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("public_code", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("loyalty_points", T.LongType()),
        T.StructField("rating", T.ShortType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("preferences", T.StringType()),
    ]),
    "store_products": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("weight_grams", T.IntegerType()),
        T.StructField("stock_quantity", T.LongType()),
        T.StructField("is_digital", T.BooleanType()),
        T.StructField("manufactured_year", T.ShortType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "store_orders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("order_number", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("delivery_time_from", T.StringType()),
        T.StructField("delivery_time_to", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("paid_at", T.TimestampType()),
        T.StructField("delivery_details", T.StringType()),
        T.StructField("customer_comment", T.StringType()),
    ]),
    "store_order_items": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("discount_percent", T.DecimalType(5, 2)),
    ]),
    "store_order_events": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "order_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("items", T.StringType()),
        T.StructField("delivery_details", T.StringType()),
        T.StructField("customer_comment", T.StringType()),
    ]),
    "user_csv_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw shop table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    configure(spark)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Shop:
    """The raw shop tables of one data folder, read lazily on first use."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("store_customers")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("store_products")

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("store_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self._read("store_order_items")

    @cached_property
    def events_raw(self) -> DataFrame:
        """The journal as delivered, repeated deliveries included."""
        return self._read("store_order_events")

    @cached_property
    def events(self) -> DataFrame:
        """The journal once per event id (repeated deliveries are identical copies)."""
        return self.events_raw.dropDuplicates(["id"])

    @cached_property
    def requests(self) -> DataFrame:
        return self._read("order_requests")

    @cached_property
    def csv_lines(self) -> DataFrame:
        return self._read("user_csv_lines")
