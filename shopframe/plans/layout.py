"""Storage layouts that let the shop's key and range filters skip data.

The shop's B-tree indexes become Parquet layouts. Each table is written once
range-partitioned and sorted on its main access path, so row-group min/max
statistics let key and range filters skip files and row groups. Each further
index becomes a narrow, sorted projection ``(index keys..., id)``, a
secondary index that a query semi-joins back to the main table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopframe.session import fresh_dir
from shopframe.sources.tables import Shop

# Main access path first, then the secondary indexes of each table.
ORDER_KEYS = (("customer_id", "created_at"), ("status", "created_at"), ("payment_status", "paid_at"))
LINE_KEYS = (("order_id",), ("product_id",))
EVENT_KEYS = (("order_id", "created_at"), ("event_type",))


def clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows range-partitioned on ``keys`` and sorted within each file.

    The id ends every key, so rows that share a frequent key spread over several files. Spark sizes the
    partitions by the data.
    """
    keys = [*keys, "id"]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_indexed(df: DataFrame, path: str, key_sets: Sequence[Sequence[str]]) -> str:
    """Write ``df`` clustered on its first key set, and one sorted projection per other key set."""
    main, *secondary = key_sets
    clustered(df, main).write.parquet(f"{path}/main")
    for keys in secondary:
        name = "_".join(keys)
        clustered(df.select(*keys, "id"), keys).write.parquet(f"{path}/by_{name}")
    return f"{path}/main"


def write_clustered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders, lines and events in index-like layouts; returns the orders as written."""
    shop = Shop(spark, data_dir)
    base = fresh_dir(spark, "write_clustered_tables")
    orders = write_indexed(shop.orders, f"{base}/orders", ORDER_KEYS)
    write_indexed(shop.items, f"{base}/order_items", LINE_KEYS)
    write_indexed(shop.events_raw, f"{base}/order_events", EVENT_KEYS)
    return spark.read.parquet(orders).select(*shop.orders.columns)
