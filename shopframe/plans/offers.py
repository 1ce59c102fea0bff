"""Which products sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.sources.sinks import stage
from shopframe.sources.tables import Shop

#: Products of an order that are paired in one task with as many others, on average at most.
CHUNK_PRODUCTS = 256

PRODUCTS_BOUGHT_TOGETHER_SQL = """
with held as (
    select distinct i.order_id, i.product_id
    from store_order_items i
    where i.order_id in (select id from store_orders) and i.product_id in (select id from store_products)
),
sold as (select product_id, count(*) as orders from held group by product_id),
pairs as (
    select a.product_id, b.product_id as other_product_id, count(*) as orders_together
    from held a join held b on a.order_id = b.order_id and a.product_id < b.product_id
    group by all
)
select p.product_id, p.other_product_id, p.orders_together,
       p.orders_together::double * (select count(distinct order_id) from held) / (a.orders::double * b.orders) as lift
from pairs p join sold a on a.product_id = p.product_id join sold b on b.product_id = p.other_product_id
"""


def bought_together(items: DataFrame, orders: DataFrame, products: DataFrame, chunk_products: int = CHUNK_PRODUCTS) -> DataFrame:
    """product_id < other_product_id, orders_together and lift for every two products that share an order.

    Lift is how many times more often than by chance they are in one order. A large order is cut into chunks of
    products, and each two chunks are paired apart, so its pairs are made by many tasks. Pairs are counted where they
    are made before they meet, so a product that is in most orders is no hot key.
    """
    held = stage(
        items.select("order_id", "product_id")
        .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi").distinct(), "products_by_order")
    sizes = held.groupBy("order_id").agg(F.count("*").alias("n"))
    large = sizes.filter(F.col("n") > chunk_products).select("order_id", F.ceil(F.col("n") / chunk_products).alias("chunks"))
    dealt = (
        held.join(large, "order_id", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .withColumn("chunk", F.pmod(F.xxhash64("product_id"), "chunks"))
        .select("order_id", "product_id", "chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("other"))
        .select("order_id", "product_id", "chunk", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"))
    )
    side = lambda name: F.collect_list(F.when(F.col("chunk") == F.col(name), F.col("product_id")))
    pairs = (
        dealt.groupBy("order_id", "i", "j").agg(side("i").alias("left"), side("j").alias("right"))
        .select("i", "j", "right", F.explode("left").alias("a")).select("i", "j", "a", F.explode("right").alias("b"))
        .filter("i < j or a < b")  # once also within a chunk
        .groupBy(F.least("a", "b").alias("product_id"), F.greatest("a", "b").alias("other_product_id"))
        .agg(F.count("*").alias("orders_together"))
    )
    all_orders = held.select("order_id").distinct().count()
    sold = stage(held.groupBy("product_id").agg(F.count("*").cast("double").alias("sold")), "orders_by_product")
    others = sold.select(F.col("product_id").alias("other_product_id"), F.col("sold").alias("other_sold"))
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("sold") * F.col("other_sold"))
    return pairs.join(sold, "product_id").join(others, "other_product_id").select(
        "product_id", "other_product_id", "orders_together", lift.alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two products that were bought in one order."""
    shop = Shop(spark, data_dir)
    return bought_together(shop.items, shop.orders, shop.products)
