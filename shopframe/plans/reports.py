"""Customer revenue reports over paid orders in a period.

Two reports exist. ``revenue_report`` is the original one: its cut-off is
0.7 × the mean revenue over *all* lines of period orders, its event count
counts each accepted event once per order, and its top product may come from
any period order. ``revenue_report_cte`` is the rewritten one whose cut-off,
event count and top product are all taken from the report lines only, so the
two return different rows in general and both are kept.

Shared vocabulary:

* period order - payment status 'paid' (shop collation) and ``start <= paid_at < end``;
* qualifying line - a line of a period order whose product is in one of the categories;
* accepted event - an event whose type is one of ``event_types``, counted once per id;
* report line - a qualifying line of a period order that has an accepted event.

Plan shape: every per-customer figure is a grouped aggregate (partial
aggregation before the shuffle, so a customer that owns a third of all lines
costs one row per map task, not a hot reducer). Per-order facts are
aggregated per order before they meet the lines. Dimension tables are joined
without hints; adaptive execution broadcasts them only when their measured
size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions import text
from shopframe.functions.money import line_total
from shopframe.sources.tables import Shop

PERIOD_START = dt.datetime(2026, 5, 1)
PERIOD_END = dt.datetime(2026, 6, 1)
CATEGORIES = ("electronics", "digital")
ACCEPTED_EVENT_TYPES = ("paid", "access_granted")
MIN_RATING = 3
RATIO = "0.7"
LIMIT = 10


def _utc(ts: dt.datetime | str) -> Column:
    """A UTC timestamp literal."""
    value = ts.isoformat(sep=" ") if isinstance(ts, dt.datetime) else ts
    return F.to_timestamp(F.lit(value))


def period_orders(orders: DataFrame, start, end) -> DataFrame:
    """Orders paid in ``[start, end)``: order_id, customer_id, paid_at."""
    return (
        orders.filter((F.col("paid_at") >= _utc(start)) & (F.col("paid_at") < _utc(end)))
        .filter(text.equals("payment_status", "paid"))
        .select(F.col("id").alias("order_id"), "customer_id", "paid_at")
    )


def priced_lines(items: DataFrame) -> DataFrame:
    """Order lines with their generated total."""
    return items.select(
        F.col("id").alias("line_id"),
        "order_id",
        "product_id",
        "quantity",
        line_total(F.col("quantity"), F.col("unit_price"), F.col("discount_percent")).alias("line_total"),
    )


def listed_products(products: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Products whose category is listed (shop collation): product_id, title."""
    return products.filter(text.is_in("category", categories)).select(
        F.col("id").alias("product_id"), "title"
    )


def accepted_events_per_order(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """order_id, accepted: distinct accepted event ids per order (repeated deliveries count once)."""
    return (
        events.filter(text.is_in("event_type", event_types))
        .groupBy("order_id")
        .agg(F.count_distinct("id").alias("accepted"))
    )


class RevenueScope:
    """The period, categories and event types of one report run, with its shared frames."""

    def __init__(
        self,
        shop: Shop,
        start=PERIOD_START,
        end=PERIOD_END,
        categories: Sequence[str] = CATEGORIES,
        event_types: Sequence[str] = ACCEPTED_EVENT_TYPES,
    ):
        self.shop = shop
        self.orders = period_orders(shop.orders, start, end)
        self.lines = priced_lines(shop.items).join(self.orders, "order_id")
        self.qualifying = self.lines.join(listed_products(shop.products, categories), "product_id")
        self.accepted = accepted_events_per_order(shop.events_raw, event_types)
        self.report_lines = self.qualifying.join(self.accepted, "order_id")


def _largest_line(lines: DataFrame, keys: Sequence[str]) -> Column:
    """Aggregate picking the line with the highest total, ties to the lower product id.

    A NULL total never wins over a known one. ``min`` over a struct is an
    ordinary partial aggregate, so it survives a customer owning most lines.
    """
    return F.min(
        F.struct(
            F.col("line_total").isNull().alias("unknown"),
            (-F.col("line_total")).alias("neg_total"),
            *[F.col(k) for k in keys],
        )
    )


def customer_period_revenue_frame(scope: RevenueScope) -> DataFrame:
    return scope.qualifying.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.sum("quantity").cast("bigint").alias("items_count"),
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("product_id").alias("products_count"),
        F.max("paid_at").alias("last_paid_at"),
    )


def revenue_threshold_frame(scope: RevenueScope, ratio: str = RATIO) -> DataFrame:
    per_customer = scope.lines.groupBy("customer_id").agg(F.sum("line_total").alias("revenue"))
    return per_customer.agg(
        F.count("*").alias("customers"),
        F.avg("revenue").cast("decimal(38,6)").alias("average_revenue"),
    ).select(
        "customers",
        "average_revenue",
        (F.col("average_revenue") * F.lit(Decimal(ratio))).cast("decimal(38,6)").alias("threshold"),
    )


def top_product_frame(scope: RevenueScope) -> DataFrame:
    best = _largest_line(scope.qualifying, ["product_id", "title", "line_total"])
    return scope.qualifying.groupBy("customer_id").agg(best.alias("b")).select(
        "customer_id", "b.product_id", "b.title", "b.line_total"
    )


def accepted_events_per_customer_frame(scope: RevenueScope) -> DataFrame:
    return (
        scope.orders.join(scope.accepted, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("period_orders"),
            F.coalesce(F.sum("accepted"), F.lit(0)).cast("bigint").alias("accepted_events"),
        )
    )


def top_line_frame(scope: RevenueScope, n: int = 1) -> DataFrame:
    order = Window.partitionBy("customer_id").orderBy(
        F.col("line_total").desc_nulls_last(), F.col("product_id"), F.col("line_id")
    )
    return (
        scope.report_lines.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select("customer_id", F.col("rank").cast("int"), "order_id", "product_id", "title", "line_total")
    )


def _finish(report: DataFrame, customers: DataFrame, min_rating: int, limit: int) -> DataFrame:
    listed = customers.filter(F.col("is_active") & (F.col("rating") >= min_rating)).select(
        F.col("id").alias("customer_id"), "full_name", "email"
    )
    return (
        report.join(listed, "customer_id")
        .orderBy(F.col("revenue").desc(), F.col("last_paid_at").desc(), F.col("customer_id"))
        .limit(limit)
        .select(
            "customer_id", "full_name", "email", "orders_count", "items_count",
            F.col("revenue").cast("decimal(22,2)"), "last_paid_at", "top_product",
            "accepted_events_count",
        )
    )


def _at_least_ratio_of_mean(revenue: Column, total: Column, n: Column, ratio: str) -> Column:
    """revenue >= ratio × total / n, compared exactly by cross-multiplying decimals."""
    return revenue * n >= total * F.lit(Decimal(ratio))


def revenue_report_frame(
    scope: RevenueScope, min_rating: int = MIN_RATING, ratio: str = RATIO, limit: int = LIMIT
) -> DataFrame:
    """The original report (see the module docstring)."""
    mean_basis = (
        scope.lines.groupBy("customer_id")
        .agg(F.sum("line_total").alias("r"))
        .agg(F.sum("r").alias("total"), F.count("r").alias("n"))
    )
    figures = scope.report_lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.sum("quantity").cast("bigint").alias("items_count"),
        F.sum("line_total").alias("revenue"),
        F.max("paid_at").alias("last_paid_at"),
    )
    # mean_basis is one row (an ungrouped aggregate), so broadcasting it is bounded.
    passing = figures.crossJoin(F.broadcast(mean_basis)).filter(
        _at_least_ratio_of_mean(F.col("revenue"), F.col("total"), F.col("n"), ratio)
    )
    top = top_product_frame(scope).select("customer_id", F.col("title").alias("top_product"))
    events = accepted_events_per_customer_frame(scope).select(
        "customer_id", F.col("accepted_events").alias("accepted_events_count")
    )
    report = passing.join(top, "customer_id", "left").join(events, "customer_id", "left")
    return _finish(report, scope.shop.customers, min_rating, limit)


def revenue_report_cte_frame(
    scope: RevenueScope, min_rating: int = MIN_RATING, ratio: str = RATIO, limit: int = LIMIT
) -> DataFrame:
    """The rewritten report (see the module docstring)."""
    best = _largest_line(scope.report_lines, ["product_id", "title"])
    figures = scope.report_lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.sum("quantity").cast("bigint").alias("items_count"),
        F.sum("line_total").alias("revenue"),
        F.max("paid_at").alias("last_paid_at"),
        F.sum("accepted").cast("bigint").alias("accepted_events_count"),
        best.alias("best"),
    )
    mean_basis = figures.agg(F.sum("revenue").alias("total"), F.count("revenue").alias("n"))
    passing = (
        figures.crossJoin(F.broadcast(mean_basis))  # one row
        .filter(_at_least_ratio_of_mean(F.col("revenue"), F.col("total"), F.col("n"), ratio))
        .withColumn("top_product", F.col("best.title"))
    )
    return _finish(passing, scope.shop.customers, min_rating, limit)


# Jobs over a data folder --------------------------------------------------------------


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten active customers rated 3+ by May 2026 revenue on electronics and digital."""
    return revenue_report_frame(RevenueScope(Shop(spark, data_dir)))


def revenue_report_cte(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rewritten revenue report with its own cut-off, event count and top product."""
    return revenue_report_cte_frame(RevenueScope(Shop(spark, data_dir)))


def customer_period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer May 2026 figures on electronics and digital, before any cut-off."""
    return customer_period_revenue_frame(RevenueScope(Shop(spark, data_dir)))


def revenue_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original report's cut-off: 0.7 × mean per-customer revenue of all period lines."""
    return revenue_threshold_frame(RevenueScope(Shop(spark, data_dir)))


def top_product_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's largest qualifying line among May 2026 paid orders."""
    return top_product_frame(RevenueScope(Shop(spark, data_dir)))


def accepted_events_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and access events per customer over their May 2026 paid orders."""
    return accepted_events_per_customer_frame(RevenueScope(Shop(spark, data_dir)))


def top_line_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ranked report line per customer (the rewritten report's window step)."""
    return top_line_frame(RevenueScope(Shop(spark, data_dir)))


# Approximate distinct buyers -------------------------------------------------------------

# Relative standard deviation of the sketch; 5% allowed error is about five of these.
BUYERS_RSD = 0.01
# Groups whose estimate is below this are counted exactly; with the sketch's
# error, any group with fewer than 100 buyers is certain to fall under it.
EXACT_BELOW = 1000


def period_buyers_frame(shop: Shop, rsd: float = BUYERS_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct buyers per product category and payment month.

    A HyperLogLog++ sketch per group is a partial aggregate, so the big groups
    never shuffle their customer ids. Groups whose estimate is small are then
    recounted exactly: only their rows are de-duplicated, and there the
    de-duplicated rows are few by construction.
    """
    paid = shop.orders.filter(F.col("paid_at").isNotNull() & text.equals("payment_status", "paid")).select(
        F.col("id").alias("order_id"), "customer_id",
        F.date_trunc("month", F.col("paid_at")).alias("month"),
    )
    category = shop.products.select(
        F.col("id").alias("product_id"), F.lower(F.trim(F.col("category"))).alias("category")
    )
    lines = (
        shop.items.select("order_id", "product_id")
        .join(paid, "order_id")
        .join(category, "product_id")
        .select("category", "month", "customer_id")
    )
    estimate = lines.groupBy("category", "month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("estimate")
    )
    small = estimate.filter(F.col("estimate") < exact_below).select("category", "month")

    def same_group(a: DataFrame, b: DataFrame) -> Column:
        # NULL categories form their own group, so they must match each other.
        return a["category"].eqNullSafe(b["category"]) & (a["month"] == b["month"])

    exact = (
        lines.join(small, same_group(lines, small), "left_semi")
        .groupBy("category", "month")
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    return (
        estimate.join(exact, same_group(estimate, exact), "left")
        .select(estimate["category"], estimate["month"],
                F.coalesce(exact["exact"], estimate["estimate"]).cast("bigint").alias("buyers"))
    )


def approx_period_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per category and payment month over the whole history."""
    return period_buyers_frame(Shop(spark, data_dir))


# Exact dashboards ---------------------------------------------------------------------------


def _paid_lines(shop: Shop) -> DataFrame:
    """Lines of orders paid at a known time whose product exists: category, month, order, customer, total."""
    paid = shop.orders.filter(F.col("paid_at").isNotNull() & text.equals("payment_status", "paid")).select(
        F.col("id").alias("order_id"), "customer_id", F.date_trunc("month", F.col("paid_at")).alias("month"),
    )
    category = shop.products.select(
        F.col("id").alias("product_id"), F.lower(F.trim(F.col("category"))).alias("category")
    )
    return priced_lines(shop.items).join(paid, "order_id").join(category, "product_id")


def revenue_by_category_month_frame(shop: Shop) -> DataFrame:
    return _paid_lines(shop).groupBy("category", "month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"),
    )


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact paid revenue, units and orders per product category and payment month."""
    return revenue_by_category_month_frame(Shop(spark, data_dir))


def order_status_summary_frame(shop: Shop) -> DataFrame:
    """Orders, their stored totals and payment coverage per canonical status pair.

    Statuses outside the declared domain keep their stored text so they stay visible.
    """
    from shopframe.plans.quality import ORDER_STATUSES, PAYMENT_STATUSES, enum_member

    status, _ = enum_member("status", ORDER_STATUSES)
    payment, _ = enum_member("payment_status", PAYMENT_STATUSES)
    return (
        shop.orders.select(
            F.coalesce(status, F.col("status")).alias("status"),
            F.coalesce(payment, F.col("payment_status")).alias("payment_status"),
            "total_amount", "paid_at",
        )
        .groupBy("status", "payment_status")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"),
            F.count("paid_at").alias("with_paid_at"),
        )
    )


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts, stored totals and payment timestamps per canonical status pair."""
    return order_status_summary_frame(Shop(spark, data_dir))


def retention(orders: DataFrame) -> DataFrame:
    """Per month of first payment and months since then: how many of its customers paid again, and what they paid.

    Orders are summed by customer and month first, so a customer with very many orders has one row a month from there on.
    """
    paid = orders.filter(text.equals("payment_status", "paid") & F.col("paid_at").isNotNull())
    months = paid.groupBy("customer_id", F.trunc("paid_at", "month").alias("month")).agg(F.sum("total_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    number = lambda month: F.year(month) * 12 + F.month(month)
    groups = months.withColumn("first_month", first).groupBy("first_month", (number("month") - number("first_month")).alias("months_later")).agg(
        F.count("*").alias("customers_count"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    # Every customer has paid in the first month, so its row holds the size of the group.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers_count"))).over(Window.partitionBy("first_month"))
    return groups.withColumn("group_size", size).select(
        "first_month", "months_later", "group_size", "customers_count", (F.col("customers_count") / F.col("group_size")).alias("share"), "revenue")


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers come back to buy in the months after their first payment."""
    return retention(Shop(spark, data_dir).orders)
