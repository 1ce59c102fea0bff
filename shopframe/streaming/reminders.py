"""Reminders for orders that are not paid within a day, issued while the event feed runs.

An order is due once the feed has shown an event, of any order, at or after its deadline. Until then it waits.
Streaming state holds the earliest created and the earliest settling event of every order, so events count however
late or often they arrive. Each batch gets the orders that it changed, and goes on from what the one before it wrote:

* ``clock``: the latest event time seen so far;
* ``waiting``: unpaid orders whose deadline the clock has not reached, about a day's orders;
* ``notices``: reminders issued and withdrawn. A changed order is compared with its earlier notices, which lie in a
  folder per span of order ids, so a reminder is sent once and an event in time that arrives late withdraws it.

A batch replayed after a failure overwrites what it wrote before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions import text
from shopframe.streaming.journal import has_batches, run_changes, run_feed

SETTLING_TYPES = ("paid", "access_granted", "cancelled")
TIME_TO_PAY = dt.timedelta(hours=24)
#: So many successive order ids share a folder of notices.
ORDERS_PER_SPAN = 5_000_000
WAITING_SCHEMA = "order_id bigint, ordered_at timestamp, deadline timestamp"
NOTICES_SCHEMA = f"{WAITING_SCHEMA}, due boolean"


def _latest(notices: DataFrame) -> DataFrame:
    """The last notice of each order."""
    last = F.max_by(F.struct("ordered_at", "deadline", "due"), "batch").alias("notice")
    return notices.groupBy("order_id").agg(last).select("order_id", "notice.*")


def payment_reminders(spark: SparkSession, feed: DataFrame, state_dir: str, time_to_pay: dt.timedelta = TIME_TO_PAY) -> DataFrame:
    """Run the feed to completion; returns the orders with a standing reminder: order_id, ordered_at and deadline.

    ``<state_dir>/notices`` has a row for each reminder issued (``due`` is true) or withdrawn, by batch. Rerunning with
    the same ``state_dir`` resumes after the last committed batch.
    """
    first = lambda kind: F.min(F.when(kind, F.col("created_at")))
    orders = feed.groupBy("order_id").agg(
        first(text.equals("event_type", "created")).alias("ordered_at"),
        first(text.is_in("event_type", SETTLING_TYPES)).alias("settled_at"),
        F.max("created_at").alias("seen_at"),
    )
    notices = f"{state_dir}/notices"
    written = f"{NOTICES_SCHEMA}, batch bigint, span bigint"
    span = F.floor(F.col("order_id") / ORDERS_PER_SPAN)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        clock = changed.select(F.max("seen_at").alias("at"))
        known = changed.filter("ordered_at is not null").withColumn("deadline", F.col("ordered_at") + F.lit(time_to_pay))
        settled = F.coalesce(F.col("settled_at") < F.col("deadline"), F.lit(False))
        columns = ["order_id", "ordered_at", "deadline"]
        unpaid = known.filter(~settled).select(columns)
        if batch_id:
            clock = clock.union(spark.read.schema("at timestamp").parquet(f"{state_dir}/clock/batch={batch_id - 1}")).agg(F.max("at").alias("at"))
            waiting = spark.read.schema(WAITING_SCHEMA).parquet(f"{state_dir}/waiting/batch={batch_id - 1}")
            unpaid = unpaid.union(waiting.join(changed, "order_id", "left_anti"))
        clock.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/clock/batch={batch_id}")
        now = spark.read.schema("at timestamp").parquet(f"{state_dir}/clock/batch={batch_id}")
        judged = unpaid.crossJoin(F.broadcast(now)).withColumn("due", F.coalesce(F.col("deadline") <= F.col("at"), F.lit(False))).drop("at")  # one row
        judged = judged.persist()
        judged.filter("not due").select(columns).write.mode("overwrite").parquet(f"{state_dir}/waiting/batch={batch_id}")

        current = judged.filter("due").union(known.filter(settled).select(*columns, F.lit(False)))
        if has_batches(spark, notices):
            spans = [r.span for r in changed.select(span.alias("span")).distinct().collect()]
            earlier = spark.read.schema(written).parquet(notices).filter((F.col("batch") < batch_id) & F.col("span").isin(spans))
            earlier = _latest(earlier.join(changed, "order_id", "left_semi")).select(
                "order_id", F.col("deadline").alias("_deadline"), F.col("due").alias("_due"))
            current = current.join(earlier, "order_id", "left")
        else:
            current = current.withColumns({"_deadline": F.lit(None).cast("timestamp"), "_due": F.lit(None).cast("boolean")})
        reminded = F.coalesce("_due", F.lit(False))
        news = (F.col("due") & ~(reminded & F.col("_deadline").eqNullSafe(F.col("deadline")))) | (~F.col("due") & reminded)
        current.filter(news).select(*columns, "due", span.alias("span")).write.mode("overwrite").partitionBy("span").parquet(f"{notices}/batch={batch_id}")
        judged.unpersist()
        changed.unpersist()

    run_changes(spark, orders, write_batch, state_dir)
    if not has_batches(spark, notices):
        return spark.createDataFrame([], WAITING_SCHEMA)
    return _latest(spark.read.schema(written).parquet(notices)).filter("due").drop("due")


# Jobs over a data folder --------------------------------------------------------------


def payment_reminders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event table into reminders for unpaid orders; a later run goes on with new files."""
    return run_feed(spark, "payment_reminders", data_dir, payment_reminders)
