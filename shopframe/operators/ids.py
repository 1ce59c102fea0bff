"""Sequential ids above an existing maximum, as an auto-increment key hands them out.

A global ``row_number()`` would pull every row into one task. Instead the rows
are range-partitioned on the ordering columns into partitions of about
``ROWS_PER_BUCKET`` rows (the range bounds come from a sample, so clustered or
sparse keys still give balanced partitions), sorted within each partition, and
tagged with their partition index and position. That tagged copy is written
once, so a retried task can never renumber it. Each partition's starting offset
is a running sum over the per-partition counts, a table of at most
``ceil(rows / ROWS_PER_BUCKET)`` rows that is broadcast back.

The ordering columns must identify a row (a request id, an order id, or an
order id with a product id).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.sources.sinks import stage

ROWS_PER_BUCKET = 2_000_000
# monotonically_increasing_id() holds the partition index above bit 33 and the
# position within the partition below it.
_POSITION_BITS = 33


def sequential_ids(
    df: DataFrame, order_cols: str | Sequence[str], id_col: str, start: DataFrame | int = 0,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """``df`` with ``id_col`` = start + 1-based position of the row in ``order_cols`` order.

    ``start`` is an integer or a one-row DataFrame holding the current maximum
    in its single column.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    n = df.count()
    if n == 0:
        return df.withColumn(id_col, F.lit(None).cast("bigint")).limit(0)
    buckets = max(1, math.ceil(n / rows_per_bucket))
    positioned = stage(
        df.repartitionByRange(buckets, *cols).sortWithinPartitions(*cols)
        .withColumn("_pos", F.monotonically_increasing_id()),
        "sequential_ids",
    )
    keyed = positioned.select(
        "*",
        F.shiftright("_pos", _POSITION_BITS).alias("_bucket"),
        (F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)) + 1).alias("_local"),
    ).drop("_pos")
    counts = keyed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    # One row per partition, at most ceil(rows / rows_per_bucket): an unpartitioned window is cheap here.
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bucket", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    if isinstance(start, DataFrame):
        base = start.select(F.col(start.columns[0]).cast("bigint").alias("_base"))
        offsets = offsets.crossJoin(F.broadcast(base))  # one row
    else:
        offsets = offsets.withColumn("_base", F.lit(int(start)).cast("bigint"))
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.col("_base") + F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_offset", "_base", "_local")
    )
