"""Running sums within a key, split so that one hot key does not land in one task.

``sum(...) over (partition by key order by seq)`` puts every row of a key in
one window partition, so a product in a fifth of all basket lines would be
summed by one task. Here each key is further cut into ranges of ``seq``
("chunks"): rows get their running sum inside (key, chunk), the per-chunk
totals (one row per key and chunk) get their own running sum per key, and
the two are added. The result equals the plain window exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 1_000_000


def chunk_column(df: DataFrame, seq: str, rows_per_chunk: int = ROWS_PER_CHUNK):
    """An expression assigning equal-width ``seq`` ranges, sized from the row count."""
    stats = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"), F.count("*").alias("n")).first()
    if not stats["n"]:
        return F.lit(0).cast("bigint")
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    chunks = max(1, math.ceil(n / rows_per_chunk))
    return F.floor(
        (F.col(seq) - F.lit(lo)).cast("decimal(38,0)") * F.lit(chunks) / F.lit(hi - lo + 1)
    ).cast("bigint")


def exclusive_running_sums(
    df: DataFrame, key: str, seq: str, values: dict[str, str], chunk=None,
) -> DataFrame:
    """Add, for each ``out: value`` in ``values``, the sum of ``value`` over earlier rows of the same key.

    Rows are ordered by ``seq`` within ``key``; ``seq`` must be unique within a key.
    The current row is not included; a key's first row gets 0.
    """
    chunk = chunk_column(df, seq) if chunk is None else chunk
    staged = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(key, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    for out, value in values.items():
        staged = staged.withColumn(f"_in_{out}", F.coalesce(F.sum(value).over(within), F.lit(0)))
    totals = staged.groupBy(key, "_chunk").agg(*[F.sum(v).alias(f"_tot_{o}") for o, v in values.items()])
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, "_chunk",
        *[F.coalesce(F.sum(f"_tot_{o}").over(before), F.lit(0)).alias(f"_off_{o}") for o in values],
    )
    # Both sides are already dealt out by key and chunk; merged, the totals are not sent to every task.
    out = staged.join(offsets.hint("merge"), [key, "_chunk"])
    for o in values:
        out = out.withColumn(o, F.col(f"_in_{o}") + F.col(f"_off_{o}"))
    drop: Sequence[str] = ["_chunk"] + [f"_in_{o}" for o in values] + [f"_off_{o}" for o in values]
    return out.drop(*drop)
