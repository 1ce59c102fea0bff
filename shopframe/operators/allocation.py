"""All-or-nothing stock allocation in request order, computed set-at-a-time.

Placing requests one by one against shared stock is inherently serial: a
rejected request leaves its stock to later ones, so one running sum of
demand gives wrong answers (stock 5, requests for 4, 3 and 1: the first and
third are accepted). The exact set-based method works in rounds. For every
basket line of an undecided request it computes, over earlier requests for
the same product,

* ``lo`` - the demand of requests already accepted, and
* ``hi`` - ``lo`` plus the demand of requests still undecided.

A request is accepted when ``hi + quantity <= stock`` on every line (it fits
whatever the undecided ones do) and rejected when ``lo + quantity > stock``
on some line (it cannot fit). Rejected requests stop counting. The earliest
undecided request always has ``lo == hi`` and is settled, so every round
makes progress; in practice a handful of rounds settles everything.

Each round's state is written to the cluster-shared folder and read back,
so lineage stays short and a lost executor recomputes at most one round.
Requests and products grow with the shop, so their tables are merged rather
than collected and sent to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.operators.ids import sequential_ids
from shopframe.operators.prefix import ROWS_PER_CHUNK, chunk_column, exclusive_running_sums
from shopframe.session import shared_dir
from shopframe.sources.sinks import stage

MAX_ROUNDS = 500


class AllocationDidNotConverge(RuntimeError):
    """Raised instead of returning a partial allocation."""


def _largest_chunk(df: DataFrame, chunk) -> int:
    return df.groupBy(chunk.alias("_chunk")).count().agg(F.max("count")).first()[0] or 0


def allocate(
    lines: DataFrame, max_rounds: int = MAX_ROUNDS, rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Decide every request of ``lines`` (request_id, product_id, quantity, stock).

    Returns one row per request: request_id, accepted. Running sums are cut into
    ranges of about ``rows_per_chunk`` requests, so a hot product is summed by
    many tasks.

    The working set shrinks every round: lines of rejected requests never
    count again, and a product whose requests are all settled can no longer
    influence an undecided one, so both leave the working set. Each round's
    settled requests are written once and unioned at the end.
    """
    spark = lines.sparkSession
    shared_dir(spark)  # rounds are written below the shared folder
    state = stage(
        lines.select("request_id", "product_id", "quantity", "stock").withColumn("status", F.lit("U")),
        "allocation_round",
    )
    chunk = chunk_column(state, "request_id", rows_per_chunk)
    if _largest_chunk(state, chunk) > 2 * rows_per_chunk:
        # Request ids are clustered, so equal-width id ranges are uneven: cut the
        # ranges on each request's dense position in request order instead.
        positions = sequential_ids(state.select("request_id").distinct(), "request_id", "_position")
        state = stage(state.join(positions.hint("merge"), "request_id"), "allocation_round")
        chunk = chunk_column(state, "_position", rows_per_chunk)
    settled_parts = []
    for _ in range(max_rounds):
        sums = exclusive_running_sums(
            state.withColumn("_accepted_qty", F.when(F.col("status") == "A", F.col("quantity")).otherwise(0)),
            "product_id", "request_id", {"lo": "_accepted_qty", "hi": "quantity"}, chunk=chunk,
        )
        verdict = stage(
            sums.filter(F.col("status") == "U")
            .groupBy("request_id")
            .agg(
                F.bool_and(F.col("hi") + F.col("quantity") <= F.col("stock")).alias("fits"),
                F.bool_or(F.col("lo") + F.col("quantity") > F.col("stock")).alias("cannot"),
            )
            .select(
                "request_id",
                F.when(F.col("fits"), "A").when(F.col("cannot"), "R").otherwise("U").alias("new_status"),
            ),
            "allocation_verdict",
        )
        settled_parts.append(verdict.filter(F.col("new_status") != "U"))
        if verdict.filter(F.col("new_status") == "U").limit(1).count() == 0:
            break
        updated = (
            state.join(verdict.hint("merge"), "request_id", "left")
            .withColumn("status", F.coalesce(F.col("new_status"), F.col("status")))
            .drop("new_status")
            .filter(F.col("status") != "R")
        )
        open_products = updated.filter(F.col("status") == "U").select("product_id").distinct()
        state = stage(updated.join(open_products.hint("merge"), "product_id", "left_semi"), "allocation_round")
    else:
        raise AllocationDidNotConverge(f"stock allocation still undecided after {max_rounds} rounds")
    settled = settled_parts[0]
    for part in settled_parts[1:]:
        settled = settled.unionByName(part)
    return settled.select("request_id", (F.col("new_status") == "A").alias("accepted"))
