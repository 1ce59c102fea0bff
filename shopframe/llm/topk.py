"""Exact top-k search by integer inner product, with pruning of whole blocks.

Vectors are cut into blocks of neighbouring ids. A block keeps its components (the forward index) and
the largest and smallest value of each. For a query these bound every score in the block: each of the
query's components takes the extreme that suits its sign. Blocks are visited from the highest bound
down, until the bound falls below the k-th best score so far; what is left can't contain a better row.

Sixteen blocks meet 512 queries in one task, so tasks are of equal size whatever the tables' sizes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.tables import read
from shopframe.llm.vectors import best_ranked, packed, query_vectors, usable_vectors
from shopframe.sources.sinks import stage

SCALE = 1024
BLOCK_ROWS, BLOCKS_PER_TASK, QUERIES_PER_TASK = 1000, 16, 500


def best_of_blocks(query: np.ndarray, own: int, blocks: list[tuple[np.ndarray, np.ndarray]], bounds: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The (score, id) of the ``k`` best rows, ties to the smaller id."""
    best: list[tuple[int, int]] = []
    for i in np.argsort(-bounds, kind="stable"):
        least = -best[-1][0] if len(best) == k else None
        if least is not None and bounds[i] < least:
            break
        ids, data = blocks[i]
        scores = data @ query
        near = np.flatnonzero((ids != own) & (scores >= (least if least is not None else scores.min())))
        if len(near) > k:
            near = near[np.lexsort((ids[near], -scores[near]))[:k]]
        best = sorted([*best, *zip((-scores[near]).tolist(), ids[near].tolist())])[:k]
    return [(int(-score), row) for score, row in best]


def top_inner_products(embeddings: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` highest inner products.

    Components x count as floor(1024 * x). Queries are the ids divisible by 100; all other rows of the
    same length are candidates, repeated ones included. Rows without an id, and vectors that are null,
    empty or have a null or non-finite component take no part. Products are exact while they stay below 2^53.
    """
    scaled = usable_vectors(embeddings).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double")))
    vectors = stage(scaled, "scaled_vectors")
    n = vectors.count()
    tasks = max(1, math.ceil(n / (BLOCK_ROWS * BLOCKS_PER_TASK)))
    ranges = vectors.repartitionByRange(tasks, "dim", "vec_id").sortWithinPartitions("dim", "vec_id")
    blocks = stage(packed(ranges, ["dim"], BLOCK_ROWS).withColumn("stripe", F.spark_partition_id()), "vector_blocks")
    queries = query_vectors(vectors)
    chunks = max(1, math.ceil(n / QUERIES_PER_TASK / 100))
    asked = packed(queries.repartition(chunks, "vec_id").sortWithinPartitions("dim"), ["dim"], QUERIES_PER_TASK)
    asked = stage(asked.withColumn("chunk", F.spark_partition_id()), "query_blocks")
    # Every block meets the stated queries: both sides are dealt to the cells of a stripe-by-chunk grid.
    stripes = blocks.agg(F.coalesce(F.max("stripe"), F.lit(0))).first()[0] + 1
    cells = blocks.select("dim", "stripe", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), F.lit(False).alias("asks"), "ids", "data").union(
        asked.select("dim", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), "chunk", F.lit(True).alias("asks"), "ids", "data"))

    def search(cell: pa.Table) -> pa.Table:
        dim = cell.column("dim")[0].as_py()
        rows: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {True: [], False: []}
        for asks, ids, data in zip(*(cell.column(c).to_pylist() for c in ("asks", "ids", "data")), strict=True):
            rows[asks].append((np.frombuffer(ids, np.int64), np.frombuffer(data).reshape(-1, dim)))
        found: list[tuple[int, int, int]] = []
        if rows[False]:
            high, low = (np.stack([f(data, axis=0) for _, data in rows[False]]) for f in (np.max, np.min))
            for ids, data in rows[True]:
                bounds = np.maximum(data, 0) @ high.T + np.minimum(data, 0) @ low.T
                for own, query, bound in zip(ids.tolist(), data, bounds, strict=True):
                    found += [(own, row, score) for score, row in best_of_blocks(query, own, rows[False], bound, k)]
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(("query_id", "vec_id", "score"))})

    found = cells.groupBy("dim", "stripe", "chunk").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    return best_ranked(found, [F.desc("score"), "vec_id"], k).select("query_id", "rank", "vec_id", "score")


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for each query vector."""
    return top_inner_products(read(spark, data_dir, "embeddings"))
