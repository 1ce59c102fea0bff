"""Approximate nearest neighbours over balanced posting lists.

Centroids are fitted to a bounded sample and linked into a neighbour graph that every task holds in
memory. Walking this graph finds the centroids near a vector. Each vector goes to the list of its
nearest centroid, and also to others almost as near, so that rows at a border are found from both sides.
Long lists are split into pieces of bounded size. A query walks the graph too, and reads the lists whose centroids are
within a ratio of the nearest distance: few where the data has clusters, more where it has none. How far it walks and
the ratio are measured: some queries are answered exactly, and the lists that hold their neighbours tell both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.tables import map_batches, read
from shopframe.llm.vectors import best_ranked, matrix, packed, query_vectors, usable_vectors
from shopframe.sources.sinks import stage

#: Vectors that the centroids are fitted to, and centroids, at most.
SAMPLE_ROWS, MAX_LISTS = 16_384, 4096
LIST_ROWS = 1000
#: Rows of a list that one task reads, and queries that it answers, at most.
PIECE_ROWS, QUERIES_PER_TASK = 4000, 4000
#: A vector is kept in every list at most this much farther than its nearest, up to REPLICAS lists.
BORDER_RATIO, REPLICAS = 1.03, 3
#: Share of the true neighbours that the lists read by a query have to hold, and queries that this is measured on.
RECALL, MEASURED_QUERIES = 0.99, 400
LINKS, STEPS = 16, 16


@dataclass
class CentroidGraph:
    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def distances(self, x: np.ndarray, steps: int) -> np.ndarray:
        """Distances from each row to the centroids that a walk of ``steps`` expansions meets; others are infinite."""
        rows, size = np.arange(len(x)), len(self.centroids)
        found = np.full((len(x), size), np.inf, np.float32)
        found[:, self.entries] = np.linalg.norm(x[:, None] - self.centroids[self.entries], axis=2)
        waiting = found.copy()
        for _ in range(min(steps, size)):
            at = waiting.argmin(axis=1)
            waiting[rows, at] = np.inf
            near = self.links[at]
            new = np.isinf(found[rows[:, None], near])
            if new.any():
                r, c = np.nonzero(new)
                to = near[r, c]
                found[r, to] = waiting[r, to] = np.linalg.norm(x[r] - self.centroids[to], axis=1)
        return found


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> CentroidGraph:
    """k-means over the sample, and each centroid's links to its nearest and to some random others."""
    rng = np.random.default_rng(5)
    sample = sample.astype(np.float32)
    lists = min(lists, len(sample))
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([
            ((centroids**2).sum(axis=1) - 2 * part @ centroids.T).argmin(axis=1) for part in np.array_split(sample, -(-len(sample) // 2048))])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=lists)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    order = np.stack([np.argsort(np.linalg.norm(centroids - c, axis=1), kind="stable")[1 : LINKS + 1] for c in centroids]) if lists > 1 else np.zeros((1, 1), np.int64)
    links = np.hstack([order, rng.integers(0, lists, (lists, 4))])
    return CentroidGraph(centroids, links, rng.choice(lists, math.ceil(lists**0.5), replace=False))


def _to_lists(vectors: DataFrame, graph: CentroidGraph, steps: int, ratio: float, most: int) -> DataFrame:
    """``vectors`` once for each of the ``most`` nearest lists that a walk of ``steps`` meets and that are within ``ratio`` of the nearest."""

    def run(batch: pa.RecordBatch) -> dict:
        x = matrix(batch.column("embedding"), graph.centroids.shape[1]).astype(np.float32)
        found = graph.distances(x, steps)
        order = np.argsort(found, axis=1, kind="stable")[:, :most]
        ranked = np.take_along_axis(found, order, axis=1)
        rows, places = np.nonzero((ranked <= ranked[:, :1] * ratio) & np.isfinite(ranked))
        return {"list": order[rows, places], "vec_id": batch.column("vec_id").take(pa.array(rows)), "embedding": batch.column("embedding").take(pa.array(rows))}

    return map_batches(vectors.select("vec_id", "embedding"), run, "list bigint, vec_id bigint, embedding array<double>")


def _query_reach(vectors: DataFrame, queries: DataFrame, placed: DataFrame, graph: CentroidGraph, k: int) -> tuple[int, float]:
    """How many steps a query walks, and up to which distance ratio it reads lists, to find the share ``RECALL`` of the true neighbours in a sample."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES).select("vec_id", "embedding").toArrow().combine_chunks()
    if not sample.num_rows:
        return STEPS, 1.0
    dim = graph.centroids.shape[1]
    asked, x = sample.column("vec_id").to_numpy(), matrix(sample.column("embedding").combine_chunks(), dim)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = np.zeros((len(x), 0), np.int64), np.zeros((len(x), 0))
        for batch in batches:
            own, data = batch.column("vec_id").to_numpy(), matrix(batch.column("embedding"), dim)
            new = (x**2).sum(axis=1)[:, None] + (data**2).sum(axis=1) - 2 * x @ data.T
            new[asked[:, None] == own] = np.inf
            ids, scores = np.hstack([ids, np.broadcast_to(own, new.shape)]), np.hstack([scores, new])
            if scores.shape[1] > k:
                best = np.argpartition(scores, k - 1, axis=1)[:, :k]
                ids, scores = np.take_along_axis(ids, best, axis=1), np.take_along_axis(scores, best, axis=1)
        rows, places = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays([pa.array(asked[rows]), pa.array(ids[rows, places]), pa.array(scores[rows, places])], ["query_id", "vec_id", "score"])

    near = vectors.select("vec_id", "embedding").mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    near = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    true = best_ranked(near, [F.col("score"), F.col("vec_id")], k).select("query_id", "vec_id")
    row = {q: i for i, q in enumerate(asked.tolist())}
    held = [(r["query_id"], r["vec_id"], r["list"]) for r in placed.join(F.broadcast(true), "vec_id").select("query_id", "vec_id", "list").collect()]
    steps = STEPS
    while True:
        found = graph.distances(x.astype(np.float32), steps)
        ratios = found / np.maximum(found.min(axis=1, keepdims=True), 1e-30)
        needed: dict[tuple[int, int], float] = {}
        for query, vector, place in held:
            needed[query, vector] = min(needed.get((query, vector), math.inf), float(ratios[row[query], place]))
        ratio = float(np.quantile(list(needed.values()), RECALL, method="higher")) if needed else 1.0
        if ratio < math.inf or steps >= len(graph.centroids):
            return steps, ratio * (1 + 1e-6)
        steps *= 2


def _search(lists: DataFrame, asked: DataFrame, sizes: DataFrame, chunks: int, dim: int, k: int) -> DataFrame:
    """The ``k`` nearest of each query in each piece of the lists it reads."""
    chunk = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")
    asking = asked.join(sizes, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), chunk.alias("chunk"), F.lit(1).alias("role"), "vec_id",
        F.lit(None).cast("binary").alias("ids"), F.lit(None).cast("binary").alias("data"), "embedding")
    held = lists.select("list", "piece", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), F.lit(0).alias("role"),
                        F.lit(None).cast("bigint").alias("vec_id"), "ids", "data", F.lit(None).cast("array<double>").alias("embedding"))
    dealt = held.union(asking).repartition("list", "piece", "chunk").sortWithinPartitions("list", "piece", "chunk", "role")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, data = None, np.empty(0, np.int64), np.empty((0, dim))
        for batch in batches:
            found: list[tuple[int, int, float]] = []
            for piece, role, own, new_ids, new_data, query in zip(
                zip(*(batch.column(c).to_pylist() for c in ("list", "piece", "chunk")), strict=True),
                *(batch.column(c).to_pylist() for c in ("role", "vec_id", "ids", "data")), batch.column("embedding"), strict=True):
                if piece != at:
                    at, ids, data = piece, np.empty(0, np.int64), np.empty((0, dim))
                if role == 0:
                    ids, data = np.r_[ids, np.frombuffer(new_ids, np.int64)], np.vstack([data, np.frombuffer(new_data).reshape(-1, dim)])
                    continue
                scores = np.sqrt(((data - query.values.to_numpy(zero_copy_only=False)) ** 2).sum(axis=1))
                scores[ids == own] = np.inf
                near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1]) if len(scores) > k else np.arange(len(scores))
                near = near[np.lexsort((ids[near], scores[near]))[:k]]
                found += [(own, i, s) for i, s in zip(ids[near].tolist(), scores[near].tolist()) if s != np.inf]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return dealt.mapInArrow(run, "query_id bigint, vec_id bigint, score double")


def nearest_neighbours(embeddings: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the ``k`` nearest found for each query.

    Queries are the ids divisible by 100, candidates the rows with another id; rows that repeat an id
    count once, by their nearest. A query whose lists hold fewer than ``k`` rows is searched in all lists.
    Rows without an id, and vectors that are null, empty, zero, have a null or non-finite component or
    another length than most take no part.
    """
    usable = usable_vectors(embeddings).filter(F.exists("embedding", lambda x: x != 0))
    common = usable.groupBy("dim").count().orderBy(F.desc("count"), "dim").first()
    if common is None:
        return embeddings.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dim, n = common["dim"], common["count"]
    vectors = usable.filter(F.col("dim") == dim)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    graph = fit_centroids(matrix(sample.column(0).combine_chunks(), dim), min(MAX_LISTS, math.ceil(n / LIST_ROWS)))

    placed = stage(_to_lists(vectors, graph, STEPS, BORDER_RATIO, REPLICAS), "posting_rows")
    pieces = F.ceil(F.count("*") / PIECE_ROWS)
    sizes = stage(placed.groupBy("list").agg(pieces.alias("pieces")), "posting_sizes")
    split = placed.join(sizes, "list").withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces"))
    lists = stage(packed(split.repartition("list", "piece").sortWithinPartitions("list", "piece"), ["list", "piece"], PIECE_ROWS), "posting_lists")

    queries = query_vectors(vectors)
    chunks = max(1, math.ceil(n / 100 / QUERIES_PER_TASK))
    order = [F.col("score"), F.col("vec_id")]

    def nearest(asked: DataFrame) -> DataFrame:
        found = _search(lists, asked, sizes, chunks, dim, k).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        return best_ranked(found, order, k).select("query_id", "rank", "vec_id", "score")

    steps, ratio = _query_reach(vectors, queries, placed, graph, k)
    found = stage(nearest(_to_lists(queries, graph, steps, ratio, len(graph.centroids))), "neighbours_found")
    full = found.filter(F.col("rank") == min(k, max(1, n - 1))).select(F.col("query_id").alias("vec_id"))
    short = stage(queries.join(full, "vec_id", "left_anti"), "short_queries")
    if short.isEmpty():
        return found
    everywhere = short.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(len(graph.centroids) - 1).cast("bigint"))).alias("list"), "vec_id", "embedding")
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").select(*found.columns).union(nearest(everywhere))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for each query vector."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"))
