"""Checked embedding vectors, packed into blocks of rows for array arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A row whose id is divisible by this is also a query.
QUERY_STEP = 100


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, embedding (double) and dim of all rows whose vector has components, all of them finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (
        embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .filter("vec_id is not null and size(embedding) > 0").filter(~F.exists("embedding", odd))
        .withColumn("dim", F.size("embedding"))
    )


def query_vectors(vectors: DataFrame, step: int = QUERY_STEP) -> DataFrame:
    """One vector for each id divisible by ``step``; of several the smallest."""
    return vectors.filter(F.col("vec_id") % step == 0).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("dim", F.size("embedding"))


def matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def packed(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Blocks of at most ``size`` consecutive rows with equal integer ``keys``; their ids, and components row by row, as bytes.

    ``rows`` are sorted by the keys within their partitions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.stack([batch.column(k).to_numpy() for k in keys])
            edges = np.flatnonzero(np.any(marks[:, 1:] != marks[:, :-1], axis=0)) + 1
            bounds = [0, *edges.tolist(), batch.num_rows]
            for low, high in zip(bounds, bounds[1:]):
                for start in range(low, high, size):
                    part = batch.slice(start, min(size, high - start))
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(k).slice(0, 1) for k in keys), pa.array([part.column("vec_id").to_numpy().astype(np.int64).tobytes()]),
                         pa.array([part.column("embedding").flatten().to_numpy(zero_copy_only=False).tobytes()])], [*keys, "ids", "data"])

    schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.select(*keys, "vec_id", "embedding").mapInArrow(run, f"{schema}, ids binary, data binary")


def best_ranked(found: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each query_id in ``order``, with their ``rank`` from 1."""
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("rank") <= k)
