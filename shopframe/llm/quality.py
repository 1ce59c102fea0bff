"""Text quality by compression against two zstandard dictionaries.

One dictionary is built from good labelled texts, one from bad ones. A text like the good ones packs
smaller with the good dictionary, so the difference of both packed sizes, over their sum, tells the
classes apart. Text that mostly repeats itself packs well with either, so the packing ratio is the
second input of the logistic curve that turns sizes into a probability; the curve is fitted to labelled
texts that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.tables import map_batches, read

#: Labelled texts of each class that a model learns from at most: half for its dictionary, half for the curve.
TEXTS_PER_CLASS = 3000
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3
#: Least score of a text that counts as good.
GOOD_SCORE = 0.3


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: about a fifth of them, by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    curve: tuple[float, ...] = ()

    @cached_property
    def _packers(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) for d in (self.good, self.bad)]

    def inputs(self, text: bytes) -> tuple[float, ...]:
        good, bad = (len(p.compress(text)) for p in self._packers)
        ratio = float(np.log((good + 10) / (len(text) + 10)))
        return 1.0, 10 * (bad - good) / (bad + good), ratio, ratio * ratio

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.curve, self.inputs(text)), -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression by Newton's method, with a slight pull to zero."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return tuple(map(float, w))


def fit_quality(documents: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> QualityModel | None:
    """A model from labelled documents that are not held out; None if a class has too few to learn from.

    ``labels`` has doc_id and quality (1 good, 0 bad). Of each class, the ``texts_per_class`` documents
    lowest by a hash of their id are used, with their whole texts. Null labels and texts are left out.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    chosen = None
    for quality in (0, 1):
        some = known.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class)
        chosen = some if chosen is None else chosen.union(some)
    # At most 2 * texts_per_class short rows are broadcast, and as many texts come back.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null").select(
        "doc_id", "quality", F.col("text").cast("binary").alias("text")).collect()
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in sorted(rows, key=lambda r: (r["doc_id"], bytes(r["text"]))):
        texts[row["quality"]].append(bytes(row["text"]))
    counts = known.groupBy("quality").count().collect()
    try:
        bad, good = (zstandard.train_dictionary(DICTIONARY_BYTES, texts[q][::2]).as_bytes() for q in (0, 1))
    except zstandard.ZstdError:
        return None
    model = QualityModel(good, bad)
    x = np.array([model.inputs(t) for q in (0, 1) for t in texts[q][1::2]])
    y = np.repeat([0.0, 1.0], [len(texts[q][1::2]) for q in (0, 1)])
    # Each class weighs as much as it has among all labels, not among the chosen texts.
    share = {r["quality"]: r["count"] for r in counts}
    weight = np.where(y == 1, share[1] / max(1, y.sum()), share[0] / max(1, (1 - y).sum()))
    return QualityModel(good, bad, _logistic(x, y, weight / weight.mean()))


def quality_scores(rows: DataFrame, model: QualityModel | None, columns: str) -> DataFrame:
    """``columns`` (as DDL) of ``rows``, and the ``score`` of its text: 0 to 1, higher is better.

    A null text scores as an empty one. Without a model every text scores 0.5.
    """
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batch: pa.RecordBatch) -> dict:
        scores = [model.score(t or b"") if model else 0.5 for t in batch.column("_text").to_pylist()]
        return {n: batch.column(n) for n in names} | {"score": scores}

    return map_batches(rows.select(*names, F.col("text").cast("binary").alias("_text")), run, f"{columns}, score double")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the classifier takes for good."""
    model = fit_quality(documents, labels)
    names = documents.columns

    def run(batches):
        for batch in batches:
            texts = batch.column(names.index("text")).cast(pa.binary())
            good = [model is None or model.score(t.as_py() or b"") >= GOOD_SCORE for t in texts]
            yield batch.filter(pa.array(good, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score and class for every document, learned from the labels that are not held out."""
    documents = read(spark, data_dir, "documents")
    scored = quality_scores(documents, fit_quality(documents, read(spark, data_dir, "labels")), "doc_id bigint")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
