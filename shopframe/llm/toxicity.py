"""Toxicity by the nearest labelled examples.

A text is the counts of its word stems. The stems that tell toxic from clean examples apart are weighted by
TF-IDF, with document frequencies from the whole corpus. The examples are kept in an inverted index in blocks;
of each stem and block the highest weight is known, so a block whose bound is below the k-th cosine found so far
is never opened, and the nearest examples are exact. They vote, the nearer the more; how often examples with such
a vote are toxic gives the score. The examples that voted are the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.tables import map_batches, read
from shopframe.sources.sinks import stage

#: Labelled texts of each class that are examples at most, and stems that describe them at most.
EXAMPLES_PER_CLASS, MOST_STEMS = 3000, 2048
#: Letters of a word that make its stem, so that its inflections count as one.
STEM_LETTERS = 4
#: A stem is used if its chi-square statistic over the examples is at least this.
LEAST_CHI_SQUARE = 30
NEIGHBOURS, BLOCK = 10, 64
#: Added to a distance before it divides a vote, so that an equal text doesn't decide alone.
SOFTENING = 0.1
#: Texts that one task judges, and judgements that it remembers.
ROWS_PER_TASK, KNOWN_TEXTS = 20_000, 100_000
#: Least score of a text that counts as toxic.
TOXIC_SCORE = 0.7
_WORD = re.compile(r"[^\W\d_]+")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: about a third of them, by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def stem_counts(text: str | None) -> Counter[str]:
    return Counter(word[:STEM_LETTERS] for word in _WORD.findall((text or "").lower()))


@dataclass
class ExampleIndex:
    """Examples by stem: postings are sorted by stem, then by example, and so by block."""

    idf: np.ndarray
    labels: np.ndarray
    doc_ids: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    starts: np.ndarray  # of the postings of stem s in block b, at s * blocks + b
    highest: np.ndarray  # weight by stem and block

    @classmethod
    def build(cls, examples: list[tuple[int, int, np.ndarray, np.ndarray]], idf: np.ndarray) -> ExampleIndex:
        """``examples`` have a doc_id, a label, and stem numbers with their counts."""
        unit = [_unit(idf, stems, counts) for _, _, stems, counts in examples]
        # Examples with the same leading stem lie together, which keeps the bounds of most blocks low.
        leading = [int(e[2][w.argmax()]) if len(w) else -1 for e, w in zip(examples, unit, strict=True)]
        order = sorted(range(len(examples)), key=lambda i: (leading[i], examples[i][0], examples[i][1]))
        blocks = max(1, -(-len(order) // BLOCK))
        owners = np.repeat(np.arange(len(order)), [len(unit[i]) for i in order])
        stems = np.concatenate([np.empty(0, np.int64), *(examples[i][2] for i in order)])
        weights = np.concatenate([np.empty(0), *(unit[i] for i in order)])
        by_stem = np.lexsort((owners, stems))
        owners, stems, weights = owners[by_stem], stems[by_stem], weights[by_stem]
        cells = stems * blocks + owners // BLOCK
        highest = np.zeros(len(idf) * blocks)
        np.maximum.at(highest, cells, weights)
        return cls(idf, np.array([examples[i][1] for i in order], np.int64), np.array([examples[i][0] for i in order], np.int64),
                   owners, weights, np.searchsorted(cells, np.arange(len(idf) * blocks + 1)), highest.reshape(len(idf), blocks))

    def nearest(self, stems: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The numbers and cosines of the ``k`` nearest examples that share a stem with the query, ties to the first."""
        query, blocks = _unit(self.idf, stems, counts), self.highest.shape[1]
        bounds = query @ self.highest[stems] + 1e-9  # for sums that round differently
        order = np.argsort(-bounds, kind="stable")
        found, cosines = np.empty(0, np.int64), np.empty(0)
        first, width = 0, 2
        while first < blocks and bounds[order[first]] > (cosines[-1] if len(cosines) == k else 1e-9):
            cells = stems[:, None] * blocks + order[first : first + width]
            low, size = self.starts[cells].ravel(), (self.starts[cells + 1] - self.starts[cells]).ravel()
            at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
            owners, parts = np.unique(self.owners[at], return_inverse=True)
            scores = np.bincount(parts, np.repeat(np.repeat(query, cells.shape[1]), size) * self.weights[at], len(owners))
            found, cosines = np.concatenate([found, owners]), np.concatenate([cosines, scores])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
            first, width = first + width, width * 2
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The toxic share of the votes; places that no example took vote for clean from the greatest distance."""
        weights = 1 / (1 - np.minimum(cosines, 1) + SOFTENING)
        return float(weights @ self.labels[found] / (weights.sum() + (NEIGHBOURS - len(found)) / (1 + SOFTENING)))


def _unit(idf: np.ndarray, stems: np.ndarray, counts: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[stems]
    return weights / max(np.linalg.norm(weights), 1e-300)


def rising_shares(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes, and for each the toxic share of examples with such votes, made to rise by joining neighbours that fall."""
    groups: list[list[float]] = []  # lowest and highest vote, toxic weight, weight
    for i in np.argsort(votes, kind="stable"):
        groups.append([votes[i], votes[i], weights[i] * labels[i], weights[i]])
        while len(groups) > 1 and (groups[-2][1] == groups[-1][0] or groups[-2][2] * groups[-1][3] >= groups[-1][2] * groups[-2][3]):
            last = groups.pop()
            groups[-1] = [groups[-1][0], last[1], groups[-1][2] + last[2], groups[-1][3] + last[3]]
    return np.array([g[i] for g in groups for i in (0, 1)]), np.repeat([g[2] / g[3] for g in groups], 2)


@dataclass
class ToxicityModel:
    index: ExampleIndex
    curve: tuple[np.ndarray, np.ndarray]

    def judge(self, stems: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The score and the ids of the examples that voted, nearest first."""
        found, cosines = self.index.nearest(stems, counts)
        return float(np.interp(self.index.vote(found, cosines), *self.curve)), self.index.doc_ids[found].tolist()


def _examples(documents: DataFrame, labels: DataFrame, most: int) -> tuple[DataFrame, dict[int, int]]:
    """Whole texts of the examples, and how many labelled documents each class has."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    chosen = None
    for toxic in (0, 1):
        some = known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = some if chosen is None else chosen.union(some)
    # At most 2 * most short rows are broadcast.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")
    return stage(rows, "toxicity_examples"), {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}


def telling_stems(examples: DataFrame, most: int = MOST_STEMS) -> list[str]:
    """The stems whose presence depends most on the label ``toxic``."""

    def run(batch: pa.RecordBatch) -> dict:
        rows = [(toxic, stem) for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist(), strict=True) for stem in stem_counts(text)]
        return {"toxic": pa.array([r[0] for r in rows], pa.int64()), "stem": pa.array([r[1] for r in rows], pa.string())}

    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    bad, good = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    if not bad or not good:
        return []
    found = map_batches(examples.select("toxic", "text"), run, "toxic bigint, stem string").groupBy("stem").agg(
        F.sum("toxic").cast("double").alias("a"), F.sum(1 - F.col("toxic")).cast("double").alias("b"))
    a, b, n = F.col("a"), F.col("b"), bad + good
    product = (a + b) * (n - a - b) * bad * good
    chi = F.when(product > 0, n * F.pow(a * (good - b) - b * (bad - a), F.lit(2)) / product).otherwise(0)
    best = found.withColumn("chi", chi).filter(F.col("chi") >= LEAST_CHI_SQUARE).orderBy(F.desc("chi"), "stem").limit(most)
    return sorted(r["stem"] for r in best.select("stem").collect())


def described(rows: DataFrame, stems: list[str], columns: str) -> DataFrame:
    """``columns`` (as DDL) of ``rows`` with the numbers and counts of those ``stems`` that its whole text has."""
    number, names = {stem: i for i, stem in enumerate(stems)}, [c.split()[0] for c in columns.split(", ")]

    def run(batch: pa.RecordBatch) -> dict:
        found = [sorted((number[s], n) for s, n in stem_counts(t).items() if s in number) for t in batch.column("text").to_pylist()]
        return {n: batch.column(n) for n in names} | {
            "stems": pa.array([[s for s, _ in f] for f in found], pa.list_(pa.int32())), "counts": pa.array([[n for _, n in f] for f in found], pa.list_(pa.int32()))}

    return map_batches(rows.select(*names, "text"), run, f"{columns}, stems array<int>, counts array<int>")


def document_frequencies(rows: DataFrame, stems: int) -> np.ndarray:
    """In how many of the described ``rows`` each stem occurs; a task counts its own rows before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(stems, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("stems").flatten().to_numpy(), minlength=stems)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["stem", "n"])

    found = np.zeros(stems)
    for row in rows.select("stems").mapInArrow(run, "stem bigint, n bigint").groupBy("stem").agg(F.sum("n").alias("n")).collect():
        found[row["stem"]] = row["n"]
    return found


def fit_toxicity(rows: DataFrame, examples: DataFrame, shares: dict[int, int], stems: list[str]) -> ToxicityModel:
    """A model from the ``examples``; ``rows``, the described corpus, gives the document frequencies."""
    idf = np.log((1 + rows.count()) / (1 + document_frequencies(rows, len(stems)))) + 1
    data = sorted({(r["doc_id"], r["toxic"], tuple(r["stems"]), tuple(r["counts"])) for r in described(examples, stems, "doc_id bigint, toxic int").collect()})
    index = ExampleIndex.build([(d, t, np.array(s, np.int64), np.array(c, float)) for d, t, s, c in data], idf)
    # Each example is judged by the others, and weighs as much as its class has among all labels.
    place = {key: i for i, key in enumerate(zip(index.doc_ids.tolist(), index.labels.tolist(), strict=True))}
    votes, labels = [], np.array([d[1] for d in data], float)
    for doc_id, toxic, own, counts in data:
        found, cosines = index.nearest(np.array(own, np.int64), np.array(counts, float), NEIGHBOURS + 1)
        others = found != place[doc_id, toxic]
        votes.append(index.vote(found[others][:NEIGHBOURS], cosines[others][:NEIGHBOURS]))
    each = {t: shares[t] / max(1, int((labels == t).sum())) for t in shares}
    curve = rising_shares(np.array(votes), labels, np.array([each[int(t)] for t in labels])) if data else (np.zeros(1), np.zeros(1))
    return ToxicityModel(index, curve)


def toxicity_scores(documents: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS) -> DataFrame:
    """Per document: doc_id, ``score`` from 0 to 1, higher for toxic texts, and ``evidence``, the ids of the nearest examples.

    ``labels`` has doc_id and toxic (1 toxic, 0 clean). Of each class the ``examples_per_class`` documents lowest by a
    hash of their id are examples, none of them held out. A null or empty text, and one that shares no telling stem with
    an example, has no evidence and scores as such examples do. Without examples of both classes every text scores 0.
    """
    examples, shares = _examples(documents, labels, examples_per_class)
    stems = telling_stems(examples)
    rows = stage(described(documents, stems, "doc_id bigint"), "described_documents")
    model = fit_toxicity(rows, examples, shares, stems)
    known: dict[tuple, tuple[float, list[int]]] = {}  # each task has its own; many texts hold the same few telling stems

    def run(batch: pa.RecordBatch) -> dict:
        if len(known) > KNOWN_TEXTS:
            known.clear()
        out = []
        for key in zip(map(tuple, batch.column("stems").to_pylist()), map(tuple, batch.column("counts").to_pylist()), strict=True):
            if key not in known:
                known[key] = model.judge(np.array(key[0], np.int64), np.array(key[1], float))
            out.append(known[key])
        return {"doc_id": batch.column("doc_id"), "score": pa.array([o[0] for o in out], pa.float64()), "evidence": pa.array([o[1] for o in out], pa.list_(pa.int64()))}

    # The described rows are short, so by size alone a task would get far more of them than it should judge.
    dealt = rows.repartition(max(1, -(-rows.count() // ROWS_PER_TASK)))
    return map_batches(dealt, run, "doc_id bigint, score double, evidence array<bigint>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and class for every document, learned from the labels that are not held out."""
    scored = toxicity_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")
