"""The language of a text: first its family, then the language within the family.

Texts become vectors of hashed two- and three-letter sequences. Linear support vector machines tell
each family from the rest; within the chosen family one machine for each pair of languages votes, so
closely related languages are only ever compared with each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.quality import held_out
from shopframe.llm.tables import map_batches, read
from shopframe.sources.sinks import stage

#: Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
#: Texts that a model learns from at most, shared equally by the languages.
TRAINING_TEXTS = 4000
DIMENSIONS = 4096


def family(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes), lang)


def text_vector(text: str) -> np.ndarray:
    """Square roots of the shares of all hashed letter sequences, with a constant at the end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[2:]
    hashed = np.concatenate([pairs, triples]) * np.uint32(0xC2B2AE35) >> np.uint32(20)
    counts = np.bincount(hashed, minlength=DIMENSIONS + 1)[: DIMENSIONS + 1].astype(np.float32)
    out = np.sqrt(counts / max(1, counts.sum()))
    out[-1] = 1
    return out


def fit_machine(x: np.ndarray, positive: np.ndarray, pull: float = 1e-3, steps: int = 150) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes of equal weight, by accelerated descent."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (pull * ahead - 2 * ((weight * y * short) @ x)) / (4 + pull)  # 4: twice the vectors' squared length
        ahead, w = new + i / (i + 3) * (new - w), new
    return w


@dataclass
class LanguageModel:
    families: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]
    languages: list[str]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, from 0 to 1."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = text_vector(text)
        margins = {name: float(w @ x) for name, w in self.families.items()}
        best = max(margins, key=margins.__getitem__)
        votes = {lang: [0, 0.0] for lang in self.languages if family(lang) == best}
        for (a, b), w in self.pairs.items():
            if a in votes:
                margin = float(w @ x)
                for lang, signed in ((a, margin), (b, -margin)):
                    votes[lang][0] += signed > 0
                    votes[lang][1] += signed
        chosen = max(votes, key=lambda lang: (votes[lang], lang))
        least = min(margins[best], votes[chosen][1] / (len(votes) - 1) if len(votes) > 1 else margins[best])
        return chosen, float(1 / (1 + np.exp(-4 * np.clip(least, -8, 8))))


def fit_languages(documents: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from documents that have a language, some letter and are not held out.

    Of each language those lowest by a hash of their id and text are used, whole. Only their vectors come
    to the driver, ``training_texts`` at most.
    """
    place = F.xxhash64("doc_id", "text").alias("place")
    known = documents.filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    places = stage(known.select("lang", place).distinct(), "language_places")
    languages = sorted(r[0] for r in places.select("lang").distinct().collect())
    if not languages:
        return LanguageModel({}, {}, [])
    # The lowest of each share of a language first, so that a frequent language is ranked by many tasks.
    chosen = places.withColumn("share", F.pmod("place", F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):
        chosen = chosen.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("place"))).filter(
            F.col("rank") <= max(1, training_texts // len(languages)))
    rows = known.select("lang", "text", place).join(F.broadcast(chosen.select("lang", "place")), ["lang", "place"])

    def vectors(batch: pa.RecordBatch) -> dict:
        return {"lang": batch.column("lang"), "place": batch.column("place"),
                "vector": [text_vector(t).astype(np.float16).tobytes() for t in batch.column("text").to_pylist()]}

    found = map_batches(rows.select("lang", "place", "text"), vectors, "lang string, place bigint, vector binary").dropDuplicates(["lang", "place"])
    data = sorted((r["lang"], r["place"], bytes(r["vector"])) for r in found.collect())
    lang = np.array([r[0] for r in data])
    x = np.stack([np.frombuffer(r[2], np.float16) for r in data]).astype(np.float32)
    group = np.array([family(name) for name in lang])
    families = {name: fit_machine(x, group == name) for name in sorted(set(group))}
    pairs = {}
    for a, b in combinations(languages, 2):
        if family(a) == family(b):
            rows_ab = (lang == a) | (lang == b)
            pairs[a, b] = fit_machine(x[rows_ab], lang[rows_ab] == a)
    return LanguageModel(families, pairs, languages)


def identify_languages(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of (doc_id, text): doc_id, lang_pred and score; ``und`` and 0 for texts that are null or have no letter."""

    def run(batch: pa.RecordBatch) -> dict:
        found = [model.predict(t) for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())}

    return map_batches(rows.select("doc_id", "text"), run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = read(spark, data_dir, "documents")
    return identify_languages(documents, fit_languages(documents)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
