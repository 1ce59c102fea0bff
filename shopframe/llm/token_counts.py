"""Token counts of a byte-level BPE vocabulary by rank-synchronous merging.

All pieces of a batch that were not counted before lie one after another in a flat array of symbols
(``pair_merging``). In every step each piece joins all occurrences of its own pair of lowest rank, so a batch needs as many
steps as its longest chain of merges, not one for each merge. What is left of a piece is its token count.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.pair_merging import PairTable, merge_pieces
from shopframe.llm.tables import map_batches, read

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A document with more tokens than this is over the limit.
TOKEN_LIMIT = 1024
CACHED_PIECES = 400_000
#: The split pattern of byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary's tokens."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Merges:
    """The merges of a vocabulary, looked up for whole arrays, and the texts of its special tokens."""

    def __init__(self, content: bytes):
        document = json.loads(content)
        ids, merges = document["model"]["vocab"], document["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right, joined = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs), strict=True))
        self.table = PairTable(left, right, np.arange(len(pairs)), joined, np.array([ids[c] for c in _byte_letters()], np.int64))
        special = sorted((t["content"] for t in document["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pattern = regex.compile(PATTERN)
        self.counts: dict[str, int] = {}


def count_tokens(texts: list[str], merges: Merges) -> list[int]:
    split, pieces, extra = merges.pattern.findall, [], []
    for text in texts:
        parts = merges.special.split(text) if merges.special else [text]
        extra.append(len(parts) - 1)  # each special token inside is one token
        pieces.append([p for part in parts for p in split(part)] if len(parts) > 1 else split(text))
    if len(merges.counts) > CACHED_PIECES:
        merges.counts.clear()
    new = list(set().union(*pieces) - merges.counts.keys())
    if new:
        merges.counts.update(zip(new, merge_pieces([p.encode() for p in new], merges.table, every=True)[1].tolist(), strict=True))
    return [sum(map(merges.counts.__getitem__, p)) + n for p, n in zip(pieces, extra, strict=True)]


@lru_cache(2)
def merges_of(content: bytes) -> Merges:
    return Merges(content)


def token_counts(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row of (doc_id, text): doc_id and n_tokens, without begin and end tokens.

    The strings of special tokens inside a text count as those tokens. A null or empty text has none.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()

    def run(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": count_tokens(texts, merges_of(content))}

    sized = rows.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return map_batches(sized, run, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts(read(spark, data_dir, "documents"), path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
