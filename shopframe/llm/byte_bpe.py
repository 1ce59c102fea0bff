"""Byte-level BPE encoding and decoding with a published rank file.

Texts are split into pieces without a regular expression. Every code point gets a symbol (letter,
number, other sign, kinds of white space, apostrophe that opens a contraction), and the split pattern
is a small automaton over these symbols. A symbol is a function from state to state; composing such
functions is associative, so the state at every position comes from a blocked prefix scan over arrays.
Pieces are merged once each and kept in a bounded cache. Each token keeps its byte offset in the text,
by which the decoder puts all tokens of a batch in place at once.

The split pattern: 's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.pair_merging import PairTable, merge_pieces
from shopframe.llm.tables import map_batches, read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Code points that are split at once; a longer text is split alone.
CHARS_AT_ONCE = 500_000
CACHED_PIECES = 200_000
#: Bytes up to which pieces merge together in arrays; a longer one merges alone, by a heap.
SHORT_PIECE = 64

# Classes of code points, then the automaton's further symbols.
LETTER, NUMBER, SIGN, SPACE, BLANK = range(5)
SHORT_MARK, LONG_MARK, LAST_SPACE, LAST_BLANK, INNER, END = range(5, 11)  # ' before s; ' before re; white space before a sign or inside; end of a text
# States after a code point: a piece has ended, is in a run, has only its leading space, or is in a contraction.
DONE, IN_LETTERS, IN_NUMBERS, IN_SIGNS, LED, IN_BLANKS, ONE_MORE, TWO_MORE = range(8)
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"


@lru_cache(1)
def _classes() -> np.ndarray:
    initial = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((initial.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    table[[ord(c) for c in _WHITE_SPACE]] = BLANK
    table[ord(" ")] = SPACE
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the code point starts a piece."""
    if symbol == END:
        return DONE, True
    if state in (ONE_MORE, TWO_MORE):
        return (DONE if state == ONE_MORE else ONE_MORE), False
    if symbol in (SHORT_MARK, LONG_MARK):
        if state not in (IN_SIGNS, LED):
            return (ONE_MORE if symbol == SHORT_MARK else TWO_MORE), True
        symbol = SIGN
    if symbol in (LETTER, NUMBER, SIGN):
        run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SIGN: IN_SIGNS}[symbol]
        return run, state not in (run, LED)
    if symbol == INNER:
        return IN_BLANKS, state != IN_BLANKS
    return (LED if symbol == LAST_SPACE else DONE), True


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compositions of the transition functions by number, each one's states, and the starts by symbol and state.

    The first functions are the symbols' own.
    """
    functions = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(END + 1)]
    functions[SPACE] = functions[BLANK] = functions[INNER]
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows while it is read, until it is closed under composition
        for symbol in range(END + 1):
            g = tuple(functions[symbol][state] for state in f)
            if g not in number:
                number[g] = len(functions)
                functions.append(g)
    table = np.array([[number[tuple(g[state] for state in f)] for g in functions] for f in functions], np.uint16)
    starts = np.array([[_step(state, symbol)[1] for state in range(8)] for symbol in range(END + 1)])
    return table, np.array(functions, np.uint8), starts


def _scan(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """The composition of all functions up to each position."""
    table, size = _automaton()[0].ravel(), len(_automaton()[0])
    if len(functions) <= width:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = table[int(out[i - 1]) * size + int(out[i])]
        return out
    blocks = np.zeros((-(-len(functions) // width), width), functions.dtype)
    blocks.ravel()[: len(functions)] = functions
    columns = np.ascontiguousarray(blocks.T)
    for i in range(1, width):
        columns[i] = table[columns[i - 1].astype(np.int32) * size + columns[i]]
    before = _scan(columns[-1], width)[:-1]
    columns[:, 1:] = table[before.astype(np.int32) * size + columns[:, 1:]]
    return columns.T.ravel()[: len(functions)]


def split_pieces(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts, each with a line feed after it, as one string; where pieces start in it; where texts end."""
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = _classes()[codes]
    white = symbols >= SPACE
    last = white.copy()
    last[:-1] &= ~white[1:]
    last[-1] = False
    kinds = np.where(last, np.where(symbols == SPACE, LAST_SPACE, LAST_BLANK), INNER).astype(np.uint8)
    symbols = np.where(white, kinds, symbols)
    marks = np.flatnonzero(codes == ord("'"))
    after, second = codes[marks + 1], codes[np.minimum(marks + 2, len(codes) - 1)]
    symbols[marks[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT_MARK
    for pair in ("re", "ve", "ll"):
        symbols[marks[(after == ord(pair[0])) & (second == ord(pair[1]))]] = LONG_MARK
    symbols[ends] = END
    _, states, starts = _automaton()
    state = np.empty(len(symbols), np.uint8)
    state[0] = DONE
    state[1:] = states[_scan(symbols.astype(np.uint16))[:-1], DONE]
    return joined, np.flatnonzero(starts[symbols, state]), ends


class Vocabulary:
    """Ranks of a file of base64 tokens, each with its rank, which is also its id."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in content.splitlines() if line)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.cache: dict[str, bytes] = {}

    @cached_property
    def table(self) -> PairTable:
        """Every pair of tokens that together are a token; only the encoder needs it."""
        ranks = self.ranks
        splits = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, joined = (np.array(x, np.int64) for x in zip(*splits, strict=True))
        first = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        return PairTable(left, right, joined, np.arange(len(self.lengths)), first)

    def learn(self, pieces: list[str]) -> None:
        """Put the ids of ``pieces`` into the cache."""
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        new = list(set(pieces) - self.cache.keys())
        coded = [p.encode() for p in new]
        short = [i for i, p in enumerate(coded) if len(p) <= SHORT_PIECE]
        if short:
            ids, counts = merge_pieces([coded[i] for i in short], self.table, every=False)
            packed, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
            self.cache.update(zip((new[i] for i in short), (packed[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        for piece, code in zip(new, coded, strict=True):
            if len(code) > SHORT_PIECE:
                self.cache[piece] = np.array(merged(code, self.ranks), "<u4").tobytes()


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids left after joining, again and again, the neighbours of lowest rank, the first of equals."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))  # by each part's start; an end is the next part's start
    heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if middle < 0 or middle >= n or end[middle] != stop:
            continue  # one of the two has been joined with another meanwhile
        end[i], end[middle] = stop, -1
        before[stop] = i
        for a in (before[i], i):
            if a >= 0 and end[a] < n and (token := piece[a : end[end[a]]]) in ranks:
                heapq.heappush(heap, (ranks[token], a, end[end[a]]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


@lru_cache(2)
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def _portions(texts: list[str]) -> Iterator[list[str]]:
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > CHARS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


def encode_texts(texts: list[str], words: Vocabulary) -> list[bytes]:
    """Each text's token ids as little-endian unsigned 32-bit integers."""
    out = []
    for portion in _portions(texts):
        joined, starts, ends = split_pieces(portion)
        bounds, first = starts.tolist(), 0
        pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
        words.learn(pieces)
        for last in np.searchsorted(starts, ends).tolist():
            out.append(b"".join(map(words.cache.__getitem__, pieces[first:last])))
            first = last + 1
    return out


def _encoded(texts: list[str | None], words: Vocabulary) -> dict:
    """n_tokens, packed ids and packed offsets of each text."""
    ids = encode_texts([t or "" for t in texts], words)
    offsets = []
    for x in ids:
        lengths = words.lengths[np.frombuffer(x, "<u4")]
        offsets.append((np.cumsum(lengths) - lengths).astype("<u4").tobytes())
    return {"n_tokens": [len(x) // 4 for x in ids], "ids": ids, "offsets": offsets}


def _decoded(packed_ids: list[bytes], packed_offsets: list[bytes], words: Vocabulary) -> list[bytes]:
    """The bytes of each text, every token put in place by its offset."""
    out = []
    for packed, at in zip(packed_ids, packed_offsets, strict=True):
        ids = np.frombuffer(packed, "<u4")
        lengths = words.lengths[ids]
        source = np.repeat(words.offsets[ids] - np.frombuffer(at, "<u4"), lengths)
        out.append(words.bytes[source + np.arange(len(source))].tobytes())
    return out


def _content(rank_file: str) -> bytes:
    with open(rank_file, "rb") as file:
        return file.read()


def encode(rows: DataFrame, rank_file: str) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_tokens, ``ids`` and ``offsets``.

    Ids and the tokens' offsets in the text's UTF-8 bytes are packed as little-endian unsigned 32-bit
    integers. Special tokens are ordinary text. A null text is empty and has no tokens.
    """
    content = _content(rank_file)

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id")} | _encoded(batch.column("text").to_pylist(), vocabulary(content))

    return map_batches(rows.select("doc_id", "text"), run, "doc_id bigint, n_tokens bigint, ids binary, offsets binary")


def decode(rows: DataFrame, rank_file: str) -> DataFrame:
    """``decoded``, the bytes of each row's ``ids``, put in place by its ``offsets``; doc_id, n_tokens and ids stay."""
    content = _content(rank_file)

    def run(batch: pa.RecordBatch) -> dict:
        decoded = _decoded(batch.column("ids").to_pylist(), batch.column("offsets").to_pylist(), vocabulary(content))
        return {n: batch.column(n) for n in ("doc_id", "n_tokens", "ids")} | {"decoded": decoded}

    return map_batches(rows.select("doc_id", "n_tokens", "ids", "offsets"), run, "doc_id bigint, n_tokens bigint, ids binary, decoded binary")


def round_trip(rows: DataFrame, rank_file: str) -> DataFrame:
    """``encode`` and ``decode`` in one Python worker: doc_id, n_tokens, ids and the ``decoded`` bytes."""
    content = _content(rank_file)

    def run(batch: pa.RecordBatch) -> dict:
        words = vocabulary(content)
        encoded = _encoded(batch.column("text").to_pylist(), words)
        return {"doc_id": batch.column("doc_id")} | encoded | {"decoded": _decoded(encoded["ids"], encoded["offsets"], words)}

    return map_batches(rows.select("doc_id", "text"), run, "doc_id bigint, n_tokens bigint, ids binary, decoded binary")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    return round_trip(read(spark, data_dir, "documents"), default_rank_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
