"""Secrets in texts, also those hidden under layers of encoding.

URL escapes and ``\\uXXXX`` escapes are resolved in place, as often as there are any. Base64 runs are decoded
(and unpacked if they hold gzip, zlib or zstandard data), and what they hold is searched in the same way, down
to the innermost layer. Bytes that are no text count as unreadable characters. Compressed data that was unpacked
before is not unpacked again, so cycles end, but every place where a run stands gets its spans. Spans are mapped back to the code points of the original text that they came
from; for a secret inside a base64 run that is the whole run, with all its lines if it is wrapped.
"""

from __future__ import annotations

import base64
import bisect
import codecs
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.tables import bound_batches, map_batches, read

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: Runs are maximal, so asking for the least length at once gives the same matches as filtering later.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
LEAST_VALUE = 8
URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: A character that each kind of escape has, its pattern, and how a match is resolved.
ESCAPES: list[tuple[str, re.Pattern, Callable[[str], str]]] = [
    ("%", URL_ESCAPES, lambda s: bytes.fromhex(s.replace("%", "")).decode(errors="replace")),
    ("\\u", UNICODE_ESCAPES, lambda s: bytes.fromhex(s.replace("\\u", "")).decode("utf-16-be", "replace")),
]
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Between the lines of wrapped base64, which may be indented, and its last line; that is not the dashes below a PEM block.
LINE_BREAK = re.compile(r"\r?\n[ \t]*")
LAST_LINE = re.compile(r"""\r?\n[ \t]*(?!-----)([A-Za-z0-9+/_-]+={0,2})(?![^\r\n"'<])""")
#: How compressed data starts: gzip, zlib at its usual levels, zstandard.
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|\x28\xb5\x2f\xfd")
#: Data is unpacked in blocks and searched in pieces of about this size, so that a small run can't fill a worker's memory.
BLOCK_BYTES, PIECE_CHARS = 2**20, 2**22
#: All characters that secrets, escapes and encoded runs consist of.
JOINING = string.ascii_letters + string.digits + "+/_.=-%\\\"': \t\r\n"
PLACEHOLDER = "[secret]"

Span = tuple[int, int, int]  # start, number of the kind, end


def base_spans(text: str) -> list[Span]:
    """Secrets that stand in the text as they are: leftmost matches of each kind, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


@dataclass
class Layer:
    """A text with the places it came from: piece i starts at ``starts[i]`` and stands for ``sources[i]``.

    A piece as long as its source is a copy of it and maps code point by code point, any other as a whole
    (decoding always shortens).
    """

    text: str
    starts: list[int]
    sources: list[tuple[int, int]]
    outer: Layer | None = None

    def original(self, start: int, end: int) -> tuple[int, int]:
        if self.outer is None:
            return start, end
        a, b = bisect.bisect_right(self.starts, start) - 1, bisect.bisect_right(self.starts, end - 1) - 1
        low, high = self.sources[a][0], self.sources[b][1]
        if self._plain(a):
            low += start - self.starts[a]
        if self._plain(b):
            high = self.sources[b][0] + end - self.starts[b]
        return self.outer.original(low, high)

    def _plain(self, i: int) -> bool:
        stop = self.starts[i + 1] if i + 1 < len(self.starts) else len(self.text)
        return stop - self.starts[i] == self.sources[i][1] - self.sources[i][0]


def _replaced(layer: Layer, pattern: re.Pattern, decode: Callable[[str], str]) -> Layer | None:
    """The layer with all matches decoded in place; None if it has none."""
    parts: list[str] = []
    starts: list[int] = []
    sources: list[tuple[int, int]] = []
    size = last = 0
    for m in [*pattern.finditer(layer.text), None]:
        begin, end = (m.start(), m.end()) if m else (len(layer.text), len(layer.text))
        for part, source in ((layer.text[last:begin], (last, begin)), (decode(m[0]) if m else "", (begin, end))):
            if part:
                parts.append(part)
                starts.append(size)
                sources.append(source)
                size += len(part)
        last = end
    return Layer("".join(parts), starts, sources, layer) if size != len(layer.text) else None


def _inflated(data: bytes, at: int) -> Iterator[bytes]:
    """What all gzip or zlib streams from ``at`` on hold, in blocks of bounded size."""
    while data.startswith((b"\x1f\x8b", b"\x78"), at):
        stream = zlib.decompressobj(47)
        while not stream.eof:
            part = stream.unconsumed_tail
            if not part:
                part = data[at : at + BLOCK_BYTES]
                at += len(part)
            block = stream.decompress(part, BLOCK_BYTES)
            if not (part or block):
                return
            yield block
        at -= len(stream.unused_data)


def _unpacked(data: bytes, at: int) -> Iterator[bytes]:
    """The blocks that compressed data holds from ``at`` on, up to its end or the first damage; none if it isn't compressed."""
    try:
        if data.startswith(b"\x28\xb5\x2f\xfd", at):
            reader = zstandard.ZstdDecompressor().stream_reader(memoryview(data)[at:], read_across_frames=True)
            while block := reader.read(BLOCK_BYTES):
                yield block
        else:
            yield from _inflated(data, at)
    except (zlib.error, zstandard.ZstdError):
        pass


def _texts(blocks: Iterable[bytes]) -> Iterator[str]:
    """The blocks as text, in pieces that end where neither a secret nor an encoded run can go on."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    text, most = "", PIECE_CHARS
    for block in blocks:
        text += decoder.decode(block)
        if len(text) >= most:
            end = len(text.rstrip(JOINING))
            if end:
                yield text[:end]
            text = text[end:]
            most = max(PIECE_CHARS, 2 * len(text))
    yield text + decoder.decode(b"", True)


def _from_base64(run: str, unpacked: set[bytes]) -> Iterator[str]:
    """The data of a base64 run as text, and what it unpacks to unless that is in ``unpacked`` already.

    A path or name may stand before the encoded part without a break. So the run is decoded from each of its first four
    characters, one of which falls in with the groups of four, and compressed data may start anywhere in what comes out.
    """
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    for first in range(4):
        part = run[first : len(run) - ((len(run) - first) % 4 == 1)]  # a single last character holds no whole byte
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        yield from _texts([data])
        for start in PACKED.finditer(data):
            blocks = _unpacked(data, start.start())
            if (block := next(blocks, None)) is not None:  # else these bytes only look like a start
                digest = hashlib.blake2b(memoryview(data)[start.start() :]).digest()
                if digest not in unpacked:
                    unpacked.add(digest)
                    yield from _texts(chain([block], blocks))


def _unescaped(text: str) -> Iterator[Layer]:
    """The text itself, and each text that comes from resolving its escapes again and again."""
    seen, work = {text}, [Layer(text, [0], [(0, len(text))])]
    while work:
        layer = work.pop()
        yield layer
        for mark, pattern, decode in ESCAPES:
            inner = _replaced(layer, pattern, decode) if mark in layer.text else None
            if inner is not None and inner.text not in seen:
                seen.add(inner.text)
                work.append(inner)


def _encoded_runs(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and characters of each stretch that may be base64: single runs, and lines of one width taken together.

    A shorter line may end the lines. Below a single full line it has to complete a group of four characters,
    else it is more likely a word.
    """
    lines: list[re.Match] = []
    for m in chain(BASE64_RUN.finditer(text), [None]):
        if m:
            yield m.start(), m.end(), m[0]
        if lines:
            before, width = lines[-1], len(lines[0][0])
            open_ended = not before[0].endswith("=")
            if m and open_ended and len(m[0]) == width and LINE_BREAK.fullmatch(text, before.end(), m.start()):
                lines.append(m)
                continue
            run, end = "".join(line[0] for line in lines), before.end()
            last = LAST_LINE.match(text, end) if open_ended else None
            if last and len(last[1]) < width and (len(lines) > 1 or (width + len(last[1])) % 4 == 0):
                run, end = run + last[1], last.end()
            if end > lines[0].end():
                yield lines[0].start(), end, run
        lines = [m] if m else []


def _hidden_kinds(run: str) -> set[int]:
    """The kinds of secrets anywhere inside an encoded run.

    Innermost texts come first, so that of large unpacked data one piece at a time is in memory.
    """
    kinds: set[int] = set()
    unpacked: set[bytes] = set()
    work = [_from_base64(run, unpacked)]
    while work and len(kinds) < len(KINDS):
        text = next(work[-1], None)
        if text is None:
            work.pop()
            continue
        runs: set[str] = set()
        for layer in _unescaped(text):
            kinds.update(kind for _, kind, _ in base_spans(layer.text))
            runs.update(inner for _, _, inner in _encoded_runs(layer.text))
        work += [_from_base64(inner, unpacked) for inner in sorted(runs)]
    return kinds


def hidden_spans(text: str) -> set[Span]:
    """Spans of the original text that hold a secret in any inner layer."""
    found: set[Span] = set()
    known: dict[str, set[int]] = {}
    for layer in _unescaped(text):
        spans = base_spans(layer.text) if layer.outer else []
        for start, end, run in _encoded_runs(layer.text):
            if run not in known:
                known[run] = _hidden_kinds(run)
            spans += [(start, kind, end) for kind in known[run]]
        for start, kind, end in spans:
            low, high = layer.original(start, end)
            found.add((low, kind, high))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(rows: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): doc_id, ``base`` and ``spans``, and the number of base spans of each kind.

    Both lists read ``kind:start:end``, joined by commas and ordered by start and kind; positions are code
    points, the end is exclusive. ``base`` has the secrets that stand in plain text, ``spans`` also those
    of inner layers. A null text is empty and has none.
    """

    def run(batch: pa.RecordBatch) -> dict:
        out: dict = {"doc_id": batch.column("doc_id"), "base": [], "spans": [], "n_assign": [], "n_access": [], "n_hex": []}
        for text in batch.column("text").to_pylist():
            base = base_spans(text or "")
            out["base"].append(_listed(base))
            out["spans"].append(_listed(sorted({*base, *hidden_spans(text or "")})))
            for number, kind in enumerate(KINDS):
                out[f"n_{kind}"].append(sum(s[1] == number for s in base))
        return out

    return map_batches(rows.select("doc_id", "text"), run, "doc_id bigint, base string, spans string, n_assign bigint, n_access bigint, n_hex bigint")


def redacted(text: str) -> str:
    """The text with a placeholder for every stretch that holds secrets."""
    parts, last = [], 0
    for start, _, end in sorted({*base_spans(text), *hidden_spans(text)}):
        if start >= last:
            parts += [text[last:start], PLACEHOLDER]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents``, without the secrets in ``text``; ``n_chars``, if there, follows."""
    bound_batches(documents.sparkSession)
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else redacted(t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, batch.schema.field(at).type) if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    clean = documents.mapInArrow(run, documents.schema)
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return clean


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
