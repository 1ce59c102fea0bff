"""Search tokens: case- and accent-folded runs of letters, digits and '_'.

Spark has no Unicode normalisation function, so accents are removed with
``translate`` over a table generated from the Unicode database by rule: every
precomposed character whose canonical decomposition is one base character
plus combining marks maps to that base character. Remaining combining marks
are then dropped, which finishes canonical decomposition for text that was
already decomposed.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TOKEN = 3
MAX_TOKEN = 84
# Words never indexed or searched (the shop's full-text stopword list).
STOPWORDS = (
    "about are com for from how that the this was what when where who will with und www"
).split()

TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def _accent_table(ranges: Iterable[tuple[int, int]]) -> tuple[str, str]:
    src, dst = [], []
    for lo, hi in ranges:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            parts = unicodedata.normalize("NFD", ch)
            if len(parts) > 1 and all(unicodedata.combining(p) for p in parts[1:]):
                base = parts[0]
                if not unicodedata.combining(base):
                    src.append(ch)
                    dst.append(base)
    return "".join(src), "".join(dst)


# Every letter that canonically decomposes into a base letter and accents, in any script.
_ACCENTED, _BASE = _accent_table([(0x00C0, 0xD7FF), (0xE000, 0x10FFFF)])


def fold(text: Column) -> Column:
    """Lower case with accents removed."""
    lowered = F.lower(text)
    return F.regexp_replace(F.translate(lowered, _ACCENTED, _BASE), r"\p{M}+", "")


def tokens(text: Column) -> Column:
    """Folded search tokens of ``text`` in order, repeats kept, stopwords and short or long runs dropped."""
    runs = F.regexp_extract_all(fold(text), F.lit(TOKEN_PATTERN), 0)
    stop = F.array(*[F.lit(w) for w in STOPWORDS])
    return F.filter(
        runs,
        lambda t: (F.char_length(t) >= MIN_TOKEN) & (F.char_length(t) <= MAX_TOKEN) & ~F.array_contains(stop, t),
    )
