"""Text comparison under the shop's collation.

Shop text compares ignoring case and accents while white space still counts
('Paid' equals 'paid', 'paid ' does not). Spark's ``UNICODE_CI_AI`` collation
has exactly these semantics, so comparisons collate instead of folding text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_COLLATION = "UNICODE_CI_AI"
# Printable ASCII only: such texts are equal under the shop collation exactly if their lower-case forms are the same.
_PLAIN = r"^[ -~]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_ai(c: Column | str) -> Column:
    """The column under the shop collation (case- and accent-insensitive)."""
    return F.collate(_col(c), SHOP_COLLATION)


def is_plain(c: Column | str) -> Column:
    """``c`` holds nothing but printable ASCII, so that its lower-case form stands for it in comparisons with other such texts."""
    return _col(c).rlike(_PLAIN)


def equals(c: Column | str, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and accents; NULL stays NULL."""
    return ci_ai(c) == F.lit(value)


def is_in(c: Column | str, values: Iterable[str]) -> Column:
    """``c`` equals one of ``values`` ignoring case and accents."""
    return ci_ai(c).isin(list(values))


def ends_with(c: Column | str, suffix: str) -> Column:
    return F.endswith(ci_ai(c), F.lit(suffix))


def contains(c: Column | str, term: str) -> Column:
    return F.contains(ci_ai(c), F.lit(term))


def char_length(c: Column | str) -> Column:
    return F.char_length(_col(c))


def utf8_bytes(c: Column | str) -> Column:
    return F.octet_length(_col(c))
