"""Plain-Python models of the shop's rules, used as brute-force references in tests."""

from __future__ import annotations

import ipaddress
import json
import math
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal


class Float(float):
    """A float that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


class Doc:
    """A strictly parsed JSON document: valid, repeated keys seen, value with the last key winning."""

    def __init__(self, text):
        self.valid = False
        self.repeated = False
        self.value = None
        if text is None:
            return

        def pairs(items):
            keys = [k for k, _ in items]
            if len(keys) != len(set(keys)):
                self.repeated = True
            return dict(items)

        def no_constants(name):
            raise ValueError(name)

        try:
            self.value = json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants, parse_float=Float)
            self.valid = True
        except ValueError:
            self.value = None

    @property
    def is_object(self):
        return self.valid and isinstance(self.value, dict)

    @property
    def clean_object(self):
        return self.is_object and not self.repeated


_MISSING = object()


def at(value, path):
    """Value at a '$.a.b' path, or _MISSING."""
    cur = value
    for key in path[2:].split(".") if path != "$" else []:
        if not isinstance(cur, dict) or key not in cur:
            return _MISSING
        cur = cur[key]
    return cur


def compact(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def text_of(value):
    """Strings unquoted, JSON null as 'null', other scalars as JSON text, containers compact."""
    if value is _MISSING:
        return None
    if isinstance(value, str):
        return value
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, Float):
        return value.text
    if isinstance(value, int):
        return str(value)
    return compact(value)


def kind(text):
    if text is None:
        return None
    d = Doc(text)
    if not d.valid:
        return "INVALID"
    v = d.value
    if isinstance(v, dict):
        return "OBJECT"
    if isinstance(v, list):
        return "ARRAY"
    if isinstance(v, str):
        return "STRING"
    if isinstance(v, bool):
        return "BOOLEAN"
    if v is None:
        return "NULL"
    return "DOUBLE" if isinstance(v, float) else "INTEGER"


def pack_ip(text):
    if text is None or "%" in text:
        return None
    try:
        return ipaddress.ip_address(text).packed
    except ValueError:
        return None


def render_ip(packed):
    if packed is None:
        return None
    addr = ipaddress.ip_address(bytes(packed))
    if addr.version == 6 and addr.ipv4_mapped is not None:
        return f"::ffff:{addr.ipv4_mapped}"
    return str(addr)


STOPWORDS = set("about are com for from how that the this was what when where who will with und www".split())


def fold(text):
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


def tokens(text):
    if text is None:
        return []
    out = []
    for run in re.findall(r"[^\W]+", fold(text)):
        if 3 <= len(run) <= 84 and run not in STOPWORDS:
            out.append(run)
    return out


def line_total(quantity, unit_price, discount):
    d = discount if discount is not None else Decimal(0)
    exact = Decimal(quantity) * unit_price * (Decimal(100) - d) / Decimal(100)
    value = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("1e10") else None


def basket_quantity(v):
    """Quantity of one basket element value, per the placement rules."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        if not re.fullmatch(r"[0-9]+", v):
            return None
        n = int(v)
    elif isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            return None
        n = int(Decimal(v.text).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    else:
        return None
    return n if 0 <= n <= 65535 else None


def basket_product(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def baskets(items_text):
    """(items_ok, {product: summed quantity}) of one request's items."""
    d = Doc(items_text)
    if not d.valid or not isinstance(d.value, list):
        return False, {}
    sums = {}
    for e in d.value:
        if not isinstance(e, dict):
            continue
        p = basket_product(e.get("product_id"))
        q = basket_quantity(e.get("quantity"))
        if p is None or q is None or q == 0:
            continue
        sums[p] = sums.get(p, 0) + q
    return True, sums
