"""JSON columns as Spark Variant values.

JSON is kept as text at rest and parsed into Variant inside expressions. The
session setting ``spark.sql.variant.allowDuplicateKeys=true`` (see
``shopframe.session``) makes a repeated key keep its last value, which is how
the shop always read its documents; the strict checks below still find
repeated keys and trailing text, so documents can be rejected for them.

Paths use Spark's JSONPath subset: ``$``, ``$.a.b``, ``$.a[0]``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One JSON string literal, escapes included. Possessive quantifiers keep the
# Java regex engine from recursing on long strings.
_STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_SPACE = r"[ \t\n\r]+"
_NUMBER_TOKEN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# One scalar with its surrounding white space, after string literals were reduced to one quote.
_SCALAR = r'^[ \t\n\r]*(?:"|true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[ \t\n\r]*\z'
# What precedes a number outside strings, then the number.
_BEFORE_NUMBER = r'\G((?:[^"0-9\-]++|' + _STRING_TOKEN + r")*+)(-?[0-9][0-9.eE+\-]*+)"
# Finds every number with an exponent that is a member of an array or object, and possibly more.
_EXPONENT = r"[:,\[][ \t\n\r]*+-?[0-9.]++[eE]"


def _plain_object_pattern(depth: int = 3) -> str:
    """Matches whole objects, nested up to ``depth``, of strings without escapes, numbers of usual length, true, false and null."""
    space, string = r"[ \t\n\r]*+", r'"[^"\\\x00-\x1f]*+"'
    scalar = value = string + r"|-?(?:0|[1-9][0-9]{0,14}+)(?![0-9])(?:\.[0-9]{1,15}+)?+|true|false|null"
    for _ in range(depth):
        listed = lambda part: rf"{space}(?:{part}{space}(?:,{space}{part}{space})*+)?+"
        member = rf"{string}{space}:{space}(?:{value})"
        outer = r"\{" + listed(member) + r"\}"
        value = rf"{scalar}|{outer}|\[" + listed(f"(?:{scalar})") + r"\]"
    return rf"^{outer}\z"


_PLAIN_OBJECT = _plain_object_pattern()
# A string of a plain object, with the colon that follows a key.
_PLAIN_TOKEN = r'"[^"]*+"(?:[ \t\n\r]*+:)?+'
# Longer texts are left to the parser, which has a limit of its own.
_PLAIN_MAX_LENGTH = 100_000


def parse(text: Column) -> Column:
    """The document as Variant; NULL for NULL or text that does not start with a JSON value."""
    return F.try_parse_json(text)


def parse_as_written(text: Column) -> Column:
    """The document as Variant with every number kept as a string of its own characters.

    Parsing drops a number's trailing zeros and exponent form; ``text_at`` reads its spelling from here.
    """
    return F.try_parse_json(F.regexp_replace(text, _BEFORE_NUMBER, '$1"$2"'))


def _without_strings(text: Column) -> Column:
    """The text with every string literal reduced to one quote."""
    return F.regexp_replace(text, _STRING_TOKEN, '"')


def _skeleton(text: Column) -> Column:
    """The text with every string literal reduced to one quote and JSON white space removed."""
    return F.regexp_replace(_without_strings(text), _JSON_SPACE, "")


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _brackets_close_at_end(skeleton: Column) -> Column:
    """The first bracket's nesting returns to depth 0 only at the last bracket."""
    brackets = F.regexp_replace(skeleton, r"[^\[\]{}]", "")
    chars = F.split(brackets, "")
    init = F.struct(F.lit(0).alias("depth"), F.lit(-1).alias("closed_at"), F.lit(0).alias("pos"))

    def step(acc: Column, ch: Column) -> Column:
        depth = acc["depth"] + F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1).otherwise(0)
        closed = F.when((acc["closed_at"] < 0) & (depth == 0), acc["pos"]).otherwise(acc["closed_at"])
        return F.struct(depth.alias("depth"), closed.alias("closed_at"), (acc["pos"] + 1).alias("pos"))

    return F.aggregate(chars, init, step, lambda acc: acc["closed_at"] == acc["pos"] - 1)


def _reprints_whole(text: Column, parsed: Column) -> Column:
    """A quick sign that the text is one JSON object without repeated keys; false tells nothing.

    Without escapes and exponents no part of a document grows when it is printed again, so the print is as long
    as the text, spaces aside, only if it holds all of the text.
    """
    without_spaces = lambda c: F.length(F.replace(c, F.lit(" "), F.lit("")))
    return F.coalesce(
        text.startswith("{") & ~F.contains(text, F.lit("\\"))
        & (without_spaces(text) == without_spaces(F.to_json(parsed))) & ~text.rlike(_EXPONENT),
        F.lit(False),
    )


def _is_plain_object(text: Column) -> Column:
    """A sign, read off the text without parsing it, that it is one JSON object; false tells nothing."""
    return F.coalesce((F.length(text) <= _PLAIN_MAX_LENGTH) & text.rlike(_PLAIN_OBJECT), F.lit(False))


def _names_each_key_once(text: Column) -> Column:
    """No two keys of a plain object are equal, at whatever depth."""
    keys = F.filter(F.regexp_extract_all(text, F.lit(_PLAIN_TOKEN), 0), lambda t: t.endswith(":"))
    names = F.transform(keys, lambda k: F.substring_index(k, '"', 2))
    return F.size(names) == F.size(F.array_distinct(names))


def is_single_document(text: Column, parsed: Column | None = None) -> Column:
    """True when the text is exactly one JSON value (surrounding white space allowed).

    The parser accepts a valid prefix and ignores what follows it; this also
    rejects any trailing text. Repeated keys do not make a document invalid.
    """
    parsed = parse(text) if parsed is None else parsed
    skel = _skeleton(text)
    container = skel.rlike(r"(?s)^[\[{].*[\]}]\z") & _brackets_close_at_end(skel)
    single = F.coalesce(parsed.isNotNull() & (_without_strings(text).rlike(_SCALAR) | container), F.lit(False))
    return F.when(_is_plain_object(text) | _reprints_whole(text, parsed), F.lit(True)).otherwise(single)


def has_repeated_keys(text: Column, parsed: Column | None = None) -> Column:
    """True when some object, at any depth, repeats a key.

    Every ':' outside strings follows one key, and re-printing the parsed
    value keeps one entry per key, so a repeat shows as a lower count.
    Meaningful only for single documents.
    """
    parsed = parse(text) if parsed is None else parsed
    raw_keys = _count_char(_skeleton(text), ":")
    kept_keys = _count_char(_skeleton(F.to_json(parsed)), ":")
    return raw_keys > kept_keys


def kind(text: Column) -> Column:
    """OBJECT, ARRAY, STRING, INTEGER, DOUBLE, BOOLEAN or NULL for a JSON document; INVALID otherwise.

    DOUBLE is a number written with a fraction or an exponent. NULL text gives NULL.
    """
    parsed = parse(text)
    skel = _skeleton(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(~is_single_document(text, parsed), "INVALID")
        .when(skel.startswith("{"), "OBJECT")
        .when(skel.startswith("["), "ARRAY")
        .when(skel == '"', "STRING")
        .when(skel.isin("true", "false"), "BOOLEAN")
        .when(skel == "null", "NULL")
        .when(skel.rlike("[.eE]"), "DOUBLE")
        .otherwise("INTEGER")
    )


def is_object(text: Column) -> Column:
    """The text is one JSON object (repeated keys allowed)."""
    parsed = parse(text)
    return is_single_document(text, parsed) & _skeleton(text).startswith("{")


def _normalised(text: Column) -> Column:
    """The skeleton with every number reduced to one digit."""
    return F.regexp_replace(_skeleton(text), _NUMBER_TOKEN, "0")


def is_clean_object(text: Column) -> Column:
    """The text is one JSON object with no repeated key at any depth.

    Re-printing the parsed value keeps every entry of a clean document and
    drops nothing else, so the normalised raw text (strings and numbers reduced
    to one character, white space removed) and the normalised re-print have
    the same length. A repeated key loses at least one entry and trailing text
    adds characters, so either makes the raw text longer.
    """
    parsed = parse(text)
    raw = _normalised(text)
    clean = F.coalesce(
        parsed.isNotNull() & raw.startswith("{") & (F.length(raw) == F.length(_normalised(F.to_json(parsed)))),
        F.lit(False),
    )
    plain = _is_plain_object(text) & _names_each_key_once(text)
    return F.when(plain | _reprints_whole(text, parsed), F.lit(True)).otherwise(clean)


def document(text: Column) -> Column:
    """The parsed value of a single valid document, else NULL."""
    parsed = parse(text)
    return F.when(is_single_document(text, parsed), parsed)


def object_document(text: Column) -> Column:
    """The parsed value when the text is one JSON object, else NULL."""
    parsed = parse(text)
    return F.when(is_single_document(text, parsed) & _skeleton(text).startswith("{"), parsed)


def value_at(doc: Column, path: str) -> Column:
    """The Variant at ``path``; NULL when missing."""
    return F.try_variant_get(doc, path, "variant")


def text_at(doc: Column, as_written: Column, path: str) -> Column:
    """The JSON value at ``path`` as text.

    Strings unquoted, numbers as written, booleans as JSON text, JSON null as
    'null', arrays and objects as compact JSON; a missing path gives NULL.
    ``as_written`` is ``parse_as_written`` of the text that ``doc`` was parsed from.
    """
    value = value_at(doc, path)
    return (
        F.when(F.is_variant_null(value), F.lit("null"))
        .when(F.schema_of_variant(value).rlike("^(ARRAY|OBJECT)"), F.try_variant_get(doc, path, "string"))
        .when(value.isNotNull(), F.try_variant_get(as_written, path, "string"))
    )


def json_at(doc: Column, path: str) -> Column:
    """The JSON value at ``path`` as compact JSON text; NULL when missing."""
    return F.to_json(value_at(doc, path))


def type_at(doc: Column, path: str) -> Column:
    """Spark's type name of the value at ``path`` (OBJECT<...>, ARRAY<...>, STRING, BIGINT, ...)."""
    return F.schema_of_variant(value_at(doc, path))


def is_array_at(doc: Column, path: str) -> Column:
    return F.coalesce(type_at(doc, path).startswith("ARRAY"), F.lit(False))


def is_string_at(doc: Column, path: str) -> Column:
    return F.coalesce(type_at(doc, path) == "STRING", F.lit(False))


def elements(doc: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when it is not an array."""
    value = value_at(doc, path)
    return F.when(is_array_at(doc, path), value.cast("array<variant>"))


def array_holds_string(doc: Column, path: str, text: str) -> Column:
    """The value at ``path`` is an array holding the JSON string ``text``, or is that string.

    Type- and case-exact: a number or a differently cased string never matches.
    """
    target = F.lit(text)
    as_string = F.try_variant_get(doc, path, "string")
    in_array = F.exists(
        elements(doc, path),
        lambda v: (F.schema_of_variant(v) == "STRING") & (F.try_variant_get(v, "$", "string") == target),
    )
    return F.coalesce(
        F.when(is_array_at(doc, path), in_array)
        .when(is_string_at(doc, path), as_string == target),
        F.lit(False),
    )


def holds_string_value(doc: Column, value: str) -> Column:
    """Some JSON string value at any depth of ``doc`` equals ``value`` exactly; keys do not count.

    The document is re-printed in canonical form (one entry per key, last
    value wins) and its string tokens are read back; a token followed by ':'
    is a key and is skipped.
    """
    canonical = F.to_json(doc)
    tokens = F.regexp_extract_all(canonical, F.lit(_STRING_TOKEN + ":?"), 0)
    values = F.filter(tokens, lambda t: ~t.endswith(":"))
    return F.coalesce(
        F.exists(values, lambda t: F.try_variant_get(F.try_parse_json(t), "$", "string") == F.lit(value)),
        F.lit(False),
    )


def filtered_object(text: Column, keep: Callable[[Column], Column]) -> Column:
    """The object in ``text`` with only those top-level keys that ``keep`` accepts; anything but an object gives ``{}``."""
    entries = object_document(text).cast("map<string,variant>")
    return F.coalesce(F.to_json(F.map_filter(entries, lambda key, _: keep(key))), F.lit("{}"))
