"""Data-quality checks of the raw shop tables against the shop schema.

The shop schema refused bad rows at write time; here every rule is a column
expression and a check returns violations as ``(table, id, rule)`` rows, so
one scan per table evaluates all of its rules. Rule names are
``type:<column>``, ``not_null:<column>``, ``check:<name>``,
``foreign_key:<column>``, ``unique:<key>``, ``enum:<column>`` and ``set:tags``.
A rule is violated only when its test is true: NULL operands pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions import json as js
from shopframe.functions import text, times
from shopframe.sources.sinks import stage
from shopframe.sources.tables import Shop

UINT32_MAX = 4_294_967_295
UINT24_MAX = 16_777_215
UINT16_MAX = 65_535
UINT8_MAX = 255
TEXT_MAX_BYTES = 65_535

# Enumerated domains in declared order.
CATEGORIES = ("electronics", "home", "books", "food", "digital")
ORDER_STATUSES = ("new", "paid", "packed", "shipped", "completed", "cancelled")
PAYMENT_STATUSES = ("waiting", "paid", "refunded")
# Members of the product tag set in declared order.
TAGS = ("fragile", "discount", "new", "digital", "heavy")

SOURCE = {
    "customers": "store_customers",
    "products": "store_products",
    "orders": "store_orders",
    "order_items": "store_order_items",
    "order_events": "store_order_events",
}

Rules = list[tuple[str, Column]]


def _longer(col: str, n: int) -> Column:
    return text.char_length(col) > n


def _outside(col: str, lo: int, hi: int) -> Column:
    return (F.col(col) < lo) | (F.col(col) > hi)


def _not_object(col: str) -> Column:
    """Violates the JSON-object rule: malformed, another JSON type or a repeated key (NULL passes)."""
    return F.col(col).isNotNull() & ~js.is_clean_object(F.col(col))


def _bad_time(col: str) -> Column:
    return F.col(col).isNotNull() & ~times.is_valid_time(F.col(col))


def type_rules() -> dict[str, Rules]:
    """Type rules: text lengths, unsigned ranges and time formats."""
    return {
        "customers": [
            ("type:public_code", _longer("public_code", 12)),
            ("type:email", _longer("email", 320)),
            ("type:phone", _longer("phone", 11)),
            ("type:full_name", _longer("full_name", 160)),
            ("type:loyalty_points", _outside("loyalty_points", 0, UINT32_MAX)),
            ("type:rating", _outside("rating", 0, UINT8_MAX)),
        ],
        "products": [
            ("type:sku", _longer("sku", 32)),
            ("type:title", _longer("title", 160)),
            ("type:description", text.utf8_bytes("description") > TEXT_MAX_BYTES),
            ("type:stock_quantity", _outside("stock_quantity", 0, UINT32_MAX)),
            ("type:weight_grams", _outside("weight_grams", 0, UINT24_MAX)),
            ("type:manufactured_year",
             (F.col("manufactured_year") != 0) & _outside("manufactured_year", 1901, 2155)),
        ],
        "orders": [
            ("type:order_number", _longer("order_number", 14)),
            ("type:customer_comment", _longer("customer_comment", 500)),
            ("type:delivery_time_from", _bad_time("delivery_time_from")),
            ("type:delivery_time_to", _bad_time("delivery_time_to")),
        ],
        "order_items": [
            ("type:quantity", _outside("quantity", 0, UINT16_MAX)),
        ],
        "order_events": [
            ("type:event_type", _longer("event_type", 40)),
        ],
    }


REQUIRED: dict[str, Sequence[str]] = {
    "customers": ("public_code", "email", "full_name", "loyalty_points", "rating", "is_active",
                  "registered_at", "preferences"),
    "products": ("sku", "title", "category", "tags", "price", "stock_quantity", "is_digital",
                 "attributes", "created_at"),
    "orders": ("order_number", "customer_id", "status", "payment_status", "total_amount",
               "created_at", "delivery_details"),
    "order_items": ("order_id", "product_id", "quantity", "unit_price"),
    "order_events": ("order_id", "event_type", "payload", "created_at"),
}


def not_null_rules() -> dict[str, Rules]:
    """A rule per required column."""
    return {table: [(f"not_null:{c}", F.col(c).isNull()) for c in cols] for table, cols in REQUIRED.items()}


def check_rules_by_table() -> dict[str, Rules]:
    """The schema's twelve CHECK rules."""
    window_start = times.time_seconds(F.col("delivery_time_from"))
    window_end = times.time_seconds(F.col("delivery_time_to"))
    return {
        "customers": [
            ("check:rating", F.col("rating") > 5),
            ("check:preferences", _not_object("preferences")),
        ],
        "products": [
            ("check:price", F.col("price") < 0),
            ("check:stock_quantity", F.col("stock_quantity") < 0),
            ("check:attributes", _not_object("attributes")),
        ],
        "orders": [
            ("check:total_amount", F.col("total_amount") < 0),
            ("check:delivery_window", window_end <= window_start),
            ("check:delivery_details", _not_object("delivery_details")),
        ],
        "order_items": [
            ("check:quantity", F.col("quantity") <= 0),
            ("check:unit_price", F.col("unit_price") < 0),
            ("check:discount_percent", _outside("discount_percent", 0, 100)),
        ],
        "order_events": [
            ("check:payload", _not_object("payload")),
        ],
    }

# (key name, columns, compared under the shop collation)
UNIQUE_KEYS: dict[str, list[tuple[str, Sequence[str], bool]]] = {
    "customers": [("id", ("id",), False), ("public_code", ("public_code",), True), ("email", ("email",), True)],
    "products": [("id", ("id",), False), ("sku", ("sku",), True), ("price", ("price",), False)],
    "orders": [("id", ("id",), False), ("order_number", ("order_number",), True)],
    "order_items": [("id", ("id",), False), ("order_id,product_id", ("order_id", "product_id"), False)],
    "order_events": [("id", ("id",), False)],
}

# child table, column, parent table
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_events", "order_id", "orders"),
)

ENUMS = (("products", "category", CATEGORIES), ("orders", "status", ORDER_STATUSES),
         ("orders", "payment_status", PAYMENT_STATUSES))


def raw_tables(shop: Shop) -> dict[str, DataFrame]:
    """The five shop tables as read; events keep their repeated deliveries."""
    return {
        "customers": shop.customers, "products": shop.products, "orders": shop.orders,
        "order_items": shop.items, "order_events": shop.events_raw,
    }


def violated(rules: Rules) -> Column:
    """The names of the rules a row violates, as an array.

    They are joined and split again, since Spark compiles these functions and with them the rules; rules inside a
    function that takes a lambda, as ``array_compact`` does, are interpreted row by row.
    """
    names = F.concat_ws("\n", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.array_remove(F.split(names, "\n"), "")


def violations(df: DataFrame, table: str, rules: Rules) -> DataFrame:
    """(table, id, rule) for every rule a row violates; repeated copies of a row report once."""
    out = df.select(
        F.lit(SOURCE[table]).alias("table"), F.col("id"), F.explode(violated(rules)).alias("rule")
    )
    return out.distinct() if table == "order_events" else out


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_report(tables: dict[str, DataFrame], rules: dict[str, Rules]) -> DataFrame:
    return _union([violations(tables[t], t, r) for t, r in rules.items()])


def enum_member(col: str, members: Sequence[str]) -> tuple[Column, Column]:
    """(canonical member, 1-based position) of a value under the shop collation; NULLs if unknown."""
    member = F.coalesce(*[F.when(text.equals(col, m), F.lit(m)) for m in members])
    position = F.coalesce(*[F.when(text.equals(col, m), F.lit(i + 1)) for i, m in enumerate(members)])
    return member, position


def enum_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, column, members in ENUMS:
        member, position = enum_member(column, members)
        parts.append(
            tables[table].filter(F.col(column).isNotNull()).select(
                F.lit(SOURCE[table]).alias("table"), "id", F.lit(column).alias("column"),
                F.col(column).alias("value"), member.alias("member"), position.cast("int").alias("position"),
                member.isNotNull().alias("known"),
            )
        )
    return _union(parts)


def set_members(col: Column, members: Sequence[str] = TAGS) -> tuple[Column, Column]:
    """(matched members in declared order, distinct unmatched pieces in order of appearance)."""
    pieces = F.filter(F.split(col, ","), lambda p: p != "")
    declared = F.array(*[F.lit(m) for m in members])
    matched = F.filter(declared, lambda m: F.exists(pieces, lambda p: F.collate(p, text.SHOP_COLLATION) == m))
    unknown = F.array_distinct(
        F.filter(pieces, lambda p: ~F.exists(declared, lambda m: F.collate(p, text.SHOP_COLLATION) == m))
    )
    return matched, unknown


def set_report(products: DataFrame) -> DataFrame:
    matched, unknown = set_members(F.col("tags"))
    return products.filter(F.col("tags").isNotNull()).select("id", matched.alias("members"), unknown.alias("unknown"))


def _key_text(cols: Sequence[str]) -> tuple[Column, Column]:
    """(whether no part of the key is NULL, the key as text)."""
    present = reduce(Column.__and__, [F.col(c).isNotNull() for c in cols])
    return present, F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def _duplicated(keyed: DataFrame) -> DataFrame:
    """Groups of ``keyed`` (table, key, value, id, shown) holding a value more than once."""
    group = ["table", "key", "value"]
    dup = keyed.groupBy(*group).agg(F.count("*").alias("rows")).filter("rows > 1").drop("rows")
    held = keyed.join(dup, group, "left_semi")
    return held.groupBy(*group).agg(
        F.min_by("shown", "id").alias("key_value"),
        F.count("*").alias("rows"),
        F.sort_array(F.collect_list("id")).alias("ids"),
    ).select("table", "key", "key_value", "rows", "ids")


def _exactly_comparable(keyed: DataFrame, name: str) -> DataFrame:
    """``keyed`` with the collated texts of column ``name`` replaced by texts that are the same exactly where those are equal.

    Grouping by a collated column sorts all rows with the collation's slow comparison. Plain texts are replaced by
    their lower-case form instead. Only the others, distinct and few as a rule, are compared under the collation: with
    each other and with the plain ones.
    """
    keyed = keyed.withColumn(name, F.collate(name, "UTF8_BINARY"))
    lower, equal = F.lower(name), lambda c: text.ci_ai(c).alias("equal")
    special = stage(keyed.filter(~text.is_plain(name)).select(F.col(name).alias("special")).distinct(), "special_texts")
    if special.isEmpty():
        return keyed.withColumn(name, lower)
    alike = keyed.filter(text.is_plain(name)).select(lower.alias("text"), equal(lower)).join(
        special.select(equal("special")), "equal", "left_semi").select("text", F.lit(False).alias("is_special")).distinct()
    chosen = alike.unionByName(special.select(F.col("special").alias("text"), F.lit(True).alias("is_special"))).groupBy(
        equal("text")).agg(F.min(F.struct("is_special", "text"))["text"].alias("chosen"))
    replaced = stage(special.select("special", equal("special")).join(chosen, "equal").select("special", "chosen"), "replaced_texts")
    return keyed.join(replaced, F.col(name) == F.col("special"), "left").withColumn(
        name, F.coalesce("chosen", lower)).drop("special", "chosen")


def shared_keys(rows: DataFrame, key: Sequence[Column]) -> DataFrame:
    """(id, first) of every row whose key another row holds too, with the smallest id that holds it; NULL parts never collide.

    The few values held more than once are written, so that a small table is joined back to the rows and those of a
    frequent value stay spread over many tasks.
    """
    names = [f"_u{i}" for i in range(len(key))]
    keyed = rows.select("id", *[k.alias(n) for k, n in zip(key, names, strict=True)]).dropna(subset=names)
    for name in names:
        if getattr(keyed.schema[name].dataType, "collation", None) == text.SHOP_COLLATION:
            keyed = _exactly_comparable(keyed, name)
    held = keyed.groupBy(*names).agg(F.count("*").alias("rows"), F.min("id").alias("first")).filter("rows > 1").drop("rows")
    return keyed.join(stage(held, "shared_keys"), names).select("id", "first")


def absent_parents(rows: DataFrame, column: str, parent_ids: DataFrame, name: str = "missing_value") -> DataFrame:
    """The distinct values of ``column`` that are no id of a parent, as column ``name``.

    They are few as a rule, and written, so that finding their rows moves none of the others.
    """
    used = rows.select(F.col(column).alias(name)).dropna().distinct()
    return stage(used.join(parent_ids.select(F.col("id").alias(name)), name, "left_anti"), "absent_parents")


def keyed_rows(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Every key of every table as rows (table, key, value, id, shown).

    Text keys compare under the shop collation, other keys by their exact text:
    two keyed tables, so the large id keys keep hash aggregation. NULL key parts
    never collide and are left out.
    """
    plain, folded = [], []
    for table, keys in UNIQUE_KEYS.items():
        df = tables[table]
        for name, cols, collated in keys:
            present, shown = _key_text(cols)
            value = text.ci_ai(cols[0]) if collated else shown
            rows = df.filter(present).select(
                F.lit(SOURCE[table]).alias("table"), F.lit(name).alias("key"), value.alias("value"),
                F.col("id"), shown.alias("shown"),
            )
            (folded if collated else plain).append(rows)
    return _union(plain), _union(folded)


def unique_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, with the ids holding them.

    One grouped count per keyed table (a partial aggregate) finds the duplicated
    values, and only their rows are gathered into id lists.
    """
    return _union([_duplicated(rows) for rows in keyed_rows(tables)])


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans of every foreign key, found with one anti-join over all references."""
    refs = _union([
        tables[child].filter(F.col(column).isNotNull()).select(
            F.lit(SOURCE[child]).alias("table"), "id", F.lit(f"foreign_key:{column}").alias("rule"),
            F.col(column).alias("missing_value"), F.lit(parent).alias("parent"),
        )
        for child, column, parent in FOREIGN_KEYS
    ])
    parents = _union([
        tables[parent].select(F.lit(parent).alias("parent"), F.col("id").alias("missing_value"))
        for parent in sorted({p for _, _, p in FOREIGN_KEYS})
    ]).distinct()
    orphans = refs.join(parents, ["parent", "missing_value"], "left_anti")
    return orphans.select("table", "id", "rule", "missing_value").distinct()


def row_rules() -> dict[str, Rules]:
    """Every rule decided by one row alone: types, required columns, CHECKs, enums and the tag set."""
    rules = {t: list(r) for t, r in type_rules().items()}
    for extra in (not_null_rules(), check_rules_by_table()):
        for t, r in extra.items():
            rules[t] += r
    for table, column, members in ENUMS:
        member, _ = enum_member(column, members)
        rules[table].append((f"enum:{column}", F.col(column).isNotNull() & member.isNull()))
    _, unknown = set_members(F.col("tags"))
    rules["products"].append(("set:tags", F.col("tags").isNotNull() & (F.size(unknown) > 0)))
    return rules


def full_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table, id, rule) violation of every kind, each once.

    One pass over each table writes its keys and references, in their own types, with the rules that each row breaks.
    Keys and references are then compared from there, so that wide rows are read once and never moved.
    """
    rules, copies = row_rules(), {}
    for table, df in tables.items():
        keys = {c for _, cols, _ in UNIQUE_KEYS[table] for c in cols}
        references = {column for child, column, _ in FOREIGN_KEYS if child == table}
        copies[table] = stage(df.select(*sorted(keys | references), violated(rules[table]).alias("_broken")), f"report_{table}")
    tables = copies
    parts = [df.select(F.lit(SOURCE[t]).alias("table"), "id", F.explode("_broken").alias("rule")) for t, df in tables.items()]

    def add(table: str, rows: DataFrame, rule: str) -> None:
        parts.append(rows.select(F.lit(SOURCE[table]).alias("table"), "id", F.lit(rule).alias("rule")))

    for table, keys in UNIQUE_KEYS.items():
        for name, cols, collated in keys:
            if cols == ("id",):
                add(table, tables[table].dropna(subset=["id"]).groupBy("id").count().filter("count > 1"), "unique:id")
            else:
                held = shared_keys(tables[table], [text.ci_ai(c) if collated else F.col(c) for c in cols])
                add(table, held.groupBy("id", "first").count().filter("id > first or count > 1 and id = first"), f"unique:{name}")
    for child, column, parent in FOREIGN_KEYS:
        absent = absent_parents(tables[child], column, tables[parent])
        add(child, tables[child].join(absent, F.col(column) == F.col("missing_value"), "left_semi"), f"foreign_key:{column}")
    return _union(parts).distinct()


class NonConformingData(ValueError):
    """Raised by a strict load when the data breaks the schema."""


def assert_conformant(report: DataFrame) -> None:
    """Fail a strict load when the conformance report is not empty."""
    first = report.limit(1).collect()
    if first:
        raise NonConformingData(f"shop data breaks the schema, e.g. {first[0].asDict()}")


# Jobs over a data folder --------------------------------------------------------------


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lengths, unsigned ranges and time formats of the raw shop columns."""
    return rule_report(raw_tables(Shop(spark, data_dir)), type_rules())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in required columns."""
    return rule_report(raw_tables(Shop(spark, data_dir)), not_null_rules())


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema's twelve CHECK rules."""
    return rule_report(raw_tables(Shop(spark, data_dir)), check_rules_by_table())


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated primary and unique key values."""
    return unique_report(raw_tables(Shop(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans of the four foreign keys."""
    return foreign_key_report(raw_tables(Shop(spark, data_dir)))


def conform_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical members and positions of enumerated columns."""
    return enum_report(raw_tables(Shop(spark, data_dir)))


def conform_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product tags as deduplicated member arrays in declared order, with unknown pieces."""
    return set_report(Shop(spark, data_dir).products)


def conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All violations of the five shop tables in one report."""
    return full_report(raw_tables(Shop(spark, data_dir)))
