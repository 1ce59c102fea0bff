"""Catalog listings, paging, JSON attribute columns and product search."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions import json as js
from shopframe.functions import search_text, text
from shopframe.sources.sinks import inputs_key, newest_version, publish, read_published
from shopframe.sources.tables import Shop

PRICE_LO = Decimal("1000.00")
PRICE_HI = Decimal("10000.00")

# Attribute paths joined, in this order, into a product's search text.
SEARCH_PROPERTY_PATHS = (
    "$.color", "$.material", "$.features", "$.warranty_months", "$.duration_hours", "$.access_days",
)
POSTINGS_JOB = "postings"


def _by_price(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("price").asc_nulls_first(), F.col("id"))


def in_price_range(products: DataFrame, lo: Decimal = PRICE_LO, hi: Decimal = PRICE_HI) -> DataFrame:
    return _by_price(products.filter(F.col("price").between(F.lit(lo), F.lit(hi))).select("id", "sku", "title", "price"))


def in_category_price_range(
    products: DataFrame, category: str = "electronics", lo: Decimal = PRICE_LO, hi: Decimal = PRICE_HI
) -> DataFrame:
    # The price range is pushed to the Parquet scan; the collated category test runs after it.
    return _by_price(
        products.filter(F.col("price").between(F.lit(lo), F.lit(hi)))
        .filter(text.equals("category", category))
        .select("id", "sku", "title", "category", "price")
    )


def in_categories(products: DataFrame, categories: Sequence[str] = ("electronics", "digital")) -> DataFrame:
    return products.filter(text.is_in("category", categories)).select("id", "sku", "title", "category")


def keyset_page(products: DataFrame, after_price: Decimal, after_id: int, size: int) -> DataFrame:
    """Products strictly after the cursor ``(after_price, after_id)`` in (price, id) order.

    The filter reaches the Parquet scan and the sort with limit becomes a
    top-k (``TakeOrderedAndProject``), so a page never sorts the catalog.
    """
    p, i = F.lit(after_price), F.lit(after_id)
    after = (F.col("price") > p) | ((F.col("price") == p) & (F.col("id") > i))
    return (
        products.filter(after)
        .select("id", "sku", "title", "price")
        .orderBy("price", "id")
        .limit(size)
    )


def offset_page(products: DataFrame, offset: int, size: int) -> DataFrame:
    """The ``size`` products after the first ``offset`` in (price, id) order, with their position.

    Every row before the page still has to be ranked, which is why keyset
    paging is preferred; the top-k keeps only ``offset + size`` rows in memory.
    """
    head = products.select("id", "sku", "title", "price").orderBy(
        F.col("price").asc_nulls_first(), "id"
    ).limit(offset + size)
    ranked = head.withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("price").asc_nulls_first(), "id")).cast("bigint")
    )
    return ranked.filter(F.col("position") > offset).orderBy("position")


def _with_doc(products: DataFrame) -> DataFrame:
    """Parse and check ``attributes`` once per row; later expressions reference the result."""
    return products.withColumns({
        "_doc": js.object_document(F.col("attributes")), "_written": js.parse_as_written(F.col("attributes")),
    })


def color_column(products: DataFrame) -> DataFrame:
    return _with_doc(products).select("id", js.text_at(F.col("_doc"), F.col("_written"), "$.color").alias("color"))


def search_properties_expr(doc: Column, as_written: Column) -> Column:
    """Generated search text from a parsed attributes column; NULL when attributes is not an object."""
    texts = [js.text_at(doc, as_written, p) for p in SEARCH_PROPERTY_PATHS]
    return F.when(doc.isNotNull(), F.concat_ws(" ", *texts))


def search_properties(products: DataFrame) -> DataFrame:
    return _with_doc(products).select("id", search_properties_expr(F.col("_doc"), F.col("_written")).alias("search_properties"))


def json_fields(products: DataFrame) -> DataFrame:
    doc, written = F.col("_doc"), F.col("_written")
    return _with_doc(products).select(
        "id", "sku", "title",
        js.text_at(doc, written, "$.color").alias("indexed_color"),
        js.text_at(doc, written, "$.dimensions.width_mm").alias("width_mm"),
        js.json_at(doc, "$.features").alias("features"),
    )


def with_feature(products: DataFrame, feature: str = "mechanical") -> DataFrame:
    doc = F.col("_doc")
    return _with_doc(products).filter(js.array_holds_string(doc, "$.features", feature)).select(
        "id", "sku", "title", js.json_at(doc, "$.features").alias("features")
    )


def _search_text() -> Column:
    return F.concat_ws(" ", F.col("title"), F.col("description"), search_properties_expr(F.col("_doc"), F.col("_written")))


def postings(products: DataFrame) -> DataFrame:
    """(term, id, tf) over title, description and search text; an inverted index as a table."""
    return (
        _with_doc(products).select("id", F.explode(search_text.tokens(_search_text())).alias("term"))
        .groupBy("term", "id")
        .agg(F.count("*").alias("tf"))
        .select("term", "id", "tf")
    )


def saved_postings(spark: SparkSession, products: DataFrame) -> DataFrame:
    """The postings of exactly these catalog files, written once in term order and then read again."""
    key = inputs_key(products)
    if newest_version(spark, POSTINGS_JOB, key) is None:
        publish(spark, POSTINGS_JOB, {"postings": postings(products).orderBy("term", "id")}, key)
    return read_published(spark, f"{newest_version(spark, POSTINGS_JOB, key)}/postings")


def ranked_search(spark: SparkSession, products: DataFrame, query: str, index: DataFrame | None = None) -> DataFrame:
    """Products containing any query term, scored Σ tf × log10(N / df)², best first.

    ``index`` holds the catalog's postings, which are made from ``products`` if it is not given. The query
    is tokenised by the same expressions as the catalog, and its terms are a plain filter on the postings:
    it reaches the scan of a written index, whose term order lets it skip most of the table.
    """
    asked = spark.createDataFrame([(query,)], "q string").select(F.array_distinct(search_text.tokens(F.col("q")))).first()[0]
    hits = (postings(products) if index is None else index).filter(F.col("term").isin(asked))
    n_docs = products.agg(F.count("*").alias("n"))
    df = hits.groupBy("term").agg(F.count("*").alias("df"))
    scored = (
        hits.join(df, "term")
        .crossJoin(F.broadcast(n_docs))  # one row: the catalog size
        .withColumn("w", F.col("tf") * F.pow(F.log10(F.col("n") / F.col("df")), 2))
        .groupBy("id")
        .agg(F.sum("w").alias("score"))
    )
    return (
        scored.join(products.select("id", "sku", "title"), "id")
        .select("id", "sku", "title", F.col("score").cast("double"))
        .orderBy(F.col("score").desc(), "id")
    )


def substring_search(products: DataFrame, term: str = "mechanical") -> DataFrame:
    """Title or description contains the term (shop collation), or a JSON string value equals it."""
    return _with_doc(products).filter(
        text.contains("title", term)
        | F.coalesce(text.contains("description", term), F.lit(False))
        | js.holds_string_value(F.col("_doc"), term)
    ).select("id", "sku", "title")


# Jobs over a data folder --------------------------------------------------------------


def products_in_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products priced 1000.00..10000.00 inclusive, cheapest first."""
    return in_price_range(Shop(spark, data_dir).products)


def category_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electronics priced 1000.00..10000.00, cheapest first."""
    return in_category_price_range(Shop(spark, data_dir).products)


def products_in_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The electronics and digital showcase."""
    return in_categories(Shop(spark, data_dir).products)


def price_keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two products after the cursor (2490.00, 0) in price order."""
    return keyset_page(Shop(spark, data_dir).products, Decimal("2490.00"), 0, 2)


def price_offset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products 21..30 in price order, with their positions."""
    return offset_page(Shop(spark, data_dir).products, 20, 10)


def product_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's JSON color as a plain column."""
    return color_column(Shop(spark, data_dir).products)


def product_search_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's generated search text."""
    return search_properties(Shop(spark, data_dir).products)


def product_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog listing with color, width and features pulled from the JSON attributes."""
    return json_fields(Shop(spark, data_dir).products)


def products_with_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product whose features hold "mechanical"."""
    return with_feature(Shop(spark, data_dir).products)


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's full-text postings table."""
    return postings(Shop(spark, data_dir).products)


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked natural-language search for 'mechanical backlight'."""
    products = Shop(spark, data_dir).products
    return ranked_search(spark, products, "mechanical backlight", saved_postings(spark, products))


def search_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unindexed search for 'mechanical' in text and JSON string values."""
    return substring_search(Shop(spark, data_dir).products)
