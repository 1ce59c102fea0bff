import math
import os
from collections import Counter
from decimal import Decimal

import pytest

import reference_models as ref
from conftest import data_root
from oracle import assert_same, duck
from shopframe.plans import catalog
from shopframe.sources.tables import Shop

FOLDERS = ["sf0.01", "odd"]


def _products(spark, folder):
    return Shop(spark, os.path.join(data_root(), folder)).products


def _expected_postings(products):
    props = {r.id: r.search_properties for r in catalog.search_properties(products).collect()}
    out = {}
    for r in products.select("id", "title", "description").collect():
        counts = Counter(ref.tokens(r.title) + ref.tokens(r.description) + ref.tokens(props[r.id]))
        for term, tf in counts.items():
            out[(term, r.id)] = tf
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_postings_match_python_tokenizer(spark, folder):
    products = _products(spark, folder)
    got = {(r.term, r.id): r.tf for r in catalog.postings(products).collect()}
    assert got == _expected_postings(products)


def test_case_and_accents_never_change_postings(spark):
    df = spark.createDataFrame(
        [(1, "Café CAFE cafe", None, "{}"), (2, "Ёлка ёлка елка", "Naïve naive", "{}")],
        "id bigint, title string, description string, attributes string",
    )
    got = {(r.term, r.id): r.tf for r in catalog.postings(df).collect()}
    assert got == {("cafe", 1): 3, ("елка", 2): 3, ("naive", 2): 2}


@pytest.mark.parametrize("folder", FOLDERS)
def test_ranked_search_scores(spark, folder):
    products = _products(spark, folder)
    postings = _expected_postings(products)
    n = products.count()
    terms = set(ref.tokens("mechanical backlight"))
    df = Counter(t for (t, _) in postings if t in terms)
    want = {}
    for (t, pid), tf in postings.items():
        if t in terms:
            want[pid] = want.get(pid, 0.0) + tf * math.log10(n / df[t]) ** 2
    got = catalog.ranked_search(spark, products, "mechanical backlight").collect()
    assert {r.id for r in got} == set(want)
    for r in got:
        assert r.score == pytest.approx(want[r.id], rel=1e-12, abs=1e-12)
    scores = [(-r.score, r.id) for r in got]
    assert scores == sorted(scores)


def test_keyset_pages_concatenate_to_the_full_sort(spark, sf001):
    products = _products(spark, "sf0.01")
    full = [(r.price, r.id) for r in products.orderBy("price", "id").select("price", "id").collect()]
    start = (Decimal("2490.00"), 0)
    expected = [k for k in full if k > start]
    seen, cursor = [], start
    while True:
        page = catalog.keyset_page(products, cursor[0], cursor[1], 97).collect()
        if not page:
            break
        seen += [(r.price, r.id) for r in page]
        cursor = seen[-1]
    assert seen == expected


CATALOG_SQL = {
    "products_in_price_range": """
        select id, sku, title, price from store_products where price between 1000.00 and 10000.00
        order by price, id""",
    "category_price_range": """
        select id, sku, title, category, price from store_products
        where lower(strip_accents(category)) = 'electronics' and price between 1000.00 and 10000.00
        order by price, id""",
    "products_in_categories": """
        select id, sku, title, category from store_products
        where lower(strip_accents(category)) in ('electronics', 'digital')""",
    "price_keyset_page": """
        select id, sku, title, price from store_products where (price, id) > (2490.00, 0)
        order by price, id limit 2""",
    "price_offset_page": """
        select id, sku, title, price, position from (
            select id, sku, title, price, row_number() over (order by price, id) as position
            from store_products) where position > 20 and position <= 30 order by position""",
}


@pytest.mark.parametrize("name", sorted(CATALOG_SQL))
@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_listings_match_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    ordered = "order by" in CATALOG_SQL[name]
    assert_same(getattr(catalog, name)(spark, d), duck(d), CATALOG_SQL[name], ordered=ordered)


def test_search_from_written_postings_reads_no_descriptions(spark, sf0001):
    products = Shop(spark, sf0001).products
    found = catalog.search_ranked(spark, sf0001)
    plain = catalog.ranked_search(spark, products, "mechanical backlight")
    rounded = lambda df: sorted((r.id, r.sku, r.title, round(r.score, 9)) for r in df.collect())
    assert rounded(found) == rounded(plain) != []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "PushedFilters: [In(term" in plan
