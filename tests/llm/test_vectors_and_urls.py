"""Searches against brute force, and URL verdicts on a small made-up web."""

import math

import numpy as np

from shopframe.llm import neighbours, topk, url_filter


def vectors(spark, n=1500, dim=12):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(n, dim)).astype("f4")
    data[5:40] = data[100]  # ties
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(data)]
    odd = [(n, None, ""), (n + 1, [], ""), (n + 2, [math.nan] * dim, ""), (n + 3, [None] * dim, ""), (n + 4, [math.inf] * dim, "")]
    return data.astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, ids string")


def expected(scores, own):
    others = [i for i in range(len(scores)) if i != own]
    return sorted(others, key=lambda i: (scores[i], i))[:10]


def test_inner_products_equal_brute_force(spark):
    data, table = vectors(spark)
    scaled = np.floor(data * 1024).astype(int)
    got = {}
    for r in topk.top_inner_products(table).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1500, 100))
    for q, found in got.items():
        scores = scaled @ scaled[q]
        assert found == [(i, scores[i]) for i in expected(-scores, q)]


def test_neighbours_reach_recall(spark):
    data, table = vectors(spark)
    got = {}
    for r in neighbours.nearest_neighbours(table).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert np.isclose(r["score"], np.linalg.norm(data[r["query_id"]] - data[r["vec_id"]]))
    hits = [len(set(f) & set(expected(np.linalg.norm(data - data[q], axis=1), q))) for q, f in got.items()]
    assert len(got) == 15 and all(len(f) == 10 for f in got.values()) and sum(hits) >= 0.9 * 150


def test_neighbours_reach_recall_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 20)  # 1000 lists
    data = np.random.default_rng(2).normal(size=(20_000, 24)).astype("f4").astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(table).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = [len(f & set(expected(np.linalg.norm(data - data[q], axis=1), q))) for q, f in got.items()]
    assert len(got) == 200 and sum(hits) >= 0.97 * 2000


def test_searches_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert [r["vec_id"] for r in neighbours.nearest_neighbours(few).collect()] == [1]
    assert [r["vec_id"] for r in topk.top_inner_products(few).orderBy("rank").collect()] == [1, 2]
    assert neighbours.nearest_neighbours(few.limit(0)).count() == topk.top_inner_products(few.limit(0)).count() == 0


def test_rules_and_links_decide(spark):
    link = '<a href="http://{}/x">x</a>'.format
    pages = spark.createDataFrame([
        (1, "http://A.Example.com/en/1?q", ""), (2, "http://www.example.com/en/1", ""), (3, "http://x.com", ""), (4, "x://b.net/es/#f", ""),
        (5, None, None), (6, "no scheme", ""), (7, "http://farm.org/a", link("b.net")), (8, "http://shop.org/a", link("www.example.com")),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame(list(url_filter.RULES), "verdict string, host string, path string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[3] == ("x.com", "", None, "allow")
    assert got[4] == ("b.net", "/es/", "net/es/", "block")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7][3] == "block" and got[8][3] == "allow"  # by the hosts that they link to
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_trust_equals_plain_page_rank(spark):
    rng = np.random.default_rng(4)
    pages = np.triu(rng.integers(0, 4, (30, 30)) * (rng.random((30, 30)) < 0.2), 1)
    pages[0, 1] = pages[1, 2] = pages[2, 0] = 1  # a cycle that keeps trust going round
    seeds = np.where(np.arange(30) % 5 == 0, 1000.0, 0)
    shares = pages / np.maximum(pages.sum(axis=1, keepdims=True), 1)
    want = np.linalg.solve(np.eye(30) - url_filter.DAMPING * shares.T, seeds)
    links = spark.createDataFrame([(str(a), str(b), int(pages[a, b])) for a, b in np.argwhere(pages)], "source string, target string, pages long")
    got = url_filter.propagated(links, spark.createDataFrame([(str(i), float(s)) for i, s in enumerate(seeds)], "host string, score double"))
    found = {int(r["host"]): r["score"] for r in got.collect()}
    assert all(abs(found.get(i, 0) - want[i]) < 0.05 for i in range(30))
