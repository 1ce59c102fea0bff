"""Toxicity scores: the index against plain cosines, and held-out texts. All texts are made up for the test."""

import random

import numpy as np

from shopframe.llm.toxicity import ExampleIndex, rising_shares, stem_counts, toxicity_scores

PLAIN = [f"{a}{b}" for a in ("mabe", "tolu", "rixo", "penda", "suvi") for b in ("ra", "no", "ti", "ku", "ze", "la")]
RUDE = ["grobnik", "grobnast", "zulfic", "zulfor"]


def test_nearest_examples_equal_plain_cosines():
    rng = np.random.default_rng(1)
    idf = rng.uniform(1, 8, 40)
    examples = []
    for i in range(700):
        stems = np.sort(rng.choice(40, rng.integers(0, 9), replace=False))
        examples.append((i // 2, i % 2, stems, rng.integers(1, 4, len(stems)).astype(float)))
    index = ExampleIndex.build(examples, idf)
    place = {(d, t): i for i, (d, t) in enumerate(zip(index.doc_ids.tolist(), index.labels.tolist(), strict=True))}
    dense = np.zeros((700, 40))
    for d, t, stems, counts in examples:
        dense[place[d, t], stems] = (1 + np.log(counts)) * idf[stems]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-300)
    for d, t, stems, counts in examples:
        cosines = dense @ dense[place[d, t]]
        found, scores = index.nearest(stems, counts)
        want = np.sort(cosines[cosines > 0])[::-1][:10]
        np.testing.assert_allclose(scores, want, atol=1e-12)
        np.testing.assert_allclose(cosines[found], scores, atol=1e-12)
        assert len(set(found.tolist())) == len(found)


def test_shares_rise_with_votes():
    votes, labels = np.array([0.1, 0.2, 0.2, 0.5, 0.6, 0.9]), np.array([0, 1, 0, 0, 1, 1.0])
    x, y = rising_shares(votes, labels, np.ones(6))
    assert list(np.interp(votes, x, y)) == [0, 1 / 3, 1 / 3, 1 / 3, 1, 1]


def texts(n):
    rng = random.Random(4)
    for i in range(n):
        toxic = int(i % 5 == 0)
        words = rng.choices(PLAIN, k=rng.choice([8, 40, 300]))
        for at in range(0, len(words) if toxic else 0, 7):
            words[at] = rng.choice(RUDE)
        yield i, " ".join(words), toxic


def test_held_out_texts_and_odd_rows(spark):
    rows = list(texts(900))
    odd = [(1000, None), (1001, ""), (1002, "grobnix " * 100_000), (1003, "²½ !"), (None, "mabera"), (5, rows[5][1])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in [r[:2] for r in rows] + odd], "doc_id long, text string, toxic int, stems string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(0, 1), (None, 1), (1000, 0), (1001, None)], "doc_id long, toxic int")
    found = toxicity_scores(docs, labels)
    assert found.columns == ["doc_id", "score", "evidence"]
    got = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == docs.count()
    wrong = [i for i, _, y in rows if (got[i]["score"] >= 0.7) != y]
    assert len(wrong) <= 5
    assert got[1002]["score"] > 0.7 and got[1002]["evidence"] and got[1000]["score"] == got[1001]["score"] == got[1003]["score"] < 0.1


def test_without_examples_every_text_scores_zero(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {r["score"] for r in toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()} == {0}
    assert toxicity_scores(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")).count() == 0
    assert stem_counts("Abcde abcdf X1y") == {"abcd": 2, "x": 1, "y": 1}
