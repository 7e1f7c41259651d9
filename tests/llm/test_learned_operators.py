"""Repeated words, exact centroid clustering and toxicity scores on small made-up rows."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.centroids import Centroids, cluster_vectors, far_apart, squared_distances
from ledgerline.llm.periodic_runs import find_runs, periodic_runs, without_repeats
from ledgerline.llm.toxicity import toxicity, train_toxicity


def slow_runs(words):
    """Every run of at least six words and four periods, by trying all periods."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_runs_are_those_of_trying_every_period():
    choose = random.Random(3)
    for _ in range(3000):
        words = [choose.choice("abcde"[: choose.randint(1, 5)]) for _ in range(choose.randint(0, 40))]
        if len(words) > 8:  # make most of them repeat
            period, first = choose.randint(1, 6), choose.randint(0, len(words) - 1)
            for i in range(first + period, len(words)):
                words[i] = words[i - period]
            words += choose.choices("ab", k=choose.randint(0, 12))
        assert find_runs(words) == slow_runs(words), words


def test_a_long_text_with_a_long_period():
    base = [f"w{i * i % 7919}" for i in range(7001)]
    words = ["start", *base * 4, "end"]
    assert find_runs(words) == [(1, 28004, 7001)]
    assert without_repeats(words, [(1, 28004, 7001)]) == ["start", *base, "end"]


def test_documents_keep_the_first_period(spark):
    rows = [(1, "ha ha\tha ha\n ha ha!", "x"), (2, None, "x"), (3, " \n", None), (4, "so on " * 5 + "end", ""), (4, "so on " * 5 + "end", ""), (5, "a b " * 6, "")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string"))
    got = sorted((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect())
    assert got == [
        (1, 6, [], "ha ha ha ha ha ha!"),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 11, [(0, 10, 2)], "so on end"),
        (4, 11, [(0, 10, 2)], "so on end"),
        (5, 6, [(0, 6, 1)], "a b"),
    ]
    assert periodic_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def slow_clusters(rows, k, rounds):
    """Plain k-means over whole numbers of any size."""
    order = sorted((r for r in rows if r[0] is not None), key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    points = [r[1] for r in order[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((distance(v, p), i) for i, p in enumerate(points))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in rows]
        for i in range(len(points)):
            mine = [v for (_, v), o in zip(rows, own) if o == i]
            if mine:
                points[i] = [sum(x) // len(mine) for x in zip(*mine)]
    return {key: (*reversed(nearest(v)), points[nearest(v)[1]]) for key, v in rows}


def test_clusters_are_those_of_comparing_all(spark):
    choose = np.random.default_rng(4)
    centres = choose.normal(size=(9, 8)) * 3
    vectors = [(centres[i % 9] + choose.normal(size=8) * 0.2).tolist() for i in range(400)]
    vectors += [vectors[0]] * 150 + [[1e-9] * 8, [0.0] * 8, [-1e5] + [0.0] * 7]
    rows = list(enumerate(vectors))
    unusable = [(900, None), (901, [1.0]), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8), (905, [1e30] * 8), (906, [])]
    frame = spark.createDataFrame([(i, v, i) for i, v in rows + unusable], "vec_id long, embedding array<double>, cluster long")
    found = cluster_vectors(frame, dimensions=8, scale=64, centroids=12, rounds=3).collect()
    expected = slow_clusters([(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows], 12, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == expected
    total = {c: sum(d for o, d, _ in expected.values() if o == c) for c in range(12)}
    assert all(r["cluster_inertia"] == total[r["cluster"]] and r["inertia"] == sum(total.values()) for r in found)
    nothing = cluster_vectors(frame.where("vec_id >= 900"), dimensions=8)
    assert nothing.count() == 0 and nothing.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]


def test_pivots_spare_most_distances_between_clusters():
    choose = np.random.default_rng(1)
    centres = choose.integers(-900, 900, (16, 64))
    vectors = np.repeat(centres, 100, axis=0) + choose.integers(-9, 9, (1600, 64))
    pivots = far_apart(centres, 8)
    own, distance, exact = Centroids.at(centres, pivots).nearest(vectors, squared_distances(vectors, pivots))
    assert (own == np.repeat(np.arange(16), 100)).all() and (distance == squared_distances(vectors, centres).min(axis=1)).all()
    assert exact < 2 * len(vectors)


def test_toxic_texts_are_told_from_others(spark):
    # All texts are made up: everyday words, some with an insult in changing forms.
    choose = random.Random(6)
    plain = [f"{a}{b}" for a in ("gar", "hou", "mil", "ro", "win", "tal") for b in ("den", "se", "king", "ad", "ter", "ent")]

    def text(toxic):
        words = choose.choices(plain, k=choose.randint(20, 80))
        if toxic:
            words[choose.randrange(len(words))] = "blockhead" + choose.choice(["", "s", "ed", "ing"])
        return " ".join(words).capitalize() + "."

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)] + [(9000, None, 0), (9001, "unlabelled", None), (9002, "", 0)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = train_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    assert 0 < np.count_nonzero(weights) < 2000
    fresh = [(i, text(i % 2), i % 2) for i in range(200)] + [(500, None, 0), (501, "", 0), (502, "!? " * 50_000, 0)]
    scored = spark.createDataFrame(fresh, "doc_id long, text string, toxic int").withColumn("score", toxicity(F.col("text"), weights)).collect()
    assert all((r["score"] >= 0.7) == (r["toxic"] == 1) and 0 <= r["score"] <= 1 for r in scored)
    assert len({r["score"] for r in scored if r["doc_id"] >= 500}) == 1


def test_without_labels_every_text_scores_a_half(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, toxic int")
    weights = train_toxicity(nothing, nothing)
    texts = spark.createDataFrame([("a b c",), (None,)], "text string")
    assert [r["s"] for r in texts.select(toxicity(F.col("text"), weights).alias("s")).collect()] == [0.5, 0.5]
