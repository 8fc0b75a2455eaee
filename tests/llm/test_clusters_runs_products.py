"""Clusters, periodic runs and largest products against brute force on small rows."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from marketlake.llm.ball_tree import largest_products
from marketlake.llm.centroids import cluster_vectors
from marketlake.llm.periodic_runs import collapse_runs
from marketlake.llm.queries import run_digests

VECTORS = "vec_id long, embedding array<float>, v string, cluster string, shard int"


def made_up_vectors(count: int, width: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(i, [round(rng.gauss(0, 0.3), 2) for _ in range(width)], "x", None, 0) for i in range(count)]
    crowd = [(count + i, rows[3][1], None, "y", 1) for i in range(count // 2)]  # one very common vector
    odd = [(-1, None, "x", "x", 0), (-2, [], "x", "x", 0), (-3, [None] * width, "x", "x", 0),
           (-4, [float("nan")] * width, "x", "x", 0), (-5, [float("inf")] * width, "x", "x", 0)]
    return rows + crowd + odd


def whole(vector) -> list[int] | None:
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * float(x)) for x in vector]


def single(rows: list[tuple]) -> list[tuple]:
    """The rows as single precision stores them."""
    import numpy as np
    return [(row[0], row[1] and [None if x is None else float(np.float32(x)) for x in row[1]]) for row in rows]


@pytest.mark.parametrize("clusters", [7, 500])
def test_clusters_are_those_of_plain_rounds(spark, clusters):
    rows = made_up_vectors(120, 4, 1)
    found, centres = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), clusters, 5, 4)
    points = {i: whole(v) for i, v in single(rows) if v is not None and len(v) == 4 and whole(v)}
    names = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in names]

    def nearest(point):
        return min((sum((x - y) ** 2 for x, y in zip(point, c)), n) for n, c in enumerate(centroids))

    for _ in range(5):
        members: dict[int, list] = {}
        for point in points.values():
            members.setdefault(nearest(point)[1], []).append(point)
        for n, own in members.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    want = {i: nearest(point)[::-1] for i, point in points.items()}
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == want
    assert [r["centroid"] for r in centres.orderBy("cluster").collect()] == centroids


def test_clusters_of_nothing(spark):
    found, centres = cluster_vectors(spark.createDataFrame([(1, None, "", "", 0)], VECTORS))
    assert found.count() == centres.count() == 0


@pytest.mark.parametrize("width", [3, 24])
def test_largest_products_are_those_of_all_pairs(spark, width):
    rows = made_up_vectors(700, width, 2) + [(None, [1.0] * width, "x", "x", 0), (9000, [2.0], "x", "x", 0),
                                             (9003, [-1e30] * width, "x", "x", 0)]
    found = largest_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 3 == 0)
    bound = 2**27
    points = {i: [max(-bound, min(bound, x)) for x in whole(v)]
              for i, v in single(rows) if i is not None and whole(v) is not None}
    want = set()
    for i, query in points.items():
        if i % 3 == 0:
            best = sorted((-sum(x * y for x, y in zip(query, other)), j)
                          for j, other in points.items() if j != i)[:5]
            want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_largest_products_of_few(spark):
    rows = [(0, [0.5], "", "", 0), (1, [-0.5], "", "", 0)]
    assert [tuple(r) for r in largest_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0)
            .collect()] == [(0, 1, 1, -128 * 128)]
    assert largest_products(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start, then period."""
    found, count = {}, len(words)
    for period in range(1, count // 2 + 1):
        start = 0
        while start + period < count:
            end = start
            while end + period < count and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \t\n", "a " * 11, "a " * 12, "ä\xa0b " * 400, "x y " * 6 + "z"]
    for _ in range(150):
        words = [rng.choice("abcdefgh"[:rng.choice([2, 3, 8])]) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(4)):
            root = [rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 5, 6, 7, 13, 14, 40, 90]))]
            words[rng.randrange(len(words) + 1):0] = (root * rng.randrange(1, 7))[:rng.randrange(1, 400)]
        texts.append(rng.choice([" ", "\n", " \x0b "]).join(words))
    return texts


def test_runs_are_those_of_all_periods(spark):
    texts = made_up_texts()
    rows = [(i, text, 0, "") for i, text in enumerate(texts)] + [(None, texts[-1], 0, "")]
    found = {r["doc_id"]: r for r in collapse_runs(
        spark.createDataFrame(rows, "doc_id long, text string, period int, runs string")).collect()}
    assert len(found) == len(rows)
    assert found[None]["runs"] == found[len(texts) - 1]["runs"]
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(run) for run in found[i]["runs"]] == runs, i
        kept = [w for n, w in enumerate(words) if not any(s + p <= n < s + length for s, length, p in runs)]
        assert found[i]["collapsed"] == " ".join(kept)


def test_a_very_long_text_is_one_run(spark):
    words = [f"w{i}" for i in range(9000)]
    docs = spark.createDataFrame([(1, " ".join(words * 5)), (2, "a " * 30_000)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert [tuple(run) for run in found[1]["runs"]] == [(0, 45_000, 9000)]
    assert found[1]["collapsed"] == " ".join(words)
    assert [tuple(run) for run in found[2]["runs"]] == [(0, 30_000, 1)]


def test_digests_of_runs(spark):
    docs = spark.createDataFrame([(1, "b" + " a" * 12 + " c" + " a" * 12), (2, None)], "doc_id long, text string")
    one, none = run_digests(docs).orderBy("doc_id").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 1, 12, 1, 12_000, sha("1,12,1\n14,12,1\n"), sha("b a c a"))
    assert tuple(none) == (2, 0, None, None, None, None, sha(""), sha(""))


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
