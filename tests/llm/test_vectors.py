"""Clustering against plain k-means in integers, and nearest neighbours against comparing all vectors."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import graph_index, queries
from starforge.llm.centroids import choose_pivots, cluster_vectors, nearest_centroids
from starforge.llm.graph_index import SmallWorld, build_index, search_index
from tests.llm.rows import by_key

ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [1.0] * 7, [1e30] * 8, [-1e30] * 8]


def table(spark, vectors, key="vec_id"):
    """Vectors with a column named like a result column."""
    rows = [(i * 3, v, i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"{key} long, embedding array<double>, cluster int")


def usable(vectors, length):
    return {i * 3: v for i, v in enumerate(vectors) if v and len(v) == length and None not in v and np.isfinite(v).all()}


def made(seed, n, dimensions=8, spread=0.3):
    """Made-up vectors around a few centres; some stand there more than once."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(5, dimensions))
    vectors = [(centres[i % 5] + pick.normal(size=dimensions) * spread).tolist() for i in range(n)]
    return vectors + vectors[: n // 10]


def plain_clusters(vectors, clusters, rounds, scale):
    """Brute force in Python integers, which never overflow."""
    most = 2**29 * 10**9
    points = {i: [max(-most, min(most, int(np.floor(x * scale)))) for x in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in first]
    for step in range(rounds + 1):
        found = {}
        for i, p in points.items():
            found[i] = min((sum((x - y) ** 2 for x, y in zip(p, c)), n) for n, c in enumerate(centroids))
        if step < rounds:
            for n in range(len(centroids)):
                own = [points[i] for i in points if found[i][1] == n]
                if own:
                    centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return found, centroids


def test_clusters_against_plain_k_means(spark):
    vectors = ODD[:7] + made(1, 200)
    found = cluster_vectors(table(spark, vectors).repartition(5), clusters=12, rounds=4, dimensions=8)
    want, centroids = plain_clusters(usable(vectors, 8), 12, 4, 256)
    assert {i: (r["distance"], r["cluster"]) for i, r in by_key(found.rows, "vec_id").items()} == want
    for row in found.centroids.collect():
        assert row["centroid"] == centroids[row["cluster"]]
        assert row["inertia"] == sum(d for d, n in want.values() if n == row["cluster"])


def test_clusters_of_few_or_huge_or_no_vectors(spark):
    few = cluster_vectors(table(spark, ODD), clusters=12, dimensions=8)
    rows = by_key(few.rows, "vec_id")
    assert set(rows) == {6, 21, 24} and {r["distance"] for r in rows.values()} == {0}
    assert cluster_vectors(table(spark, ODD[:2])).rows.count() == 0
    keyless = table(spark, [[0.0] * 8, [1.0] * 8]).withColumn("vec_id", F.expr("if(vec_id = 0, null, vec_id)"))
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in cluster_vectors(keyless, dimensions=8).rows.collect()} == {
        (3, 0, 8 * 128**2), (None, 0, 8 * 128**2)}


def test_pivots_rule_out_most_centroids():
    points = (np.array(made(2, 3_000, 8, 0.05)) * 256).astype(np.int64)
    centroids = points[:40]
    pivots = choose_pivots(centroids)
    to_pivots = np.sqrt(((points[:, None] - pivots) ** 2).sum(axis=2).astype(float))
    number, distance, computed = nearest_centroids(points, to_pivots, centroids, pivots)
    every = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert computed < every.size / 3


def nearest(vectors, query, k):
    scores = sorted((-float(np.dot(v, vectors[query])), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


@pytest.mark.parametrize("shard", [20_000, 90])
def test_nearest_neighbours_against_all_vectors(spark, monkeypatch, shard):
    monkeypatch.setattr(graph_index, "SHARD_ROWS", shard)
    monkeypatch.setattr(graph_index, "QUERY_ROWS", 40)
    vectors = ODD[:6] + [[1.0] * 7, [2.0] * 7] + [[x * (1 + i % 4 * 30) for x in v] for i, v in enumerate(made(3, 600, 24))]
    frame = table(spark, vectors, "id").withColumnRenamed("embedding", "v")
    rows = search_index(build_index(frame, 11, "id", "v"), frame.where("id % 4 = 0"), 10, "id", "v").collect()
    long, found = {i: v for i, v in usable(vectors, 24).items() if any(v)}, {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        if r["vec_id"] in long:
            assert r["score"] == pytest.approx(float(np.dot(long[r["vec_id"]], long[r["query_id"]])), rel=1e-12)
    assert set(found) - {18, 21} == {i for i in long if i % 4 == 0}
    want = {i: nearest(long, i, 10) for i in found if i in long}
    assert sum(len(set(found[i]) & set(want[i])) for i in want) >= 0.97 * sum(map(len, want.values()))


def test_many_copies_are_found_in_order(spark):
    frame = table(spark, [[1.0, 0.0]] * 50 + [[0.9, 0.1]])
    rows = search_index(build_index(frame, 6), frame.where("vec_id in (0, 150)"), 5).collect()
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in rows}
    assert found == {(0, n): (3 * n, 1.0) for n in range(1, 6)} | {(150, n): (3 * n - 3, 0.9) for n in range(1, 6)}
    assert search_index(build_index(frame.limit(0), 6), frame, 5).count() == 0


def test_recall_on_a_corpus(spark, sf001):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    found = {}
    for r in queries.nearest_vectors(spark, sf001).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    want = {i: set(nearest(vectors, i, 20)) for i in vectors if i % 20 == 0}
    assert sum(len(found[i] & want[i]) for i in want) >= 0.95 * 20 * len(want)


def test_every_point_of_a_graph_can_be_reached():
    # Made-up points: one dense clump and a few far ones.
    pick = np.random.default_rng(4)
    points = np.concatenate([1 + pick.normal(size=(2_000, 8)) * 1e-3, pick.normal(size=(100, 8))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points = points[pick.permutation(len(points))]
    found = SmallWorld.build(points).search(points, 64)
    assert (found[:, :5] == np.arange(len(points))[:, None]).any(axis=1).mean() > 0.97
