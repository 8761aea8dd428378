"""Near-duplicate joins against comparing all pairs, and the component finder."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import vector_join
from starforge.llm.components import connected_components
from starforge.llm.vector_join import near_duplicate_vectors
from starforge.session import Workspace
from tests.oracle import data_dir
from tests.llm.rows import by_key


def groups(ids, linked):
    """The smallest id reachable from each, over all linked pairs."""
    root = {i: i for i in ids}
    for a, b in linked:
        a, b = root[a], root[b]
        root = {i: min(a, b) if r in (a, b) else r for i, r in root.items()}
    return root


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def all_pairs(texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = groups(sets, linked)
    return {k: (len(sets[k]), component[k]) for k in sets}


def edited(seed, n, words):
    """Made-up texts: copies of a few originals with some words changed, and a sentence that many share."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    originals, shared = [[word() for _ in range(words)] for _ in range(4)], [word() for _ in range(12)]
    texts = []
    for _ in range(n):
        text = list(pick.choice(originals))
        for _ in range(pick.randrange(5)):
            text[pick.randrange(len(text))] = word()
        texts.append(" ".join(pick.choice([[], shared]) + text[: pick.choice([words, words, words - 3])]))
    return texts


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(200, 100), (100, 200), (300, 300), (150, 100)]
    work = Workspace(spark, label="test")
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), work).collect()
    assert {r["id"]: r["component"] for r in found} == {i: 0 for i in range(1, 61)} | {150: 100, 200: 100}


VECTORS = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [float("inf")] * 20, [1.0, 2.0], [2.0, 4.0], [1.0]]


@pytest.mark.parametrize("meeting", [2_000, 15])
def test_vectors_against_all_pairs(spark, monkeypatch, meeting):
    for name in ("MEETING", "NARROW_MEETING", "LEAF"):
        monkeypatch.setattr(vector_join, name, meeting)
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(5, 20))
    near = [centres[i % 5] + random_.normal(size=20) * random_.choice([0, 0.1, 0.15, 0.3]) for i in range(150)]
    vectors = VECTORS + [v.tolist() for v in near]
    rows = [(i * 2 + 3, v, None if i % 17 == 16 else i % 2) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    linked = []
    for i, v, label in rows:
        for j, w, other in rows:
            if i < j and label == other and label is not None and v and w and len(v) == len(w) and None not in v + w:
                a, b = np.array(v), np.array(w)
                if np.isfinite([a, b]).all() and a.any() and b.any() and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                    linked.append((i, j))
    component = groups([r[0] for r in rows], linked)
    found = by_key(near_duplicate_vectors(frame), "vec_id")
    for i, _, _ in rows:
        assert tuple(found[i])[1:] == (sum(i in pair for pair in linked), component[i], component[i] == i)
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_few_vectors_are_compared_whole(spark):
    vectors = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").where("label is not null")
    nodes = vectors.select("label", F.col("embedding").cast("array<double>").alias("v"), F.col("vec_id").alias("node"), F.lit(0).cast("long").alias("mark"))
    pairs = lambda frame, *group: frame.groupBy(*group).count().agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0]
    near = vector_join.range_candidates(nodes, 0.98).join(nodes, "node")
    assert 0 < pairs(near, "block", "cell") < 0.1 * pairs(nodes, "label")


def test_points_within_the_radius_share_a_leaf():
    points = np.random.default_rng(6).normal(size=(3_000, 4))
    together = np.zeros((3_000, 3_000), bool)
    compared = 0
    for some in vector_join._leaves(points, 0.3):
        together[np.ix_(some, some)] = True
        compared += len(some) ** 2
    assert together[((points[:, None] - points) ** 2).sum(axis=2) <= 0.09].all()
    assert compared < together.size / 2


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    a, b, c = "a b c d e f", "g h i j k l", "m n o p q r"
    keep = lambda rows: sorted(
        (r["doc_id"] or 0, r["text"])
        for r in corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    )
    assert keep([(5, a), (1, a), (5, b), (5, b), (None, c), (None, c), (None, a)]) == [(0, c), (1, a), (5, b)]
