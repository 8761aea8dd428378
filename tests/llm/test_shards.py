"""Ring sharding: balance, gapless slots, limited movement, repeated and null keys."""

import pytest
from pyspark.sql import functions as F

from starforge.llm import queries, shards
from starforge.llm.shards import assign_shards


def loads(placed, n_shards):
    rows = placed.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("a"), F.max("slot").alias("b"),
                                       F.countDistinct("slot").alias("d")).collect()
    assert all((r["a"], r["b"], r["d"]) == (0, r["n"] - 1, r["n"]) for r in rows)
    return [*(r["n"] for r in rows), *[0] * (n_shards - len(rows))]


@pytest.mark.parametrize("n,n_shards", [(10_000, 7), (5, 7), (1, 1), (0, 3), (2400, 24), (20_000, 400)])
def test_counts_differ_by_at_most_one(spark, n, n_shards):
    placed = assign_shards(spark.range(n), n_shards, "id")
    assert placed.count() == n
    assert max(loads(placed, n_shards)) - min(loads(placed, n_shards)) <= 1


def test_shards_without_a_cell_of_their_own_are_filled(spark, monkeypatch):
    monkeypatch.setattr(shards, "_cell_bits", lambda n_shards: 4)
    placed = assign_shards(spark.range(1000), 40, "id")
    assert loads(placed, 40) == [25] * 40


def test_slack_bounds_loads_and_saves_moves(spark):
    rows = spark.range(20_000)
    moved = {}
    for slack in (0.0, 0.25):
        old, new = (assign_shards(rows, n, "id", slack).select("id", F.col("shard").alias(f"s{n}")) for n in (10, 11))
        assert old.groupBy("s10").count().agg(F.max("count")).first()[0] <= 2000 * (1 + slack) + 1
        moved[slack] = old.join(new, "id").where("s10 <> s11").count() / 20_000
    assert moved[0.25] < moved[0.0] < 0.75


def test_repeated_and_null_keys(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"),
        (F.col("id") % 50).alias("v"), F.lit("x").alias("shard"),
    )
    for spread in (None, ["v"]):
        placed = assign_shards(rows, 9, "key", spread=spread)
        assert placed.columns == ["key", "v", "shard", "slot"]
        assert loads(placed, 9) and max(loads(placed, 9)) == 334


def test_documents(spark, sf001):
    placed = queries.document_shards(spark, sf001)
    assert max(loads(placed, 24)) - min(loads(placed, 24)) <= 1
