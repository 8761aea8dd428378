import datetime as dt

import pytest
from pyspark.sql import functions as F
from starforge.operators import scd
from starforge.operators.merge import action_filter, merge_change_feed, merge_classify, unique_source

SCHEMA = "key int, name string"


def test_unique_source_collapses_repeats(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], SCHEMA)
    assert sorted(map(tuple, unique_source(src, "key").collect())) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "b")], [(None, "a")]])
def test_unique_source_rejects_conflicts_and_null_keys(spark, rows):
    with pytest.raises(Exception):
        unique_source(spark.createDataFrame(rows, SCHEMA), "key").collect()


def test_action_filter(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    new = spark.createDataFrame([(1, "a2"), (3, "c")], SCHEMA)
    feed = merge_change_feed(merge_classify(old, new, "key", ["name"]), "key", ["name"])
    assert [r.key for r in action_filter(feed, "UPDATE").collect()] == [1]
    assert sorted(r.action for r in action_filter(feed, ["INSERT", "DELETE"]).collect()) == ["DELETE", "INSERT"]


def test_scd2_rejects_as_of_before_open_version(spark):
    hist = spark.createDataFrame([(1, 1, "a", 20240301, None, True)],
                                 "sk long, key int, name string, valid_from int, valid_to int, is_current boolean")
    src = spark.createDataFrame([(1, "b")], SCHEMA)
    with pytest.raises(Exception):
        scd.scd2_version(hist, src, "key", ["name"], "sk", dt.date(2024, 1, 1), 1).table.collect()


def test_named_type1_and_cumulative_archive(spark):
    target = spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], "sk long, key int, name string")
    source = spark.createDataFrame([(2, "b2"), (3, "c")], SCHEMA)
    assert sorted(r.key for r in scd.scd1_upsert(target, source, "key", ["name"], "sk", 2).table.collect()) == [1, 2, 3]
    assert sorted(r.key for r in scd.scd1_sync(target, source, "key", ["name"], "sk", 2).table.collect()) == [2, 3]
    plain = target.drop("sk")
    first = scd.scd4_cumulative(plain, None, source, "key", ["name"], dt.date(2024, 3, 1))
    again = scd.scd4_cumulative(first.table, first.history, spark.createDataFrame([(2, "b3")], SCHEMA), "key",
                                ["name"], dt.date(2024, 6, 1))
    assert sorted((r.key, r.name, r.archive_date) for r in again.history.collect()) == [
        (2, "b2", dt.date(2024, 3, 1)), (2, "b3", dt.date(2024, 6, 1))]


def test_fact_load_modes(spark):
    from starforge.operators.facts import fact_load

    image = spark.createDataFrame(
        [(1, "c", 1, 1, 1, dt.datetime(2024, 5, 1), 1, 1, 1, 1),
         (2, "c", 1, 1, 1, dt.datetime(2023, 5, 1), 1, 1, 1, 1),
         (3, "x", 1, 1, 1, dt.datetime(2024, 6, 1), None, 1, 1, 1)],
        "order_id long, customer_id string, employee_id long, ship_via int, territory_id int, "
        "order_date timestamp_ntz, customer_key long, employee_key long, shipper_key long, territory_key long")
    for c in ("required_date", "shipped_date"):
        image = image.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    for c in ("ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country"):
        image = image.withColumn(c, F.lit(None).cast("string"))
    image = image.withColumn("freight", F.lit(None).cast("decimal(10,2)")).withColumn("raw_id", F.col("order_id"))
    window = ("2024-01-01 00:00:00", "2024-12-31 00:00:00", "2025-01-15 00:00:00")
    merge = fact_load("MERGE", None, image, *window)
    assert sorted(r.order_id for r in merge.table.collect()) == [1, 2]
    assert [r.order_id for r in merge.errors.collect()] == [3]
    insert = fact_load("insert", None, image, *window)
    assert [r.order_id for r in insert.table.collect()] == [1]
    with pytest.raises(ValueError):
        fact_load("upsert", None, image, *window)


def test_range_delete_keeps_undated(spark):
    from starforge.sources.ranges import range_delete

    rows = spark.createDataFrame([(1, dt.datetime(2024, 5, 1)), (2, None)], "id int, d timestamp_ntz")
    assert [r.id for r in range_delete(rows, "d", "2024-01-01 00:00:00", "2024-12-31 00:00:00").collect()] == [2]


@pytest.mark.parametrize("method", ["semi", "aggregate"])
def test_image_methods_agree(spark, method):
    from starforge.operators.images import first_by_key, latest_by_key

    # made up for the test: a hot key 1, a null key, and ties broken by raw id
    rows = [(i, 1, f"v{i}") for i in range(1, 40)] + [(50, 2, "x"), (51, None, "y"), (52, 2, None)]
    df = spark.createDataFrame(rows, "raw_id long, k int, v string").repartition(5)
    assert sorted(map(tuple, latest_by_key(df, "k", method=method).collect())) == [(39, 1, "v39"), (52, 2, None)]
    assert sorted(map(tuple, first_by_key(df, "k", method=method).collect())) == [(1, 1, "v1"), (50, 2, "x")]
