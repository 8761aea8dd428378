"""A task's share of a join stays the same when tables grow: they are dealt to more tasks."""

from types import SimpleNamespace

import pytest

from starforge.operators.facts import order_lines_to_load
from starforge.operators.images import latest_by_key
from starforge.plans.common import open_warehouse, resolved_image, save_order_lines, save_report
from starforge.session import Workspace, partitions_for

ORDERS, TASKS = 200, 20


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Ten rows a task, and no table small enough to broadcast."""
    monkeypatch.setattr("starforge.session.TASK_ROWS", ORDERS // TASKS)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_order_lines(spark, small_tasks):
    staged = spark.range(ORDERS).selectExpr("id AS order_id", "id % 3 AS product_id", "1.5 AS unit_price",
                                            "2 AS quantity", "0.1 AS discount")
    lines = order_lines_to_load(staged, staged.where("order_id % 2 = 0"), staged.where("product_id > 0"), None)
    assert lines.rdd.getNumPartitions() == TASKS
    assert {r.order_id for r in lines.collect()} == {n for n in range(0, ORDERS, 2) if n % 3}
    wh = SimpleNamespace(ws=Workspace(spark), tables=SimpleNamespace(stg_order_details=staged))
    assert len(save_order_lines(wh, staged).inputFiles()) == TASKS


def test_latest_rows(spark, small_tasks):
    rows = spark.range(2 * ORDERS).selectExpr(f"id % {ORDERS} AS k", "id AS raw_id")
    latest = latest_by_key(rows, "k", tasks=TASKS)
    assert latest.rdd.getNumPartitions() == TASKS
    assert sorted(r.raw_id for r in latest.collect()) == list(range(ORDERS, 2 * ORDERS))


def test_shuffles_of_a_build(spark, small_tasks):
    staged = spark.range(ORDERS).selectExpr("id AS order_id", "1 AS quantity")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    with partitions_for(staged):
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(TASKS)
    with pytest.raises(ValueError), partitions_for(staged):
        raise ValueError
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_order_keys_of_a_large_table(spark, small_tasks, monkeypatch, sf001):
    saved = {}

    def save(self, name, df, partition_by=None):
        saved[name] = spark.conf.get("spark.sql.shuffle.partitions")
        return df

    monkeypatch.setattr(Workspace, "save", save)
    wh = open_warehouse(spark, sf001, "task_size")
    resolved_image(wh)
    save_report(wh, wh.tables.stg_order_details)
    rows = {"order_image": wh.tables.stg_orders.count(), "report": wh.tables.stg_order_details.count()}
    assert saved == {name: str(-(-n // (ORDERS // TASKS))) for name, n in rows.items()}
