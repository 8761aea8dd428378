"""Load the order warehouse again and again on one stored state."""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.expressions import month_key, ts_ntz
from starforge.operators import dimensions as D
from starforge.operators.facts import (
    OrderDimensions,
    errors_not_yet_quarantined,
    fact_errors,
    fact_snapshot_merge,
    order_image,
    order_lines_to_load,
    resolve_order_keys,
    to_fact,
)
from starforge.operators.lineage import lineage_register, lineage_register_new
from starforge.operators.merge import DELETE, INSERT, UPDATE
from starforge.plans.common import BASE_SPECS, LOAD_AS_OF, PRIOR_LOAD_CUTOFF
from starforge.session import Workspace, partitions_for, shared_dir, tasks_for
from starforge.sources.staging import Tables, staging_frames
from starforge.store import LoadedTables

class OrderMerge(NamedTuple):
    """The number of orders by action, and the keys of the orders deleted."""

    counts: dict[str, int]
    deleted: DataFrame


WAREHOUSE_TABLES = ("lineage_registry", "dim_customers", "dim_suppliers", "dim_categories", "dim_shippers",
                    "dim_region", "dim_territories", "dim_employees", "dim_products", "fact_orders",
                    "fact_order_details", "fact_error")


def staged_before(tables: Tables, cutoff: str | None) -> dict[str, DataFrame]:
    """The staging tables, only with rows extracted or loaded before ``cutoff`` if one is given."""
    frames = staging_frames(tables)
    if cutoff is None:
        return frames
    return {
        name: df.where(F.col("extract_date" if "extract_date" in df.columns else "loaded_at").cast("timestamp_ntz")
                       < ts_ntz(cutoff))
        for name, df in frames.items()
    }


def add_members(store: LoadedTables, staged: dict[str, DataFrame]) -> None:
    """Add the members that the eight stored dimensions lack.  The highest key ever
    issued is stored for each, so the key of a deleted member isn't used again."""
    issued = store.read("issued_keys")
    marks = {} if issued is None else dict(  # one row per dimension
        issued.groupBy("dimension").agg(F.max("last_key")).collect())
    last = []

    def add(name: str, load, *parents: DataFrame) -> None:
        result = load(*parents, dim=store.read(name), recorded_mark=marks.get(name))
        store.write(name, result.inserted)
        last.append((name, result.high_water_mark))

    for name, spec in BASE_SPECS.items():
        add(name, lambda **stored: D.load_dimension(spec, staged[spec.staging_table], **stored))
    add("dim_territories", D.load_territories, staged["stg_territories"], store.read("dim_region"))
    add("dim_employees", D.load_employees, staged["stg_employees"])
    add("dim_products", D.load_products, staged["stg_products"], store.read("dim_suppliers"),
        store.read("dim_categories"))
    store.write("issued_keys", store.spark.createDataFrame(last, "dimension string, last_key long"))


def _order_month(order_date) -> Column:
    """The part of the stored order fact that an order of this date belongs to."""
    return F.coalesce(month_key(order_date).cast("string"), F.lit("undated"))


def merge_orders(store: LoadedTables, work: Workspace, image: DataFrame) -> OrderMerge:
    """Make the stored order fact mirror ``image``, the latest version of each order.
    Only months in which an order came, went or changed are written again."""
    stored = store.read("fact_orders")
    prior = to_fact(image).limit(0) if stored is None else to_fact(stored)
    merged = fact_snapshot_merge(prior, image, materialize=lambda df: work.save("order_changes", df))
    changed = merged.classified.where(F.col("action").isin(INSERT, UPDATE, DELETE))
    # An order may move from one month to another.
    both = F.array(*(F.when(F.col(side).isNotNull(), _order_month(F.col(f"{side}.order_date"))) for side in ("_t", "_s")))
    months = changed.select(F.explode(F.array_compact(both)).alias("part")).distinct().collect()  # a row per month
    months = [r.part for r in months]
    if stored is None or months:
        table = merged.table.withColumn("part", _order_month("order_date"))
        store.write("fact_orders", table.where(F.col("part").isin(months)).hint("rebalance", "part"), parts=months)
    counts = dict(merged.classified.groupBy("action").count().collect())  # one row per action
    return OrderMerge(counts, merged.deleted_keys)


def add_order_lines(store: LoadedTables, details: DataFrame, deleted_orders: DataFrame | None) -> int:
    """Add the lines of stored orders and products that the stored lines lack, and
    remove those of deleted orders; returns the number removed.  Only parts that
    hold such lines are written again."""
    stored = store.read("fact_order_details", with_part=True)
    known = None if stored is None else stored.drop("part")
    new = order_lines_to_load(details, store.read("fact_orders"), store.read("dim_products"), known)
    if stored is None or deleted_orders is None:
        store.write("fact_order_details", new)
        return 0
    removed = dict(stored.join(deleted_orders, "order_id", "left_semi").groupBy("part").count().collect())  # a row per load
    kept = stored.where(F.col("part").isin(list(removed))).join(deleted_orders, "order_id", "left_anti")
    rows = kept.unionByName(new.withColumn("part", F.lit(store.load)))
    store.write("fact_order_details", rows.select(*stored.columns), parts=removed)
    return sum(removed.values())


def load_counts(store: LoadedTables, orders: dict[str, int], lines_removed: int, lines_before: int) -> DataFrame:
    """One row per warehouse table: rows inserted, updated and deleted by this run, and rows now."""

    def count(rows: DataFrame, name: str, column: str) -> DataFrame:
        number = F.count(F.lit(1))
        return rows.agg(*[(number if c == column else F.lit(0)).cast("long").alias(c)
                          for c in ("inserted", "row_count")]).withColumn("table_name", F.lit(name))

    parts = [count(store.read(name), name, "row_count") for name in WAREHOUSE_TABLES]
    parts += [count(store.added(name), name, "inserted") for name in WAREHOUSE_TABLES
              if name not in ("fact_orders", "fact_order_details")]
    totals = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum("inserted").alias("inserted"), F.sum("row_count").alias("row_count"))
    is_orders, is_lines = F.col("table_name") == "fact_orders", F.col("table_name") == "fact_order_details"
    return totals.select(
        F.lit(store.load_no).alias("run_no"), "table_name",
        F.when(is_orders, F.lit(orders.get(INSERT, 0)))
        .when(is_lines, F.col("row_count") - lines_before + lines_removed)
        .otherwise(F.col("inserted")).cast("long").alias("inserted"),
        F.when(is_orders, F.lit(orders.get(UPDATE, 0))).otherwise(F.lit(0)).cast("long").alias("updated"),
        F.when(is_orders, F.lit(orders.get(DELETE, 0))).when(is_lines, F.lit(lines_removed))
        .otherwise(F.lit(0)).cast("long").alias("deleted"),
        "row_count",
    )


def load_warehouse(spark: SparkSession, base_dir: str, root: str, cutoff: str | None = None,
                   as_of: str = LOAD_AS_OF) -> DataFrame:
    """One run on the warehouse stored under ``root``, which may be empty: register new
    staging rows, add new dimension members, merge the orders, add new order lines and
    quarantine orders that don't resolve.  Rows staged at ``cutoff`` or later are left
    for a later run.  Returns the counts of all runs so far; a run that fails changes nothing."""
    store, work = LoadedTables(spark, root), Workspace(spark, label="load_warehouse")
    staged = staged_before(Tables(spark, base_dir), cutoff)
    registry = store.read("lineage_registry")
    store.write("lineage_registry",
                lineage_register(staged, as_of) if registry is None else lineage_register_new(registry, staged, as_of))
    add_members(store, staged)
    dimensions = OrderDimensions(*[store.read(f"dim_{d}") for d in ("customers", "employees", "shippers", "territories")])
    with partitions_for(staged["stg_orders"]):
        orders = work.save("resolved_orders", resolve_order_keys(staged["stg_orders"], dimensions))
        merged = merge_orders(store, work, order_image(orders, tasks_for(orders)))
    lines = store.read("fact_order_details")
    lines_before = 0 if lines is None else lines.count()
    removed = add_order_lines(store, staged["stg_order_details"], merged.deleted if merged.counts.get(DELETE) else None)
    store.write("fact_error", errors_not_yet_quarantined(fact_errors(orders, as_of), store.read("fact_error")))
    counts = store.write("load_counts", load_counts(store, merged.counts, removed, lines_before))
    store.finish()
    return counts


def warehouse_incremental_load(spark: SparkSession, base_dir: str, root: str | None = None,
                               cutoff: str = PRIOR_LOAD_CUTOFF) -> DataFrame:
    """Three runs on one warehouse: the rows staged before ``cutoff``, all rows, and all
    rows again, which adds nothing.  Without ``root``, it starts in a new shared folder."""
    root = root or f"{shared_dir(spark)}/starforge/warehouse-{uuid.uuid4().hex[:12]}"
    for before in (cutoff, None, None):
        counts = load_warehouse(spark, base_dir, root, before)
    return counts
