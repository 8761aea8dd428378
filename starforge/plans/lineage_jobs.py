"""Lineage registry jobs and the per-run load audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import dimensions as D
from starforge.operators import scd
from starforge.operators.facts import date_window, fact_errors, resolve_order_keys
from starforge.operators.images import extract_image
from starforge.operators.lineage import lineage_link, lineage_register, lineage_register_new, load_audit
from starforge.operators.merge import DELETE, INSERT, UPDATE
from starforge.plans.common import LOAD_AS_OF, WINDOW_END, WINDOW_START, open_warehouse
from starforge.session import Workspace
from starforge.sources.staging import STAGING_TABLES, Tables, staging_frames


def save_registry(ws: Workspace, rows: DataFrame, append: bool = False) -> DataFrame:
    """Write the registry partitioned by table name, so a gate on one table
    reads one partition."""
    if append:
        return ws.append("lineage_registry", rows, partition_by=["staging_table_name"])
    return ws.save("lineage_registry", rows, partition_by=["staging_table_name"])


def staging_lineage_register(spark: SparkSession, base_dir: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Register every row of the ten staging tables with one load time."""
    tables = Tables(spark, base_dir)
    ws = Workspace(spark, label="lineage_register")
    return save_registry(ws, lineage_register(staging_frames(tables), as_of))


STAGING_LINEAGE_REGISTER_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS staging_table_name, raw_id AS staging_raw_id, "
    f"TIMESTAMP '2025-01-15 00:00:00' AS load_date_time FROM {t}" for t in STAGING_TABLES
)


def register_new_rows(ws: Workspace, registry: DataFrame, tables: Tables, as_of: str) -> DataFrame:
    """Append the unseen (table, raw id) pairs to the registry; returns the registry."""
    return save_registry(ws, lineage_register_new(registry, staging_frames(tables), as_of), append=True)


def gated_dimension_load(spec: D.DimensionSpec, staging: DataFrame, registry: DataFrame) -> DataFrame:
    """Type 0 load into an empty dimension from registered staging rows only."""
    return D.load_dimension(spec, staging, registry=registry).table


def link_dimension_to_staging(dim: DataFrame, staging: DataFrame, business_cols: list[str]) -> DataFrame:
    """Fill the dimension's staging_raw_id with the earliest staging row holding
    exactly its business values."""
    return lineage_link(dim, staging.select("raw_id", *business_cols), business_cols)


AUDIT_ACTIONS = ("insert", "update", "delete")


def _action_counts(spark: SparkSession, table_name: str, classified: DataFrame, deletes: bool) -> DataFrame:
    wanted = spark.createDataFrame([(table_name, a) for a in AUDIT_ACTIONS], "table_name string, action string")
    counted = (
        classified.where(F.col("action").isin(INSERT, UPDATE, DELETE) if deletes
                         else F.col("action").isin(INSERT, UPDATE))
        .groupBy(F.lower("action").alias("action")).agg(F.count(F.lit(1)).alias("row_count"))
    )
    return wanted.join(counted, "action", "left").select(
        "table_name", "action", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def staging_load_audit(spark: SparkSession, base_dir: str, run_id: str = "run-20240301") -> DataFrame:
    """Counts of inserted, updated, deleted and rejected rows for one run that
    applies the 2024-03-01 extract to categories (type 1 with deletes) and
    shippers (type 1), and quarantines orders of the yearly window."""
    wh = open_warehouse(spark, base_dir, "staging_load_audit")
    parts = []
    for table_name, stg, key, tracked, deletes in (
        ("dim_categories", wh.tables.stg_categories, "category_id", ("category_name", "description"), True),
        ("dim_shippers", wh.tables.stg_shippers, "shipper_id", ("company_name", "phone"), False),
    ):
        rows = stg.select("raw_id", "extract_date", key, *tracked)
        first = extract_image(rows, key, F.to_date(F.lit("2024-01-01"))).select(key, *tracked)
        second = extract_image(rows, key, F.to_date(F.lit("2024-03-01"))).select(key, *tracked)
        state = scd.scd1_merge(scd.empty_like(first), first, key, tracked, delete_missing=deletes).table
        state = wh.ws.save(table_name, state)
        result = scd.scd1_merge(state, second, key, tracked, delete_missing=deletes)
        wh.ws.save(table_name, result.table)
        parts.append(_action_counts(spark, table_name, result.classified, deletes))
    errors = fact_errors(resolve_order_keys(date_window(wh.tables.stg_orders, "order_date", WINDOW_START, WINDOW_END),
                                            wh.order_dimensions()), LOAD_AS_OF)
    errors = wh.ws.append("fact_error", errors)
    parts.append(errors.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit("fact_error").alias("table_name"), F.lit("reject").alias("action"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return wh.ws.append("load_audit", load_audit(run_id, out))


