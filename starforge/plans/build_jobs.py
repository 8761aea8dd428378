"""The whole warehouse build, end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.facts import fact_errors, fact_snapshot_merge, order_lines_to_load, to_fact
from starforge.operators.lineage import lineage_register
from starforge.plans import scd_jobs
from starforge.plans.common import LOAD_AS_OF, open_warehouse, resolved_image, save_fact
from starforge.plans.lineage_jobs import save_registry
from starforge.sources.staging import staging_frames

DIMENSIONS = ("dim_region", "dim_territories", "dim_suppliers", "dim_categories", "dim_products",
              "dim_customers", "dim_employees", "dim_shippers")

SCD_JOBS = (
    ("categories_scd1", scd_jobs.categories_scd1_sync),
    ("shippers_scd1", scd_jobs.shippers_scd1_upsert),
    ("customers_scd2", scd_jobs.customers_scd2_history),
    ("region_scd3", scd_jobs.region_scd3_prior),
    ("territories_scd3", scd_jobs.territories_scd3_dated),
    ("product_history", scd_jobs.products_scd4_before_image),
    ("employee_history", scd_jobs.employees_scd4_after_image),
    ("supplier_archive", scd_jobs.suppliers_scd4_cumulative),
)


def warehouse_full_build(spark: SparkSession, base_dir: str, as_of: str = LOAD_AS_OF,
                         with_scd: bool = True) -> DataFrame:
    """Register lineage for every staged row, load the eight dimensions from
    registered rows (parents first), apply the slowly changing dimension
    merges over every extract, merge the order fact from the full snapshot,
    quarantine orphan orders, append order lines, and return the row count of
    every table written."""
    wh = open_warehouse(spark, base_dir, "warehouse_full_build", write_dimensions=True)
    wh.registry = save_registry(wh.ws, lineage_register(staging_frames(wh.tables), as_of))
    outputs = {"lineage_registry": wh.registry}
    for name in DIMENSIONS:
        outputs[name] = wh.dim(name)
    if with_scd:
        for name, job in SCD_JOBS:
            outputs[name] = job(spark, base_dir)
    image = resolved_image(wh)
    merged = fact_snapshot_merge(to_fact(image.limit(0)), image,
                                 materialize=lambda df: wh.ws.save("fact_orders_changes", df))
    fact = save_fact(wh.ws, "fact_orders", merged.table)
    outputs["fact_orders"] = fact
    outputs["fact_error"] = wh.ws.append("fact_error", fact_errors(image, as_of))
    outputs["fact_order_details"] = wh.ws.append(
        "fact_order_details",
        order_lines_to_load(wh.tables.stg_order_details, fact, wh.dim("dim_products"), None))
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in outputs.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
