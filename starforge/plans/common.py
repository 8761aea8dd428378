"""Shared building steps for the warehouse jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.expressions import month_key
from starforge.operators import dimensions as D
from starforge.operators.facts import (
    OrderDimensions,
    order_image,
    order_lines_to_load,
    resolve_order_keys,
    resolved,
    to_fact,
)
from starforge.operators.lookup import lineage_gate
from starforge.session import Workspace, partitions_for, tasks_for
from starforge.sources.staging import Tables

# Parameters of the standard yearly load: the window is inclusive and ends at
# midnight, so later times on the last day fall outside it.
WINDOW_START = "2024-01-01 00:00:00"
WINDOW_END = "2024-12-31 00:00:00"
LOAD_AS_OF = "2025-01-15 00:00:00"
PRIOR_LOAD_CUTOFF = "2024-10-01 00:00:00"

# Dimensions without parents, by name.
BASE_SPECS = {s.name: s for s in (D.CUSTOMERS, D.SUPPLIERS, D.CATEGORIES, D.SHIPPERS, D.REGIONS)}


@dataclass
class Warehouse:
    """The dimensions of one build, loaded on first use.

    Keyed dimensions get surrogate keys and are written to the workspace;
    member sets hold the same rows without keys, which is all a lookup needs
    when the facts keep natural keys."""

    spark: SparkSession
    tables: Tables
    ws: Workspace
    extract_filter: object = None  # optional Column limiting dimension staging rows
    registry: DataFrame | None = None  # when set, dimensions load only registered staging rows
    write_dimensions: bool = False  # key and write each dimension (else use member sets as lookups)

    def __post_init__(self):
        self._dims: dict[str, DataFrame] = {}

    def _staging(self, name: str) -> DataFrame:
        df = getattr(self.tables, name)
        if self.registry is not None:
            df = lineage_gate(df, self.registry, name)
        return df if self.extract_filter is None else df.where(self.extract_filter)

    def dim(self, name: str) -> DataFrame:
        """The named dimension.  A build that writes its dimensions gets them
        with surrogate keys; otherwise the member set is enough (the facts keep
        natural keys) and no keys are assigned."""
        return self.keyed_dim(name) if self.write_dimensions else self.member_dim(name)

    def keyed_dim(self, name: str) -> DataFrame:
        """The dimension with surrogate keys, written to the workspace."""
        cache = f"keyed:{name}"
        if cache in self._dims:
            return self._dims[cache]
        with partitions_for(self._staging(BASE_SPECS[name].staging_table if name in BASE_SPECS else f"stg_{name[4:]}")):
            if name == "dim_territories":
                load = D.load_territories(self._staging("stg_territories"), self.keyed_dim("dim_region"))
            elif name == "dim_products":
                load = D.load_products(
                    self._staging("stg_products"), self.keyed_dim("dim_suppliers"), self.keyed_dim("dim_categories")
                )
            elif name == "dim_employees":
                load = D.load_employees(self._staging("stg_employees"))
            else:
                spec = BASE_SPECS[name]
                load = D.load_dimension(spec, self._staging(spec.staging_table))
            self._dims[cache] = self.ws.save(name, load.table)
        return self._dims[cache]

    def member_dim(self, name: str) -> DataFrame:
        """The dimension's members (same rows and attributes, no surrogate key)."""
        cache = f"members:{name}"
        if cache in self._dims:
            return self._dims[cache]
        if name == "dim_territories":
            rows = D.territory_members(self._staging("stg_territories"), self.member_dim("dim_region"))
        elif name == "dim_products":
            rows = D.product_members(self._staging("stg_products"), self.member_dim("dim_suppliers"),
                                     self.member_dim("dim_categories"))
        elif name == "dim_employees":
            rows = D.link_managers(D.candidate_members(D.EMPLOYEES, self._staging("stg_employees")))
        else:
            spec = BASE_SPECS[name]
            rows = D.candidate_members(spec, self._staging(spec.staging_table))
        self._dims[cache] = rows
        return rows

    def write_members(self, *names: str) -> None:
        """Write these member sets, for builds that look keys up in them more than once."""
        for name in names:
            self._dims[f"members:{name}"] = self.ws.save(f"{name}_members", self.member_dim(name))

    def order_dimensions(self) -> OrderDimensions:
        return OrderDimensions(
            self.dim("dim_customers"), self.dim("dim_employees"), self.dim("dim_shippers"),
            self.dim("dim_territories"),
        )


def open_warehouse(
    spark: SparkSession, base_dir: str, label: str, extract_filter=None, write_dimensions: bool = False
) -> Warehouse:
    return Warehouse(spark, Tables(spark, base_dir), Workspace(spark, label=label), extract_filter,
                     write_dimensions=write_dimensions)


def resolved_image(wh: Warehouse, rows: DataFrame | None = None, write: bool = True) -> DataFrame:
    """Order image (latest version per order) with the four resolved-key columns.

    The image of all staged orders is written once per build and reused: the
    merge, the quarantine and the reports all read it."""
    if rows is not None or not write:
        stg = wh.tables.stg_orders if rows is None else rows
        return resolve_order_keys(order_image(stg), wh.order_dimensions())
    if "order_image" not in wh._dims:
        with partitions_for(wh.tables.stg_orders):
            image = resolve_order_keys(order_image(wh.tables.stg_orders), wh.order_dimensions())
            wh._dims["order_image"] = wh.ws.save("order_image", image)
    return wh._dims["order_image"]


def merged_fact(wh: Warehouse) -> DataFrame:
    """Order fact after a merge-mode load into an empty fact: every resolved
    image order, written partitioned by order month."""
    if "fact_orders" not in wh._dims:
        fact = to_fact(resolved_image(wh).where(resolved()))
        wh._dims["fact_orders"] = save_fact(wh.ws, "fact_orders", fact)
    return wh._dims["fact_orders"]


def save_fact(ws: Workspace, name: str, fact: DataFrame) -> DataFrame:
    """Write an order fact partitioned by order month; return it without the
    partition column."""
    cols = fact.columns
    # Rebalance on the partition column: adaptive execution coalesces small
    # months into few files and splits a heavy month across several tasks.
    monthly = fact.withColumn("order_month", month_key("order_date")).hint("rebalance", "order_month")
    written = ws.save(name, monthly, partition_by=["order_month"])
    return written.select(*cols)


def order_lines_fact(wh: Warehouse) -> DataFrame:
    """Order-line fact after appending into an empty target, bucketed by order id."""
    if "fact_order_details" not in wh._dims:
        lines = order_lines_to_load(wh.tables.stg_order_details, merged_fact(wh), wh.dim("dim_products"), None)
        wh._dims["fact_order_details"] = save_order_lines(wh, lines)
    return wh._dims["fact_order_details"]


def save_order_lines(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Write the order-line fact bucketed by order id, in more buckets the more lines are staged."""
    return wh.ws.save_bucketed("fact_order_details", lines, "order_id", tasks_for(wh.tables.stg_order_details))


def save_report(wh: Warehouse, report: DataFrame) -> DataFrame:
    """Write a report on the order lines, with its joins and groups in more partitions the more lines are staged."""
    with partitions_for(wh.tables.stg_order_details):
        return wh.ws.save("report", report)
