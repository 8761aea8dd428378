"""Order fact loads: resolve keys, quarantine orphans, merge or append.

Orders carry natural keys for customer, employee, shipper and territory.  A
staged order loads only when all four resolve against their dimensions;
otherwise it is quarantined with the first failing reason.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.expressions import error_reason, normalize_key, ts_ntz
from starforge.operators.images import latest_by_key
from starforge.operators.lookup import KeyLookup, key_lookup, new_keys, new_pairs
from starforge.operators.merge import DELETE, INSERT, UNCHANGED, UPDATE, merge_apply, merge_classify
from starforge.session import deal, tasks_for

ORDER_FACT_COLUMNS = (
    "order_id", "customer_id", "employee_id", "ship_via", "territory_id", "order_date", "required_date",
    "shipped_date", "freight", "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code",
    "ship_country",
)
ORDER_TRACKED = ORDER_FACT_COLUMNS[1:]
ORDER_LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount")
# Resolved-key columns added by the lookups: the dimension's surrogate key
# when it has one, else the matched natural key; NULL when the key misses.
KEY_COLUMNS = ("customer_key", "employee_key", "shipper_key", "territory_key")

# Quarantine reasons, in the order the keys are checked.
MISSING_CUSTOMER = "Missing Customer_sk_fk"
MISSING_EMPLOYEE = "Missing Employee_sk_fk"
MISSING_SHIPPER = "Missing Shippers_sk_fk"
MISSING_TERRITORY = "Missing Territories_sk_fk"
UNKNOWN_ERROR = "Unknown Error"


@dataclass(frozen=True)
class OrderDimensions:
    """The four dimensions an order's keys resolve against.

    Keyed dimensions (with surrogate keys) resolve to their surrogate keys;
    member sets (the same rows without keys, enough when the fact keeps
    natural keys) resolve to the matched natural key.
    """

    customers: DataFrame
    employees: DataFrame
    shippers: DataFrame
    territories: DataFrame

    def lookups(self) -> list[KeyLookup]:
        def ref(dim: DataFrame, sk: str, nk: str) -> str:
            return sk if sk in dim.columns else nk

        return [
            KeyLookup("customer_id", self.customers, "customer_id",
                      ref(self.customers, "customer_sk", "customer_id"), "customer_key", normalize_key),
            KeyLookup("employee_id", self.employees, "employee_id",
                      ref(self.employees, "employee_sk", "employee_id"), "employee_key"),
            KeyLookup("ship_via", self.shippers, "shipper_id", ref(self.shippers, "shipper_sk", "shipper_id"),
                      "shipper_key"),
            KeyLookup("territory_id", self.territories, "territory_id",
                      ref(self.territories, "territory_sk", "territory_id"), "territory_key"),
        ]


def order_image(stg_orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Latest loaded version of each order (highest raw id); exact re-sends collapse.
    ``tasks``: see ``latest_by_key``."""
    return latest_by_key(stg_orders, "order_id", tasks=tasks)


def resolve_order_keys(orders: DataFrame, dims: OrderDimensions) -> DataFrame:
    """Add customer_key, employee_key, shipper_key and territory_key (NULL on a miss).
    Rows with NULL keys are spread by raw id so they do not crowd one task."""
    return key_lookup(orders, dims.lookups(), spread_by="raw_id" if "raw_id" in orders.columns else None)


def resolved() -> Column:
    cond = None
    for c in KEY_COLUMNS:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def order_error_reason() -> Column:
    return error_reason(
        [
            (F.col("customer_key").isNull(), MISSING_CUSTOMER),
            (F.col("employee_key").isNull(), MISSING_EMPLOYEE),
            (F.col("shipper_key").isNull(), MISSING_SHIPPER),
            (F.col("territory_key").isNull(), MISSING_TERRITORY),
        ],
        UNKNOWN_ERROR,
    )


def date_window(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Inclusive range on a timestamp column; NULL dates are never in range."""
    return df.where(F.col(col).between(ts_ntz(start), ts_ntz(end)))


def to_fact(orders: DataFrame) -> DataFrame:
    """Project resolved orders to the fact's columns and types."""
    return orders.select(
        *[F.col(c).cast("decimal(18,2)").alias(c) if c == "freight" else F.col(c) for c in ORDER_FACT_COLUMNS]
    )


ERROR_COLUMNS = (
    "raw_id", "order_id", "customer_id", "employee_id", "ship_via", "territory_id", "order_date",
    "error_description", "ingestion_date",
)


def fact_errors(resolved_rows: DataFrame, as_of: str) -> DataFrame:
    """Quarantine rows: those with an unresolved key, with the first reason and
    the ingestion time.  Callers apply the date window first when one applies."""
    return resolved_rows.where(~resolved()).select(
        "raw_id", "order_id", "customer_id", "employee_id", "ship_via", "territory_id", "order_date",
        order_error_reason().alias("error_description"), ts_ntz(as_of).alias("ingestion_date"),
    )


def errors_not_yet_quarantined(errors: DataFrame, error_table: DataFrame | None) -> DataFrame:
    """Rerun guard: drop raw ids the error table already holds."""
    return errors if error_table is None else new_keys(errors, error_table, "raw_id")


class FactMerge(NamedTuple):
    table: DataFrame
    classified: DataFrame
    deleted_keys: DataFrame


def fact_snapshot_merge(
    prior: DataFrame, source_resolved: DataFrame, mode: str = "default", materialize=None
) -> FactMerge:
    """Make the fact mirror a full snapshot.

    ``source_resolved`` is the whole order image with its key columns;
    ``materialize`` (optional) writes the classification and reads it back.  Keys
    the snapshot lacks are deleted; resolved orders are inserted or, if any
    tracked column differs (NULL compared as 0, '' or 1900-01-01), overwritten;
    an order whose new version does not resolve keeps its prior row.
    """
    src = source_resolved.select(*ORDER_FACT_COLUMNS, resolved().alias("_ok"))
    src = src.withColumn("freight", F.col("freight").cast("decimal(18,2)"))
    classified = merge_classify(to_fact(prior), src, "order_id", ORDER_TRACKED, mode)
    ok = F.col("_s._ok")
    # An unresolved new order is not loaded; an unresolved new version of a
    # loaded order leaves the stored row as it is.
    action = (
        F.when((F.col("action") == INSERT) & ~ok, F.lit("SKIP"))
        .when((F.col("action") == UPDATE) & ~ok, F.lit(UNCHANGED))
        .otherwise(F.col("action"))
    )
    classified = classified.withColumn("action", action)
    if materialize is not None:
        # The classification feeds both the next fact and the deleted keys;
        # writing it once avoids joining the two snapshots twice.
        classified = materialize(classified)
    merged = merge_apply(
        classified.where(F.col("action") != "SKIP"), ORDER_FACT_COLUMNS, "order_id", ORDER_TRACKED, True
    ).drop("action")
    deleted = classified.where(F.col("action") == DELETE).select("order_id")
    return FactMerge(merged, classified, deleted)


def fact_window_append(fact: DataFrame | None, image_resolved: DataFrame, start: str, end: str) -> DataFrame:
    """Rows to append: resolved image orders dated in range and not yet in the fact."""
    rows = to_fact(date_window(image_resolved, "order_date", start, end).where(resolved()))
    return rows if fact is None else new_keys(rows, fact, "order_id")


LOAD_MODES = ("merge", "insert")


class FactLoad(NamedTuple):
    table: DataFrame
    errors: DataFrame
    deleted_keys: DataFrame | None


def fact_load(mode: str, fact: DataFrame | None, image_resolved: DataFrame, start: str, end: str,
              as_of: str, materialize=None) -> FactLoad:
    """Load the order fact by mode (compared ignoring case).

    ``merge`` mirrors the whole resolved image, with no date bound on the load
    or the quarantine; ``insert`` appends resolved image orders dated in
    [start, end] that the fact lacks, and quarantines that window.  Any other
    mode raises before anything is computed."""
    m = check_mode(mode)
    if m == "merge":
        prior = fact if fact is not None else to_fact(image_resolved).limit(0)
        merged = fact_snapshot_merge(prior, image_resolved, materialize=materialize)
        return FactLoad(merged.table, fact_errors(image_resolved, as_of), merged.deleted_keys)
    appended = fact_window_append(fact, image_resolved, start, end)
    table = appended if fact is None else fact.unionByName(appended)
    return FactLoad(table, fact_errors(date_window(image_resolved, "order_date", start, end), as_of), None)


def check_mode(mode: str) -> str:
    """Normalise a load mode; anything but merge or insert (any case) fails."""
    m = (mode or "").strip().lower()
    if m not in LOAD_MODES:
        raise ValueError(f"unknown fact load mode {mode!r}; expected 'merge' or 'insert'")
    return m


def detail_lookup(lines: DataFrame, orders: DataFrame, products: DataFrame, tasks: int) -> DataFrame:
    """Lines whose order is in ``orders`` and product in ``products``; a line
    missing either is dropped (semi joins, so no fan-out).  The lines of large
    tables follow the orders into ``tasks`` partitions."""
    known = lines.join(products.select("product_id"), "product_id", "left_semi")
    return known.join(deal(orders.select("order_id"), tasks, "order_id"), "order_id", "left_semi")


def order_lines_to_load(
    stg_details: DataFrame, fact_orders: DataFrame, products: DataFrame, target: DataFrame | None
) -> DataFrame:
    """Distinct staged lines whose order is in the fact and product in the
    dimension, with price and quantity present, and whose (order, product)
    pair is not in the target yet."""
    lines = (
        detail_lookup(stg_details.where(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()),
                      fact_orders, products, tasks_for(stg_details))
        .select(
            "order_id", "product_id", F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
            "quantity", F.col("discount").cast("decimal(5,2)").alias("discount"),
        )
        .distinct()
    )
    return lines if target is None else new_pairs(lines, target, ["order_id", "product_id"])


def line_revenue() -> Column:
    """unit_price x quantity x (1 - discount), exact decimal; NULL discount is 0."""
    disc = F.coalesce(F.col("discount"), F.lit(0).cast("decimal(5,2)"))
    return (F.col("unit_price") * F.col("quantity") * (F.lit(1) - disc)).cast("decimal(38,4)")
