"""Base dimension loads (type 0): insert unseen natural keys, never update.

Each entity is a ``DimensionSpec`` over shared code: gate staging rows by the
lineage registry, take each key's first-loaded row, drop rows missing a
required attribute, keep keys not yet in the dimension, and number them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.images import first_by_key
from starforge.operators.keys import high_water_mark, number_rows
from starforge.operators.lookup import lineage_gate, new_keys, parent_lookup


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    staging_table: str
    key: str
    sk: str
    attributes: tuple[str, ...]
    required: tuple[str, ...] = ()
    widths: dict = field(default_factory=dict)


_ADDRESS = ("address", "city", "region", "postal_code", "country", "phone", "fax")

CUSTOMERS = DimensionSpec(
    "dim_customers", "stg_customers", "customer_id", "customer_sk",
    ("company_name", "contact_name", "contact_title") + _ADDRESS, ("company_name",))
SUPPLIERS = DimensionSpec(
    "dim_suppliers", "stg_suppliers", "supplier_id", "supplier_sk",
    ("company_name", "contact_name", "contact_title") + _ADDRESS + ("home_page",), ("company_name",))
CATEGORIES = DimensionSpec(
    "dim_categories", "stg_categories", "category_id", "category_sk",
    ("category_name", "description"), ("category_name",))
SHIPPERS = DimensionSpec(
    "dim_shippers", "stg_shippers", "shipper_id", "shipper_sk", ("company_name", "phone"), ("company_name",))
REGIONS = DimensionSpec(
    "dim_region", "stg_regions", "region_id", "region_sk",
    ("region_description", "region_category", "region_importance"), ("region_description",))
TERRITORIES = DimensionSpec(
    "dim_territories", "stg_territories", "territory_id", "territory_sk",
    ("territory_description", "territory_code", "region_id"), ("region_id",))
EMPLOYEES = DimensionSpec(
    "dim_employees", "stg_employees", "employee_id", "employee_sk",
    ("last_name", "first_name", "title", "title_of_courtesy", "birth_date", "hire_date", "address", "city",
     "region", "postal_code", "country", "home_phone", "extension", "notes", "reports_to", "photo_path"),
    ("last_name", "first_name"), {"photo_path": 200})
PRODUCTS = DimensionSpec(
    "dim_products", "stg_products", "product_id", "product_sk",
    ("product_name", "supplier_id", "category_id", "quantity_per_unit", "unit_price", "units_in_stock",
     "units_on_order", "reorder_level", "discontinued"), ("product_name", "supplier_id", "category_id"))

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
PRODUCT_STOCK_COLUMNS = ("units_in_stock", "units_on_order", "reorder_level")


class DimensionLoad(NamedTuple):
    """The dimension after a load, the rows it inserted, and the highest key
    issued so far (the mark the next load numbers after)."""

    table: DataFrame
    inserted: DataFrame
    high_water_mark: int


def candidate_members(spec: DimensionSpec, staging: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """First-loaded row per key of the admitted staging rows, with required
    attributes present; columns: key, attributes, staging_raw_id."""
    rows = staging if registry is None else lineage_gate(staging, registry, spec.staging_table)
    chosen = first_by_key(rows.select("raw_id", spec.key, *spec.attributes), spec.key)
    for col in spec.required:
        chosen = chosen.where(F.col(col).isNotNull())
    cols = []
    for a in spec.attributes:
        width = spec.widths.get(a)
        cols.append(F.substring(F.col(a), 1, width).alias(a) if width else F.col(a))
    return chosen.select(spec.key, *cols, F.col("raw_id").alias("staging_raw_id"))


def scd0_insert(
    spec: DimensionSpec,
    dim: DataFrame | None,
    candidates: DataFrame,
    recorded_mark: int | None = None,
) -> DimensionLoad:
    """Insert-only merge: candidates with unseen keys get new surrogate keys."""
    fresh = candidates if dim is None else new_keys(candidates, dim, spec.key)
    start = high_water_mark(dim, spec.sk, recorded_mark) if dim is not None else (recorded_mark or 0)
    keyed, count = number_rows(fresh, spec.sk, spec.key, start_after=start)
    cols = [spec.sk] + [c for c in candidates.columns]
    keyed = keyed.select(*cols)
    table = keyed if dim is None else dim.select(*cols).unionByName(keyed)
    return DimensionLoad(table, keyed, start + count)


def load_dimension(
    spec: DimensionSpec,
    staging: DataFrame,
    dim: DataFrame | None = None,
    registry: DataFrame | None = None,
    recorded_mark: int | None = None,
) -> DimensionLoad:
    """Type 0 load of a dimension without parents."""
    return scd0_insert(spec, dim, candidate_members(spec, staging, registry), recorded_mark)


def territory_members(staging: DataFrame, regions: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Territory members whose region is in the region dimension; others are dropped."""
    cand = candidate_members(TERRITORIES, staging, registry)
    return parent_lookup(cand, regions, "region_id", "region_id")


def load_territories(
    staging: DataFrame, regions: DataFrame, dim: DataFrame | None = None, registry: DataFrame | None = None,
    recorded_mark: int | None = None,
) -> DimensionLoad:
    """Territories whose region is in the region dimension; others are dropped."""
    return scd0_insert(TERRITORIES, dim, territory_members(staging, regions, registry), recorded_mark)


def load_products(
    staging: DataFrame,
    suppliers: DataFrame,
    categories: DataFrame,
    dim: DataFrame | None = None,
    registry: DataFrame | None = None,
    recorded_mark: int | None = None,
) -> DimensionLoad:
    """Products with a resolved supplier and category and stock counts that fit
    a small integer; the stock columns are narrowed to smallint."""
    return scd0_insert(PRODUCTS, dim, product_members(staging, suppliers, categories, registry), recorded_mark)


def product_members(
    staging: DataFrame, suppliers: DataFrame, categories: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Product members with resolved parents and stock counts narrowed to smallint."""
    cand = candidate_members(PRODUCTS, staging, registry)
    cand = cand.join(suppliers.select(F.col("supplier_id").alias("_s")), F.col("supplier_id") == F.col("_s"),
                     "left_semi")
    cand = cand.join(categories.select(F.col("category_id").alias("_c")), F.col("category_id") == F.col("_c"),
                     "left_semi")
    for c in PRODUCT_STOCK_COLUMNS:
        cand = cand.where(F.col(c).isNull() | F.col(c).between(SMALLINT_MIN, SMALLINT_MAX))
    return cand.select(*[F.col(c).cast("smallint").alias(c) if c in PRODUCT_STOCK_COLUMNS else F.col(c)
                         for c in cand.columns])


def load_employees(
    staging: DataFrame, dim: DataFrame | None = None, registry: DataFrame | None = None,
    recorded_mark: int | None = None,
) -> DimensionLoad:
    """Employees without photos; a new employee's manager link is filled after keys
    exist and is NULL when the manager is not in the dimension.  Stored employees stay as they are."""
    loaded = load_dimension(EMPLOYEES, staging, dim, registry, recorded_mark)
    inserted = link_managers(loaded.inserted, loaded.table)
    table = inserted if dim is None else dim.select(*inserted.columns).unionByName(inserted)
    return loaded._replace(table=table, inserted=inserted)


def link_managers(employees: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Keep ``reports_to`` only when it names one of ``members`` (by default, of ``employees``)."""
    managers = (employees if members is None else members).select(F.col("employee_id").alias("_m"))
    cols = employees.columns
    linked = employees.join(managers, F.col("reports_to") == F.col("_m"), "left")
    return linked.select(*[F.when(F.col("_m").isNotNull(), F.col("reports_to")).alias("reports_to")
                           if c == "reports_to" else F.col(c) for c in cols])
