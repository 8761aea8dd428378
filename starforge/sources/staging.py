"""Staged input tables.

Each staging table is one Parquet dataset named after the table under a base
folder.  Every business column is nullable; each row carries a ``raw_id``
identity in load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STAGING_TABLES = (
    "stg_orders",
    "stg_order_details",
    "stg_customers",
    "stg_suppliers",
    "stg_employees",
    "stg_products",
    "stg_categories",
    "stg_shippers",
    "stg_regions",
    "stg_territories",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one base folder: ``Tables(spark, d).stg_orders``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]


def staging_frames(tables: Tables) -> dict[str, DataFrame]:
    """All ten staging tables by name."""
    return {name: getattr(tables, name) for name in STAGING_TABLES}


def _s(n):
    return T.StructField(n, T.StringType())


# Declared staging schemas, one per entity (column names in snake_case).
STAGING_SCHEMAS: dict[str, T.StructType] = {
    "stg_categories": T.StructType([
        T.StructField("category_id", T.IntegerType()), _s("category_name"), _s("description")]),
    "stg_customers": T.StructType([
        _s("customer_id"), _s("company_name"), _s("contact_name"), _s("contact_title"), _s("address"),
        _s("city"), _s("region"), _s("postal_code"), _s("country"), _s("phone"), _s("fax")]),
    "stg_employees": T.StructType([
        T.StructField("employee_id", T.LongType()), _s("last_name"), _s("first_name"), _s("title"),
        _s("title_of_courtesy"), T.StructField("birth_date", T.TimestampNTZType()),
        T.StructField("hire_date", T.TimestampNTZType()), _s("address"), _s("city"), _s("region"),
        _s("postal_code"), _s("country"), _s("home_phone"), _s("extension"),
        T.StructField("photo", T.BinaryType()), _s("notes"), T.StructField("reports_to", T.LongType()),
        _s("photo_path")]),
    "stg_order_details": T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", T.DecimalType(10, 2)), T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DecimalType(5, 2))]),
    "stg_orders": T.StructType([
        T.StructField("order_id", T.LongType()), _s("customer_id"), T.StructField("employee_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()), T.StructField("required_date", T.TimestampNTZType()),
        T.StructField("shipped_date", T.TimestampNTZType()), T.StructField("ship_via", T.IntegerType()),
        T.StructField("freight", T.DecimalType(10, 2)), _s("ship_name"), _s("ship_address"), _s("ship_city"),
        _s("ship_region"), _s("ship_postal_code"), _s("ship_country"),
        T.StructField("territory_id", T.IntegerType())]),
    "stg_products": T.StructType([
        T.StructField("product_id", T.LongType()), _s("product_name"), T.StructField("supplier_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()), _s("quantity_per_unit"),
        T.StructField("unit_price", T.DecimalType(10, 2)), T.StructField("units_in_stock", T.IntegerType()),
        T.StructField("units_on_order", T.IntegerType()), T.StructField("reorder_level", T.IntegerType()),
        T.StructField("discontinued", T.BooleanType())]),
    "stg_regions": T.StructType([
        T.StructField("region_id", T.IntegerType()), _s("region_description"), _s("region_category"),
        _s("region_importance")]),
    "stg_shippers": T.StructType([
        T.StructField("shipper_id", T.IntegerType()), _s("company_name"), _s("phone")]),
    "stg_suppliers": T.StructType([
        T.StructField("supplier_id", T.LongType()), _s("company_name"), _s("contact_name"), _s("contact_title"),
        _s("address"), _s("city"), _s("region"), _s("postal_code"), _s("country"), _s("phone"), _s("fax"),
        _s("home_page")]),
    "stg_territories": T.StructType([
        T.StructField("territory_id", T.IntegerType()), _s("territory_description"), _s("territory_code"),
        T.StructField("region_id", T.IntegerType())]),
}
