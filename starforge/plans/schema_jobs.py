"""Warehouse schema setup in the Spark catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators import dimensions as D
from starforge.session import Workspace
from starforge.sources.catalog import create_database, table_add_column, table_ensure, tables_reset
from starforge.sources.staging import STAGING_SCHEMAS, STAGING_TABLES, Tables

_SMALLINT_COLUMNS = set(D.PRODUCT_STOCK_COLUMNS)


def dimension_schema(spec: D.DimensionSpec) -> T.StructType:
    """Surrogate key, natural key and attributes, typed as staged (stock counts as smallint)."""
    staged = {f.name: f.dataType for f in STAGING_SCHEMAS[spec.staging_table].fields}
    fields = [T.StructField(spec.sk, T.LongType(), False), T.StructField(spec.key, staged[spec.key], False)]
    for a in spec.attributes:
        fields.append(T.StructField(a, T.ShortType() if a in _SMALLINT_COLUMNS else staged[a]))
    return T.StructType(fields)


ORDER_FACT_SCHEMA = T.StructType(
    [f if f.name != "freight" else T.StructField("freight", T.DecimalType(18, 2))
     for f in STAGING_SCHEMAS["stg_orders"].fields]
    + [T.StructField("order_month", T.IntegerType())])
ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("unit_price", T.DecimalType(18, 2)), T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DecimalType(5, 2))])
ERROR_SCHEMA = T.StructType([
    T.StructField("raw_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()), T.StructField("employee_id", T.LongType()),
    T.StructField("ship_via", T.IntegerType()), T.StructField("territory_id", T.IntegerType()),
    T.StructField("order_date", T.TimestampNTZType()), T.StructField("error_description", T.StringType()),
    T.StructField("ingestion_date", T.TimestampNTZType())])
REGISTRY_SCHEMA = T.StructType([
    T.StructField("staging_table_name", T.StringType(), False), T.StructField("staging_raw_id", T.LongType(), False),
    T.StructField("load_date_time", T.TimestampNTZType())])
DIMENSION_SPECS = (D.CUSTOMERS, D.SUPPLIERS, D.CATEGORIES, D.SHIPPERS, D.REGIONS, D.TERRITORIES, D.EMPLOYEES,
                   D.PRODUCTS)


def warehouse_schema_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create a warehouse database for this run, reset its staging tables to
    the staged types and fill them, create the warehouse tables that are
    missing (keeping existing rows), and add the raw-id pointer column to
    every dimension.  Returns each table with its column and row counts."""
    tables, ws = Tables(spark, base_dir), Workspace(spark, label="warehouse_schema_setup")
    db = f"starforge_{uuid.uuid4().hex[:12]}"
    create_database(spark, db, f"{ws.root}/{db}.db")
    staged = {t: getattr(tables, t) for t in STAGING_TABLES}
    tables_reset(spark, {f"{db}.{t}": df.schema for t, df in staged.items()})
    for t, df in staged.items():
        df.write.insertInto(f"{db}.{t}")
    warehouse = {f"{db}.{s.name}": dimension_schema(s) for s in DIMENSION_SPECS}
    warehouse.update({f"{db}.fact_orders": ORDER_FACT_SCHEMA, f"{db}.fact_order_details": ORDER_LINE_SCHEMA,
                      f"{db}.fact_error": ERROR_SCHEMA, f"{db}.lineage_registry": REGISTRY_SCHEMA})
    for name, schema in warehouse.items():
        table_ensure(spark, name, schema)
        table_ensure(spark, name, schema)  # a second call keeps the table as it is
    for spec in DIMENSION_SPECS:
        table_add_column(spark, f"{db}.{spec.name}", T.StructField("staging_raw_id", T.LongType()))
    names = [f"{db}.{t}" for t in STAGING_TABLES] + list(warehouse)
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n.split(".", 1)[1]).alias("table_name"), F.lit(len(spark.table(n).columns)).alias("column_count"),
        "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
