"""Catalog DDL for warehouse tables: create, reset, extend and scan."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def table_ensure(spark: SparkSession, name: str, schema: T.StructType, partitioned_by: list[str] | None = None) -> None:
    """Create a Parquet table only if it is absent; existing rows are kept."""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{parts}")


def tables_reset(spark: SparkSession, schemas: dict[str, T.StructType]) -> None:
    """Drop and recreate each named table empty with its declared types.

    Callers pass only tables that belong to the load being reset.
    """
    for name, schema in schemas.items():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        table_ensure(spark, name, schema)


def table_add_column(spark: SparkSession, name: str, field: T.StructField) -> None:
    """Add a nullable column unless present; existing rows read it as NULL."""
    if field.name in spark.table(name).columns:
        return
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (`{field.name}` {field.dataType.simpleString()})")
