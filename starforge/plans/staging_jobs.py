"""Staging maintenance jobs: range ingest and delete, width truncation."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.functions.expressions import truncate_strings, ts_ntz
from starforge.operators.profile import profile_columns
from starforge.plans.common import WINDOW_END, WINDOW_START
from starforge.session import Workspace, shared_dir
from starforge.sources.ranges import in_range, range_rows, range_survivors
from starforge.sources.staging import STAGING_SCHEMAS, STAGING_TABLES, Tables, staging_frames
from starforge.store import LoadedTables


def _report(ws: Workspace, job: str, counts: dict[str, int]) -> DataFrame:
    """Write a one-row report of counts observed while the job wrote its table."""
    names = sorted(counts)
    row = ws.spark.createDataFrame([tuple(int(counts[n]) for n in names)], ", ".join(f"{n} long" for n in names))
    return ws.save(f"{job}_report", row)


def staging_range_ingest(spark: SparkSession, base_dir: str, start: str = WINDOW_START,
                         end: str = WINDOW_END) -> DataFrame:
    """Copy staged orders dated from ``start`` to ``end`` into an empty target and
    report the number copied (counted while the rows are written)."""
    tables, ws = Tables(spark, base_dir), Workspace(spark, label="range_ingest")
    seen = Observation("range_ingest")
    copied = range_rows(tables.stg_orders, "order_date", start, end).observe(
        seen, F.count(F.lit(1)).alias("copied_rows"))
    target = ws.append("orders_target", copied)
    _report(ws, "range_ingest", seen.get)
    return target


STAGING_RANGE_INGEST_SQL = """
SELECT * FROM stg_orders
WHERE order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
"""


RANGE_DATE_COLUMNS = {"stg_orders": "order_date", "stg_order_details": "loaded_at"}


def copy_range(store: LoadedTables, sources: dict[str, DataFrame], start: str, end: str) -> DataFrame:
    """Add each source's rows dated within [start, end] to the stored table of its name.
    The tables change together, once every copy is written; if one fails, none does.
    Returns per source the rows copied and left, and the first and last date copied."""
    reports = []
    for name, rows in sources.items():
        date = F.col(RANGE_DATE_COLUMNS.get(name, "extract_date")).cast("timestamp_ntz")
        within = date.between(ts_ntz(start), ts_ntz(end))
        store.write(name, rows.where(within))
        copied = store.added(name).agg(F.count(F.lit(1)).alias("copied_rows"), F.min(date).alias("first_date"),
                                       F.max(date).alias("last_date"))
        total = rows.agg(F.count(F.lit(1)).alias("rows"))
        reports.append(copied.select(F.lit(name).alias("source_table"), "*", F.lit(0).alias("rows")).unionByName(
            total.withColumn("source_table", F.lit(name)), allowMissingColumns=True))
    store.finish()
    return reduce(DataFrame.unionByName, reports).groupBy("source_table").agg(
        F.sum("copied_rows").alias("copied_rows"), (F.sum("rows") - F.sum("copied_rows")).alias("left_rows"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def staging_range_ingest_many(spark: SparkSession, base_dir: str, start: str = "2024-03-01 00:00:00",
                              end: str = "2024-09-01 00:00:00", root: str | None = None) -> DataFrame:
    """Copy one date range of all ten staging tables into the tables stored under ``root``
    (by default a new shared folder), all or nothing."""
    store = LoadedTables(spark, root or f"{shared_dir(spark)}/starforge/range-{uuid.uuid4().hex[:12]}")
    return copy_range(store, staging_frames(Tables(spark, base_dir)), start, end)


def _range_count_sql(table: str) -> str:
    date = f"CAST({RANGE_DATE_COLUMNS.get(table, 'extract_date')} AS TIMESTAMP)"
    within = f"{date} BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-09-01 00:00:00'"
    return (f"SELECT '{table}' AS source_table, count(*) FILTER (WHERE {within}) AS copied_rows, "
            f"count(*) FILTER (WHERE NOT coalesce({within}, false)) AS left_rows, "
            f"min({date}) FILTER (WHERE {within}) AS first_date, max({date}) FILTER (WHERE {within}) AS last_date "
            f"FROM {table}")


STAGING_RANGE_INGEST_MANY_SQL = " UNION ALL ".join(_range_count_sql(t) for t in STAGING_TABLES)


def staging_range_delete(spark: SparkSession, base_dir: str, start: str = WINDOW_START,
                         end: str = WINDOW_END) -> DataFrame:
    """Delete staged orders dated from ``start`` to ``end`` (rows without a date
    stay): rewrite the table and report the deleted count, observed in the
    same pass that writes the survivors."""
    tables, ws = Tables(spark, base_dir), Workspace(spark, label="range_delete")
    seen = Observation("range_delete")
    stg = tables.stg_orders.observe(
        seen, F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(in_range("order_date", start, end), 1)).alias("deleted_rows"))
    kept = ws.save("stg_orders", range_survivors(stg, "order_date", start, end))
    _report(ws, "range_delete", seen.get)
    return kept.select("raw_id", "order_id", "order_date", "customer_id", "freight", "loaded_at")


STAGING_RANGE_DELETE_SQL = """
SELECT raw_id, order_id, order_date, customer_id, freight, loaded_at FROM stg_orders
WHERE NOT coalesce(order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00', false)
"""

PHOTO_PATH_WIDTH = 200


def staging_string_truncate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut employee photo paths to their declared width of 200 characters."""
    stg = Tables(spark, base_dir).stg_employees
    return truncate_strings(stg, {"photo_path": PHOTO_PATH_WIDTH}).select("raw_id", "employee_id", "photo_path")


STAGING_STRING_TRUNCATE_SQL = "SELECT raw_id, employee_id, substr(photo_path, 1, 200) AS photo_path FROM stg_employees"


def staging_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile every column of the ten staging tables."""
    profiles = [profile_columns(rows).select(F.lit(name).alias("table_name"), "*")
                for name, rows in staging_frames(Tables(spark, base_dir)).items()]
    return reduce(DataFrame.unionByName, profiles)


def _column_profile_sql(table: str, column: str, kind: str) -> str:
    length = {"string": f"max(length({column}))", "binary": f"max(octet_length({column}))"}.get(kind, "NULL")
    blank = f"count(*) FILTER (WHERE trim({column}) = '')" if kind == "string" else "0"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({column}) AS null_count, {blank} AS blank_count, count(DISTINCT {column}) AS distinct_count, "
            f"coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})), 0) AS top_count, "
            f"{length} AS max_length FROM {table}")


def _staged_columns(table: str) -> dict[str, str]:
    """Business columns and those that staging adds, with their types."""
    business = {f.name: f.dataType.simpleString() for f in STAGING_SCHEMAS[table].fields}
    loaded = "loaded_at" if table in RANGE_DATE_COLUMNS else "extract_date"
    return business | {"raw_id": "bigint", "src_file": "string", loaded: "date"}


STAGING_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(table, *column) for table in STAGING_TABLES for column in _staged_columns(table).items())
