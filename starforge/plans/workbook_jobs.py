"""Order workbooks that branches send: check their sheets and load them into staging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.expressions import ts_ntz
from starforge.operators.keys import high_water_mark
from starforge.plans.common import LOAD_AS_OF
from starforge.session import Workspace
from starforge.sources import workbook as W
from starforge.sources.staging import STAGING_SCHEMAS, Tables


def _decoded(tables: Tables, ws: Workspace) -> DataFrame:
    """Cells of all workbooks, each named ``<workbook id>/<file name>``."""
    books = tables.order_workbooks.select(F.concat_ws("/", "workbook_id", "file_name").alias("path"), "content")
    return ws.save("workbook_cells", W.decode_workbooks(books))


def workbook_sheet_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet of the workbooks: its staging table, why it can't load, its rows, and the
    number of cells with text in place of a number, which are written to a reject table."""
    tables, ws = Tables(spark, base_dir), Workspace(spark, label="workbook_sheet_check")
    cells = _decoded(tables, ws)
    sheets = ws.save("sheets", W.check_sheets(cells, STAGING_SCHEMAS))
    bad = ws.save("rejected_cells", W.text_in_number_cells(W.loadable_rows(cells, sheets), STAGING_SCHEMAS))
    counts = bad.groupBy("file", "sheet").agg(F.count(F.lit(1)).alias("bad_cells"))
    return sheets.join(counts, ["file", "sheet"], "left").select(
        F.substring_index("file", "/", 1).cast("long").alias("workbook_id"), F.col("sheet").alias("sheet_name"),
        F.col("table_name").alias("staging_table"), "reason", "data_rows",
        F.coalesce("bad_cells", F.lit(0)).alias("bad_cells"))


def workbook_staging_load(spark: SparkSession, base_dir: str, loaded_at: str = LOAD_AS_OF) -> DataFrame:
    """Convert the workbooks' rows for their staging tables, with raw ids after those staged
    already, and report rows loaded, sheets rejected and cells left out per table."""
    tables, ws = Tables(spark, base_dir), Workspace(spark, label="workbook_staging_load")
    cells = _decoded(tables, ws)
    present = W.check_sheets(cells, STAGING_SCHEMAS).where("reason IS NULL").select("table_name").distinct()
    names = sorted(r[0] for r in present.collect())  # at most the ten staging tables
    marks = {name: high_water_mark(getattr(tables, name), "raw_id") for name in names}
    load = W.load_workbooks(cells, STAGING_SCHEMAS, marks, names)
    counts = []
    for name, rows in load.tables.items():
        staged = getattr(tables, name)
        stamp = "loaded_at" if "loaded_at" in staged.columns else "extract_date"
        saved = ws.save(name, rows.withColumn(stamp, ts_ntz(loaded_at).cast(staged.schema[stamp].dataType)).select(
            *staged.columns))
        counts.append(saved.select(F.lit(name).alias("table_name"), F.lit("loaded").alias("status")))
    counts.append(ws.save("rejected_sheets", load.rejects).select("table_name", F.col("reason").alias("status")))
    if load.misfits is not None:
        counts.append(ws.save("rejected_cells", load.misfits).select("table_name", F.lit("cell left out").alias("status")))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "status").agg(
        F.count(F.lit(1)).alias("row_count"))
