"""Workbook staging: read .xlsx workbooks into staging tables.

An .xlsx file is not splittable, so decoding scales with the number of files: each one is
decoded inside a task (shared and inline strings, skipped cells, booleans).  Each sheet yields
a header record (row 0, even for an empty sheet) and one record per data row.  Checks,
conversion by column type and raw ids are then ordinary DataFrame operations.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.keys import assign_surrogate_keys

CELLS_SCHEMA = "file string, sheet string, row_number int, cells array<string>"
ROWS_PER_BATCH = 10_000

# Sheet names (trimmed, case-sensitive) and the staging table each one loads;
# 'Region' and 'Regions' both load the regions table.
SHEET_TABLES = {
    "Categories": "stg_categories",
    "Customers": "stg_customers",
    "Employees": "stg_employees",
    "OrderDetails": "stg_order_details",
    "Orders": "stg_orders",
    "Products": "stg_products",
    "Regions": "stg_regions",
    "Region": "stg_regions",
    "Shippers": "stg_shippers",
    "Suppliers": "stg_suppliers",
    "Territories": "stg_territories",
}
# Declared widths that staging cuts strings to.
STRING_WIDTHS = {"photo_path": 200}

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# What decoding raises on a file that is cut off, damaged or lacks a part.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError, RuntimeError)
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_LAST_SERIAL_DAY = 2958465  # 9999-12-31


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _number_text(text: str) -> str:
    """Excel stores numbers as doubles: write integral values without a
    fraction ('2.0' -> '2') so they convert to integer columns."""
    try:
        value = float(text)
    except ValueError:
        return text
    if value.is_integer() and abs(value) < 2**53 and ("." in text or "e" in text.lower()):
        return str(int(value))
    return text


def _nodes(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements of this tag in one part of the file, one at a time; each is forgotten once the next is read."""
    with archive.open(part) as source:
        parents = []
        for event, node in ElementTree.iterparse(source, events=("start", "end")):
            if event == "start":
                parents.append(node)
                continue
            parents.pop()
            if node.tag == f"{{{_NS['m']}}}{tag}":
                yield node
                parents[-1].clear()


def _cells(row: ElementTree.Element, shared: list[str]) -> list:
    values = {}
    for i, c in enumerate(row.iterfind("m:c", _NS)):
        idx = _col_index(c.get("r")) if c.get("r") else i
        kind, v = c.get("t"), c.find("m:v", _NS)
        if kind == "inlineStr":
            values[idx] = _text(c)
        elif v is None or v.text is None:
            continue
        elif kind == "s":
            values[idx] = shared[int(v.text)]
        elif kind == "b":
            values[idx] = "true" if v.text.strip() == "1" else "false"
        elif kind in ("str", "e"):
            values[idx] = v.text
        else:
            values[idx] = _number_text(v.text)
    return [values.get(i) for i in range(max(values) + 1 if values else 0)]


def decode_xlsx(content: bytes) -> Iterator[tuple[str, int, list]]:
    """Yield (sheet, row_number, cells) for every sheet: the header as row 0
    (empty for an empty sheet), then data rows by their distance from it.  Dates stay serial day numbers.

    Rows are read one by one; only the file and its shared strings are held in memory."""
    z = zipfile.ZipFile(io.BytesIO(content))
    names = set(z.namelist())
    shared = [_text(si) for si in _nodes(z, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in names else []
    rels = {}
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")):
            target = rel.get("Target").lstrip("/")
            rels[rel.get("Id")] = target if target.startswith("xl/") else f"xl/{target}"
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    for sheet in book.iterfind("m:sheets/m:sheet", _NS):
        header = position = None
        for row in _nodes(z, rels[sheet.get(_REL)], "row"):
            position = int(row.get("r") or (1 if position is None else position + 1))
            header = position if header is None else header
            yield sheet.get("name"), position - header, _cells(row, shared)
        if header is None:
            yield sheet.get("name"), 0, []


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frame = lambda rows: pd.DataFrame(rows, columns=["file", "sheet", "row_number", "cells"])
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            content = bytes(content or b"")
            try:
                # A damaged file must not leave half its rows, so it is read to the end before any row goes out.
                for _ in decode_xlsx(content):
                    pass
            except _UNREADABLE:
                yield frame([(path, None, 0, None)])
                continue
            rows = decode_xlsx(content)
            while some := [(path, *row) for row in islice(rows, ROWS_PER_BATCH)]:
                yield frame(some)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Cells of every sheet of the workbooks in ``files`` (path, content); a file that
    can't be decoded as a whole gives one row without a sheet."""
    return files.select("path", "content").mapInPandas(_decode_batches, CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cells of every sheet of every workbook under ``folder`` (recursively)."""
    return decode_workbooks(spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                            .option("recursiveFileLookup", "true").load(folder))


def _lookup(values: dict) -> Column:
    """A literal map of a fixed, short dictionary."""
    return F.create_map(*[v if isinstance(v, Column) else F.lit(v) for item in values.items() for v in item])


def _plain(name) -> Column:
    """A header or column name without case and underscores: 'CustomerID' matches 'customer_id'."""
    return F.lower(F.replace(name, F.lit("_"), F.lit("")))


def _filled_width(cells: str) -> Column:
    """Position of the last filled cell, 0 if there is none."""
    ends = F.transform(cells, lambda c, i: F.when(F.trim(c) != "", i + 1).otherwise(0))
    return F.coalesce(F.array_max(ends), F.lit(0))


def check_sheets(cells: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per sheet: its staging table, the staging column of each header, the rows with
    data, and the first reason why it can't load (NULL if it can)."""
    columns = _lookup({t: _lookup({f.replace("_", ""): f for f in s.fieldNames()}) for t, s in schemas.items()})
    headers = cells.where("row_number = 0").select(
        "file", "sheet", _lookup(SHEET_TABLES)[F.trim("sheet")].alias("table_name"),
        F.slice("cells", F.lit(1), _filled_width("cells")).alias("header"))
    named = headers.withColumn("names", F.transform("header", _plain)).withColumn(
        "columns", F.transform("names", lambda h: columns[F.col("table_name")][h]))
    sizes = cells.where("row_number > 0").withColumn("width", _filled_width("cells")).groupBy("file", "sheet").agg(
        F.count(F.when(F.col("width") > 0, 1)).alias("data_rows"), F.max("width").alias("widest"))
    sheets = named.join(sizes, ["file", "sheet"], "left").withColumn("data_rows", F.coalesce("data_rows", F.lit(0)))
    has_region = F.coalesce(F.array_contains("columns", "region_id"), F.lit(False))
    reason = (
        F.when(F.col("sheet").isNull(), "unreadable")
        .when(F.col("table_name").isNull(), "unknown sheet")
        .when(F.col("data_rows") == 0, "empty")
        .when(F.exists("header", lambda h: F.coalesce(F.trim(h), F.lit("")) == ""), "blank header")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "repeated header")
        .when((F.col("table_name") == "stg_regions") & ~has_region, "missing RegionID")
        .when(F.exists("columns", lambda c: c.isNull()), "unknown column")
        .when(F.col("widest") > F.size("header"), "long row")
    )
    return sheets.select("file", "sheet", "table_name", "columns", "data_rows", reason.alias("reason"))


def loadable_rows(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Data rows of the sheets without a reason against them, with table and column names."""
    good = sheets.where("reason IS NULL").select("file", "sheet", "table_name", "columns")
    return cells.where("row_number > 0").join(good, ["file", "sheet"]).where(_filled_width("cells") > 0)


def text_in_number_cells(rows: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """Cells of number and date columns that hold text other than a number, with their place."""
    numeric = [f"{t}.{f.name}" for t, s in schemas.items() for f in s.fields
               if isinstance(f.dataType, (T.NumericType, T.DateType, T.TimestampNTZType))]
    placed = rows.select("file", "sheet", "row_number", "table_name", "cells",
                         F.posexplode("columns").alias("position", "column_name"))
    value = F.get("cells", F.col("position"))
    return placed.where(F.concat_ws(".", "table_name", "column_name").isin(numeric)).where(
        (F.trim(value) != "") & ~value.rlike(_NUMBER)).select(
        "file", "sheet", (F.col("row_number") + 1).alias("sheet_row"), (F.col("position") + 1).alias("sheet_column"),
        "column_name", value.alias("value"))


def _convert(raw: Column, kind: T.DataType) -> Column:
    """A cell's text as a column type (NULL if it doesn't fit); numbers in date columns are serial days."""
    if not isinstance(kind, (T.DateType, T.TimestampNTZType)):
        return raw.try_cast(kind)
    days = F.when(raw.rlike(_NUMBER), raw.try_cast("double"))
    seconds = F.when(days.between(0, _LAST_SERIAL_DAY), F.round(days * 86400, 6)).cast("decimal(18,6)")
    stamp = F.lit("1899-12-30").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.when(raw.rlike(_NUMBER), stamp.cast(kind)).otherwise(raw.try_cast(kind))


def sheet_rows(valid: DataFrame, table: str, schema: T.StructType, widths: dict[str, int] = STRING_WIDTHS,
               file_col: str = "src_file") -> DataFrame:
    """Rows of one staging table, converted by column name to its types (missing columns and
    blank cells NULL), strings cut to declared widths, with the workbook's file name and sheet
    position kept for ordering.  ``misfits`` lists the cells that hold a value but didn't convert."""
    rows = valid.where(F.col("table_name") == table).select(
        "file", "sheet", "row_number", F.map_from_arrays(
            "columns", F.transform("columns", lambda c, i: F.get("cells", i))).alias("_m"))
    cols, misfits = [], []
    for f in schema.fields:
        raw = F.when(F.col("_m")[f.name] != "", F.col("_m")[f.name])
        value = _convert(raw, f.dataType)
        misfits.append(F.when(raw.isNotNull() & value.isNull(), F.struct(
            F.lit(f.name).alias("column_name"), raw.alias("value"))))
        if f.name in widths and isinstance(f.dataType, T.StringType):
            value = F.substring(value, 1, widths[f.name])
        cols.append(value.alias(f.name))
    return rows.select(*cols, F.regexp_extract("file", r"([^/]+)$", 1).alias(file_col), "file", "sheet",
                       "row_number", F.array_compact(F.array(*misfits)).alias("misfits"))


def staging_append(rows: DataFrame, start_after: int) -> DataFrame:
    """Give appended rows raw ids after ``start_after`` in (file, sheet, row) order."""
    return assign_surrogate_keys(rows, "raw_id", ["file", "sheet", "row_number"], start_after=start_after)


class WorkbookLoad(NamedTuple):
    """Rows to append per staging table, the sheets that can't load, and the cells left out of loaded rows."""

    tables: dict[str, DataFrame]
    rejects: DataFrame
    misfits: DataFrame | None


def load_workbooks(cells: DataFrame, schemas: dict[str, T.StructType], marks: dict[str, int] | None = None,
                   only: list[str] | None = None) -> WorkbookLoad:
    """Check the sheets of decoded workbooks and convert those that can load into rows to
    append to each staging table (``schemas`` maps table name to its columns, without
    raw id or file name), numbered after each table's raw-id mark.  ``only`` names the tables to convert (default: all).

    Pass ``cells`` already written out: every table reads them again."""
    sheets = check_sheets(cells, schemas)
    rows = loadable_rows(cells, sheets)
    tables, misfits = {}, None
    for table in schemas if only is None else only:
        keyed = staging_append(sheet_rows(rows, table, schemas[table]), (marks or {}).get(table, 0))
        left_out = keyed.select(F.lit(table).alias("table_name"), "raw_id", "file", "sheet", "row_number",
                                F.inline("misfits"))
        misfits = left_out if misfits is None else misfits.unionByName(left_out)
        tables[table] = keyed.drop("file", "sheet", "row_number", "misfits")
    rejects = sheets.where("reason IS NOT NULL").select("file", "sheet", "table_name", "reason")
    return WorkbookLoad(tables, rejects, misfits)
