"""Date-range movement of staged rows: copy a range out, or delete it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.expressions import ts_ntz


def in_range(col: str, start: str, end: str) -> F.Column:
    """Inclusive range on a timestamp column; NULL for a NULL date."""
    return F.col(col).between(ts_ntz(start), ts_ntz(end))


def range_rows(source: DataFrame, date_col: str, start: str, end: str) -> DataFrame:
    """Rows dated within [start, end]; rows without a date are not selected."""
    return source.where(in_range(date_col, start, end))


def range_survivors(table: DataFrame, date_col: str, start: str, end: str) -> DataFrame:
    """The table after deleting the range: rows outside it and rows without a date."""
    return table.where(~F.coalesce(in_range(date_col, start, end), F.lit(False)))


def range_ingest(target: DataFrame | None, source: DataFrame, date_col: str, start: str, end: str) -> DataFrame:
    """The target after appending the source rows dated within [start, end]."""
    rows = range_rows(source, date_col, start, end)
    return rows if target is None else target.unionByName(rows)


def range_delete(table: DataFrame, date_col: str, start: str, end: str) -> DataFrame:
    """The table after deleting rows dated within [start, end]; undated rows survive."""
    return range_survivors(table, date_col, start, end)
