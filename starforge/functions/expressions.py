"""Scalar column expressions.

Everything here builds Catalyst expressions, so it stays inside whole-stage
code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English month names, January first; reports show these for month numbers 1-12.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def ts_ntz(value: str | _dt.datetime) -> Column:
    """A zone-less timestamp literal, comparable with TIMESTAMP_NTZ columns
    without a cast on the column side (so the filter reaches the scan)."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast(T.TimestampNTZType())


def normalize_key(col: Column | str) -> Column:
    """Key used for case-insensitive matching that also ignores trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def date_key(col: Column | str) -> Column:
    """Date or timestamp -> yyyymmdd integer."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def previous_day_key(col: Column | str) -> Column:
    """yyyymmdd of the day before; subtracts on the date, not on the integer."""
    c = F.col(col) if isinstance(col, str) else col
    return date_key(F.date_sub(F.to_date(c), 1))


def month_key(col: Column | str) -> Column:
    """Date or timestamp -> yyyymm integer."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_name(col: Column | str) -> Column:
    """English name of the month of a date; NULL for a NULL date."""
    c = F.col(col) if isinstance(col, str) else col
    # Spark formats dates with an English (US) locale: 'January' .. 'December'.
    return F.date_format(c, "MMMM")


def fiscal_month(col: Column | str, start_month: int = 7) -> Column:
    """1 for the fiscal year's first calendar month through 12."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.pmod(F.month(c) - start_month, F.lit(12)) + 1).cast("int")


def fiscal_year(col: Column | str, start_month: int = 7) -> Column:
    """Calendar year in which the fiscal year containing the date ends."""
    c = F.col(col) if isinstance(col, str) else col
    if start_month == 1:
        return F.year(c).cast("int")
    return (F.year(c) + F.when(F.month(c) >= start_month, 1).otherwise(0)).cast("int")


def sentinel(dtype: T.DataType) -> Column | None:
    """The value NULL stands for when comparing tracked columns.

    Strings compare as '', numbers as 0, booleans as false and dates or
    timestamps as 1900-01-01.  Other types have no sentinel.
    """
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DecimalType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit("1900-01-01 00:00:00").cast(T.TimestampNTZType())
    if isinstance(dtype, T.TimestampType):
        return F.lit("1900-01-01 00:00:00").cast(T.TimestampType())
    if isinstance(dtype, T.DateType):
        return F.lit("1900-01-01").cast(T.DateType())
    return None


def null_default(col: Column | str, dtype: T.DataType) -> Column:
    """COALESCE with the type's sentinel."""
    c = F.col(col) if isinstance(col, str) else col
    s = sentinel(dtype)
    return c if s is None else F.coalesce(c, s)


def change_detect(
    old: Sequence[Column],
    new: Sequence[Column],
    dtypes: Sequence[T.DataType],
    mode: str = "default",
) -> Column:
    """True when any tracked column differs.

    ``default``: NULL compares as its type's sentinel, so NULL <-> '' alone is no
    change.  ``ignore_case``: as default, and strings also ignore letter case and
    trailing spaces.  ``strict``: NULL differs from every value but NULL.
    """
    if not old:
        return F.lit(False)
    terms = []
    for o, n, t in zip(old, new, dtypes):
        if mode == "strict":
            terms.append(~o.eqNullSafe(n))
            continue
        a, b = null_default(o, t), null_default(n, t)
        if mode == "ignore_case" and isinstance(t, T.StringType):
            a, b = normalize_key(a), normalize_key(b)
        elif mode not in ("default", "ignore_case"):
            raise ValueError(f"unknown comparison mode {mode!r}")
        # Both sides are non-null once defaulted unless the type has no sentinel.
        terms.append(~a.eqNullSafe(b))
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def error_reason(rules: Iterable[tuple[Column, str]], otherwise: str | None = None) -> Column:
    """Searched CASE: the label of the first rule that fires."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise))


def audit_stamp(as_of: str | _dt.datetime | _dt.date, as_date: bool = False) -> Column:
    """Load time as a zone-less timestamp, or cut to a date."""
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime(as_of.year, as_of.month, as_of.day)
    stamp = ts_ntz(as_of)
    return F.to_date(stamp) if as_date else stamp


def truncate_strings(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Cut string columns to a width in characters; absent columns and
    non-string columns are left untouched."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        width = widths.get(name)
        if width is not None and isinstance(types[name], T.StringType):
            out.append(F.substring(F.col(name), 1, width).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
