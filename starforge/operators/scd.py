"""Slowly changing dimensions, types 1 to 4, applied one source snapshot at a time.

Every operator here takes the stored state and one source image (one row per
key) and returns the next state; all of them run on ``merge_classify``.
Time is an argument (``as_of``), never the clock, so a rerun of the same
extract gives the same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.expressions import audit_stamp, date_key, previous_day_key
from starforge.operators.keys import number_rows
from starforge.operators.merge import DELETE, INSERT, UNCHANGED, UPDATE, merge_apply, merge_classify


class ScdResult(NamedTuple):
    """The next state (``table``), the classification it came from, the key
    mark for the next run, and per type: the history rows to archive (type 4),
    or for type 2 the versions this run closed (``closed``) and the open
    versions after it (``current``), which together with the earlier closed
    versions make up ``table``."""

    table: DataFrame
    classified: DataFrame
    high_water_mark: int
    history: DataFrame | None = None
    closed: DataFrame | None = None
    current: DataFrame | None = None


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def empty_like(source: DataFrame, extra: Sequence[tuple[str, T.DataType]] = (), first: Sequence[tuple[str, T.DataType]] = ()) -> DataFrame:
    """An empty table with ``first`` columns, the source's columns, then ``extra``."""
    cols = [F.lit(None).cast(t).alias(n) for n, t in first]
    cols += [F.col(c) for c in source.columns]
    cols += [F.lit(None).cast(t).alias(n) for n, t in extra]
    return source.limit(0).select(*cols)


def _number_inserts(rows: DataFrame, key: str, sk: str | None, start_after: int) -> tuple[DataFrame, int]:
    """Give INSERT rows new surrogate keys after ``start_after``; returns (rows, new mark)."""
    if sk is None:
        return rows.drop("action"), start_after
    inserts = rows.where(F.col("action") == INSERT).drop("action", sk)
    others = rows.where(F.col("action") != INSERT).drop("action")
    keyed, count = number_rows(inserts, sk, key, start_after=start_after)
    return others.unionByName(keyed), start_after + count


def scd1_merge(
    table: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    sk: str | None = None,
    high_water_mark: int = 0,
    delete_missing: bool = False,
    mode: str = "default",
    materialize=None,
) -> ScdResult:
    """Type 1: overwrite changed rows in place (surrogate key kept), insert new
    keys with new surrogate keys, keep unchanged rows as stored, and delete
    source-absent keys only when ``delete_missing`` (an empty source then
    empties the table).  Deleted keys are never reused: numbering continues
    from the high-water mark.  ``materialize`` (optional) writes the
    classification and reads it back, for callers that derive several outputs
    from it."""
    classified = merge_classify(table, source, key, tracked, mode)
    if materialize is not None:
        classified = materialize(classified)
    rows = merge_apply(classified, table.columns, key, tracked, delete_missing)
    out, mark = _number_inserts(rows, key, sk, high_water_mark)
    return ScdResult(out.select(*table.columns), classified, mark)


def scd1_upsert(table: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], sk: str | None = None,
                high_water_mark: int = 0, mode: str = "default") -> ScdResult:
    """Type 1 without deletes: overwrite changed rows, insert new keys."""
    return scd1_merge(table, source, key, tracked, sk, high_water_mark, False, mode)


def scd1_sync(table: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], sk: str | None = None,
              high_water_mark: int = 0, mode: str = "default") -> ScdResult:
    """Type 1 with deletes: the table mirrors the source; an empty source empties it."""
    return scd1_merge(table, source, key, tracked, sk, high_water_mark, True, mode)


SCD2_COLUMNS = (("valid_from", T.IntegerType()), ("valid_to", T.IntegerType()), ("is_current", T.BooleanType()))


def current_rows(dim: DataFrame) -> DataFrame:
    """Open versions of a type 2 dimension."""
    return dim.where(F.col("is_current"))


def scd2_version(
    history: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    sk: str,
    as_of,
    high_water_mark: int = 0,
    mode: str = "default",
    materialize=None,
) -> ScdResult:
    """Type 2: a changed open version is closed the day before ``as_of``; changed
    and new keys get an open version from ``as_of`` with a new surrogate key;
    absent keys stay open.  Only open versions are compared, so a key whose
    versions are all closed is treated as new.  Validity bounds are inclusive
    yyyymmdd integers; a second change on one day leaves an empty interval
    (valid_to = valid_from - 1)."""
    day = _as_date(as_of)
    attrs = [c for c in history.columns if c not in (sk, key, "valid_from", "valid_to", "is_current")]
    current = current_rows(history)
    closed = history.where(~F.col("is_current"))
    classified = merge_classify(current, source.select(key, *attrs), key, tracked, mode)
    if materialize is not None:
        classified = materialize(classified)
    stored = [F.col(f"_t.{c}").alias(c) for c in history.columns if c != key]
    kept = classified.where(F.col("action").isin(UNCHANGED, DELETE)).select(key, *stored)
    # Closing a version before it started would corrupt the history: an as_of
    # earlier than the open version's start fails the job when it runs.
    closes_on = F.when(
        F.col("_t.valid_from") > date_key(F.lit(day)),
        F.raise_error(F.lit(f"as_of {day} is before the start of an open version")),
    ).otherwise(previous_day_key(F.lit(day)))
    closing = classified.where(F.col("action") == UPDATE).select(
        key,
        *[closes_on.alias(c) if c == "valid_to"
          else F.lit(False).alias(c) if c == "is_current"
          else F.col(f"_t.{c}").alias(c)
          for c in history.columns if c != key],
    )
    opening = classified.where(F.col("action").isin(INSERT, UPDATE)).select(
        key,
        *[F.col(f"_s.{c}").alias(c) for c in attrs],
        date_key(F.lit(day)).alias("valid_from"),
        F.lit(None).cast("int").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    keyed, count = number_rows(opening, sk, key, start_after=high_water_mark)
    mark = high_water_mark + count
    cols = history.columns
    open_next = kept.select(*cols).unionByName(keyed.select(*cols))
    out = closed.select(*cols).unionByName(closing.select(*cols)).unionByName(open_next)
    return ScdResult(out, classified, mark, closed=closing.select(*cols), current=open_next)


def scd3_prior(table: DataFrame, source: DataFrame, key: str, col: str, prior_col: str) -> ScdResult:
    """Type 3, one level, undated: on change the stored value moves to
    ``prior_col`` and the source value becomes current; new keys get a NULL
    prior; unchanged and absent keys are kept."""
    classified = merge_classify(table, source.select(key, col), key, [col])
    act = F.col("action")
    out = classified.select(
        key,
        F.when(act.isin(INSERT, UPDATE), F.col(f"_s.{col}")).otherwise(F.col(f"_t.{col}")).alias(col),
        F.when(act == UPDATE, F.col(f"_t.{col}")).when(act == INSERT, F.lit(None))
        .otherwise(F.col(f"_t.{prior_col}")).alias(prior_col),
    )
    return ScdResult(out.select(*table.columns), classified, 0)


def scd3_dated(table: DataFrame, source: DataFrame, key: str, cols: Sequence[str], as_of) -> ScdResult:
    """Type 3 with dates, columns tracked together: if any changes, every
    column shifts its stored value to ``<col>_prev1`` with ``<col>_prev1_valid_to``
    the day before ``as_of`` and takes the source value, changed or not."""
    day = _as_date(as_of)
    classified = merge_classify(table, source.select(key, *cols), key, list(cols))
    act = F.col("action")
    ended = F.date_sub(F.lit(day), 1)
    exprs = [F.col(key)]
    for c in cols:
        exprs.append(F.when(act.isin(INSERT, UPDATE), F.col(f"_s.{c}")).otherwise(F.col(f"_t.{c}")).alias(c))
        exprs.append(F.when(act == UPDATE, F.col(f"_t.{c}")).when(act == INSERT, F.lit(None))
                     .otherwise(F.col(f"_t.{c}_prev1")).alias(f"{c}_prev1"))
        exprs.append(F.when(act == UPDATE, ended).when(act == INSERT, F.lit(None).cast("date"))
                     .otherwise(F.col(f"_t.{c}_prev1_valid_to")).alias(f"{c}_prev1_valid_to"))
    out = classified.select(*exprs)
    return ScdResult(out.select(*table.columns), classified, 0)


def scd3_dated_empty(source: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    exprs = [F.col(key)]
    for c in cols:
        exprs += [F.col(c), F.col(c).alias(f"{c}_prev1"), F.lit(None).cast("date").alias(f"{c}_prev1_valid_to")]
    return source.limit(0).select(*exprs)


def updated_images(classified: DataFrame, key: str, cols: Sequence[str], before: bool) -> DataFrame:
    """Key plus the stored (``before``) or new values of every UPDATE row."""
    side = "_t" if before else "_s"
    return classified.where(F.col("action") == UPDATE).select(key, *[F.col(f"{side}.{c}").alias(c) for c in cols])


def scd4_before_image(
    table: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], as_of, mode: str = "default",
    materialize=None,
) -> ScdResult:
    """Type 4: upsert (type 1, no deletes) and archive the values stored
    before each update, stamped with the change time and an open valid_to."""
    result = scd1_merge(table, source, key, tracked, mode=mode, materialize=materialize)
    hist = updated_images(result.classified, key, tracked, before=True).select(
        "*", audit_stamp(_as_date(as_of)).alias("change_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return result._replace(history=hist)


def scd4_after_image(
    table: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], as_of, stamp_col: str,
    mode: str = "default", materialize=None,
) -> ScdResult:
    """Type 4: upsert and record the new values of updated rows with the run
    date in ``stamp_col``.  Callers replace the history with these rows
    (latest run only) or append them (an archive across runs)."""
    result = scd1_merge(table, source, key, tracked, mode=mode, materialize=materialize)
    hist = updated_images(result.classified, key, tracked, before=False).select(
        "*", F.lit(_as_date(as_of)).alias(stamp_col)
    )
    return result._replace(history=hist)


def scd4_cumulative(table: DataFrame, archive: DataFrame | None, source: DataFrame, key: str,
                    tracked: Sequence[str], as_of, stamp_col: str = "archive_date",
                    materialize=None) -> ScdResult:
    """Type 4 with an archive kept across runs: upsert, and add the new values
    of this run's updated rows (stamped with the run date) to the archive."""
    result = scd4_after_image(table, source, key, tracked, as_of, stamp_col, materialize=materialize)
    history = result.history if archive is None else archive.unionByName(result.history)
    return result._replace(history=history)
