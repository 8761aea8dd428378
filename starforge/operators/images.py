"""Row images: pick one row per natural key.

A staged table holds many versions of a key (re-sends, corrections, later
extracts).  Loads work on an *image*: the latest version of each key
(``latest_by_key``) or the first-seen one (``first_by_key``).

By default both find the chosen ``order_col`` value per key with a hash
aggregation (partial on the map side, so a key holding a third of all rows
sends one value per map task through the shuffle), then keep the rows
carrying it with a semi join on (key, order_col).  That join key is unique, so
a hot key spreads over many tasks.  This suits staged versions (few rows per
key).  When keys have many rows each and the per-key table is too large to
broadcast, the semi join would shuffle every row; ``method="aggregate"``
instead picks the row inside a map-side-combined aggregation.
``order_col`` must be unique within a key (a raw id is).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import deal


def _pick(df: DataFrame, keys: Sequence[str], order_col: str, highest: bool, method: str,
          tasks: int | None = None) -> DataFrame:
    keys = list(keys)
    present = None
    for k in keys:
        cond = F.col(k).isNotNull()
        present = cond if present is None else present & cond
    rows = df.where(present)
    if method == "aggregate":
        # One grouped max_by/min_by over a struct of the other columns: it
        # combines map-side, so with many rows per key almost nothing crosses
        # the network (the struct buffer makes it a sort-based aggregate).
        others = [c for c in df.columns if c not in keys]
        chooser = F.max_by if highest else F.min_by
        picked = rows.groupBy(*keys).agg(chooser(F.struct(*others), F.col(order_col)).alias("_row"))
        return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])
    if method != "semi":
        raise ValueError(f"unknown method {method!r}; expected 'semi' or 'aggregate'")
    chosen = F.max(order_col) if highest else F.min(order_col)
    best = rows.groupBy(*keys).agg(chosen.alias(order_col))
    if tasks is not None:
        best = deal(best, tasks, *keys, order_col)  # the rows follow
    return rows.join(best, [*keys, order_col], "left_semi").select(*df.columns)


def latest_by_key(df: DataFrame, keys: Sequence[str] | str, order_col: str = "raw_id",
                  method: str = "semi", tasks: int | None = None) -> DataFrame:
    """One row per non-null key: the row with the highest ``order_col``.

    ``method="semi"`` (default) suits keys with few rows each, such as staged
    versions; ``"aggregate"`` suits keys with many rows each, such as the
    lines of an item, where map-side combining leaves little to shuffle.
    ``tasks``: the number of tasks to join a large table in, if the session has fewer."""
    return _pick(df, [keys] if isinstance(keys, str) else keys, order_col, True, method, tasks)


def first_by_key(df: DataFrame, keys: Sequence[str] | str, order_col: str = "raw_id",
                 method: str = "semi") -> DataFrame:
    """One row per non-null key: the row with the lowest ``order_col`` (see
    ``latest_by_key`` for ``method``)."""
    return _pick(df, [keys] if isinstance(keys, str) else keys, order_col, False, method)


def extract_image(staging: DataFrame, key: str, extract_date, date_col: str = "extract_date") -> DataFrame:
    """Image of one extract: its rows with a non-null key, the highest raw id per key."""
    rows = staging.where(F.col(date_col) == F.lit(extract_date))
    return latest_by_key(rows, key)


def extract_dates(staging: DataFrame, date_col: str = "extract_date") -> list:
    """Distinct extract dates in ascending order.

    One value per extract (a handful per year), so collecting them is bounded;
    the data itself never reaches the driver.
    """
    return [r[0] for r in staging.select(date_col).distinct().orderBy(date_col).collect()]
