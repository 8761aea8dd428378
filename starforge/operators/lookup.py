"""Equi-join lookups: natural keys to surrogate keys, parents, lineage gates,
and the anti/semi joins that make loads incremental.

NULL keys never match.  Lookup sides are projected to the two columns the join
needs; the planner (with adaptive execution) broadcasts them when their runtime
size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyLookup:
    """Resolve ``column`` of the rows against ``dim_key`` of ``dim``.

    ``out`` receives the dimension's ``sk`` (NULL on a miss).  ``normalize``
    maps both sides before matching, e.g. to ignore case.
    """

    column: str
    dim: DataFrame
    dim_key: str
    sk: str
    out: str
    normalize: Callable[[Column], Column] | None = None


def key_lookup(rows: DataFrame, lookups: Sequence[KeyLookup], spread_by: str | None = None) -> DataFrame:
    """Left-join each lookup in turn, adding one surrogate-key column per lookup.

    With ``spread_by`` (a column unique per row, such as a raw id), rows whose
    key is NULL get a salt derived from it, so that in a shuffled join they are
    spread over many partitions instead of all hashing to one; the dimension
    side carries salt 0 and NULL never matches, so results are unchanged.
    """
    out = rows
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for i, lk in enumerate(lookups):
        jk, salt = f"_lk{i}", f"_ls{i}"
        if lk.normalize is None:
            # The natural key is unique in a dimension: no fan-out.
            side = lk.dim.select(F.col(lk.dim_key).alias(jk), F.col(lk.sk).alias(lk.out))
            probe = F.col(lk.column)
        else:
            # Several stored keys may normalise alike; keep one surrogate each.
            side = (
                lk.dim.select(lk.normalize(F.col(lk.dim_key)).alias(jk), F.col(lk.sk))
                .groupBy(jk)
                .agg(F.min(lk.sk).alias(lk.out))
            )
            probe = lk.normalize(F.col(lk.column))
        cond = probe == F.col(jk)
        if spread_by is not None:
            # Derived from the data (0 for every dimension row) rather than a
            # literal, so the optimizer keeps it as a join key and hashes on it.
            side = side.withColumn(salt, F.col(jk).isNull().cast("long"))
            spread = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(partitions)) + 1
            out = out.withColumn(f"{salt}_p", F.when(F.col(lk.column).isNull(), spread).otherwise(F.lit(0).cast("long")))
            cond = cond & (F.col(f"{salt}_p") == F.col(salt))
        out = out.join(side, cond, "left").drop(jk, salt, f"{salt}_p")
    return out


def parent_lookup(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Keep children whose reference has a parent (inner semantics, no fan-out)."""
    keys = parent.select(F.col(parent_col).alias("_pk"))
    return child.join(keys, F.col(child_col) == F.col("_pk"), "left_semi")


def lineage_gate(staging: DataFrame, registry: DataFrame, table_name: str) -> DataFrame:
    """Admit only staging rows registered under ``table_name``."""
    reg = registry.where(F.col("staging_table_name") == F.lit(table_name)).select(
        F.col("staging_raw_id").alias("_rid")
    )
    return staging.join(reg, F.col("raw_id") == F.col("_rid"), "left_semi")


def new_keys(source: DataFrame, target: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key is not in ``target`` (NOT EXISTS)."""
    keys = [key] if isinstance(key, str) else list(key)
    return source.join(target.select(*keys).distinct(), keys, "left_anti")


def new_pairs(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Composite-key NOT EXISTS."""
    return new_keys(source, target, list(keys))
