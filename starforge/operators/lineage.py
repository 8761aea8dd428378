"""Row lineage: which staging rows reached the warehouse, and when.

The registry holds one row per (staging table, raw id) with a load time.  It
is written partitioned by table name so that a gate on one table reads only
that table's partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.expressions import ts_ntz
from starforge.operators.lookup import new_pairs

REGISTRY_COLUMNS = ("staging_table_name", "staging_raw_id", "load_date_time")
# Ids that one of Spark's bitmaps covers.
RANGE_IDS = 32_768


def registry_rows(stagings: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """(lower-cased table name, raw id, as_of) for every row of every table."""
    parts = [
        df.select(
            F.lit(name.lower()).alias("staging_table_name"),
            F.col("raw_id").cast("long").alias("staging_raw_id"),
            ts_ntz(as_of).alias("load_date_time"),
        )
        for name, df in stagings.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lineage_register(stagings: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """Register every staged row once (a first, full registration)."""
    return registry_rows(stagings, as_of)


def full_ranges(registry: DataFrame) -> DataFrame:
    """Ranges of raw ids that a staging table has registered without a gap:
    ``staging_table_name`` and ``id_range``, the number of the range.

    Each range has 32,768 ids, one bit each.  Raw ids are registered in about the
    order they were staged, so a task meets few ranges and sends one bitmap for each.
    """
    ids = F.bitmap_construct_agg(F.bitmap_bit_position("staging_raw_id"))
    ranges = registry.groupBy("staging_table_name", _range_of("staging_raw_id")).agg(F.bitmap_count(ids).alias("n"))
    return ranges.where(F.col("n") == RANGE_IDS).drop("n")


def _range_of(raw_id: str) -> Column:
    return F.bitmap_bucket_number(raw_id).alias("id_range")


def lineage_register_new(registry: DataFrame, stagings: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """Rows to append: staged pairs not yet registered, so reruns keep the
    first load time.

    Rows in a fully registered range are known without a look at the registry's
    rows.  Only what lies in other ranges, on both sides, is joined on the
    (table, raw id) pair, so the join grows with the gaps and not with the registry.
    """
    pair = ["staging_table_name", "staging_raw_id"]
    full = full_ranges(registry)

    def beyond(rows: DataFrame) -> DataFrame:
        placed = rows.select("*", _range_of("staging_raw_id"))
        return placed.join(full, ["staging_table_name", "id_range"], "left_anti").drop("id_range")

    return new_pairs(beyond(registry_rows(stagings, as_of)), beyond(registry.select(*pair)), pair)


def lineage_link(dim: DataFrame, staging: DataFrame, business_cols: list[str], out: str = "staging_raw_id") -> DataFrame:
    """Point each dimension row at the earliest staging row with exactly its
    business values (NULL equal to NULL).

    The staging side is first reduced to one row per distinct business tuple
    (partial aggregation absorbs repeats), then joined null-safely.
    """
    earliest = staging.groupBy(*business_cols).agg(F.min("raw_id").alias("_rid"))
    cond = None
    for c in business_cols:
        term = dim[c].eqNullSafe(earliest[c])
        cond = term if cond is None else cond & term
    joined = dim.join(earliest, cond, "left")
    return joined.select(*[dim[c] for c in dim.columns if c != out], F.col("_rid").alias(out))


def load_audit(run_id: str, counts: DataFrame) -> DataFrame:
    """Per-run outcome rows from (table_name, action, row_count)."""
    return counts.select(F.lit(run_id).alias("run_id"), "table_name", "action", F.col("row_count").cast("long"))
