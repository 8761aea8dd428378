"""Snapshot merge: compare a target table with a source snapshot by key.

``merge_classify`` is the one classifier behind every merge, slowly changing
dimension and fact refresh: a full outer join on the key labels each key
INSERT (source only), DELETE (target only), UPDATE (tracked columns differ) or
UNCHANGED.  Both sides are keyed images, so the join has no fan-out and no hot
key; it shuffles both sides once on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.expressions import change_detect

INSERT, UPDATE, DELETE, UNCHANGED = "INSERT", "UPDATE", "DELETE", "UNCHANGED"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def merge_classify(
    target: DataFrame,
    source: DataFrame,
    key: str | Sequence[str],
    tracked: Sequence[str],
    mode: str = "default",
) -> DataFrame:
    """Columns: the key, ``_t`` (target row as a struct, NULL if absent),
    ``_s`` (source row, NULL if absent), ``changed`` and ``action``."""
    keys = _keys(key)
    tcols = [c for c in target.columns if c not in keys]
    scols = [c for c in source.columns if c not in keys]
    t = target.select(*keys, F.struct(*tcols).alias("_t"))
    s = source.select(*keys, F.struct(*scols).alias("_s"))
    joined = t.join(s, keys, "full_outer")
    types = {f.name: f.dataType for f in source.schema.fields}
    changed = change_detect(
        [F.col(f"_t.{c}") for c in tracked], [F.col(f"_s.{c}") for c in tracked], [types[c] for c in tracked], mode
    )
    action = (
        F.when(F.col("_t").isNull(), F.lit(INSERT))
        .when(F.col("_s").isNull(), F.lit(DELETE))
        .when(changed, F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.withColumn("changed", F.col("_t").isNotNull() & F.col("_s").isNotNull() & changed).withColumn(
        "action", action
    )


def merge_change_feed(
    classified: DataFrame, key: str | Sequence[str], image_cols: Sequence[str]
) -> DataFrame:
    """One row per affected key: action, key, before image, after image.
    Unchanged keys emit nothing."""
    keys = _keys(key)
    before = F.when(F.col("_t").isNotNull(), F.struct(*[F.col(f"_t.{c}").alias(c) for c in image_cols]))
    after = F.when(F.col("_s").isNotNull(), F.struct(*[F.col(f"_s.{c}").alias(c) for c in image_cols]))
    return classified.where(F.col("action") != UNCHANGED).select(
        "action", *keys, before.alias("before"), after.alias("after")
    )


def merge_apply(
    classified: DataFrame,
    target_columns: Sequence[str],
    key: str | Sequence[str],
    update_columns: Sequence[str],
    delete_missing: bool = False,
) -> DataFrame:
    """The next target: inserts take source values, updates overwrite
    ``update_columns`` with source values, unchanged rows stay as stored, and
    source-absent rows are kept or (``delete_missing``) dropped.  Target
    columns the source lacks (a surrogate key, say) are NULL on inserts; the
    ``action`` column is kept so the caller can number new rows."""
    keys = _keys(key)
    rows = classified.where(F.col("action") != DELETE) if delete_missing else classified
    source_fields = set(classified.schema["_s"].dataType.fieldNames())
    update = set(update_columns)
    cols = []
    for c in target_columns:
        if c in keys:
            cols.append(F.col(c))
            continue
        from_source = F.col(f"_s.{c}") if c in source_fields else F.lit(None)
        stored = F.col(f"_t.{c}")
        is_insert = F.col("action") == INSERT
        is_update = F.col("action") == UPDATE
        if c in update:
            expr = F.when(is_insert | is_update, from_source).otherwise(stored)
        else:
            expr = F.when(is_insert, from_source).otherwise(stored)
        cols.append(expr.alias(c))
    return rows.select(*cols, "action")


def action_filter(changes: DataFrame, actions) -> DataFrame:
    """Change rows of the given kinds, e.g. only UPDATE."""
    return changes.where(F.col("action").isin(*([actions] if isinstance(actions, str) else actions)))


def unique_source(source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key for a merge: exact duplicates collapse, while a NULL
    key or two different rows for one key fail the job when it runs.

    A join would silently fan out on such input; the check is part of the
    same plan (one grouped aggregation), so it costs no separate pass.
    """
    keys = _keys(key)
    others = [c for c in source.columns if c not in keys]
    grouped = source.groupBy(*keys).agg(
        F.count_distinct(F.struct(*others)).alias("_versions") if others else F.lit(1).alias("_versions"),
        F.max(F.struct(*others)).alias("_row") if others else F.lit(None).alias("_row"))
    null_key = None
    for k in keys:
        term = F.col(k).isNull()
        null_key = term if null_key is None else null_key | term
    problem = (
        F.when(null_key, F.raise_error(F.lit("merge source has a NULL key")))
        .when(F.col("_versions") > 1, F.raise_error(F.concat(
            F.lit("merge source has conflicting rows for key "), F.to_json(F.struct(*keys)))))
    )
    # The check lives inside the first key column so it cannot be pruned away.
    first = F.coalesce(problem, F.col(keys[0])).alias(keys[0])
    out = grouped.select(first, *[F.col(k) for k in keys[1:]], *[F.col(f"_row.{c}").alias(c) for c in others])
    return out.select(*source.columns)
