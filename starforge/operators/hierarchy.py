"""Flatten a parent-child hierarchy into (member, ancestor, depth) rows.

Level by level: the rows of depth d are joined with the parent edges to give
depth d + 1, until a level is empty.  Each row carries the path walked so
far, so a cycle stops before it repeats a member.  Each level is written out,
which keeps the plan flat however deep the hierarchy is; the number of
levels is the hierarchy's depth, not the data size.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_hierarchy(
    members: DataFrame,
    key: str,
    parent: str,
    save: Callable[[str, DataFrame], DataFrame],
    out_key: str = "employee_id",
    out_ancestor: str = "manager_id",
) -> DataFrame:
    edges = members.where(F.col(parent).isNotNull()).select(
        F.col(key).alias("_child"), F.col(parent).alias("_parent"))
    level = edges.select(
        F.col("_child").alias(out_key), F.col("_parent").alias(out_ancestor), F.lit(1).alias("depth"),
        F.array(F.col("_child"), F.col("_parent")).alias("_path"),
    ).where(F.col(out_key) != F.col(out_ancestor))
    level = save("hierarchy_level_1", level)
    levels = [level]
    depth = 1
    while level.limit(1).count() > 0:
        depth += 1
        step = level.join(edges, F.col(out_ancestor) == F.col("_child")).where(
            ~F.array_contains(F.col("_path"), F.col("_parent")))
        level = save(f"hierarchy_level_{depth}", step.select(
            out_key, F.col("_parent").alias(out_ancestor), F.lit(depth).alias("depth"),
            F.concat(F.col("_path"), F.array(F.col("_parent"))).alias("_path"),
        ))
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.drop("_path")
