"""Surrogate keys: consecutive integers after a high-water mark.

A global ``row_number()`` window would run in one task, and
``monotonically_increasing_id`` alone leaves gaps that depend on partitioning.
Instead the new rows are range-partitioned on a total order and sorted within
partitions, each row is tagged with its partition and its position in it, and
that tagged table is checkpointed (range bounds are sampled, so it must not be
recomputed).  The row count of each partition -- one number per partition,
bounded by the partition count, never by the data -- gives each partition's
offset, which becomes a literal array in the plan.  Key = high-water mark +
offset + position + 1, so keys are exactly ``start_after + 1 .. start_after +
n`` in the given order whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(
    rows: DataFrame,
    key_col: str,
    order_by: Sequence[str] | str,
    start_after: int = 0,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """``rows`` with ``key_col`` numbering them from ``start_after + 1`` in
    ``order_by`` order, and the number of rows numbered."""
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    spark = rows.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        rows.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS).cast("int"))
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1))
        .drop("_mid")
    )
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    sizes = dict(tagged.groupBy("_part").count().collect())  # one row per partition
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col("_part") + 1)
    keyed = tagged.select(
        *[F.col(c) for c in rows.columns],
        (F.lit(start_after) + offset + F.col("_pos") + 1).cast("long").alias(key_col),
    )
    return keyed, total


def assign_surrogate_keys(
    rows: DataFrame,
    key_col: str,
    order_by: Sequence[str] | str,
    start_after: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering ``rows`` from ``start_after + 1`` in ``order_by`` order.

    ``order_by`` should be a total order (a unique key) so that the numbering
    is deterministic; existing keys are never touched because only new rows are
    passed in.  The numbered rows are checkpointed in the session's checkpoint folder.
    """
    return number_rows(rows, key_col, order_by, start_after, num_partitions)[0]


def high_water_mark(dim: DataFrame | None, key_col: str, recorded: int | None = None) -> int:
    """Highest key ever issued: the recorded mark, or the table's maximum.

    After deletes, ``max(key)`` alone would let new rows reuse freed keys, so a
    recorded mark wins when it is larger.
    """
    current = 0
    if dim is not None:
        value = dim.agg(F.max(key_col)).first()[0]
        current = int(value) if value is not None else 0
    return max(current, recorded or 0)
