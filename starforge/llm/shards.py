"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

A row's key hashes to a place on a ring, and the next virtual node clockwise
names its shard.  When that shard is full, the row goes on clockwise to the next
one with room.  With no slack, row counts differ by at most one, and adding a
shard still leaves most rows where they were.

The ring is cut into equal cells, more of them for more shards.  Only row counts
per cell come to the driver, which walks the ring once and once more for rows that
found no room; each row then needs nothing but its rank within its cell.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The ring has this power of two of cells at least.  A cell is sorted by one task, which may spill.
CELL_BITS = 11
VIRTUAL_NODES = 32

_PIECE = pa.struct([("low", pa.int64()), ("high", pa.int64()), ("shard", pa.int32()), ("slot", pa.int64())])
_PLAN = pa.schema([("cell", pa.int32()), ("first", pa.int64()), ("pieces", pa.list_(_PIECE))])


def _cell_bits(n_shards: int) -> int:
    """Two cells for each virtual node at least."""
    return max(CELL_BITS, (2 * n_shards * VIRTUAL_NODES - 1).bit_length())


def _cell(hashed: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits).cast("int")


def _ring_stops(nodes: list[tuple[int, int]], n_cells: int) -> list[tuple[int, int]]:
    """Every cell with the shard that its rows go to first, in order, from the cell and shard of all virtual nodes.

    The smallest shard wins a cell.  A shard that wins none comes second in one of
    its cells, so that the walk passes every shard.
    """
    owner, second = {}, {}
    for cell, shard in sorted(nodes):
        owner.setdefault(cell, shard)
    winners = set(owner.values())
    for cell, shard in sorted(nodes):
        if shard not in winners:
            winners.add(shard)
            second.setdefault(cell, []).append(shard)
    stops, shard = [], owner[min(owner)]
    for cell in reversed(range(n_cells)):
        shard = owner.get(cell, shard)
        stops += [(cell, other) for other in reversed(second.get(cell, []))] + [(cell, shard)]
    return stops[::-1]


def _ring_plan(counts: DataFrame, n_shards: int, slack: float) -> DataFrame:
    """For each cell: its first row's rank on the ring, and the pieces of the ring that its rows fall in.

    ``counts`` has the rows per cell.  A piece is a run of ranks that one shard
    takes, with the slot of its first row there.
    """
    spark, bits = counts.sparkSession, _cell_bits(n_shards)
    nodes = spark.range(n_shards).select(
        F.col("id").cast("int").alias("shard"), F.explode(F.sequence(F.lit(1), F.lit(VIRTUAL_NODES))).alias("v")
    ).select(_cell(F.xxhash64("shard", "v"), bits), "shard")
    stops = _ring_stops([tuple(node) for node in nodes.collect()], 1 << bits)
    # The number of cells depends on the number of shards only.
    rows = dict(sorted(tuple(row) for row in counts.select("cell", "count").collect()))
    total, upto = 0, []
    for cell, count in rows.items():
        total += count
        upto.append((cell, total))
    extra = int(Fraction(str(slack)) * total / n_shards)
    room = [total // n_shards + (shard < total % n_shards) + extra for shard in range(n_shards)]

    placed, used, pieces, reached, at = 0, [0] * n_shards, [], 0, 0
    for cell, shard in stops * 2:
        while at < len(upto) and upto[at][0] <= cell:
            reached, at = upto[at][1], at + 1
        taken = min(reached - placed, room[shard] - used[shard])
        if taken:
            pieces.append({"low": placed, "high": placed + taken, "shard": shard, "slot": used[shard]})
            placed, used[shard] = placed + taken, used[shard] + taken

    plan, start = [], 0
    for cell, end in upto:
        first = end - rows[cell]
        while pieces[start]["high"] <= first:
            start += 1
        stop = start
        while stop < len(pieces) and pieces[stop]["low"] < end:
            stop += 1
        plan.append({"cell": cell, "first": first, "pieces": pieces[start:stop]})
    return spark.createDataFrame(pa.Table.from_pylist(plan, _PLAN))


def assign_shards(rows: DataFrame, n_shards: int, key: str, slack: float = 0.0, spread: list[str] | None = None) -> DataFrame:
    """All columns of ``rows`` with ``shard`` and ``slot`` (0, 1, ... within the shard).

    With ``slack`` 0, row counts of shards differ by at most one.  With more, a
    shard may hold that share of rows above the mean, and fewer rows leave their
    first shard.  Rows that share a key stand next to each other on the ring; name
    columns in ``spread`` to deal out the rows of keys that repeat very often.
    Rows with a null key are dealt out by all their columns.  Columns already
    named ``shard`` or ``slot`` are replaced.  An empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    place = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key, *(spread or [])))
    cell = _cell(place, _cell_bits(n_shards))
    counts = rows.select(cell.alias("cell")).groupBy("cell").count()
    in_cell = Window.partitionBy(cell).orderBy(place, key, F.xxhash64(*rows.columns))
    ranked = rows.select(F.struct(*rows.columns).alias("row"), cell.alias("cell"), F.row_number().over(in_cell).alias("n"))
    # The plan has one row per cell at most, whatever the size of the table.
    planned = ranked.join(F.broadcast(_ring_plan(counts, n_shards, slack)), "cell")
    rank = F.col("first") + F.col("n") - 1
    piece = F.element_at(F.filter("pieces", lambda p: (p["low"] <= rank) & (rank < p["high"])), 1)
    return planned.select("row.*", piece["shard"].alias("shard"), (piece["slot"] + rank - piece["low"]).alias("slot"))
