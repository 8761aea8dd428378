"""Near-duplicate vectors: an exact join on cosine similarity within each label.

Unit vectors are rotated and split into blocks of dimensions.  If two vectors are
close as a whole, then in at least one block they are within that block's share
of the squared distance.  So each block is joined by range on its own coordinates,
and only vectors with a partner there are fetched whole and verified.

Equal vectors are one node.  Tasks return how many links each node has and the
few links that join clusters, never all pairs.
"""

from __future__ import annotations

import functools
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.session import Workspace

BLOCK_DIMENSIONS = 8
GRID_DIMENSIONS = 3
# Vectors that are compared together, by their coordinates in a block and whole.
NARROW_MEETING, MEETING = 20_000, 2_000
# Points that are compared without being split further.
LEAF = 200


@functools.cache
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads every vector's length over all blocks."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))[0]


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _blocks(dimensions: int, cosine: float) -> list[tuple[slice, float]]:
    """Each block's dimensions and its share of the squared distance, in proportion to their number."""
    cuts = [*range(0, dimensions, BLOCK_DIMENSIONS), dimensions]
    whole = 2 - 2 * cosine + 1e-9
    return [(slice(a, b), whole * (b - a) / dimensions) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _grid_places(unit: np.ndarray, cosine: float):
    """Yields block, members, their coordinates, cells and steps, for every step to a lower cell.

    Cells are twice as wide as the block's radius.  A vector also goes to the
    next lower cell where that is within the radius, so two vectors in range meet
    in the lower of their cells in every dimension.  ``step`` has a bit for each
    dimension in which the vector is a guest; in the cell that counts for a pair,
    no dimension has two guests.
    """
    turned = unit @ rotation(unit.shape[1])
    for block, (dims, budget) in enumerate(_blocks(unit.shape[1], cosine)):
        at = turned[:, dims]
        places = at[:, :GRID_DIMENSIONS] / (2 * np.sqrt(budget))
        own = np.floor(places).astype(np.int64)
        near = places - own <= 0.5 + 1e-9
        for step in np.ndindex(*(2,) * own.shape[1]):
            members = np.flatnonzero((near | ~np.array(step, bool)).all(axis=1))
            bits = sum(bit << i for i, bit in enumerate(step))
            yield block, members, at[members], _code(own[members] - np.array(step)), np.full(len(members), bits)


def _code(cells: np.ndarray) -> np.ndarray:
    code = np.zeros(len(cells), np.int64)
    for column in cells.T:
        code = code * (1 << 20) + column + (1 << 19)
    return code


def _leaves(points: np.ndarray, radius: float):
    """Groups of points, by number; any two points within the radius are together in one of them."""
    todo = [np.arange(len(points))]
    while todo:
        some = todo.pop()
        if len(some) > LEAF:
            own = points[some]
            along = own[:, own.std(axis=0).argmax()]
            middle = np.median(along)
            halves = some[along <= middle + radius / 2], some[along >= middle - radius / 2]
            if max(map(len, halves)) < 0.8 * len(some):
                todo += halves
                continue
        yield some


def have_partner(at: np.ndarray, cell: np.ndarray, step: np.ndarray, part: np.ndarray | None, budget: float) -> np.ndarray:
    """Whether each point has another within the squared distance ``budget`` in a cell that counts for both.

    With ``part``, only partners from another part are looked for.
    """
    # Coordinates come in single precision.  One more keeps cells apart.
    budget, number = budget + 1e-5, np.unique(cell, return_inverse=True)[1]
    at = np.column_stack([at, 2 * np.sqrt(budget) * number])
    found, squares = np.zeros(len(at), bool), (at**2).sum(axis=1)
    for some in _leaves(at, np.sqrt(budget)):
        for a in range(0, len(some), 256):
            own = some[a : a + 256]
            close = squares[own, None] + squares[some] - 2 * at[own] @ at[some].T <= budget
            close[np.arange(len(own)), a + np.arange(len(own))] = False
            close &= (step[own, None] & step[some]) == 0
            if part is not None:
                close &= part[own, None] != part[some]
            found[own] |= close.any(axis=1)
    return found


_TASK = ["dimensions", "block", "low", "high", "task"]


def _dealt(placed: DataFrame, size: int, rows: int) -> DataFrame:
    """Deals cells out to tasks of about ``size`` rows, where a block has ``rows`` rows in all.

    A larger cell is cut into parts, each pair of parts is a task, and each row goes to
    every pair with its own part.
    """
    cell = ["dimensions", "block", "cell"]
    parts = placed.groupBy(*cell).agg(F.ceil(F.count("*") / size).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, mine).alias("low"), F.greatest(p, mine).alias("high"))
    )
    task = F.when(F.col("parts") == 1, F.pmod("cell", F.lit(1 + rows // size))).otherwise(F.col("cell"))
    met = placed.join(parts, cell).withColumn("part", mine).withColumn("task", task)
    return met.withColumn("pair", F.explode(pairs)).select("*", "pair.*").drop("pair", "parts")


def range_candidates(nodes: DataFrame, cosine: float) -> DataFrame:
    """Where vectors have a partner within a block's range: ``node``, ``mark``, ``dimensions``, ``block``, ``cell``, ``step``.

    ``cell`` is a number for the label and the place on the block's grid.  ``nodes`` has ``node``, ``mark``, ``label`` and the vector ``v``.  Only the block's own
    coordinates are shuffled.
    """
    kind = nodes.schema["label"].dataType.simpleString()
    names = ["node", "mark", "label", "dimensions", "block", "cell", "step", "at"]

    def place(batches):
        for batch in batches:
            lengths = batch.column("v").value_lengths().to_numpy()
            for dimensions in np.unique(lengths).tolist():
                some = batch.filter(pa.array(lengths == dimensions))
                for block, members, at, cell, step in _grid_places(_matrix(some.column("v"), dimensions), cosine):
                    placed = some.select(names[:3]).take(pa.array(members))
                    ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * at.shape[1])
                    points = pa.ListArray.from_arrays(ends, pa.array(at.astype(np.float32).ravel()))
                    same = [pa.array(np.full(len(members), value)) for value in (dimensions, block)]
                    yield pa.RecordBatch.from_arrays([*placed.columns, *same, pa.array(cell), pa.array(step), points], names)

    placed = nodes.select("node", "mark", "label", "v").mapInArrow(
        place, f"node long, mark long, label {kind}, dimensions long, block long, cell long, step long, at array<float>"
    )

    placed = placed.withColumn("cell", F.xxhash64("label", "cell")).drop("label")

    def keep(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        column = lambda name: rows[name].to_numpy()
        dimensions, block, low, high = (int(column(c)[0]) for c in _TASK[:4])
        at = rows["at"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        budget = _blocks(dimensions, cosine)[block][1]
        found = have_partner(at, column("cell"), column("step"), column("part") if low != high else None, budget)
        return rows.select(["node", "mark", "dimensions", "block", "cell", "step"]).filter(pa.array(found))

    # A vector has between one and 2 ** GRID_DIMENSIONS places in a block, 3.4 on average.
    met = _dealt(placed, NARROW_MEETING, 4 * nodes.count()).groupBy(*_TASK)
    return met.applyInArrow(keep, "node long, mark long, dimensions long, block long, cell long, step long").distinct()


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Every vector with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of the same label with at least this
    cosine similarity, ``component_id`` is the smallest key reachable over such
    links, and ``kept`` marks the vector that has it.  The cosine is computed in
    double precision on whole vectors; no pair is missed.

    Vectors with a null label, and vectors that are null, empty, zero or hold null
    or non-finite components, link with nothing, as do vectors of different
    length.  The key must be an integer; rows with a null key have a null
    component.  Other columns are ignored.  An empty table gives an empty result.
    """
    work = Workspace(vectors.sparkSession, label="near-vectors")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False))
    nodes = rows.where(good).groupBy("label", "v").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    # A key that repeats can stand for several vectors; the mark tells them apart.
    nodes = work.save("nodes", nodes.withColumn("mark", F.xxhash64("label", "v")))
    near = work.save("near", range_candidates(nodes, cosine))
    met = _dealt(near.join(nodes.drop("label"), ["node", "mark"]), MEETING, near.count())

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell").combine_chunks()
        column = lambda name: rows[name].to_numpy()
        dimensions, block, low, high = (int(column(c)[0]) for c in _TASK[:4])
        unit = _matrix(rows["v"].combine_chunks(), dimensions)
        turned, blocks = unit @ rotation(dimensions), _blocks(dimensions, cosine)
        node, copies, part, step = column("node"), column("copies"), column("part"), column("step")
        n_links, cluster, joins = np.zeros(len(node), np.int64), np.arange(len(node)), []
        cells = np.append(np.unique(column("cell"), return_index=True)[1], len(node)).tolist()
        for a, b, first in ((a, min(a + 256, end), start) for start, end in pairwise(cells) for a in range(start, end, 256)):
            # Each vector with those before it in its cell.
            linked = (unit[a:b] @ unit[first:b].T >= cosine) & (np.arange(a, b)[:, None] > np.arange(first, b))
            if low != high:
                linked &= part[a:b, None] != part[first:b]
            if not linked.any():
                continue
            # Of all cells where a pair meets, the first block in range and the cell without common guests count it.
            linked &= (step[a:b, None] & step[first:b]) == 0
            for dims, budget in blocks[: block + 1]:
                x, y = turned[a:b, dims], turned[first:b, dims]
                in_range = (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T <= budget
                linked &= in_range if dims == blocks[block][0] else ~in_range
            n_links[a:b] += linked @ copies[first:b]
            n_links[first:b] += copies[a:b] @ linked
            for i in np.flatnonzero(linked.any(axis=1)):
                for root in np.unique(cluster[first:b][linked[i]]):
                    if root != cluster[a + i]:
                        joins.append((a + i, root))
                        cluster[cluster == root] = cluster[a + i]
        some = np.flatnonzero(n_links)
        ends = np.array(joins, np.int64).reshape(-1, 2)
        return pa.table({
            "a": np.append(node[some], node[ends[:, 0]]), "b": np.append(node[some], node[ends[:, 1]]),
            "n": np.append(n_links[some], np.zeros(len(ends), np.int64)),
        })

    met = met.groupBy(*_TASK).applyInArrow(compare, "a long, b long, n long")
    found = work.save("found", met)
    counts = found.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "node")
    roots = connected_components(found.select("a", "b"), work).withColumnRenamed("id", "node")
    by_node = nodes.join(counts, "node", "left").join(roots, "node", "left").select(
        "label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("component")
    )
    linkable = rows.select("id", F.when(good, F.col("label")).alias("label"), F.when(good, F.col("v")).alias("v"))
    component = F.coalesce("component", "id")
    return linkable.join(by_node, ["label", "v"], "left").select(
        F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
