"""Approximate nearest neighbours by inner product: a navigable small-world graph per shard.

Distinct vectors are dealt to shards of bounded size.  Each shard's graph has
layers: the lowest holds all vectors, each higher one a fraction of the layer below.
A search walks down from the top and keeps a beam of the best vectors
found on the lowest layer.  Every query visits every shard; the shards' results
are merged.  Searches and insertions run in numpy for many vectors at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import Workspace

# Links of a vector on a higher layer; the lowest layer has twice as many.
LINKS = 16
# Vectors that an insertion considers as neighbours, and that a search keeps.
BUILD_BEAM = 64
SEARCH_BEAM = 128
# Vectors of a shard, and queries that one task runs on it.
SHARD_ROWS = 10_000
QUERY_ROWS = 10_000
_TOGETHER = 500  # searches that advance in step
_EXPANDED = 4  # vectors whose neighbours one step looks at, per search


class SmallWorld:
    """The graph of one shard.

    ``points`` are in order of their top layer, highest first, so a layer holds the
    first so many of them.  ``layers`` has an array per layer, lowest first, with a
    row of neighbours for each point and -1 where there are fewer.
    """

    def __init__(self, points: np.ndarray, layers: list[np.ndarray]):
        self.points, self.layers = points, layers

    @classmethod
    def build(cls, points: np.ndarray) -> SmallWorld:
        """Insert all points, in batches no larger than what is there already."""
        n, sizes = len(points), [len(points)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        layers = [np.full((size, LINKS if up else 2 * LINKS), -1, np.int32) for up, size in enumerate(sizes)]
        graph, start = cls(points, layers), 1
        while start < n:
            level = max(up for up, size in enumerate(sizes) if start < size)
            stop = min(start + min(start, _TOGETHER), sizes[level])
            graph._insert(start, stop, level)
            start = stop
        return graph

    def _insert(self, start: int, stop: int, level: int) -> None:
        new = np.arange(start, stop)
        queries = self.points[new]
        among = queries @ queries.T
        np.fill_diagonal(among, -np.inf)
        most = min(BUILD_BEAM // 2, len(new) - 1)
        mates = np.argpartition(-among, most, axis=1)[:, :most] if most else np.zeros((len(new), 0), np.int64)
        entry = self._descend(queries, level)
        for up in range(level, -1, -1):
            found, _ = self._beam(queries, entry, up, BUILD_BEAM)
            entry = found[:, :1]
            near = self._choose(new, np.concatenate([found, mates + start], axis=1), self.layers[up].shape[1])
            self.layers[up][start:stop] = near
            self._link_back(new, near, up)

    def _choose(self, of: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates, those nearer to the point than to one already chosen, then the nearest others."""
        chosen = np.full((len(of), most), -1, np.int32)
        for a in range(0, len(of), _TOGETHER):
            some = candidates[a : a + _TOGETHER]
            vectors = self.points[some]
            near = np.einsum("ijk,ik->ij", vectors, self.points[of[a : a + _TOGETHER]])
            near[some < 0] = -np.inf
            order = np.argsort(-near, axis=1, kind="stable")
            near, some = np.take_along_axis(near, order, 1), np.take_along_axis(some, order, 1)
            vectors = np.take_along_axis(vectors, order[:, :, None], 1)
            between = vectors @ vectors.transpose(0, 2, 1)
            kept = np.zeros(some.shape, bool)
            for j in range(some.shape[1]):
                kept[:, j] = ~(kept[:, :j] & (between[:, j, :j] > near[:, j, None])).any(axis=1)
            order = np.argsort(~kept & (some >= 0) | 2 * (some < 0), axis=1, kind="stable")[:, :most]
            picked = np.take_along_axis(some, order, 1)
            chosen[a : a + _TOGETHER, : picked.shape[1]] = picked
        return chosen

    def _link_back(self, new: np.ndarray, near: np.ndarray, up: int) -> None:
        """Give the new points' neighbours a link to them; where there is no room, choose anew."""
        layer = self.layers[up]
        source, target = np.repeat(new, near.shape[1])[near.ravel() >= 0], near.ravel()[near.ravel() >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        whose, first, count = np.unique(target, return_index=True, return_counts=True)
        # Points that very many new ones chose take them in turns, so that none is left out.
        for turn in range(0, int(count.max(initial=0)), LINKS):
            waiting = count > turn
            at = first[waiting, None] + turn + np.arange(LINKS)
            inside = at < (first + count)[waiting, None]
            incoming = np.where(inside, source[np.minimum(at, len(source) - 1)], -1)
            points = whose[waiting]
            old = layer[points]
            incoming[(incoming[:, :, None] == old[:, None, :]).any(axis=2)] = -1
            both = np.concatenate([old, incoming], axis=1)
            full = (both >= 0).sum(axis=1) > layer.shape[1]
            free = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)
            layer[points[~full]] = free[~full, : layer.shape[1]]
            layer[points[full]] = self._choose(points[full], both[full], layer.shape[1])

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """A point near each query on the layer above ``level``."""
        entry = np.zeros((len(queries), 1), np.int64)
        for up in range(len(self.layers) - 1, level, -1):
            entry = self._beam(queries, entry, up, 8)[0][:, :1]
        return entry

    def _beam(self, queries: np.ndarray, entry: np.ndarray, up: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best points found on a layer for each query, best first, and their inner products."""
        layer, rows = self.layers[up], np.arange(len(queries))[:, None]
        ids = np.full((len(queries), width), -1, np.int64)
        score = np.full(ids.shape, -np.inf, self.points.dtype)
        ids[:, 0], score[:, 0] = entry[:, 0], np.einsum("ij,ij->i", self.points[entry[:, 0]], queries)
        seen, expanded = np.zeros((len(queries), len(layer)), bool), np.zeros(ids.shape, bool)
        seen[rows, entry] = True
        active = np.arange(len(queries))
        while len(active):
            waiting = ~expanded[active] & (ids[active] >= 0)
            some = waiting.any(axis=1)
            active, waiting = active[some], waiting[some]
            if not len(active):
                break
            best = np.argsort(~waiting, axis=1, kind="stable")[:, :_EXPANDED]
            valid = np.take_along_axis(waiting, best, 1)
            expanded[active[:, None], best] = True
            next_ = np.where(valid[:, :, None], layer[ids[active[:, None], best]], -1).reshape(len(active), -1)
            row, column = np.nonzero(next_ >= 0)
            # Each point once per query, and only if it is new to it.
            code = active[row] * len(layer) + next_[row, column]
            code = np.sort(code[~seen.ravel()[code]])
            code = code[np.diff(code, prepend=-1) > 0]
            seen.ravel()[code] = True
            query, point = np.divmod(code, len(layer))
            value = np.einsum("ij,ij->i", self.points[point], queries[query])
            # Lay the new points out in rows beside the beam and keep the best.
            place = np.searchsorted(active, query)
            count = np.bincount(place, minlength=len(active))
            wide = (len(active), int(count.max(initial=0)))
            position = np.arange(len(code)) - np.repeat(np.cumsum(count) - count, count)
            more, gain = np.full(wide, -1, np.int64), np.full(wide, -np.inf, score.dtype)
            more[place, position], gain[place, position] = point, value
            all_ids, all_score = np.concatenate([ids[active], more], 1), np.concatenate([score[active], gain], 1)
            done = np.concatenate([expanded[active], np.zeros(wide, bool)], 1)
            order = np.argsort(-all_score, axis=1, kind="stable")[:, :width]
            ids[active], score[active] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_score, order, 1)
            expanded[active] = np.take_along_axis(done, order, 1)
        return ids, score

    def search(self, queries: np.ndarray, width: int = SEARCH_BEAM) -> np.ndarray:
        """Up to ``width`` points of large inner product for each query, -1 where there are fewer."""
        found = [self._beam(part, self._descend(part, 0), 0, width)[0]
                 for part in (queries[a : a + _TOGETHER] for a in range(0, len(queries), _TOGETHER))]
        return np.concatenate(found) if found else np.zeros((0, width), np.int64)


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns ``id`` and ``v`` (doubles) of the rows that have a key and a finite vector other than zero."""
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def _scaled(points: np.ndarray, longest: float | None = None) -> np.ndarray:
    """Points with one more dimension that makes them equally long, so that the largest inner product is the nearest."""
    size = np.linalg.norm(points, axis=1) / longest if longest else np.zeros(len(points))
    extra = np.sqrt(np.maximum(1 - size**2, 0)) if longest else size
    return np.column_stack([points / (longest or 1), extra])


def build_index(vectors: DataFrame, copies: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The graphs of all shards, one row each, written to the shared folder and read back.

    Vectors of different length are in different shards, as are vectors of very
    different size.  Equal vectors are one point with its ``copies`` smallest keys.
    Vectors that are null, zero or hold null or non-finite components are left
    out, as are rows without a key.  Other columns are ignored; an empty table
    gives an empty index.

    ``points`` are the vectors one after the other and ``ids`` their keys.
    ``layers`` are the neighbour lists, lowest layer first, each in one flat array.
    """
    work = Workspace(vectors.sparkSession, label="graph-index")
    same = Window.partitionBy("v").orderBy("id")
    rows = _usable(vectors, key, vector).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= copies)
    points = work.save("points", rows.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    largest = F.array_max(F.transform("v", F.abs))
    points = points.withColumn("width", F.size("v")).withColumn("size", F.floor(F.log2(largest)).cast("int"))
    parts = points.groupBy("width", "size").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("parts"))
    # One row per length of vector and power of two of its size.
    placed = points.join(F.broadcast(parts), ["width", "size"]).withColumn("part", F.pmod(F.xxhash64("v"), F.col("parts")).cast("int"))

    def build(shard: pa.Table) -> pa.Table:
        width = shard["width"][0].as_py()
        # The order decides who is on the higher layers; the hash of a shuffle would leave it to chance.
        shard = shard.combine_chunks().take(np.random.default_rng(1).permutation(len(shard)))
        flat = shard["v"].combine_chunks().flatten()
        vectors_ = flat.to_numpy().reshape(-1, width)
        graph = SmallWorld.build(_scaled(vectors_, np.linalg.norm(vectors_, axis=1).max()))
        return pa.table({
            "width": shard["width"][:1], "size": shard["size"][:1], "part": shard["part"][:1],
            "ids": pa.array([shard["ids"].combine_chunks()], pa.list_(pa.list_(pa.int64()))),
            "points": pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat),
            "layers": pa.array([[layer.ravel() for layer in graph.layers]], pa.list_(pa.list_(pa.int32()))),
        })

    schema = "width int, size int, part int, ids array<array<long>>, points array<double>, layers array<array<int>>"
    # Shards are small but take long to build; with a number given, adaptive execution doesn't put them into one task.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.select("width", "size", "part", "ids", "v").repartition(tasks, "width", "size", "part")
    shards = placed.groupBy("width", "size", "part").applyInArrow(build, schema)
    return work.save("shards", shards)


def search_index(index: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``score`` is the inner product in double precision; equal scores are in order
    of ``vec_id``.  A query doesn't find rows with its own key.  The index must
    hold more than ``k`` copies of a vector that has so many.  Queries without a key or
    a usable vector find nothing; of queries with one key, that with the smallest vector
    counts.  Results are approximate: some of the nearest may be missing.
    """
    asked = _usable(queries, key, vector).groupBy("id").agg(F.min("v").alias("v")).withColumn("width", F.size("v"))
    blocks = asked.groupBy("width").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks"))
    shard = ["width", "size", "part"]
    # Queries come in blocks; each block meets each shard once.
    asked = asked.join(blocks, "width").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    asked = asked.drop("blocks").join(index.select("width", F.col("size").alias("size"), F.col("part").alias("part")), "width")
    shards = index.join(blocks, "width").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(shard) or not len(asked):
            return pa.table({name: pa.array([], kind) for name, kind in found_types.items()})
        width = shard["width"][0].as_py()
        points = shard["points"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        ids = shard["ids"].combine_chunks().flatten()
        layers = [np.array(layer.values, np.int32) for layer in shard["layers"].combine_chunks().flatten()]
        sizes, copies = [len(points)], ids.value_lengths().to_numpy().astype(np.int64)
        for layer in layers[1:]:
            sizes.append(len(layer) // LINKS)
        layers = [layer.reshape(size, -1) for layer, size in zip(layers, sizes, strict=True)]
        graph = SmallWorld(_scaled(points, np.linalg.norm(points, axis=1).max()), layers)
        vectors_ = asked["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        near = graph.search(_scaled(vectors_ / np.abs(vectors_).max(axis=1, keepdims=True)), max(SEARCH_BEAM, 2 * k))
        row, column = np.nonzero(near >= 0)
        point = near[row, column]
        score = np.concatenate([(points[point[a : a + 100_000]] * vectors_[row[a : a + 100_000]]).sum(axis=1)
                                for a in range(0, len(point), 100_000)])
        # Every copy of a point found is a row found.
        starts, values = np.cumsum(copies) - copies, ids.flatten().to_numpy()
        times = copies[point]
        each = np.repeat(starts[point] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        row, score, found = np.repeat(row, times), np.repeat(score, times) + 0.0, values[each]
        query = asked["id"].to_numpy()
        other = found != query[row]
        row, score, found = row[other], score[other], found[other]
        order = np.lexsort((found, -score, row))
        row, score, found = row[order], score[order], found[order]
        count = np.bincount(row, minlength=len(query))
        best = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) < k
        return pa.table({"query_id": query[row[best]], "vec_id": found[best], "score": score[best]})

    found_types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    where = [*shard, "block"]
    found = shards.groupBy(*where).cogroup(asked.groupBy(*where)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
