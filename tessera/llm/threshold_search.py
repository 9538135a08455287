"""Exact search for the largest inner products with Fagin's threshold algorithm.

Vectors are kept in blocks of similar ones. Within a block, every dimension has a list of the vectors
sorted by that component. A query reads all lists from the end that favours it, a few entries at a time,
and scores each vector when it first turns up. What the lists go on with bounds the score of any vector
not yet seen: once that bound cannot beat the k-th best, the rest of the block is skipped.

The same bound, taken before the first entry, decides which blocks a query visits at all. Each query
starts in the block it lies in itself, which usually holds its best matches, and then visits only the
blocks whose bound reaches what it has found. Equal vectors are searched once, with the rows of lowest
id standing for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import grouped, vectors
from tessera.llm.grouped import map_groups
from tessera.llm.stored import stored

BLOCK = 4096  # vectors in a block, about
MOST_CELLS = 1024  # groups of similar vectors; their centres go to every task
SAMPLE = 20_000  # vectors on which the centres are fitted
MEET = 2000  # queries and blocks whose bounds are computed in one go, and queries that visit a block at once
NO_ID = 2**63 - 1
_NOTHING = -(2**63)  # every score is at least this
_FOUND = "query bigint, point bigint, first_id bigint, score bigint"


def best_products(embeddings: DataFrame, queries: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """For every vector for which ``queries`` holds, the ``k`` other vectors with the largest inner product.

    ``embeddings`` has ``vec_id`` and ``embedding``. Components are first turned into whole numbers,
    ``floor(scale * x)``; products must stay within 64 bits. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, rows without an id come last. Null vectors and
    those with null or non-finite components take no part, zero and empty vectors do. Rows that repeat an
    id are vectors of their own. Vectors of different lengths have no product, and fewer than ``k``
    others give fewer rows. An empty input gives an empty result.
    """
    for module in (grouped, vectors):
        ship_by_value(module.__name__)
    ship_by_value(__name__)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(embeddings.where(finite).select(
        F.monotonically_increasing_id().alias("node"), "vec_id", F.coalesce(queries, F.lit(False)).alias("is_query"),
        _whole_numbers(F.col("embedding"), scale).alias("vector")), "whole-vectors")
    # Of equal vectors, a query can need the k rows of lowest id besides its own.
    equal = Window.partitionBy("vector").orderBy(F.col("vec_id").asc_nulls_last(), "node") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = stored(rows.select("node", "vec_id", "vector", F.row_number().over(equal).alias("place"),
                                 F.first("node").over(equal).alias("point")).where(F.col("place") <= k + 1), "members")
    points = in_blocks(members.where("place = 1").select("point", F.coalesce("vec_id", F.lit(NO_ID)).alias("first_id"), "vector"))
    asked = stored(rows.where("is_query").select(F.col("node").alias("own"), F.col("vec_id").alias("query_id"), "vector")
                   .join(points.select("point", "vector"), "vector").drop("vector"), "asked")

    at_home = (points.join(asked.select("point").distinct(), "point")
               .select("block", F.col("point").alias("query"), "vector", F.lit(_NOTHING).alias("least")))
    found = stored(visit(at_home, points, k + 1), "found-at-home")
    least = found.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(_NOTHING).alias("least"))
    away = stored(visits(at_home.drop("least").join(least, "query"), points), "visits")
    found = found.union(visit(away, points, k + 1))

    best_points = Window.partitionBy("query").orderBy(F.desc("score"), "first_id", "point")
    best = (found.withColumn("place", F.row_number().over(best_points)).where(F.col("place") <= k + 1)
            .join(members.select("point", "node", "vec_id"), "point").groupBy(F.col("query").alias("point"))
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("loss"), F.isnull("vec_id"), "vec_id", "node"))).alias("best")))
    others = F.slice(F.filter("best", lambda other: other["node"] != F.col("own")), 1, k)
    return (asked.join(best, "point").select("query_id", F.posexplode(others).alias("place", "other"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "other.vec_id", (-F.col("other.loss")).alias("score")))


def in_blocks(points: DataFrame) -> DataFrame:
    """Put similar vectors into blocks of bounded size, named in a new column ``block``."""
    points = points.withColumn("size", F.octet_length("vector"))
    counts = {r["size"]: r["count"] for r in points.groupBy("size").count().orderBy("size").collect()}
    total, first, centres = sum(counts.values()), 0, {}
    share = F.pmod(F.xxhash64("point"), F.lit(1_000_000)) < int(1_000_000 * min(SAMPLE / max(total, 1), 1))
    sample = points.where(share).select("vector", "size").toPandas() if total > BLOCK else None
    for size, count in counts.items():
        x = _directions(_matrix(sample.vector[sample["size"] == size].tolist())) if sample is not None else np.zeros((0, 1))
        wanted = min(-(-count // BLOCK), max(MOST_CELLS * count // total, 1), len(x))
        centres[size] = first, vectors.spherical_means(x, wanted) if wanted > 1 else None
        first += max(wanted, 1)

    @F.arrow_udf("bigint")
    def cell(packed: pa.Array) -> pa.Array:
        raw = packed.to_pylist()
        sizes, out = np.array([len(v) for v in raw], int), np.zeros(len(raw), np.int64)
        for size in np.unique(sizes):
            begin, middle = centres[int(size)]
            own = np.flatnonzero(sizes == size)
            out[own] = begin if middle is None else begin + (_directions(_matrix([raw[i] for i in own])) @ middle.T).argmax(axis=1)
        return pa.array(out)

    placed = stored(points.withColumn("cell", cell("vector")), "cells")
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
    return stored(placed.join(parts, "cell").select(
        "point", "first_id", "vector", (F.col("cell") * 2**32 + F.pmod(F.xxhash64("point", F.lit(3)), F.col("n"))).alias("block")), "blocks")


def visits(queries: DataFrame, points: DataFrame) -> DataFrame:
    """The other blocks that can hold a match for a query: ``block``, ``query``, ``vector`` and ``least``.

    ``queries`` has the block each query lies in and the ``least`` score of use to it. Queries and
    blocks meet in groups of bounded size.
    """
    def ends(table: pa.Table) -> Iterator[pa.RecordBatch]:
        x = _matrix(table.column("vector").to_pylist())
        yield pa.record_batch([table.column("block")[:1].combine_chunks(), pa.array([x.min(axis=0).tobytes()]), pa.array([x.max(axis=0).tobytes()])],
                              names=["block", "low", "high"])

    blocks = stored(map_groups(points.select("block", "vector"), ["block"], ends, "block bigint, low binary, high binary"), "block-ends")
    n_queries, n_blocks = (-(-df.count() // MEET) or 1 for df in (queries, blocks))

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    size = F.octet_length
    both = queries.select(size("vector").alias("size"), part("query", n_queries).alias("queries"), everywhere(n_blocks).alias("blocks"),
                          "block", "query", "least", F.col("vector").alias("low"), F.lit(None).cast("binary").alias("high")).union(
        blocks.select(size("low"), everywhere(n_queries), part("block", n_blocks), "block",
                      F.lit(None).cast("bigint"), F.lit(None).cast("bigint"), "low", "high"))

    def reach(table: pa.Table) -> Iterator[pa.RecordBatch]:
        asks = table.filter(table.column("query").is_valid())
        lists = table.filter(table.column("query").is_null())
        if not len(asks) or not len(lists):
            return
        vector = asks.column("low").combine_chunks()
        q, (low, high) = _matrix(vector.to_pylist()), (_matrix(lists.column(c).to_pylist()) for c in ("low", "high"))
        bound = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
        home, block = asks.column("block").to_numpy(), lists.column("block").to_numpy()
        row, column = np.nonzero((bound >= asks.column("least").to_numpy()[:, None]) & (home[:, None] != block))
        for begin in range(0, len(row), 10_000):
            some = row[begin:begin + 10_000]
            yield pa.record_batch([pa.array(block[column[begin:begin + 10_000]]), *(c.take(pa.array(some)) for c in (
                asks.column("query").combine_chunks(), vector, asks.column("least").combine_chunks()))],
                names=["block", "query", "vector", "least"])

    return map_groups(both, ["size", "queries", "blocks"], reach, "block bigint, query bigint, vector binary, least bigint")


def visit(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """The best ``k`` vectors of each block that a query visits, as far as they reach its ``least`` score."""
    parts = queries.groupBy("block").agg(F.ceil(F.count("*") / MEET).alias("n"))
    asks = queries.join(parts, "block").select("block", F.pmod(F.xxhash64("query"), F.col("n")).alias("part"), "query",
                                               F.lit(None).cast("bigint").alias("first_id"), "least", "vector")
    lists = points.join(parts, "block").select("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("part"),
                                               "point", "first_id", F.lit(None).cast("bigint"), "vector")

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        asks, members = table.filter(table.column("least").is_valid()), table.filter(table.column("least").is_null())
        names, first_ids = members.column("query").to_numpy(), members.column("first_id").to_numpy()
        lists = SortedLists(_matrix(members.column("vector").to_pylist()), first_ids)
        found = [lists.search(q, k, int(least)) for q, least in
                 zip(_matrix(asks.column("vector").to_pylist()), asks.column("least").to_numpy())]
        rows = np.concatenate([rows for rows, _ in found])
        yield pa.record_batch([pa.array(np.repeat(asks.column("query").to_numpy(), [len(rows) for rows, _ in found])),
                               pa.array(names[rows]), pa.array(first_ids[rows]), pa.array(np.concatenate([s for _, s in found]))],
                              names=["query", "point", "first_id", "score"])

    return map_groups(asks.union(lists), ["block", "part"], run, _FOUND)


class SortedLists:
    """Vectors with a list for each dimension, sorted by that component."""

    def __init__(self, rows: np.ndarray, first_ids: np.ndarray):
        self.first_ids = first_ids
        self.order = np.argsort(rows, axis=0)
        self.sorted = np.take_along_axis(rows, self.order, axis=0)
        self.largest = float(np.abs(self.sorted[[0, -1]].astype(np.float64)).max(initial=0))
        self.rows, self.doubles = rows, rows.astype(np.float64)

    def scores(self, which: np.ndarray | slice, query: np.ndarray) -> np.ndarray:
        """Inner products; doubles are quicker, where they hold them exactly."""
        if self.largest * float(np.abs(query.astype(np.float64)).sum()) < 2**53:
            return (self.doubles[which] @ query.astype(np.float64)).astype(np.int64)
        return self.rows[which] @ query

    def search(self, query: np.ndarray, k: int, least: int = _NOTHING) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` largest products from ``least`` on; ties go to the lower id.

        Once a quarter of the vectors has turned up, scoring the rest in one go is cheaper than reading on.
        """
        n = len(self.rows)
        used = np.flatnonzero(query)
        falling = query[used] > 0  # such lists are read from their large end
        seen = np.zeros(n, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, 8
        while depth < n:
            ends = np.where(falling, n - 1 - depth, depth)
            if (query[used] * self.sorted[ends, used]).sum() < least:  # nothing unseen can score more than this sum
                break
            if 4 * np.count_nonzero(seen) >= n or not len(used):
                found, depth = self.scores(slice(None), query), n
                new = np.flatnonzero(~seen & (found >= least))
                found = found[new]
            else:
                places = np.arange(depth, min(depth + step, n))[:, None]
                before, depth, step = seen.copy(), depth + step, 2 * step
                seen[self.order[np.where(falling, n - 1 - places, places), used]] = True
                new = np.flatnonzero(seen & ~before)
                found = self.scores(new, query)
            rows, scores = np.append(rows, new), np.append(scores, found)
            if len(rows) > k:  # only those that reach the k-th score need an order
                near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
                rows, scores = rows[near], scores[near]
            best = np.lexsort((self.first_ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
            if len(rows) == k:
                least = max(least, int(scores[-1]))
        keep = scores >= least
        return rows[keep], scores[keep]


def _matrix(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.int64).reshape(len(packed), len(packed[0]) // 8 if packed else 0)


def _directions(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    size = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1, keepdims=True))
    return rows / np.maximum(size, 1)


def _whole_numbers(embedding: Column, scale: float) -> Column:
    """Components as packed 64-bit whole numbers."""
    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        flat = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        flat = np.clip(flat, -2.0**62, 2.0**62).astype(np.int64)
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))) * 8
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
    return run(embedding)
