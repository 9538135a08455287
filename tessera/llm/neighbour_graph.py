"""Approximate nearest neighbours with a graph built by NN-descent.

The graph starts from the nearest vectors within small groups, both around a few anchor vectors and
at random, so that all parts of it are connected. Each round then lets the neighbours of every vector, and the vectors it is a neighbour of, meet: a
neighbour of a neighbour is likely a neighbour. Queries walk the graph greedily, always on from the
nearest vectors found, starting at the query itself and at the nearest anchors. All steps are Spark
joins; one-byte codes of the vectors steer them, and the results are ranked by the original vectors.

A walk can end early where vectors have no clear neighbourhoods or codes hide their differences. So the
nearest vectors it finds only set a bound for each query, and a last pass over all vectors, in blocks, adds
those that are nearer. Its cost grows with queries times vectors, but it moves no vector more than once.

Vectors with the same code are one point of the graph. Otherwise the copies of a frequent vector would
have only each other as neighbours, and no walk could leave them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import grouped, vectors
from tessera.llm.grouped import map_groups
from tessera.llm.stored import stored
from tessera.llm.vectors import matrix, unit

NEIGHBOURS = 24  # of each vector in the graph
SETTLED = 0.01  # the graph is done when a round changes no larger share of its edges
ANCHORS = 1024  # vectors sampled as starting points, at least; their number grows with the square root of the table
GROUP = 200  # vectors compared with each other at the start
BEAM = 64  # vectors a query keeps while it walks
BLOCK = 2000  # vectors multiplied at a time in the last pass


def nearest(embeddings: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """For every vector for which ``queries`` holds, the ``k`` nearest other vectors.

    ``embeddings`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the cosine similarity in double precision; ties go to the smaller id.
    Null or zero vectors and those with null or non-finite components take no part. Vectors of
    different lengths can't be compared: each length is searched on its own. Fewer than ``k`` others
    give fewer rows, and an empty input gives an empty result.
    """
    for module in (grouped, vectors):
        ship_by_value(module.__name__)
    ship_by_value(__name__)
    rows = vectors.numbered(embeddings, "vec_id").withColumn("is_query", F.coalesce(queries, F.lit(False)))
    rows = stored(rows.withColumn("size", F.size("embedding")), "usable-vectors")
    sizes = [r["size"] for r in rows.select("size").distinct().orderBy("size").collect()]
    found = [_nearest_of_size(rows.where(F.col("size") == size).drop("size"), k) for size in sizes]
    if not found:
        return embeddings.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return reduce(DataFrame.unionAll, found)


def _nearest_of_size(rows: DataFrame, k: int) -> DataFrame:
    rows = stored(rows.withColumn("code", _coarse(F.col("embedding"))).withColumn("point", F.xxhash64("code")), "vectors")
    points = stored(rows.groupBy(F.col("point").alias("node")).agg(F.min("code").alias("code"), F.max("is_query").alias("is_query")),
                    "points")
    anchors = points.orderBy(F.xxhash64("node"), "node").limit(max(ANCHORS, int(4 * points.count() ** 0.5))).select("node", "code").toArrow()
    starts = _codes(anchors.column("code"))
    found = search(points, build_graph(points, starts), anchors.column("node").to_numpy(), starts)

    # Of equal vectors, a query can need the k with the smallest ids besides itself.
    equal = Window.partitionBy("point", "embedding").orderBy("vec_id", "node")
    members = stored(rows.select("point", "node", "vec_id", "embedding").withColumn("copy", F.row_number().over(equal))
                     .where(F.col("copy") <= k + 1).drop("copy"), "members")
    asked = stored(rows.where("is_query").select("point", F.col("node").alias("query"), F.col("vec_id").alias("query_id"),
                                                 F.col("embedding").alias("query_embedding")), "asked")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "node")

    def ranked(pairs: DataFrame) -> DataFrame:
        scored = pairs.where("query <> node").withColumn("score", _cosine(F.col("query_embedding"), F.col("embedding")))
        return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    walked = found.select(F.col("query").alias("point"), F.col("node").alias("found")).join(asked, "point") \
        .join(members.withColumnRenamed("point", "found"), "found")
    bounds = ranked(walked).groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).alias("bound"))
    nearer = at_least_as_near(asked.join(bounds, "query", "left").select(
        F.col("query").alias("node"), F.coalesce("bound", F.lit(-2.0)).alias("bound"), F.col("query_embedding").alias("embedding")), members, k)
    return ranked(nearer.join(asked.drop("point"), "query").join(members.drop("point"), "node")).select(
        "query_id", "rank", "vec_id", "score")


def at_least_as_near(asked: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Pairs ``(query, node)`` with a cosine of at least the query's ``bound``, up to rounding.

    Of each block of ``rows``, a query gets the ``k`` nearest besides itself, and those as near as these.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                node, bound, embedding = batch.slice(begin, BLOCK).columns
                yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in (node.to_numpy(), bound.to_numpy(), unit(matrix(embedding)))],
                                      names=["node", "bound", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, bound, ask, node, unit_rows in zip(*batch.columns):
                query, node = (np.frombuffer(x.as_buffer(), np.int64) for x in (query, node))
                ask, x = (np.frombuffer(v.as_buffer()).reshape(n, -1) for v, n in ((ask, len(query)), (unit_rows, len(node))))
                near, least = ask @ x.T, np.frombuffer(bound.as_buffer()) - 1e-12
                many = np.flatnonzero((near >= least[:, None]).sum(axis=1) > k + 1)
                if len(many):
                    least[many] = np.maximum(least[many], np.partition(near[many], -k - 1, axis=1)[:, -k - 1] - 1e-12)
                row, column = np.nonzero(near >= least[:, None])
                yield pa.record_batch([pa.array(query[row]), pa.array(node[column])], names=["query", "node"])

    packed = "node binary, bound binary, unit binary"
    queries = stored(asked.select("node", "bound", "embedding").mapInArrow(pack, packed), "query-blocks")
    blocks = stored(rows.select("node", F.lit(0.0).alias("bound"), "embedding").mapInArrow(pack, packed), "vector-blocks")
    return queries.toDF("query", "bound", "ask").crossJoin(blocks.select("node", "unit")).mapInArrow(compare, "query bigint, node bigint")


def build_graph(rows: DataFrame, anchors: np.ndarray) -> DataFrame:
    """The nearest neighbours found for every vector, as ``(node, other, near)``."""
    codes = rows.select("node", "code")
    cells = codes.withColumn("cell", _nearest_anchors(F.col("code"), anchors, 1)[0])
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / GROUP).alias("n"))
    near = cells.join(sizes, "cell").select(F.col("cell").cast("bigint"), F.pmod(F.xxhash64("node"), F.col("n")).alias("part"),
                                            "node", "code")
    n_parts = rows.count() // GROUP + 1
    random = codes.select(F.lit(-1).cast("bigint").alias("cell"),
                          F.pmod(F.xxhash64("node", F.lit(5)), F.lit(n_parts)).alias("part"), "node", "code")

    def start(table: pa.Table) -> Iterator[pa.RecordBatch]:
        yield _best_pairs(table.column("node").to_numpy(), _codes(table.column("code"))[None],
                          np.array([len(table)]), np.full(len(table), -2.0, np.float32), NEIGHBOURS // 2)

    edges = stored(map_groups(near.union(random), ["cell", "part"], start, _EDGES)
                   .groupBy("node", "other").agg(F.max("near").alias("near")), "graph")
    changed = True
    while changed:
        nearest_first = Window.partitionBy("other").orderBy(F.desc("near"), "node")
        back = (edges.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= NEIGHBOURS)
                .select(F.col("other").alias("centre"), F.col("node")))
        meet = edges.select(F.col("node").alias("centre"), F.col("other").alias("node")).union(back).distinct()
        worst = edges.groupBy("node").agg(F.when(F.count("*") >= NEIGHBOURS, F.min("near")).otherwise(-2.0)
                                          .cast("float").alias("worst"))
        carried = codes.join(worst, "node", "left").withColumn("worst", F.coalesce("worst", F.lit(-2.0).cast("float")))
        found = (meet.join(carried, "node").repartition("centre").sortWithinPartitions("centre")
                 .select("centre", "node", "code", "worst").mapInArrow(_meet, _EDGES))
        nearest_others = Window.partitionBy("node").orderBy(F.desc("near"), "other")
        both = found.withColumn("old", F.lit(False)).union(edges.select("node", "other", "near", F.lit(True)))
        edges = stored(both.groupBy("node", "other").agg(F.max("near").alias("near"), F.max("old").alias("old"))
                       .withColumn("place", F.row_number().over(nearest_others))
                       .where(F.col("place") <= NEIGHBOURS).drop("place"), "graph")
        n_edges, n_new = edges.agg(F.count("*"), F.count_if(~F.col("old"))).first()
        changed = n_new > SETTLED * n_edges
    return edges


_EDGES = "node bigint, other bigint, near float"


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors that meet at each centre; rows arrive sorted by centre."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        centre = table.column("centre").to_numpy()
        if not len(centre):
            continue
        end = int(np.searchsorted(centre, centre[-1]))  # the last centre may go on in the next batch
        rest = table.slice(end)
        if end:
            yield from _meet_all(table.slice(0, end))
    if rest is not None and len(rest):
        yield from _meet_all(rest)


def _meet_all(table: pa.Table) -> Iterator[pa.RecordBatch]:
    centre, nodes = table.column("centre").to_numpy(), table.column("node").to_numpy()
    worst, codes = table.column("worst").to_numpy(), _codes(table.column("code"))
    heads = np.flatnonzero(np.diff(centre, prepend=centre[0] - 1))
    sizes = np.diff(heads, append=len(centre))
    for first in range(0, len(heads), 500):
        own = sizes[first:first + 500]
        begin, end = heads[first], heads[first] + own.sum()
        padded = np.zeros((len(own), own.max(), codes.shape[1]), np.float32)
        group = np.repeat(np.arange(len(own)), own)
        padded[group, np.arange(end - begin) - np.repeat(np.cumsum(own) - own, own)] = codes[begin:end]
        yield _best_pairs(nodes[begin:end], padded, own, worst[begin:end], NEIGHBOURS // 2)


def _best_pairs(nodes: np.ndarray, padded: np.ndarray, sizes: np.ndarray, worst: np.ndarray, k: int) -> pa.RecordBatch:
    """For each vector, the ``k`` nearest others of its group that are nearer than ``worst``."""
    width = padded.shape[1]
    near = padded @ padded.transpose(0, 2, 1)
    member = np.arange(width) < sizes[:, None]
    near[:, np.arange(width), np.arange(width)] = -3
    near = np.where(member[:, None, :], near, -3)[member]  # one row per vector
    k = min(k, width)
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    score = np.take_along_axis(near, top, axis=1)
    row, column = np.nonzero(score > np.maximum(worst, -2.5)[:, None])
    firsts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    return pa.record_batch([pa.array(nodes[row]), pa.array(nodes[firsts[row] + top[row, column]]),
                            pa.array(score[row, column].astype(np.float32))], names=["node", "other", "near"])


def search(rows: DataFrame, graph: DataFrame, anchor_nodes: np.ndarray, anchors: np.ndarray) -> DataFrame:
    """The nearest vectors each query meets on its walk, as ``(query, node)``."""
    codes = rows.select("node", "code")
    asked = rows.where("is_query").select(F.col("node").alias("query"), F.col("code").alias("query_code"))
    starts = asked.select("query", F.explode(_nearest_anchors(F.col("query_code"), anchors, 8, anchor_nodes)).alias("node")) \
        .union(asked.select("query", F.col("query").alias("node"))).distinct()
    beam = Window.partitionBy("query").orderBy(F.desc("near"), "node")

    def scored(pairs: DataFrame) -> DataFrame:
        return (pairs.join(codes, "node").join(asked, "query")
                .select("query", "node", _dot(F.col("query_code"), F.col("code")).alias("near"), F.lit(False).alias("seen")))

    found = stored(scored(starts), "walk")
    while not found.where("not seen").isEmpty():
        steps = (found.where("not seen").select("query", F.col("node").alias("at"))
                 .join(graph.select(F.col("node").alias("at"), F.col("other").alias("node")), "at")
                 .select("query", "node").distinct().join(found.select("query", "node"), ["query", "node"], "left_anti"))
        found = stored(scored(steps).union(found.withColumn("seen", F.lit(True)))
                       .withColumn("place", F.row_number().over(beam)).where(F.col("place") <= BEAM).drop("place"), "walk")
    return found.select("query", "node")


def _codes(packed: pa.Array) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed.to_pylist()), np.int8).reshape(len(packed), -1).astype(np.float32)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _coarse(embedding: Column) -> Column:
    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        if not len(lists):
            return pa.array([], pa.binary())
        rows = matrix(lists)
        rows = np.rint(rows / np.abs(rows).max(axis=1, keepdims=True) * 127).astype(np.int8)
        return pa.array([v.tobytes() for v in rows], pa.binary())
    return run(embedding)


def _nearest_anchors(code: Column, anchors: np.ndarray, k: int, names: np.ndarray | None = None) -> Column:
    """The ``names`` of the ``k`` nearest anchors, by default their places."""
    k = min(k, len(anchors))
    names = np.arange(len(anchors)) if names is None else names

    @F.arrow_udf("array<bigint>")
    def run(packed: pa.Array) -> pa.Array:
        if not len(packed):
            return pa.array([], pa.list_(pa.int64()))
        near = _codes(packed) @ anchors.T
        top = names[np.argpartition(-near, k - 1, axis=1)[:, :k]]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(top) + 1) * k, pa.int32()), pa.array(top.ravel()))
    return run(code)


def _dot(a: Column, b: Column) -> Column:
    @F.arrow_udf("float")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((_codes(left) * _codes(right)).sum(axis=1) if len(left) else np.zeros(0, np.float32))
    return run(a, b)


def _cosine(a: Column, b: Column) -> Column:
    @F.arrow_udf("double")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((unit(matrix(left)) * unit(matrix(right))).sum(axis=1) if len(left) else np.zeros(0))
    return run(a, b)
