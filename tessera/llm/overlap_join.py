"""Jaccard join of documents on word n-grams by T-occurrence search.

Two documents link when their sets of word n-grams have a Jaccard similarity of at least a given
percentage. The join is exact up to collisions of 64-bit text hashes and of the n-gram hashes, of
which about 46 bits are exchanged:

1. N-grams that occur in one text only can never add to an overlap. Each n-gram hash goes once to
   the shuffle partition of its hash range; the ones found in two or more texts return to their
   texts, ranked rare first.
2. Texts left with enough shared n-grams to reach the threshold are candidates. Two similar texts
   always share one of their rarest n-grams (the prefix), which splits candidates into groups.
3. Within a group, a T-occurrence search over inverted lists finds the links: short lists are
   merged and counted, long lists are only probed by binary search for the candidates that can
   still reach the required overlap.

Copies of a text are one class from the start, so they cost one set whatever their number. Groups
above a size limit are cut into blocks that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import flat, grouped, shared_keys
from tessera.llm.graph import components
from tessera.llm.grouped import in_blocks, map_groups
from tessera.llm.stored import stored

GROUP_LIMIT = 2_000_000  # n-grams of a group compared in one task


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of n-gram Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles`` (distinct n-grams; the whole word sequence counts as one
    where a text has fewer than ``width`` words) and ``component_id``, the smallest doc_id
    reachable by links. Null, empty and blank texts have no n-grams and link with nothing. Rows
    that repeat an id are compared by their own texts; a null id stays null unless a linked
    document has one. An empty input gives an empty result.
    """
    for module in (flat, grouped, shared_keys):
        ship_by_value(module.__name__)
    ship_by_value(__name__)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    spread = texts.mapInArrow(flat.tidied(_spread(width, parts)), shared_keys.SCHEMA)
    found = stored(spread.repartitionById(parts, F.col("part")).mapInArrow(flat.tidied(shared_keys.keep_shared(parts)), shared_keys.SCHEMA), "shared-grams")

    members = (found.where("part < 0")
               .select(F.explode(F.arrays_zip("doc_id", "text_id", "size")).alias("m")).select("m.*"))
    candidates = stored(
        found.where("part >= 0").select("part", "text_id", "size", "count", "grams")
        .repartitionById(parts, F.col("part"))
        .mapInArrow(flat.tidied(_candidates(percent)), "text_id bigint, size int, n int, grams binary"), "candidates")
    links = similar_texts(candidates, percent)
    linked = components(links).select(F.col("node").alias("text_id"), "component")

    classes = members.groupBy("text_id").agg(F.min("doc_id").alias("first_id"))
    classes = classes.join(linked, "text_id", "left") \
        .select("text_id", "first_id", F.coalesce("component", "text_id").alias("component"))
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(lowest, "component").select("text_id", "component_id")
    return members.join(named, "text_id").select(
        "doc_id", F.col("size").cast("bigint").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_texts(candidates: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all candidates similar to each other.

    ``candidates`` has ``text_id``, ``size`` (n-grams of the text), ``n`` and ``grams`` (the shared
    ones, rare first). Links are direct; pairs already connected by others may be left out.
    """
    prefixes = candidates.mapInArrow(_prefixes(percent), "gram bigint, text_id bigint")
    prefixes = stored(prefixes, "prefixes")
    firsts = prefixes.groupBy("gram").agg(F.min("text_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    near = components(prefixes.join(firsts, "gram").select(F.col("text_id").alias("a"), "b"))
    groups = candidates.join(near.select(F.col("node").alias("text_id"), F.col("component").alias("group")), "text_id")
    blocks = in_blocks(groups, "group", "text_id", "n", GROUP_LIMIT)

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = table.column("text_id").to_numpy()
        left, right = (table.column(c)[0].as_py() for c in ("left_block", "right_block"))
        late = None if left == right else table.column("own_block").to_numpy() == right
        grams = [np.frombuffer(g.as_py(), np.uint64) for g in table.column("grams")]
        pairs = t_occurrence(grams, table.column("size").to_numpy(), percent, late)
        if pairs:
            a, b = np.array(pairs).T
            yield pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return map_groups(blocks.select("group", "left_block", "right_block", "own_block", "text_id", "size", "grams"),
                      ["group", "left_block", "right_block"], search, "a bigint, b bigint")


def t_occurrence(grams: list[np.ndarray], sizes: np.ndarray, percent: int,
                 late: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets of ``grams`` with the required overlap.

    Sets are searched one after the other against the inverted lists of those before them. With
    ``late`` given, only pairs of one late and one other set are compared. Sets that links already
    connect are not compared again.
    """
    n_sets = len(grams)
    order = np.argsort(late, kind="stable") if late is not None else np.arange(n_sets)
    rank = np.argsort(order)
    in_order = np.asarray(sizes, np.int64)[order]
    n_early = n_sets - int(late.sum()) if late is not None else n_sets
    owner = np.repeat(rank, [len(g) for g in grams])
    _, item = np.unique(np.concatenate(grams), return_inverse=True)
    posts = np.sort(item * n_sets + owner)  # the inverted lists, one after the other
    lists = np.searchsorted(posts, np.arange(item.max() + 2) * n_sets) if len(item) else np.zeros(1, int)
    bounds = np.cumsum([0] + [len(g) for g in grams])
    root = np.arange(n_sets)
    links = []
    for x in range(1 if late is None else n_early, n_sets):
        own = order[x]
        items = item[bounds[own]:bounds[own + 1]]
        need = -(-percent * int(sizes[own]) // 100)  # no smaller overlap can reach the similarity
        lengths = lists[items + 1] - lists[items]
        by_length = items[np.argsort(lengths, kind="stable")]
        n_short = len(items) - need + 1
        if n_short <= 0:
            continue
        short, long = by_length[:n_short], np.sort(by_length[n_short:])
        before = min(x, n_early) if late is not None else x
        merged = np.concatenate([posts[lists[i]:lists[i + 1]] - i * n_sets for i in short])
        counts = np.bincount(merged[merged < before], minlength=before)
        total = int(sizes[own]) + in_order[:before]
        # The long lists add at most one occurrence each, so most sets are ruled out unprobed.
        open_sets = np.flatnonzero((counts > 0) & ((100 + percent) * (counts + len(long)) >= percent * total))
        open_sets = open_sets[np.argsort(-counts[open_sets], kind="stable")]
        step = 4
        while len(open_sets):
            open_sets = open_sets[root[open_sets] != root[x]]
            tried, open_sets = open_sets[:step], open_sets[step:]
            if not len(tried):
                break
            tried = np.sort(tried)
            probes = (long[:, None] * n_sets + tried).ravel()  # ascending, which binary search is fastest at
            at = np.minimum(np.searchsorted(posts, probes), len(posts) - 1)
            overlap = counts[tried] + (posts[at] == probes).reshape(-1, len(tried)).sum(axis=0)
            for y in tried[(100 + percent) * overlap >= percent * total[tried]]:
                if root[y] != root[x]:
                    links.append((int(own), int(order[y])))
                    root[root == root[y]] = root[x]
            step *= 2
    return links


def _spread(width: int, parts: int):
    """Send each n-gram hash to the partition of its hash range, and each document's size ahead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_ids = batch.column("text_id").to_numpy()
            for first, end, data, offsets in flat.text_pieces(batch.column("text")):
                grams, starts = flat.shingles(*flat.words(data, offsets), width)
                sizes = np.diff(starts)
                own = text_ids[first:end]
                yield shared_keys.packed_rows([-1], [batch.column("doc_id").slice(first, end - first)], [own], [sizes], [None], [b""])
                once = np.zeros(len(own), bool)  # copies within the piece are sent once
                once[np.unique(own, return_index=True)[1]] = True
                rows = flat.rows_of(starts)
                grams, rows = grams[once[rows]], rows[once[rows]]
                yield shared_keys.send(grams, rows, own, sizes, parts)
    return run


def _candidates(percent: int):
    """The shared n-grams of each text that has enough of them to be similar to another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        ids, sizes, keys = shared_keys.unpacked(batches, 8)
        order = np.lexsort((keys, ids))
        ids, sizes, keys = ids[order], sizes[order], keys[order]
        heads = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
        counts = np.diff(heads, append=len(ids))
        keep = np.flatnonzero(100 * counts >= percent * sizes[heads].astype(np.int64))
        for begin in range(0, len(keep), 1000):
            some = keep[begin:begin + 1000]
            yield pa.record_batch(
                [pa.array(ids[heads[some]]), pa.array(sizes[heads[some]]), pa.array(counts[some].astype(np.int32)),
                 pa.array([keys[heads[i]:heads[i] + counts[i]].tobytes() for i in some], pa.binary())],
                names=["text_id", "size", "n", "grams"])
    return run


def _prefixes(percent: int):
    """The rarest n-grams of each text, as many as similar texts may differ in, and one more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = batch.column("size").to_numpy().astype(np.int64)
                counts = batch.column("n").to_numpy().astype(np.int64)
                lengths = counts + 1 - (percent * sizes + 99) // 100
                grams = [np.frombuffer(g.as_py(), np.int64)[:k] for g, k in zip(batch.column("grams"), lengths)]
                yield pa.record_batch([pa.array(np.concatenate(grams)),
                                       pa.array(np.repeat(batch.column("text_id").to_numpy(), lengths))],
                                      names=["gram", "text_id"])
    return run
