"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Vectors are compared within cells around k-means centres. A vector near the border of another cell
visits that cell too: it is compared with the vectors that live there. How near it must be follows
from the similarity looked for, so no pair above the threshold is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import grouped, vectors
from tessera.llm.graph import components
from tessera.llm.grouped import in_blocks, map_groups
from tessera.llm.stored import stored
from tessera.llm.vectors import matrix, spherical_means, unit

CELL = 4096  # vectors per cell aimed at
MOST_CELLS = 2048  # cells over all labels; their centres are sent to every task
SAMPLE = 50_000  # vectors on which the centres are fitted
BLOCK = 10_000  # vectors of a cell sent to one task
TILE = 3000  # vectors multiplied at a time


def near_duplicates(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of the same label with a cosine similarity of at least ``least``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per input row:
    ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (smallest vec_id reachable by
    links, itself included) and ``kept`` (whether that is the vector itself). Vectors without a
    label, null or zero vectors, and vectors with null or non-finite components link with nothing.
    Rows that repeat an id are vectors of their own. An empty input gives an empty result.
    """
    for module in (grouped, vectors):
        ship_by_value(module.__name__)
    ship_by_value(__name__)
    # Equal vectors of a label are one node: they link with each other and with the same others.
    linkable = vectors.usable(F.col("embedding")) & F.col("label").isNotNull()
    rows = embeddings.select("vec_id", "label", "embedding", F.when(linkable, F.xxhash64("label", "embedding")).alias("node"))
    usable = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")), "vectors")
    centres = fit_cells(usable)
    cosine, sine = least, math.sqrt(max(1 - least * least, 0.0)) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            label, size = batch.column("label").to_numpy(), pc.list_value_length(batch.column("embedding")).to_numpy()
            for key in sorted(set(zip(label.tolist(), size.tolist()))):
                own = np.flatnonzero((label == key[0]) & (size == key[1]))
                first, middle = centres[key]
                x = unit(matrix(batch.column("embedding").take(pa.array(own))))
                near = x @ middle.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * middle @ middle.T, 0))
                visits = near[np.arange(len(x)), home][:, None] - near <= sine * apart[home]
                visits &= np.arange(len(middle)) > home[:, None]  # of two cells, one sees the pair
                visits[np.arange(len(x)), home] = True
                row, cell = np.nonzero(visits)
                yield pa.record_batch([*(batch.column(c).take(pa.array(own[row])) for c in ("node", "copies", "embedding")),
                                       pa.array(cell + first), pa.array(cell == home[row])],
                                      names=["node", "copies", "embedding", "cell", "home"])

    kind = usable.schema["embedding"].dataType.simpleString()
    placed = usable.mapInArrow(place, f"node bigint, copies bigint, embedding {kind}, cell bigint, home boolean")
    blocks = in_blocks(placed.withColumn("one", F.lit(1)), "cell", "node", "one", BLOCK, few=True)

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        left, right = (table.column(c)[0].as_py() for c in ("left_block", "right_block"))
        nodes, home, copies = (table.column(c).to_numpy() for c in ("node", "home", "copies"))
        late = table.column("own_block").to_numpy() == right
        x = unit(matrix(table.column("embedding")))
        tiles = [slice(i, i + TILE) for i in range(0, len(x), TILE)]
        for i, a in enumerate(tiles):
            for b in tiles[i:]:
                linked = x[a] @ x[b].T >= cosine
                linked &= home[a][:, None] | home[b]
                if left != right:  # pairs within a block meet elsewhere
                    linked &= late[a][:, None] != late[b]
                if a == b:
                    np.fill_diagonal(linked, False)
                yield from _links([nodes[a], nodes[b]], [copies[a], copies[b]], linked, a == b)

    links = stored(map_groups(blocks.drop("one"), ["cell", "left_block", "right_block"], compare,
                              "a bigint, b bigint, n bigint"), "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    parts = components(links.select("a", "b"))
    nodes = (usable.select("node", "copies", "vec_id").join(counts, "node", "left").join(parts, "node", "left")
             .select("node", "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    nodes = nodes.drop("vec_id").join(nodes.groupBy("component").agg(F.min("vec_id").alias("component_id")), "component")
    alone = rows.where("node is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = rows.where("node is not null").select("vec_id", "node").join(nodes, "node").select(*alone.columns)
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(nodes: list[np.ndarray], copies: list[np.ndarray], linked: np.ndarray, same: bool) -> Iterator[pa.RecordBatch]:
    """For two tiles, how many links each vector has (``n``) and one vector of its component (``b``)."""
    some = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(some[0]):
        return
    linked = linked[np.ix_(*some)]
    left, right = (n[i] for n, i in zip(nodes, some))
    left_copies, right_copies = (c[i].astype(np.float64) for c, i in zip(copies, some))
    roots, across = _roots(linked)
    counts = linked @ right_copies, np.zeros(len(right)) if same else left_copies @ linked
    yield pa.record_batch([pa.array(np.concatenate([left, right])), pa.array(left[np.concatenate([roots, across])]),
                           pa.array(np.concatenate(counts).astype(np.int64))], names=["a", "b", "n"])


def fit_cells(usable: DataFrame) -> dict[tuple[int, int], tuple[int, np.ndarray]]:
    """Number of the first cell and the cell centres, by label and vector length."""
    counts = usable.groupBy("label", F.size("embedding").alias("size")).count().orderBy("label", "size").collect()
    total = sum(row["count"] for row in counts)
    sample = usable.select("label", "embedding", F.size("embedding").alias("size"))
    if total > SAMPLE:
        sample = sample.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(1_000_000 * SAMPLE / total))
    sample = sample.toPandas()
    centres, first = {}, 0
    for row in counts:
        own = sample[(sample.label == row.label) & (sample["size"] == row["size"])]
        x = unit(np.array(own.embedding.tolist(), np.float64)) if len(own) else np.ones((1, row["size"]))
        wanted = min(math.ceil(row["count"] / CELL), max(MOST_CELLS * row["count"] // total, 1), len(x))
        centres[row.label, row["size"]] = first, spherical_means(x, wanted)
        first += wanted
    return centres


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row in the component of each row and column, by passing the smallest row along links."""
    n = len(linked)
    roots = np.arange(n, dtype=np.int32)
    while True:
        across = np.where(linked, roots[:, None], np.int32(n)).min(axis=0)
        lower = np.where(linked, across, np.int32(n)).min(axis=1)
        lower = lower[lower]
        if (lower == roots).all():
            return roots, across
        roots = lower
