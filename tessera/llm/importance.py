"""Quality selection by importance resampling.

Two generative models of hashed word n-grams (single words and pairs) are fitted: one of the
target text, here documents labelled good, and one of the raw text, which is every document. A
document's log weight adds up how much rarer its n-grams are in the target than in the raw text.
Documents are then sampled without replacement with probability in proportion to their weight, by
keeping the k largest of log weight plus Gumbel noise.

N-grams that are more common in the target earn nothing: otherwise the many ordinary words of a
long document would buy off the few that make it unfit. Weights are taken at a standard length, so
that chance differences don't pile up in long documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import flat, grouped
from tessera.llm.grouped import map_groups
from tessera.llm.select_k import kth_largest
from tessera.llm.stored import stored

BUCKETS, BLOCK = 1 << 20, 1 << 12
PIECE_BYTES = 1 << 20  # text hashed at a time
SAMPLE_LIMIT = 20_000  # labelled documents used for the fit
PRIOR = 1e-6  # frequency added to either side of a ratio, so that rare n-grams say little
LEAST_PRIOR = 3.0  # occurrences added besides
DEAD_ZONE = 1.0  # log ratios closer to zero than this are taken as chance
STANDARD_LENGTH = 3000  # weights are those of a document with this many n-grams
SHORT = 300  # n-grams without evidence added to every document, so that short ones aren't rash


def fit_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The log ratio of target to raw frequency of every n-gram bucket, zero where not below zero.

    ``labels`` has ``doc_id`` and boolean ``good`` and at most ``SAMPLE_LIMIT`` rows, so it is sent
    to all executors. The raw counts cover all of ``docs``.
    """
    for module in (flat, grouped):
        ship_by_value(module.__name__)
    ship_by_value(__name__)
    marked = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id", "left") \
        .select("text", F.coalesce("good", F.lit(False)).alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            good = batch.column("good").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in flat.text_pieces(batch.column("text"), PIECE_BYTES):
                buckets, rows = _buckets(data, offsets)
                counts[0] += np.bincount(buckets, minlength=BUCKETS).astype(np.int32)
                counts[1] += np.bincount(buckets[good[first:end][rows]], minlength=BUCKETS).astype(np.int32)
        blocks = counts.reshape(2, -1, BLOCK)
        yield pa.record_batch([pa.array(range(blocks.shape[1]), pa.int32()),
                               *(pa.array([b.tobytes() for b in side]) for side in blocks)],
                              names=["block", "raw", "target"])

    def add(blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        sums = (sum(np.frombuffer(b.as_py(), np.int32).astype(np.int64) for b in blocks.column(side))
                for side in ("raw", "target"))
        yield pa.record_batch([blocks.column("block")[:1].combine_chunks(), *(pa.array([s.tobytes()]) for s in sums)],
                              names=["block", "raw", "target"])

    schema = "block int, raw binary, target binary"
    sums = map_groups(marked.mapInArrow(flat.tidied(count), schema), ["block"], add, schema).toPandas().sort_values("block")
    if not len(sums):
        return np.zeros(BUCKETS, np.float32)
    raw, target = (np.frombuffer(b"".join(sums[side]), np.int64).astype(float) for side in ("raw", "target"))
    # The typical ratio stands for "as common as in good text": junk takes up part of the raw text.
    expected = raw * (target.sum() / max(raw.sum(), 1))
    common = expected >= 20
    typical = np.median(target[common] / expected[common]) if common.any() else 1.0
    if typical > 0:  # it is zero only where the target is tiny
        expected *= typical
    prior = LEAST_PRIOR + PRIOR * target.sum()
    ratios = np.log((target + prior) / (expected + prior))
    return np.where(ratios < -DEAD_ZONE, ratios, 0.0).astype(np.float32)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """The log weight of each text under fitted ratios: zero at best, and zero for empty texts."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for first, end, data, offsets in flat.text_pieces(texts, PIECE_BYTES):
            buckets, rows = _buckets(data, offsets)
            sums = np.bincount(rows, ratios[buckets], minlength=end - first)
            out[first:end] = STANDARD_LENGTH * sums / (np.bincount(rows, minlength=end - first) + SHORT)
        return pa.array(out)
    return weigh(text)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the key and the seed, so reruns agree."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, labels: DataFrame, seed: int = 1) -> DataFrame:
    """Keep the documents that look like good text.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` (1 good) and
    ``toxic`` (1 toxic). Returns the kept rows of ``docs`` with all their columns. The number
    kept is the number of documents whose weight is on the good side of the cut that best parts the
    labelled documents, a quarter of the sample, that the fit has not seen. If that quarter or the rest
    has no good one, all labelled documents serve for both. Null and empty texts carry no evidence
    against them and weigh as good text. Without labelled good documents nothing can be judged and all rows are kept.
    """
    sample = (labels.where("doc_id is not null and quality is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(SAMPLE_LIMIT)
              .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"),
                      (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(4)) == 0).alias("held_out"))).toPandas()
    good_sides = sample.held_out[sample.good.astype(bool)].nunique()
    few = F.lit(good_sides < 2)  # too few good ones to hold any out
    judged = docs.sparkSession.createDataFrame(sample, "doc_id bigint, good boolean, held_out boolean")
    ratios = fit_ratios(docs, judged.where(~F.col("held_out") | few).select("doc_id", "good"))
    weight = log_weight(F.col("text"), ratios)
    weights = stored(docs.select("doc_id", weight.alias("log_weight"))
                     .withColumn("key", F.col("log_weight") + gumbel(F.col("doc_id"), seed)), "log-weights")
    checked = judged.where(F.col("held_out") | few)
    known = weights.join(F.broadcast(checked), "doc_id").select("log_weight", "good").toPandas()
    cut = _best_cut(known.log_weight.to_numpy(), known.good.to_numpy())
    if cut is None:
        return docs
    k = weights.where(F.col("log_weight") >= cut).count()
    lowest = kth_largest(weights, "key", k)
    if lowest is None:
        return docs.limit(0)
    return docs.where(log_weight(F.col("text"), ratios) + gumbel(F.col("doc_id"), seed) >= lowest)


def _best_cut(weights: np.ndarray, good: np.ndarray) -> float | None:
    """The weight from which on documents count as good, with the fewest errors."""
    good = good.astype(bool)
    if not good.any():
        return None
    values = np.unique(weights)
    missed = np.searchsorted(np.sort(weights[good]), values)
    let_in = (~good).sum() - np.searchsorted(np.sort(weights[~good]), values)
    return float(values[np.argmin(missed + let_in)])


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and every pair of neighbouring words."""
    hashes, firsts = flat.words(data, offsets)
    rows = flat.rows_of(firsts)
    joined = np.flatnonzero(rows[1:] == rows[:-1])
    pairs = flat.mix(hashes[joined] * np.uint64(3) + hashes[joined + 1])
    return ((np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64),
            np.concatenate([rows, rows[joined]]))
