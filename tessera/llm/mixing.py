"""Mixing document sources to target weights, whole documents at a time.

Every document gets a fixed hash. A source that is to give part of its words gives the documents
with the smallest hashes, so a larger budget always takes a superset of a smaller one. The
threshold of each source comes from a histogram of its words by hash range; only the range that
holds the threshold is split again, and documents are then filtered, never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored

BITS = 12  # hash bits read in each refinement
LEVELS = 4


def word_count(text):
    """Number of runs of characters other than space and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   limit: float = 2.0) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last, weigh the given
    ``weights`` in turn and share ``share`` times all words. No source gives more than ``limit``
    times its words; what is left over is shared again by weight. Returns ``source_no``,
    ``source``, ``source_size`` and ``target``.

    In order of the weight at which they reach their limit, the sources at their limit come first,
    and the others share the rest in proportion; both parts follow from running sums.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("reach", "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(in_order))
               .withColumn("weight", F.array(*map(F.lit, map(float, weights)))[(F.col("source_no") - 1) % len(weights)])
               .withColumn("most", F.col("source_size") * F.lit(float(limit)))
               .withColumn("reach", F.col("most") / F.col("weight"))
               .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share))))
    rest = F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    heavier = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sources.withColumn("level", rest / heavier)
            .withColumn("even", F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "source_no", "level")))
                        .over(everything)["level"])
            .select("source_no", "source", "source_size",
                    F.coalesce(F.least("most", F.col("weight") * F.col("even")), F.col("most")).alias("target")))


def mixing_plan(docs: DataFrame, seed: int = 1, **shares) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and for each source what to take.

    Returns ``(sizes, plan)``. ``plan`` adds to ``source_targets``: ``whole``, the times every
    document is taken, and ``threshold``: documents whose hash is smaller are taken once more.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               document_hash(seed).alias("hash")), "sizes")
    targets = stored(source_targets(sizes, **shares), "targets")
    plan = (targets.withColumn("whole", F.when(F.col("source_size") > 0,
                                               F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("range", F.lit(0).cast("bigint")))
    numbered = sizes.join(targets.select(F.col("source").alias("s"), "source_no"), F.col("source").eqNullSafe(F.col("s")))
    for level in range(1, LEVELS + 1):
        plan = stored(_refined(numbered.select("source_no", "hash", "size"), plan, level), "thresholds")
    # One hash value is left in the range: its documents join if that comes closer to the target.
    threshold = F.col("range") + F.when(F.col("rest") * 2 > F.col("range_size"), 1).otherwise(0)
    return sizes, plan.select("source", "source_size", "target", "whole", threshold.alias("threshold"))


def _refined(sizes: DataFrame, plan: DataFrame, level: int) -> DataFrame:
    """Narrow each source's hash range to the part in which its budget runs out."""
    shift = BITS * (LEVELS - level)
    part = F.shiftright("hash", shift)
    inside = sizes.join(plan.select("source_no", "range"), "source_no") \
        .where(F.shiftright("hash", shift + BITS) == F.col("range"))
    sums = inside.groupBy("source_no", part.alias("part")).agg(F.sum("size").alias("part_size"))
    running = Window.partitionBy("source_no").orderBy("part")
    ends = (sums.withColumn("up_to", F.sum("part_size").over(running)).join(plan, "source_no")
            .where(F.col("up_to") > F.col("rest"))
            .groupBy("source_no").agg(F.min(F.struct("part", "part_size", "up_to", "rest")).alias("end")))
    last = F.shiftleft(F.col("range") + 1, BITS) - 1  # a range that the budget covers whole
    return (plan.drop("range_size").join(ends, "source_no", "left")
            .withColumn("rest", F.when(F.col("end").isNull(), 0.0)
                        .otherwise(F.col("end.rest") - F.col("end.up_to") + F.col("end.part_size")))
            .withColumn("range", F.coalesce("end.part", last))
            .withColumn("range_size", F.coalesce("end.part_size", F.lit(0))).drop("end"))


def document_hash(seed: int):
    """A hash of ``BITS * LEVELS`` bits that depends on the document's id alone."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << BITS * LEVELS))


def taken_words(docs: DataFrame, seed: int = 1, **shares) -> DataFrame:
    """What the mix takes from each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns one row per input row: ``doc_id``,
    ``size``, ``source_size``, ``target`` and ``taken``, the size times the number of times the
    document is taken. Documents with the same id are taken together; null and empty texts have
    size 0. An empty input gives an empty result.
    """
    sizes, plan = mixing_plan(docs, seed, **shares)
    return (sizes.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken")))


def mix(docs: DataFrame, seed: int = 1, **shares) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with all their columns."""
    _, plan = mixing_plan(docs, seed, **shares)
    rows = docs.select(F.struct("*").alias("document"), F.col("source").alias("s"), document_hash(seed).alias("hash"))
    return (rows.join(plan, F.col("s").eqNullSafe(F.col("source")))
            .select("document", F.explode(F.array_repeat(F.lit(1), _times().cast("int")))).select("document.*"))


def _times():
    return F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int")
