"""Phrases whose words occur together far more often than chance would have it.

Words are counted first, then pairs of neighbouring words, then runs of three. Each task counts phrases in
a trie of word ids that spills sorted runs (see ``hat_trie``); the runs of one prefix partition, which
holds the phrases of some leading words, meet in one task and are merged there. A leading word that is so
common that its phrases would overload a partition is spread by its following words.

Runs of three are counted only where both their pairs are frequent, since no phrase is more frequent than
a part of it. A bit table of fixed size says which pairs are; where two pairs share a bit, phrases are
counted in vain but none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import flat, grouped, hat_trie
from tessera.llm.grouped import map_groups
from tessera.llm.stored import stored

CELLS = 4  # prefix partitions for each shuffle partition; they are merged one after the other
FILTER_BITS = 26
FIXED_POINT = 1_000_000

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)  # A-Z only
_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))  # no phrase goes across these
_WORDS = ~_ENDS & ~np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of every language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. A phrase that occurs ``a`` times and is
    cut into parts that occur ``l`` and ``r`` times scores ``a * a / (l * r)`` in millionths, rounded
    down, at the cut where that is lowest. Phrases with fewer than ``least`` occurrences are left out, and
    so are those of which at least half the occurrences lie within one longer phrase.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``. A null language is ``und``; null and empty texts have no words; repeated rows count each
    time. An empty input gives an empty result.
    """
    for module in (flat, grouped, hat_trie):
        ship_by_value(module.__name__)
    ship_by_value(__name__)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("salt", F.xxhash64("lang"))
    words = stored(texts.mapInArrow(flat.tidied(_count_words), "lang string, word string, id bigint, n bigint")
                   .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least)

    cells = CELLS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    heavy = np.array([r.id for r in words.where(F.col("n") > n_words / (4 * cells)).select("id").collect()], np.int64)
    pairs = stored(count_phrases(texts, 2, cells, heavy, least), "pairs")
    triples = stored(count_phrases(texts, 3, cells, heavy, least, _bit_table(pairs)), "triples")

    scored = _score_pairs(pairs, triples, frequent).unionByName(_score_triples(triples, pairs, frequent))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"))


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, its row, and the piece of text it lies in."""
    inside, ends = _WORDS[data], _ENDS[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = inside[1:] != inside[:-1]
    cut[offsets] = True
    starts = np.flatnonzero(inside & cut[:-1])
    rows = np.searchsorted(offsets, starts, "right") - 1
    return starts, np.flatnonzero(inside & cut[1:]) + 1, rows, np.cumsum(ends, dtype=np.int64)[starts] + rows


def _word_ids(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of text: lower-case bytes, start, end, row in the batch, piece and id of every word."""
    salts = batch.column("salt").to_numpy().view(np.uint64)
    for first, _, data, offsets in flat.text_pieces(batch.column("text")):
        if len(data):
            data = _LOWER[data]
            starts, ends, rows, pieces = words_of(data, offsets)
            ids = flat.mix(flat.span_hashes(data, starts, ends) ^ salts[first + rows]).view(np.int64)
            yield data, starts, ends, first + rows, pieces, ids


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, starts, ends, rows, _, ids in _word_ids(batch):
            ids, at, times = np.unique(ids, return_index=True, return_counts=True)
            if len(ids):
                sizes = (ends - starts)[at]
                stops = np.cumsum(sizes)
                text = data[np.repeat(starts[at] - stops + sizes, sizes) + np.arange(stops[-1])]
                words = pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(np.append(0, stops)), pa.py_buffer(text)])
                yield pa.record_batch([batch.column("lang").take(pa.array(rows[at])), words.cast(pa.string()), pa.array(ids), pa.array(times)],
                                      names=["lang", "word", "id", "n"])


def count_phrases(texts: DataFrame, width: int, cells: int, heavy: np.ndarray, least: int,
                  pair_bits: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``width`` words with at least ``least`` occurrences: word ids ``w0``, ``w1``, ... and ``a``."""
    spark = texts.sparkSession
    bits = None if pair_bits is None else spark.sparkContext.broadcast(pair_bits)
    names = [f"w{i}" for i in range(width)]

    def run_rows(words: np.ndarray, run: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        """A sorted run, cut into its prefix partitions."""
        phrases, counts = words[run[0]], run[1]
        prefix = phrases[:, 0].view(np.uint64)
        for column in range(1, width):
            prefix = np.where(np.isin(phrases[:, 0], heavy), flat.mix(prefix + phrases[:, column].view(np.uint64)), prefix)
        cell = (prefix % np.uint64(cells)).astype(np.int32)
        order = np.argsort(cell, kind="stable")
        cell, phrases, counts = cell[order], phrases[order], counts[order].astype(np.int32)
        cuts = np.flatnonzero(np.diff(cell, prepend=-1, append=cells))
        return pa.record_batch(
            [pa.array(cell[cuts[:-1]]), *(pa.array([np.ascontiguousarray(column[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                                          for column in (*phrases.T, counts))], names=["cell", *names, "a"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, vocabulary = hat_trie.HatTrie(width), _Vocabulary()
        for batch in batches:
            for _, _, _, _, pieces, ids in _word_ids(batch):
                whole = pieces[width - 1:] == pieces[:len(pieces) - width + 1]
                if bits is not None:
                    joint = _has_bit(bits.value, ids[:-1], ids[1:])
                    whole &= joint[:-1] & joint[1:]
                starts = np.flatnonzero(whole)
                if not len(starts):
                    continue
                if vocabulary.size + len(ids) > hat_trie.MOST_WORDS:
                    yield from (run_rows(vocabulary.words(), run) for run in trie.runs())
                    vocabulary = _Vocabulary()
                numbers = vocabulary.numbers(ids)
                for run in trie.add(np.column_stack([numbers[starts + i] for i in range(width)])):
                    yield run_rows(vocabulary.words(), run)
        yield from (run_rows(vocabulary.words(), run) for run in trie.runs())

    def merge(runs: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = [np.frombuffer(b"".join(runs.column(c).to_pylist()), np.int64) for c in names]
        counts = np.frombuffer(b"".join(runs.column("a").to_pylist()), np.int32)
        order = np.lexsort(columns[::-1])
        columns = [c[order] for c in columns]
        heads = np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))
        sums = np.add.reduceat(counts[order].astype(np.int64), heads)
        keep = sums >= least
        yield pa.record_batch([*(pa.array(c[heads[keep]]) for c in columns), pa.array(sums[keep])], names=[*names, "a"])

    schema = ", ".join(f"{c} binary" for c in [*names, "a"])
    return map_groups(texts.select("text", "salt").mapInArrow(flat.tidied(count), f"cell int, {schema}"), ["cell"], merge,
                      ", ".join(f"{c} bigint" for c in [*names, "a"]))


class _Vocabulary:
    """Small numbers for the words of a task, in the order in which they turn up."""

    def __init__(self):
        self.known, self.number, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64), 0

    def numbers(self, ids: np.ndarray) -> np.ndarray:
        own, back = np.unique(ids, return_inverse=True)
        at = np.searchsorted(self.known, own)
        new = np.ones(len(own), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != own[inside]
        if new.any():
            self.known = np.insert(self.known, at[new], own[new])
            self.number = np.insert(self.number, at[new], np.arange(self.size, self.size + new.sum()))
            self.size += int(new.sum())
            at = np.searchsorted(self.known, own)
        return self.number[at][back]

    def words(self) -> np.ndarray:
        """The word id behind each number."""
        out = np.zeros(self.size, np.int64)
        out[self.number] = self.known
        return out


def _bit_table(pairs: DataFrame) -> np.ndarray:
    """A bit for every frequent pair, in a table of ``2 ** FILTER_BITS`` bits."""
    place = F.col("w0").bitwiseXOR(F.shiftleft("w1", 1)).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = (pairs.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toPandas())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _has_bit(table: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    place = (first.view(np.uint64) ^ (second.view(np.uint64) << np.uint64(1))) & np.uint64((1 << FILTER_BITS) - 1)
    return table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def _score(left: str, right: str) -> Column:
    """``a * a / (l * r)`` in whole millionths; decimals hold the products."""
    a, l, r = (f"cast({c} as decimal(16, 0))" for c in ("a", left, right))
    return F.expr(f"({FIXED_POINT} * {a} * {a}) div ({l} * {r})")


def _word(frequent: DataFrame, i: int) -> DataFrame:
    return frequent.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"),
                           *([F.col("lang")] if i == 0 else []))


_PHRASE = ["lang", "phrase", "a", "l", "r", "score"]


def _score_pairs(pairs: DataFrame, triples: DataFrame, frequent: DataFrame) -> DataFrame:
    longer = (triples.select("w0", "w1", F.col("a").alias("longer")).union(triples.select("w1", "w2", "a"))
              .groupBy("w0", "w1").agg(F.max("longer").alias("longer")))
    own = pairs.join(longer, ["w0", "w1"], "left").where("longer is null or 100 * longer < 50 * a")
    return (own.join(_word(frequent, 0), "w0").join(_word(frequent, 1), "w1")
            .withColumn("phrase", F.concat_ws(" ", "word0", "word1")).withColumn("score", _score("n0", "n1"))
            .withColumnsRenamed({"n0": "l", "n1": "r"}).select(_PHRASE))


def _score_triples(triples: DataFrame, pairs: DataFrame, frequent: DataFrame) -> DataFrame:
    head, tail = pairs.withColumnRenamed("a", "head"), pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("a").alias("tail"))
    whole = triples.join(head, ["w0", "w1"]).join(tail, ["w1", "w2"])
    for i in range(3):
        whole = whole.join(_word(frequent, i), f"w{i}")
    cuts = [F.struct(_score(left, right).alias("score"), F.lit(k).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, (left, right) in enumerate([("n0", "tail"), ("head", "n2")])]
    return (whole.withColumn("cut", F.least(*cuts)).withColumn("phrase", F.concat_ws(" ", "word0", "word1", "word2"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
