"""Ranked lexical search without an index: documents are scanned for the terms of all search items.

An Aho-Corasick automaton of the items' terms goes to every task and finds all their occurrences in one
pass over the text. Each term is looked up with a space on both sides, and the text is brought into the
same form, so only whole terms match. The automaton's outputs are term numbers, which map to the items
that use them.

Two passes read the texts: the first counts documents per term, the second scores. Each task keeps only
its best documents of every item, so what is shuffled doesn't grow with the texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import flat

PIECE_BYTES = 1 << 20  # text scanned at a time
MOST_ITEMS, MOST_BYTES = 1000, 4 << 20  # items and bytes of their texts in one automaton
CELLS = 1 << 21  # scores held at a time, one for each document and item
NO_ID = 2**63 - 1

# Terms are runs of letters and digits, A-Z as a-z, and of all characters beyond ASCII.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_FORM = np.frombuffer(bytes(b if _TERM.match(bytes([b])) else 32 for b in bytes(range(256)).lower()), np.uint8)
_FOUND = "item int, doc_id bigint, score bigint"


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, a whole number above 0.
    Terms that are rare among the documents weigh more, a document gains less from each repetition of a
    term, and long documents need more of them. Equal scores rank by ascending id, rows without an id
    last. Null texts and texts without terms find nothing and are never found. Item rows with the same
    id are one item with all their terms; document rows with the same id are ranked one by one.

    Items are taken in groups that fit into one automaton, each with its own scan of the documents.
    """
    ship_by_value(flat.__name__)
    ship_by_value(__name__)
    n_items, n_bytes = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(math.ceil(n_items / MOST_ITEMS), math.ceil(n_bytes / MOST_BYTES), 1)
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    return reduce(DataFrame.unionAll, [_search_group(docs, items.where(group == g), k) for g in range(groups)])


def _search_group(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    terms_of: dict[int | None, set[bytes]] = {}
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        terms_of.setdefault(item_id, set()).update(_TERM.findall((text or "").encode().lower()))
    terms = sorted(set().union(*terms_of.values()))
    spark = docs.sparkSession
    automaton = spark.sparkContext.broadcast(build_automaton(terms))

    texts = docs.select("doc_id", "text")
    counts = texts.mapInArrow(flat.tidied(_count(automaton, len(terms))), "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = {row.term: row.n for row in counts.collect()}
    n_docs, n_terms = found.get(-1, 0), found.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(t, 0) + 1))) for t in range(len(terms))], np.int64)

    number = {term: t for t, term in enumerate(terms)}
    uses = sorted((number[term], item) for item, own in enumerate(terms_of.values()) for term in own)
    using = np.array(uses, np.int64).reshape(-1, 2)
    firsts = np.searchsorted(using[:, 0], np.arange(len(terms) + 1))
    best = texts.mapInArrow(_score(automaton, weights, firsts, using[:, 1], len(terms_of), n_docs, n_terms, k), _FOUND)
    names = spark.createDataFrame(list(enumerate(terms_of)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "item")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def build_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """An automaton that outputs the number of each term it finds between two spaces."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def scan(texts: pa.Array, automaton: ahocorasick.Automaton, n_terms: int):
    """Count terms in pieces of text: first and end row, terms per row, and the item terms found.

    The latter are three arrays: row, number of the term, and how often the row has it.
    """
    for first, end, data, offsets in flat.text_pieces(texts, PIECE_BYTES):
        spaced = np.insert(_FORM[data], offsets, 32)  # a space before each text and after the last
        starts = np.flatnonzero((spaced[1:] != 32) & (spaced[:-1] == 32)) + 1
        bounds = offsets + np.arange(len(offsets))
        sizes = np.diff(np.searchsorted(starts, bounds))
        hits = np.zeros((0, 2), np.int64)
        if len(automaton):
            # One character a byte, so that places in the string are places in the text.
            hits = np.fromiter(automaton.iter(spaced.tobytes().decode("latin-1")), np.dtype("i8,i8")).view(np.int64).reshape(-1, 2)
        rows = np.searchsorted(bounds, hits[:, 0]) - 1
        pairs, times = np.unique(rows * n_terms + hits[:, 1], return_counts=True)
        yield first, end, sizes, pairs // max(n_terms, 1), pairs % max(n_terms, 1), times


def _count(automaton, n_terms: int):
    """Documents that hold each term; as terms -1 and -2, documents with any term and all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for _, _, sizes, _, terms, _ in scan(batch.column("text"), automaton.value, n_terms):
                counts[:n_terms] += np.bincount(terms, minlength=n_terms)
                counts[-1] += np.count_nonzero(sizes)
                counts[-2] += sizes.sum()
        some = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(np.where(some < n_terms, some, some - n_terms - 2).astype(np.int32)), pa.array(counts[some])],
                              names=["term", "n"])
    return run


def _score(automaton, weights, firsts, using, n_items: int, n_docs: int, all_terms: int, k: int):
    """The best documents of every item in this task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, 3), np.int64)  # item, document, score
        least = np.ones(n_items, np.int64)  # scores below it can't rank any more
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for first, end, sizes, rows, terms, times in scan(batch.column("text"), automaton.value, len(weights)):
                length = 100 - 90 + 90 * sizes.astype(np.int64) * n_docs // max(all_terms, 1)
                gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[rows]))
                step = max(CELLS // max(n_items, 1), 1)
                for begin in range(0, end - first, step):
                    own = slice(*np.searchsorted(rows, [begin, begin + step]))
                    found = _best_of(rows[own] - begin, terms[own], gains[own], firsts, using, least)
                    found[:, 1] = ids[first + begin + found[:, 1]]
                    best = np.concatenate([best, found])
                    best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
                    place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
                    least[best[place == k - 1, 0]] = best[place == k - 1, 2]
                    best = best[place < k]
        yield pa.record_batch([pa.array(best[:, 0].astype(np.int32)), pa.array(best[:, 1]), pa.array(best[:, 2])],
                              names=["item", "doc_id", "score"])
    return run


def _best_of(rows, terms, gains, firsts, using, least) -> np.ndarray:
    """Item, row and score where the score reaches the least one that can still rank."""
    if not len(rows):
        return np.zeros((0, 3), np.int64)
    n_uses = firsts[terms + 1] - firsts[terms]
    ends = np.cumsum(n_uses)
    places = np.repeat(firsts[terms] - ends + n_uses, n_uses) + np.arange(ends[-1])
    scores = np.zeros((int(rows[-1]) + 1, len(least)), np.int64)
    np.add.at(scores, (np.repeat(rows, n_uses), using[places]), np.repeat(gains, n_uses))
    row, item = np.nonzero(scores >= least)
    return np.column_stack([item, row, scores[row, item]])
